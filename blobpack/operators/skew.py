"""Hot key detection and data skew mitigation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.functions import is_in, long_array
from blobpack.session import hot_key_threshold, parallelism

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_PER_HOT_KEY = 50
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
_COPY_BATCH_SIZE = 4096


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except binary payloads. Unlike a random salt, this is stable on retries."""
    return F.xxhash64(*(name for name, dtype in df.dtypes if dtype != "binary"))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of the ``on`` columns, as a mapping from key hash to number of salts.

    Hot keys are estimated from a sample, which affects performance but never results. Their number
    is capped at the task count, since no more keys than that can exceed one task's share of rows.
    """

    on: Sequence[str]
    n_salts: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, on: Sequence[str], row_weight: int = 1) -> "HotKeys":
        n_tasks = parallelism(df.sparkSession)
        threshold = max(hot_key_threshold(df.sparkSession) // row_weight, 1)
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
        top_keys = (
            df.select(*on)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*on))
            .agg((F.count("*") / (fraction * threshold)).alias("load"))
            .where(F.col("load") > 1)
            .orderBy(F.desc("load"))
            .take(n_tasks)
        )
        n_salts = {
            key: _SALTS_PER_TASK * min(math.ceil(load), n_tasks)
            for key, load in top_keys
        }
        return cls(on, n_salts)

    def __bool__(self) -> bool:
        return bool(self.n_salts)

    def with_salts_up_to(self, max_salts: int) -> "HotKeys":
        return HotKeys(
            self.on, {key: min(n, max_salts) for key, n in self.n_salts.items()}
        )

    def salt(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add a deterministic salt to each row. Keys that are not hot always get salt 0."""
        return df.withColumn(salt_col, F.pmod(row_hash(df), self._salt_count()))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._salt_count() - 1))
        )

    def count_copies(self, df: DataFrame, count_col: str) -> DataFrame:
        """Deduplicate rows with hot keys and add their counts. Other rows get a count of 1."""
        hot_counts = (
            df.where(self._is_hot())
            .groupBy(df.columns)
            .agg(F.count("*").alias(count_col))
        )
        return hot_counts.union(
            df.where(~self._is_hot()).withColumn(count_col, F.lit(1))
        )

    def _is_hot(self) -> Column:
        return is_in(f"xxhash64({', '.join(self.on)})", self.n_salts)

    def _salt_count(self) -> Column:
        salts_by_hash = F.map_from_arrays(
            long_array(self.n_salts), long_array(self.n_salts.values())
        )
        return F.when(self._is_hot(), salts_by_hash[F.xxhash64(*self.on)]).otherwise(1)


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Undo ``count_copies``, preserving row order. Explodes in two steps to keep arrays small."""
    remaining = F.explode(F.sequence(count_col, F.lit(1), F.lit(-_COPY_BATCH_SIZE)))
    copies = F.explode(
        F.array_repeat(
            F.lit(0), F.least(count_col, F.lit(_COPY_BATCH_SIZE)).cast("int")
        )
    )
    return (
        df.withColumn(count_col, remaining)
        .withColumn(count_col, copies)
        .drop(count_col)
    )
