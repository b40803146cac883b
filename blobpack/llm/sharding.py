"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using DataFrame operations.

Each shard is a bucket of documents that share a hash prefix. A bucket is split on the next bit only
while it exceeds the size limit. Shard ids are therefore independent of the shard count, and adding
documents splits only the shards that overflow.

The directory is multilevel. The first level has a slot for every prefix at a depth where most
buckets fit. Each subsequent level expands only the oversized slots, so a few deep buckets do not
double the whole directory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.operators.joins import hint_by_size
from blobpack.session import checkpoint, parallelism
from blobpack.storage import to_spark_path

_HASH_BITS = 62
_SPARE_BITS = 2


@dataclass(frozen=True)
class Directory:
    """A multilevel hash directory that maps each ``slot`` to its ``shard`` and ``shard_bytes``.

    Each level holds a prefix length and a lookup table. A shard id is a 1 bit followed by the hash
    prefix, so the root is shard 1 and shard s splits into 2s and 2s + 1.
    """

    levels: Sequence[tuple[int, DataFrame]]

    @classmethod
    def build(cls, docs: DataFrame, max_bytes: int = 256 << 20) -> "Directory":
        """Split buckets until each contains at most ``max_bytes`` of UTF-8 text.

        Rows are hashed by id and text, either of which may be null. Single-hash buckets cannot be
        split, so a text or a set of duplicate rows that exceeds the limit gets its own oversized shard.
        """
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        rows = checkpoint(
            docs.select(_doc_hash().alias("hash"), text_size().alias("n_bytes"))
        )
        levels, min_depth, depth = [], 0, 0
        (largest_bytes,) = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
        while largest_bytes is not None:
            required_bits = math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
            depth = min(
                depth + required_bits + (_SPARE_BITS << len(levels)), _HASH_BITS
            )
            slots = checkpoint(_resolve_prefixes(rows, min_depth, depth, max_bytes))
            levels.append((depth, slots.where("shard is not null").drop("n_bytes")))
            oversized_slots = slots.where("shard is null")
            (largest_bytes,) = oversized_slots.agg(F.max("n_bytes")).first()
            rows_with_slot = rows.withColumn("slot", _hash_prefix(F.col("hash"), depth))
            rows = rows_with_slot.join(oversized_slots, "slot", "semi")
            min_depth = depth
        return cls(levels)

    def shards(self) -> DataFrame:
        """Return one row per non-empty ``shard``, with its ``shard_bytes``."""
        return (
            reduce(DataFrame.union, (slots for _, slots in self.levels))
            .drop("slot")
            .distinct()
        )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with its ``shard`` and ``shard_bytes``."""
        rows = docs.select(F.struct("*").alias("row"), _doc_hash().alias("hash"))
        for depth, slots in self.levels:
            bucket = F.struct("shard", "shard_bytes").alias(f"bucket_{depth}")
            rows = rows.withColumn("slot", _hash_prefix(F.col("hash"), depth))
            rows = rows.join(hint_by_size(slots.select("slot", bucket)), "slot", "left")
        bucket = F.coalesce(*(f"bucket_{depth}" for depth, _ in self.levels))
        return rows.select("row", bucket.alias("bucket")).select("row", "bucket.*")

    def write(self, docs: DataFrame, folder: str) -> DataFrame:
        """Write one Parquet file per shard to a new folder and return the written rows.

        All input columns are preserved, except that an existing ``shard`` column is overwritten.
        """
        spark = docs.sparkSession
        row = F.col("row").withField("shard", F.col("shard"))
        rows = self.assign(docs).select(row.alias("row")).select("row.*")
        n_tasks = max(self.shards().count(), parallelism(spark))
        rows.repartition(n_tasks, "shard").write.partitionBy("shard").parquet(
            to_spark_path(folder)
        )
        return spark.read.schema(rows.schema).parquet(to_spark_path(folder))


def text_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _doc_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - _HASH_BITS
    )


def _hash_prefix(hash_column: Column, depth: int) -> Column:
    return F.shiftright(hash_column, _HASH_BITS - depth) + (1 << depth)


def _resolve_prefixes(
    rows: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty slot of ``depth`` bits to its shortest prefix that needs no further split.

    Prefixes shorter than ``min_depth`` bits have already been split.
    """
    slots = rows.groupBy(_hash_prefix(F.col("hash"), depth).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes = F.array(
        *(F.shiftright("slot", bits) for bits in range(depth - min_depth + 1))
    )
    candidates = slots.withColumn("shard", F.explode(prefixes))
    valid_shards = (
        candidates.groupBy("shard")
        .agg(
            F.sum("n_bytes").alias("shard_bytes"),
            (F.min("low") == F.max("high")).alias("is_one"),
        )
        .where((F.col("shard_bytes") <= max_bytes) | F.col("is_one"))
    )
    shortest_prefix = F.min(F.when(F.col("shard_bytes").isNotNull(), F.col("shard")))
    return (
        candidates.join(valid_shards, "shard", "left")
        .groupBy("slot", "n_bytes")
        .agg(shortest_prefix.alias("shard"), F.max("shard_bytes").alias("shard_bytes"))
    )
