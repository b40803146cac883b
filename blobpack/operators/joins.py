"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from blobpack.operators.numbering import with_running_aggregate
from blobpack.operators.skew import HotKeys, row_hash
from blobpack.session import broadcast_bytes, checkpoint, parallelism


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Equi-join, salting each hot key of ``left`` to spread it over several tasks.

    Only the ``right`` rows with hot keys are replicated. No salting is needed if ``right`` is small
    enough for Spark to broadcast.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: Precomputed hot keys, if available.
        fan_out: Maximum number of matches per row. Used to size tasks by the join's output, whereas
            Spark would size them by its input.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    join_keys = list(on)
    if hot is None and (fan_out > 1 or not is_auto_broadcastable(right)):
        hot = HotKeys.find(left, on, fan_out)
    if hot:
        left = hot.salt(left, "_salt")
        right = hot.replicate(right, "_salt")
        join_keys = [*on, "_salt"]
    if fan_out > 1:
        left = left.repartition(parallelism(left.sparkSession), *join_keys).hint(
            "merge"
        )
    return left.join(right, join_keys, how).drop("_salt")


def size_aware_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``right`` if its measured size allows, otherwise fall back to ``salted_join``.

    Measuring is worthwhile when ``left`` carries payloads, as a broadcast avoids shuffling them.
    """
    checkpointed = checkpoint(right)
    if fits_broadcast(checkpointed):
        return left.join(F.broadcast(checkpointed), list(on), how)
    return salted_join(left, checkpointed, on, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large table to ``keys_df`` before a shuffle, if the keys can be broadcast.

    Otherwise the table is returned unfiltered, so use this only as an optimization before a join.
    """
    if is_auto_broadcastable(df):
        return df
    keys = checkpoint(keys_df.select(*on).distinct())
    return (
        df.join(F.broadcast(keys), list(on), "left_semi")
        if fits_broadcast(keys)
        else df
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the plan's file-based size estimate is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` against the broadcast limit. It should already be stored or checkpointed."""
    (n_bytes,) = df.agg(
        F.sum(16 + _estimate_value_bytes(F.struct("*"), df.schema))
    ).first()
    return (n_bytes or 0) <= broadcast_bytes(df.sparkSession)


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's internal row format."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            slot_bytes,
        )
    if isinstance(dtype, ArrayType):
        total = F.aggregate(
            value,
            3 * slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return F.coalesce(total, slot_bytes)
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes


def hint_by_size(df: DataFrame) -> DataFrame:
    """Add a broadcast or merge join hint to a stored or checkpointed DataFrame by measured size.

    In both cases the other side of the join is not broadcast.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is not yet materialized, then apply ``hint_by_size``."""
    return hint_by_size(checkpoint(df))


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each probe row from its key's latest fact at or before ``time_col``.

    Ties on time resolve to the greatest value. The value is null if no fact matches.
    Both sides are unioned into one timeline, so the cost per key is the sum of its probe and fact
    counts rather than their product.
    """
    timeline = probes.unionByName(
        facts.select(*on, time_col, F.struct(time_col, value_col).alias("_fact")),
        allowMissingColumns=True,
    ).withColumn("_is_probe", F.col("_fact").isNull())
    sort_keys = [time_col, "_is_probe", row_hash(timeline)]
    return (
        with_running_aggregate(timeline, "_last", F.max, "_fact", on, sort_keys)
        .where("_is_probe")
        .select(*probes.columns, F.col("_last")[value_col].alias(value_col))
    )
