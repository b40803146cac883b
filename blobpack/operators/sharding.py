"""Assigning entries to shards and partitioning shards across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.functions import ColumnOrName, as_column
from blobpack.functions.keys import shard_from_key, uri_from_key, tagged_key
from blobpack.session import tasks_to_sort


def shard_count(num_shards: int) -> int:
    """Clamp the requested shard count to at least 1."""
    return max(num_shards, 1)


def assign_shards(
    entries: DataFrame, num_shards: int | ColumnOrName, seq: ColumnOrName = "seq"
) -> DataFrame:
    """Add ``shard`` by assigning the numbered entries round-robin, starting with shard 0.

    ``num_shards`` may be a column, to shard multiple runs at once. Null or below 1 is treated as 1.
    """
    num_shards_col = (
        F.lit(num_shards) if isinstance(num_shards, int) else as_column(num_shards)
    )
    return entries.withColumn(
        "shard", F.pmod(seq, F.greatest(num_shards_col, F.lit(1))).cast("int")
    )


def tag_keys(entries: DataFrame) -> DataFrame:
    """Add ``record_key`` from ``uri`` and ``shard``."""
    return entries.withColumn("record_key", tagged_key())


def deal(entries: DataFrame, num_shards: int | ColumnOrName) -> DataFrame:
    """Add ``shard`` and ``record_key`` to entries that have ``seq`` and ``uri``."""
    return tag_keys(assign_shards(entries, num_shards))


def parse_keys(records: DataFrame) -> DataFrame:
    """Add ``uri`` and ``shard`` from ``record_key``; the shard of an untagged key is null."""
    return records.withColumns({"uri": uri_from_key(), "shard": shard_from_key()})


def route_shards(
    records: DataFrame, num_shards: int, max_tasks: int | None = None
) -> DataFrame:
    """Route shard s to partition s, or to s mod ``max_tasks`` with fewer tasks than shards.

    Hash partitioning would leave some tasks idle and give others several shards. A shard that is
    null or out of range fails the job instead of wrapping around.
    """
    num_shards = shard_count(num_shards)
    shard = F.col("shard")
    error_message = F.format_string(
        f"shard %s is not between 0 and {num_shards - 1}", shard
    )
    validated = F.when(shard.between(0, num_shards - 1), shard).otherwise(
        F.raise_error(error_message)
    )
    return records.repartitionById(
        min(num_shards, max_tasks or num_shards), validated.cast("int")
    )


def sort_shards(partitioned: DataFrame) -> DataFrame:
    """Sort each routed shard by its keys' UTF-8 bytes, including the tag. Duplicates are kept."""
    return partitioned.sortWithinPartitions("shard", "record_key")


def repartition_sorted(
    rows: DataFrame, order_by: Sequence[ColumnOrName], tasks: int | None = None
) -> DataFrame:
    """Sort rows into evenly sized range partitions, one per task, regardless of group skew.

    The task count is explicit because adaptive query execution would coalesce small rows into one
    task, even though each row represents a file to open.
    """
    tasks = tasks or tasks_to_sort(rows)
    return rows.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)


def sort_files(
    rows: DataFrame,
    file: Sequence[str],
    order_by: Sequence[ColumnOrName],
    spanning: bool,
    tasks: int | None = None,
) -> DataFrame:
    """Cluster rows by ``file`` and sort them. A file can span partitions only if ``spanning``."""
    # Paths share long prefixes, so sort by their hash first to avoid costly string comparisons.
    sort_keys = [F.xxhash64(*file), *file, *order_by]
    tasks = tasks or tasks_to_sort(rows)
    if spanning:
        return repartition_sorted(rows, sort_keys, tasks)
    return rows.repartition(tasks, *file).sortWithinPartitions(*sort_keys)
