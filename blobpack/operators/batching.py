"""Grouping entries into work batches and exploding batches back into entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.operators.numbering import number_rows_by_group
from blobpack.operators.sharding import shard_count


def batch_size(approx_count: int, num_shards: int) -> int:
    """Return the size that gives about one batch per shard, if ``approx_count`` is accurate."""
    if approx_count < 0:
        raise ValueError(f"approx_count must not be negative, got {approx_count}")
    return approx_count // shard_count(num_shards) + 1


def collect_ordered_uris() -> Column:
    """Collect a group's URIs into an array ordered by ``seq``. Group size must be bounded."""
    return F.sort_array(F.collect_list(F.struct("seq", "uri")))["uri"]


def collect_uris_as_text() -> Column:
    """Collect a group's URIs into a string with one URI per line. Group size must be bounded."""
    return F.concat(F.array_join(collect_ordered_uris(), "\n"), F.lit("\n"))


def batch_entries(entries: DataFrame, approx_count: int, num_shards: int) -> DataFrame:
    """Group numbered entries into consecutive batches: ``batch_id, n_entries, uris``.

    Each batch is one row, so choose a shard count that keeps batches under a few million entries.
    """
    size = batch_size(approx_count, num_shards)
    return entries.groupBy(F.expr(f"seq div {size}").alias("batch_id")).agg(
        F.count("*").cast("int").alias("n_entries"),
        collect_ordered_uris().alias("uris"),
    )


def batch_texts(entries: DataFrame, size: int) -> DataFrame:
    """Split each manifest's entries into text batches of ``size`` lines for a work queue.

    Returns ``manifest_id, batch_offset, text``, with the offset taken from the batch's first line.
    """
    return (
        number_rows_by_group(entries, ["manifest_id"], ["line_offset"])
        .groupBy("manifest_id", F.expr(f"seq div {size}"))
        .agg(
            F.min("line_offset").alias("batch_offset"),
            collect_uris_as_text().alias("text"),
        )
        .select("manifest_id", "batch_offset", "text")
    )


def explode_batches(batches: DataFrame, column: str = "uris") -> DataFrame:
    """Explode an array or newline-delimited string of URIs into rows of ``pos, uri``."""
    uris = F.col(column)
    if dict(batches.dtypes)[column] == "string":
        uris = F.array_remove(F.split(uris, "\n"), "")
    return batches.select("*", F.posexplode(uris).alias("pos", "uri")).drop(column)
