"""Read and write runs (directories of key-sorted shard files), individually or in bulk."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions.keys import shard_file_name
from blobpack.functions.uris import join_path, is_hidden, basename
from blobpack.operators.sharding import (
    route_shards,
    sort_files,
    sort_shards,
    repartition_sorted,
)
from blobpack.session import (
    checkpoint,
    hot_key_threshold,
    parallelism,
    qualify_path,
    shared_folder,
    spans_shards,
    tasks_to_sort,
)
from blobpack.sources.files import fetch_ranges, list_files
from blobpack.sources.framing import Compression
from blobpack.sources.sequencefile_sink import write_sequencefiles
from blobpack.sources.sequencefile_source import locate_records, read_sequencefiles
from blobpack.sources.stores import INLINE_CONTENT, LayoutTransform, PayloadSource

_SALT_COLUMN = "_part"
# Partition boundaries can only fall between salt buckets, so balancing tasks takes many buckets.
_SALT_BUCKETS_PER_TASK = 16
# A file is dominant if it holds more than 1/N of the job's records, where N is this divisor.
_DOMINANT_SHARE_DIVISOR = 4


def write_shards(
    records: DataFrame,
    run_dir: str,
    source: PayloadSource = INLINE_CONTENT,
    *,
    even_shards: int | None = None,
    tasks: int | None = None,
    compression: Compression | None = None,
) -> None:
    """Write one file per non-empty ``shard`` to ``run_dir``, sorted by ``record_key``.

    Payloads come from the ``content`` column, or are looked up by ``uri`` if ``source`` is a store.
    Set ``even_shards`` to the shard count if records are evenly distributed. Each shard is then
    written once by a single task, unless there are few shards and the store can concatenate files.
    If it is unset, ``split_by_span`` uses shard sizes to decide which shards span tasks.
    """
    spark = records.sparkSession
    run_dir, tasks = qualify_path(spark, run_dir), tasks or parallelism(spark)
    if even_shards is None:
        groups = split_by_span(records, F.col("shard"), run_dir)
    else:
        groups = [(records, 2 * even_shards < tasks and spans_shards(spark, run_dir))]

    def apply_layout(spanning: bool, df: DataFrame) -> DataFrame:
        n_tasks = max(tasks, tasks_to_sort(df))
        if spanning:
            return repartition_sorted(
                df, ["shard", "record_key", _SALT_COLUMN], n_tasks
            )
        if even_shards is None:
            return sort_shards(df.repartitionById(n_tasks, F.col("shard").cast("int")))
        return sort_shards(route_shards(df, even_shards, n_tasks))

    path = join_path(F.lit(run_dir), shard_file_name())
    scratch_in = storage.parent(run_dir)
    for group, spanning in groups:
        salt = _compute_salt(
            group,
            _SALT_BUCKETS_PER_TASK * tasks // (even_shards or 1) if spanning else 1,
        )
        salted_df = group.select("shard", "record_key", *source.needs, salt)
        sorted_df = source.load(salted_df, partial(apply_layout, spanning))
        write_sequencefiles(
            sorted_df, path, scratch_in, spanning=spanning, compression=compression
        )


def write_runs(
    records: DataFrame,
    run_col: str,
    source: PayloadSource = INLINE_CONTENT,
    *,
    ties_by: Sequence[str] = (),
    scratch_in: str | None = None,
    max_records: int | None = None,
    sizes: DataFrame | None = None,
) -> None:
    """Write multiple runs as ``write_shards`` does, taking each run directory from ``run_col``.

    ``ties_by`` lists the tie-breaker columns for equal keys. Temp files are staged in
    ``scratch_in``, which defaults to the shared directory. ``max_records`` is an upper bound on
    records per shard; a low enough bound skips the size check. ``sizes`` is forwarded to
    ``split_by_span``.
    """
    spark = records.sparkSession
    path = join_path(run_col, shard_file_name())
    scratch_in = scratch_in or shared_folder(spark)
    if max_records is not None and max_records <= hot_key_threshold(spark):
        groups = [(records, False)]
    else:
        groups = split_by_span(records, path, scratch_in, sizes)
    sort_cols = ["record_key", *ties_by, _SALT_COLUMN]
    for group, spanning in groups:
        salt = _compute_salt(
            group, _SALT_BUCKETS_PER_TASK * parallelism(spark) if spanning else 1
        )
        salted_df = group.select(
            run_col, "shard", "record_key", *ties_by, *source.needs, salt
        )
        layout = partial(
            sort_files, file=[run_col, "shard"], order_by=sort_cols, spanning=spanning
        )
        write_sequencefiles(
            source.load(salted_df, layout), path, scratch_in, spanning=spanning
        )


def split_by_span(
    records: DataFrame, file: Column, location: str, sizes: DataFrame | None = None
) -> list[tuple[DataFrame, bool]]:
    """Split records by whether their ``file`` should span tasks, as ``(df, spanning)`` pairs.

    If the store at ``location`` supports native concatenation, any file may span tasks. Otherwise
    concatenating segments rewrites them, so a distributed sort is only worthwhile for files that
    hold over a quarter of all records.

    To avoid counting records, pass ``sizes``: a DataFrame with a ``size`` column against which
    ``file`` can be evaluated.
    """
    if spans_shards(records.sparkSession, location):
        return [(records, True)]
    sizes = records.withColumn("size", F.lit(1)) if sizes is None else sizes
    by_file = sizes.select(file.alias("file"), "size").rollup("file")
    totals = by_file.agg(
        F.grouping("file").alias("is_total"), F.sum("size").alias("size")
    )
    largest = totals.orderBy(F.desc("is_total"), F.desc("size")).take(
        1 + _DOMINANT_SHARE_DIVISOR
    )
    dominant = [
        row.file
        for row in largest[1:]
        if _DOMINANT_SHARE_DIVISOR * row.size > largest[0].size
    ]
    if not dominant or len(dominant) == len(largest[1:]):
        return [(records, bool(dominant))]
    is_spanning = F.coalesce(file.isin(dominant), F.lit(False))
    return [(records.where(~is_spanning), False), (records.where(is_spanning), True)]


def _compute_salt(records: DataFrame, n_buckets: int) -> Column:
    """Hash all columns, including the payload, into a salt so that one key can span tasks."""
    salt = (
        F.pmod(F.xxhash64(*records.columns), F.lit(n_buckets))
        if n_buckets > 1
        else F.lit(0)
    )
    return salt.alias(_SALT_COLUMN)


def list_shards(spark: SparkSession, run_dir: str) -> DataFrame:
    """Return ``file_name, path, file_bytes`` for each data file in a run directory."""
    run_dir = qualify_path(spark, run_dir)
    if not storage.exists(run_dir):
        raise FileNotFoundError(f"no such run: {run_dir}")
    sizes = {
        file.base_name: file.size
        for file in storage.list_folder(run_dir)
        if file.is_file and not file.base_name.startswith(("_", "."))
    }
    columns = [
        list(sizes),
        [storage.join(run_dir, name) for name in sizes],
        list(sizes.values()),
    ]
    schema = pa.schema(
        {"file_name": pa.string(), "path": pa.string(), "file_bytes": pa.int64()}
    )
    return spark.createDataFrame(pa.table(columns, schema=schema))


def read_shards(spark: SparkSession, run_dir: str, positions: bool = True) -> DataFrame:
    """Read ``file_name, pos, record_key, content`` from a directory of SequenceFiles."""
    return read_sequencefiles(list_shards(spark, run_dir), positions)


def read_runs(runs: DataFrame, positions: bool = True) -> DataFrame:
    """Expand each run directory in ``path`` into ``file_name, pos, record_key, content`` rows."""
    shards = (
        list_files(runs)
        .where(~is_hidden("path"))
        .withColumn("file_name", basename("path"))
    )
    return read_sequencefiles(shards, positions)


def locate_shard_records(spark: SparkSession, run_dir: str) -> DataFrame:
    """Return ``file_name, record_key, payload_offset, n_bytes`` per record, for ``PatchedRun``."""
    return checkpoint(locate_records(list_shards(spark, run_dir)).drop("record_offset"))


@dataclass(frozen=True)
class PatchedRun(PayloadSource):
    """Payload source that uses ``patch`` if set and otherwise reads from the existing ``run``.

    This allows a new run to be planned from keys and byte offsets alone. Unchanged payloads are
    copied in order from the old shards to the new ones and are never shuffled.
    """

    run: str
    needs = ("patch", "file_name", "payload_offset", "n_bytes")

    def load(self, entries: DataFrame, layout: LayoutTransform) -> DataFrame:
        old_shard = F.when(
            F.col("patch").isNull(), join_path(F.lit(self.run), "file_name")
        )
        fetched = fetch_ranges(layout(entries), old_shard, "payload_offset", "n_bytes")
        return fetched.withColumn("content", F.coalesce("patch", "content"))
