"""Scan base paths and expose their runs as input tables for the housekeeping jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.functions.uris import join_path, is_hidden, basename, with_trailing_slash
from blobpack.operators.numbering import number_rows
from blobpack.session import checkpoint, parallelism
from blobpack.sources.files import fetch_files, list_folders, stat_files
from blobpack.sources.runs import SHARD_COUNT_FILE, read_pointers
from blobpack.sources.sequencefile_sink import SUCCESS_MARKER
from blobpack.sources.shards import read_runs
from blobpack.sources.stores import LIVE, FileStore


@dataclass(frozen=True)
class Archive:
    """A snapshot of the runs under a set of base paths. Run IDs are local to the snapshot."""

    _folders: DataFrame
    _bases: DataFrame

    def runs(self) -> DataFrame:
        """Return runs in the ``packed_runs`` format. ``num_shards`` is null if not recorded."""
        return self._folders.select(
            "run_id", "base_path", "folder", "num_shards", "finished"
        )

    def pointers(self) -> DataFrame:
        """Return each ``base_path`` and its ``run_path``, or null if no pointer can be read."""
        return read_pointers(self._bases, "path").drop("path")

    def records(self, finished_only: bool = False) -> DataFrame:
        """Return records in the ``shard_records`` format."""
        folders = self._folders.where("finished") if finished_only else self._folders
        return read_runs(folders.select("run_id", "path"))


def scan_bases(bases: DataFrame, store: FileStore = LIVE) -> Archive:
    """Discover the runs under each ``base_path``, treating every non-hidden folder as a run."""
    distinct_bases = bases.select(
        with_trailing_slash("base_path").alias("base_path")
    ).distinct()
    resolved_bases = distinct_bases.withColumn("path", store.locate("base_path"))
    folders = list_folders(resolved_bases).where(~is_hidden("path"))
    repartitioned = folders.repartition(parallelism(bases.sparkSession))
    statuses = stat_files(
        repartitioned, join_path("path", F.lit(SUCCESS_MARKER))
    ).select(
        "base_path",
        basename("path").alias("folder"),
        "path",
        F.col("found").alias("finished"),
    )
    # Checkpoint first: two file operations in one stage would need two Python workers per task.
    metadata = fetch_files(
        checkpoint(statuses), join_path("path", F.lit(SHARD_COUNT_FILE)), strict=False
    )
    runs = metadata.withColumn("num_shards", recorded_shard_count()).drop("content")
    return Archive(
        number_rows(checkpoint(runs), ["base_path", "folder"], "run_id"), resolved_bases
    )


def recorded_shard_count() -> Column:
    """Parse a shard count file's ``content`` as an integer, or null if missing or invalid."""
    return F.col("content").cast("string").try_cast("int")
