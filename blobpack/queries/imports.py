"""Queries over raw shard files imported into a table."""

from pyspark.sql import DataFrame, SparkSession

from blobpack.plans import imports
from blobpack.session import work_folder
from blobpack.sources.inspection import inspect_bodies
from blobpack.sources.tables import read_table


def shard_offset_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a byte offset index of intact files so a payload can be read without a scan."""
    inspection = inspect_bodies(read_table(spark, sf_dir, "shard_files"))
    return imports.index_offsets(inspection, work_folder(spark, "offset-index"))


def shard_salvage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover valid records from truncated or corrupt files and report the data loss."""
    inspection = inspect_bodies(read_table(spark, sf_dir, "shard_files"))
    report = imports.salvage(inspection, work_folder(spark, "salvaged"))
    return report.select(
        "file_path", "status", "n_records", "n_bytes", "lost_bytes", "last_key"
    )
