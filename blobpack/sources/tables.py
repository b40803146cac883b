"""Schemas and I/O helpers for the tables describing a file store, its manifests and packed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blobpack import storage

SCHEMAS = {
    # One row per stored file; content is null if the file cannot be read.
    "blobs": "uri string, content binary, owned_by string, modified_at timestamp",
    # The store's change feed. Events may be duplicated or arrive late.
    "blob_changes": (
        "change_id long, uri string, change_type string, content binary,"
        " changed_at timestamp, received_at timestamp"
    ),
    # One row per manifest line; (manifest_id, line_offset) defines the listing order.
    "manifest_lines": (
        "manifest_id long, line_offset long, uri string, listed_at timestamp, received_at timestamp"
    ),
    # One row per manifest, with its full text.
    "manifest_files": "manifest_path string, body string, modified_at timestamp",
    # Pending requests for the packing job.
    "pack_requests": (
        "request_id long, submitted_at timestamp, inputs array<string>, approx_count int,"
        " num_shards int, base_path string"
    ),
    # One row per run directory, whose path is base_path followed by folder.
    "packed_runs": "run_id long, base_path string, folder string, num_shards int, finished boolean",
    # Contents of each base directory's pointer file.
    "run_pointers": "base_path string, run_path string, written_at timestamp",
    # One row per packed record, located by (run_id, file_name, pos).
    "shard_records": "run_id long, file_name string, pos long, record_key string, content binary",
    # Raw, unvalidated shard files.
    "shard_files": "file_path string, body binary",
    # Raw contents of entire base directories, one row per file.
    "base_files": "file_path string, body binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema to skip the inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write a Parquet table to a new directory and return a DataFrame that reads it back."""
    output_dir = storage.to_spark_path(output_dir)
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).where(F.lit(False))
