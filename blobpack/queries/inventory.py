"""Inventory reports for the file store."""

from pyspark.sql import DataFrame, SparkSession

from blobpack.plans import inventory
from blobpack.queries.common import MANIFESTS_CTE, RECORDS_CTE
from blobpack.sources.tables import read_table, read_tables

SMALL_FILE_BYTES = 4096


def small_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up file counts and bytes through the folder tree to show where packing helps most."""
    return inventory.report_folders(
        read_table(spark, sf_dir, "blobs"), SMALL_FILE_BYTES
    )


SMALL_FILE_REPORT_SQL = """
WITH prefixes AS (
  SELECT uri, owned_by, octet_length(content) AS size, string_split(uri, '/') AS parts,
         unnest(range(1, len(string_split(uri, '/')))) AS depth
  FROM blobs
)
SELECT array_to_string(parts[1:depth], '/') || '/' AS folder, count(*) AS n_files,
       count(*) FILTER (depth = len(parts) - 1) AS n_direct,
       count(*) FILTER (size IS NULL) AS n_unreadable, count(*) FILTER (size < 4096) AS n_small,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS n_bytes, count(DISTINCT owned_by) AS n_owners
FROM prefixes WHERE length(folder) > length(regexp_extract(uri, '^[A-Za-z0-9]+://[^/]*'))
GROUP BY folder
"""


def file_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate file size quantiles per store to guide shard counts and memory settings."""
    return inventory.size_quantiles(read_table(spark, sf_dir, "blobs"))


def uncovered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored files that are not in any manifest or finished run."""
    table_names = [
        "blobs",
        "manifest_lines",
        "manifest_files",
        "shard_records",
        "packed_runs",
    ]
    return inventory.find_uncovered(*read_tables(spark, sf_dir, *table_names))


UNCOVERED_FILES_SQL = f"""
WITH {MANIFESTS_CTE}, {RECORDS_CTE}, covered AS (
  SELECT uri FROM manifest_lines
  UNION SELECT uri FROM listed
  UNION SELECT uri FROM records JOIN packed_runs USING (run_id) WHERE finished
)
SELECT uri, owned_by, make_timestamp(epoch_us(modified_at)) AS modified_at,
       octet_length(content) AS n_bytes
FROM blobs ANTI JOIN covered USING (uri)
"""
