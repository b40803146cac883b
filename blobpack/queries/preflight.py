"""Preflight queries: build and validate manifests and choose run parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack.functions.uris import basename
from blobpack.operators.balancing import find_min_shards
from blobpack.plans import preflight
from blobpack.plans.entries import with_listing_seq, parse_entries
from blobpack.queries.common import (
    ENTRIES_CTE,
    FILES_CTE,
    MANIFESTS_CTE,
    NUM_SHARDS,
    READABLE_ENTRIES_CTE,
    STORE_EXPR,
)
from blobpack.session import work_folder
from blobpack.sources.manifests import read_manifests, write_manifests
from blobpack.sources.stores import BlobTable
from blobpack.sources.tables import read_table, read_tables

MANIFEST_LINES = 200
# The shard size limit is the total size divided by this value, plus the largest file's size.
BYTE_LIMIT_DIVISOR = 50


def manifest_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write per-store manifests listing every readable file and read their lines back."""
    output_dir = work_folder(spark, "manifests")
    files = BlobTable(read_table(spark, sf_dir, "blobs")).files()
    written_manifests = write_manifests(files, output_dir, MANIFEST_LINES)
    return (
        read_manifests(spark, output_dir)
        .join(written_manifests, basename("manifest_path") == basename("path"))
        .select(
            "store",
            "manifest_no",
            F.col("entry_no").cast("int").alias("line_no"),
            "uri",
        )
    )


MANIFEST_BUILD_SQL = rf"""
WITH {FILES_CTE}, numbered AS (
  SELECT uri, {STORE_EXPR} AS store, row_number() OVER (PARTITION BY {STORE_EXPR} ORDER BY uri) - 1 AS seq
  FROM files WHERE NOT regexp_matches(uri, '^$|[\r\n]|^\x{{FEFF}}')
)
SELECT store, seq // 200 AS manifest_no, CAST(seq % 200 AS INTEGER) AS line_no, uri FROM numbered
"""


def manifest_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify manifests that would fail a run and write out their invalid lines."""
    lines, blobs = read_tables(spark, sf_dir, "manifest_lines", "blobs")
    return preflight.check_manifests(
        lines, BlobTable(blobs), work_folder(spark, "problem-lines")
    )


MANIFEST_CHECK_SQL = """
WITH classified AS (
  SELECT manifest_id, octet_length(content) AS size,
         CASE WHEN coalesce(l.uri, '') = '' THEN 'blank'
              WHEN content IS NOT NULL THEN 'readable'
              WHEN b.uri IS NOT NULL THEN 'unreadable'
              WHEN trim(l.uri, ' ' || chr(9)) IN (SELECT uri FROM blobs) THEN 'padded'
              ELSE 'missing' END AS class
  FROM manifest_lines l LEFT JOIN blobs b ON l.uri = b.uri
)
SELECT manifest_id, count(*) AS n_lines,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'readable') AS n_readable,
       count(*) FILTER (class = 'unreadable') AS n_unreadable,
       count(*) FILTER (class = 'padded') AS n_padded,
       count(*) FILTER (class = 'missing') AS n_missing,
       CAST(coalesce(sum(size) FILTER (class = 'readable'), 0) AS BIGINT) AS n_bytes,
       bool_and(class IN ('blank', 'readable')) AS packable
FROM classified GROUP BY manifest_id
"""


def manifest_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate URIs in the manifests and the extra bytes a run would pack for them."""
    lines, blobs = read_tables(spark, sf_dir, "manifest_lines", "blobs")
    entries = with_listing_seq(parse_entries(lines))
    return preflight.find_duplicate_uris(entries, BlobTable(blobs), NUM_SHARDS)


MANIFEST_REPEATS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT uri, count(*) AS n_entries, count(DISTINCT manifest_id) AS n_manifests,
       CAST(count(DISTINCT seq % 32) AS INTEGER) AS n_shards, min(seq) AS first_seq,
       (count(*) - 1) * max(octet_length(content)) AS extra_bytes
FROM entries LEFT JOIN blobs USING (uri) GROUP BY uri HAVING count(*) > 1
"""


def shard_count_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the minimum round-robin shard count for a shard size limit and return shard totals."""
    lines, blobs = read_tables(spark, sf_dir, "manifest_lines", "blobs")
    entries = with_listing_seq(
        BlobTable(blobs).readable(parse_entries(lines)).drop("uri")
    )
    total_bytes, max_file_bytes = entries.agg(
        F.sum("n_bytes"), F.max("n_bytes")
    ).first()
    byte_limit = (total_bytes or 0) // BYTE_LIMIT_DIVISOR + (max_file_bytes or 0)
    return find_min_shards(entries, byte_limit).select(
        "shard",
        "num_shards",
        F.lit(byte_limit).cast("long").alias("byte_limit"),
        "n_records",
        "n_bytes",
    )


SHARD_COUNT_SEARCH_SQL = f"""
WITH RECURSIVE {READABLE_ENTRIES_CTE}, weights AS MATERIALIZED (
  SELECT seq, octet_length(content) AS weight,
         CAST(sum(weight) OVER () // 50 + max(weight) OVER () AS BIGINT) AS byte_limit
  FROM entries
), tried(k) AS (
  SELECT 1
  UNION
  SELECT k + 1 FROM tried, weights GROUP BY k, seq % k HAVING sum(weight) > max(byte_limit)
)
SELECT CAST(seq % k AS INTEGER) AS shard, k AS num_shards, byte_limit, count(*) AS n_records,
       CAST(sum(weight) AS BIGINT) AS n_bytes
FROM (SELECT *, (SELECT max(k) FROM tried) AS k FROM weights) GROUP BY ALL
"""


def entry_count_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate entry count and resulting batch size for the packing job."""
    return preflight.count_entries(
        read_table(spark, sf_dir, "manifest_files"), NUM_SHARDS
    )


ENTRY_COUNT_ESTIMATE_SQL = f"""
WITH {MANIFESTS_CTE}
SELECT count(*) AS n_manifests, CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS n_text_bytes,
       CAST(coalesce(sum(len(uris)), 0) AS BIGINT) AS approx_count,
       approx_count // 32 + 1 AS batch_size
FROM manifests
"""


def distinct_file_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct files requested from each store, per day and overall."""
    lines = read_table(spark, sf_dir, "manifest_lines")
    return preflight.estimate_distinct_files(parse_entries(lines, "listed_at"))
