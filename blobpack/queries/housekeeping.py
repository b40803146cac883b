"""Catalog, audit and maintenance queries for packed runs."""

from pyspark.sql import DataFrame, SparkSession

from blobpack.plans import audit, catalog
from blobpack.queries.common import FILE_NAME_EXPR, FILES_CTE, RECORDS_CTE, RUNS_CTE
from blobpack.session import work_folder
from blobpack.sources.stores import BlobTable, Mirror
from blobpack.sources.tables import read_table, read_tables, write_table

RUNS_TO_KEEP = 2


def run_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a catalog of run timestamps and sizes, as day-first run names do not sort by time."""
    records, runs = read_tables(spark, sf_dir, "shard_records", "packed_runs")
    return write_table(
        catalog.catalog_runs(records, runs), work_folder(spark, "run-catalog")
    )


RUN_CATALOG_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, runs.run_path, runs.run_time, CAST(recency AS INTEGER) AS recency,
       count(DISTINCT file_name) AS n_files, count(pos) AS n_records,
       CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS n_bytes
FROM runs LEFT JOIN usable USING (run_id) LEFT JOIN shard_records USING (run_id) GROUP BY ALL
"""


def pointer_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reset pointers that reference failed, missing or stale runs to the latest usable run."""
    pointers, runs = read_tables(spark, sf_dir, "run_pointers", "packed_runs")
    return catalog.repair_pointers(
        pointers, runs, Mirror(work_folder(spark, "pointers"))
    )


POINTER_REPAIR_SQL = f"""
WITH {RUNS_CTE}, bases AS (SELECT base_path FROM run_pointers UNION SELECT base_path FROM packed_runs)
SELECT b.base_path,
       CASE WHEN p.run_path IS NULL THEN 'absent' WHEN named.run_id IS NULL THEN 'dangling'
            WHEN ranked.recency IS NULL THEN 'unusable' WHEN ranked.recency > 1 THEN 'stale'
            ELSE 'ok' END AS status,
       p.run_path AS old_path, newest.run_path AS new_path
FROM bases b
LEFT JOIN run_pointers p ON p.base_path = b.base_path
LEFT JOIN runs named ON named.base_path = b.base_path AND named.run_path = p.run_path
LEFT JOIN usable ranked ON ranked.run_id = named.run_id
LEFT JOIN usable newest ON newest.base_path = b.base_path AND newest.recency = 1
"""


def run_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files added, removed or changed in each run relative to the previous run."""
    return catalog.diff_runs(
        *read_tables(spark, sf_dir, "shard_records", "packed_runs")
    )


RUN_DIFF_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE}, pairs AS (
  SELECT newer.run_id, older.run_id AS previous_run_id
  FROM usable newer JOIN usable older
    ON newer.base_path = older.base_path AND older.recency = newer.recency + 1
), held AS (
  SELECT run_id AS holder, uri, count(*) AS n, list_sort(list(DISTINCT content)) AS contents
  FROM records GROUP BY ALL
), was AS (SELECT * FROM pairs JOIN held ON holder = previous_run_id),
now AS (SELECT * FROM pairs JOIN held ON holder = run_id)
SELECT run_id, previous_run_id, uri,
       CASE WHEN was.n IS NULL THEN 'added' WHEN now.n IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       coalesce(was.n, 0) AS n_before, coalesce(now.n, 0) AS n_after
FROM was FULL JOIN now USING (run_id, previous_run_id, uri)
WHERE was.contents IS DISTINCT FROM now.contents
"""


def run_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Determine which old runs can be deleted without losing the last copy of any file."""
    records, runs, pointers, blobs = read_tables(
        spark, sf_dir, "shard_records", "packed_runs", "run_pointers", "blobs"
    )
    return catalog.plan_retention(
        records, runs, pointers, BlobTable(blobs), RUNS_TO_KEEP
    )


RUN_RETENTION_SQL = f"""
WITH {FILES_CTE}, {RECORDS_CTE}, {RUNS_CTE}, kept AS (
  SELECT run_id, finished FROM usable WHERE recency <= 2
  UNION SELECT run_id, finished FROM runs SEMI JOIN run_pointers USING (run_path)
), safe AS (
  SELECT uri FROM files UNION SELECT uri FROM records JOIN kept USING (run_id) WHERE finished
), totals AS (
  SELECT run_id, CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS n_bytes,
         count(DISTINCT records.uri) FILTER (safe.uri IS NULL) AS n_at_risk
  FROM runs LEFT JOIN records USING (run_id) LEFT JOIN safe ON safe.uri = records.uri
  GROUP BY run_id
)
SELECT run_id, CASE WHEN run_id IN (SELECT run_id FROM kept) THEN 'keep'
                    WHEN n_at_risk > 0 THEN 'hold' ELSE 'drop' END AS decision,
       n_bytes, n_at_risk
FROM totals
"""


def archive_layout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that every shard file is named, tagged and sorted the way readers expect."""
    return audit.audit_layout(read_table(spark, sf_dir, "shard_records"))


ARCHIVE_LAYOUT_AUDIT_SQL = f"""
WITH {RECORDS_CTE}, names AS (
  SELECT CAST(shard AS INTEGER) AS shard, {FILE_NAME_EXPR} AS file_name FROM range(100000) t(shard)
), compared AS (
  SELECT *, lag(record_key) OVER (PARTITION BY run_id, file_name ORDER BY pos) AS previous_key
  FROM records LEFT JOIN names USING (file_name)
)
SELECT run_id, file_name, shard, count(*) AS n_records, count(*) FILTER (tag IS NULL) AS n_untagged,
       count(*) FILTER (tag <> shard) AS n_misplaced,
       count(*) FILTER (record_key < previous_key) AS n_unsorted,
       shard IS NOT NULL AND n_untagged + n_misplaced + n_unsorted = 0 AS valid
FROM compared GROUP BY run_id, file_name, shard
"""


def shard_balance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure shard skew in each finished run to identify candidates for resharding."""
    return audit.report_balance(
        *read_tables(spark, sf_dir, "shard_records", "packed_runs")
    )


SHARD_BALANCE_REPORT_SQL = """
WITH shards AS (
  SELECT run_id, file_name, count(*) AS n, sum(octet_length(content)) AS size
  FROM shard_records GROUP BY ALL
)
SELECT run_id, CAST(greatest(count(*), num_shards) AS INTEGER) AS n_shards,
       CAST(n_shards - count(*) AS INTEGER) AS n_empty, if(n_empty > 0, 0, min(n)) AS min_records,
       max(n) AS max_records, CAST(sum(size) AS BIGINT) AS n_bytes,
       CAST(max(size) AS BIGINT) AS max_bytes,
       first(file_name ORDER BY size DESC, file_name) AS heaviest_file,
       CAST(max_bytes AS DOUBLE) * n_shards / nullif(n_bytes, 0) AS byte_skew
FROM shards JOIN packed_runs USING (run_id) WHERE finished GROUP BY run_id, num_shards
"""


def archive_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify every packed record against its source file before the originals are deleted."""
    tables = read_tables(spark, sf_dir, "shard_records", "packed_runs", "blobs")
    return audit.verify_records(
        *tables, safe_list=work_folder(spark, "safely-archived")
    )


ARCHIVE_VERIFY_SQL = f"""
WITH {RECORDS_CTE}
SELECT run_id, file_name, pos, r.uri,
       CASE WHEN b.uri IS NULL THEN 'gone' WHEN b.content IS NULL THEN 'unreadable'
            WHEN b.content = r.content THEN 'same' ELSE 'differs' END AS status,
       octet_length(r.content) AS packed_bytes, octet_length(b.content) AS source_bytes
FROM records r JOIN packed_runs USING (run_id) LEFT JOIN blobs b ON b.uri = r.uri WHERE finished
"""
