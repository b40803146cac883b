"""Queries that plan and process the pack request queue."""

from pyspark.sql import DataFrame, SparkSession

from blobpack.plans import requests as queue
from blobpack.queries.common import MANIFESTS_CTE
from blobpack.session import work_folder
from blobpack.sources.stores import BlobTable, Mirror
from blobpack.sources.tables import read_tables

_READS_CTE = rf"""{MANIFESTS_CTE}, arguments AS (
  SELECT request_id, input, min(input_no) AS input_no
  FROM (SELECT request_id, unnest(inputs) AS input, generate_subscripts(inputs, 1) AS input_no
        FROM pack_requests)
  GROUP BY ALL
), patterns AS (
  SELECT *, CASE
      WHEN input = '' THEN NULL
      WHEN regexp_matches(input, '\*[^/]*$') THEN regexp_escape(regexp_extract(input, '(?s)^.*/'))
        || replace(regexp_escape(regexp_extract(input, '[^/]*$')), '\*', '[^/]*')
      WHEN input IN (SELECT manifest_path FROM manifests) THEN regexp_escape(input)
      ELSE regexp_escape(regexp_replace(input, '/$', '')) || '/[^/]*' END AS pattern
  FROM arguments
), reads AS (
  SELECT request_id, input_no, manifest_path, len(uris) AS n_entries
  FROM patterns LEFT JOIN manifests ON regexp_full_match(manifest_path, pattern)
), valid AS (
  SELECT *, greatest(num_shards, 1) AS shards FROM pack_requests
  WHERE len(inputs) > 0 AND base_path <> '' AND num_shards IS NOT NULL AND approx_count >= 0
)"""


def manifest_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each request's files, folders and globs, and concatenate their entries in order."""
    requests, manifests = read_tables(spark, sf_dir, "pack_requests", "manifest_files")
    entries = queue.request_entries(
        queue.resolve_inputs(requests, manifests), manifests
    )
    return entries.select("request_id", "seq", "manifest_path", "uri")


MANIFEST_UNION_SQL = f"""
WITH {_READS_CTE}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY input_no, manifest_path, entry_no) - 1
         AS seq,
       manifest_path, uri
FROM reads JOIN listed USING (manifest_path)
"""


def request_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the queue and return the planned shards and batches for each valid request."""
    return queue.plan_requests(
        *read_tables(spark, sf_dir, "pack_requests", "manifest_files")
    )


REQUEST_PLAN_SQL = f"""
WITH {_READS_CTE}, totals AS (
  SELECT request_id, count(manifest_path) AS n_manifests,
         CAST(coalesce(sum(n_entries), 0) AS BIGINT) AS n_entries
  FROM reads GROUP BY request_id
)
SELECT request_id, shards, CAST(approx_count AS BIGINT) // shards + 1 AS batch_size, n_manifests,
       n_entries, CAST(ceil(n_entries / batch_size) AS BIGINT) AS n_batches,
       CAST(least(shards, n_entries) AS INTEGER) AS n_files,
       CAST(ceil(n_entries / shards) AS BIGINT) AS max_shard_records
FROM valid JOIN totals USING (request_id)
"""


def pack_requested_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the queue and return each request's status with a summary of its stored output."""
    requests, manifests, blobs = read_tables(
        spark, sf_dir, "pack_requests", "manifest_files", "blobs"
    )
    mirror = Mirror(work_folder(spark, "requested-runs"))
    return queue.verify_outcomes(
        queue.pack_requests(requests, manifests, BlobTable(blobs), mirror)
    )


PACK_REQUESTED_RUNS_SQL = f"""
WITH {_READS_CTE}, alone AS (
  SELECT request_id, submitted_at, shards, regexp_replace(base_path, '/$', '') || '/' AS base,
         base || 'IToSeq' || strftime(make_timestamp(epoch_us(submitted_at)), '%d%m%Y%H%M%S')
           AS run_path,
         totals.* EXCLUDE (request_id)
  FROM valid JOIN (
    SELECT request_id, count(uri) AS n_records, coalesce(sum(octet_length(content)), 0) AS n_bytes,
           CASE WHEN count(manifest_path) < count(*) THEN 'no_input'
                WHEN count(content) < count(uri) THEN 'unreadable' ELSE 'done' END AS verdict
    FROM reads LEFT JOIN listed USING (manifest_path) LEFT JOIN blobs USING (uri)
    GROUP BY request_id
  ) totals USING (request_id)
), judged AS (
  SELECT *, CASE WHEN bool_or(verdict = 'done') OVER (
                   PARTITION BY run_path ORDER BY submitted_at, request_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 'exists' ELSE verdict END AS status
  FROM alone
), done AS (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY submitted_at DESC, request_id DESC) AS age
  FROM judged WHERE status = 'done'
)
SELECT request_id, coalesce(judged.status, 'invalid') AS status, judged.run_path,
       CAST(least(done.shards, done.n_records) AS INTEGER) AS n_files, done.n_records,
       CAST(done.n_bytes AS BIGINT) AS n_bytes, coalesce(age = 1, false) AS is_current
FROM pack_requests LEFT JOIN judged USING (request_id) LEFT JOIN done USING (request_id)
"""
