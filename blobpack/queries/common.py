"""Parameters, output projections and SQL fragments shared across queries."""

from pyspark.sql import DataFrame

from blobpack.functions.payloads import payload_summary

NUM_SHARDS = 32


def describe_records(records: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by each record's position, key, payload size and MD5."""
    return records.select(
        *leading_cols, "file_name", "pos", "record_key", *payload_summary()
    )


RECORD_KEY_EXPR = "uri || '_r_' || shard"
FILE_NAME_EXPR = "printf('n%d-r-%05d', shard, shard)"
PAYLOAD_EXPRS = "octet_length(content) AS n_bytes, md5(content) AS content_md5"
STORE_EXPR = (
    "coalesce(nullif(regexp_extract(uri, '^[A-Za-z0-9]+://[^/]*'), ''), 'default')"
)

FILES_CTE = "files AS (SELECT * FROM blobs WHERE content IS NOT NULL)"

ENTRIES_CTE = """entries AS (
  SELECT *, row_number() OVER (ORDER BY manifest_id, line_offset) - 1 AS seq
  FROM manifest_lines WHERE uri <> ''
)"""

READABLE_ENTRIES_CTE = """entries AS (
  SELECT manifest_id, line_offset, uri, content,
         row_number() OVER (ORDER BY manifest_id, line_offset) - 1 AS seq,
         row_number() OVER (PARTITION BY manifest_id ORDER BY line_offset) - 1 AS entry_no
  FROM manifest_lines JOIN blobs USING (uri) WHERE uri <> '' AND content IS NOT NULL
)"""

MANIFESTS_CTE = r"""manifests AS (
  SELECT manifest_path, body, list_filter(
           regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r\n|\r|\n'),
           lambda line: line <> '') AS uris
  FROM manifest_files WHERE NOT regexp_matches(manifest_path, '(^|/)[_.][^/]*$')
), listed AS (
  SELECT manifest_path, generate_subscripts(uris, 1) - 1 AS entry_no, unnest(uris) AS uri
  FROM manifests
)"""

RECORDS_CTE = """records AS (
  SELECT *, regexp_replace(record_key, '_r_[0-9]{1,9}$', '') AS uri,
         try_cast(regexp_extract(record_key, '_r_([0-9]{1,9})$', 1) AS INTEGER) AS tag
  FROM shard_records
)"""

RUNS_CTE = """runs AS (
  SELECT *, base_path || folder AS run_path,
         CASE WHEN regexp_full_match(folder, 'IToSeq[0-9]{14}') AND substr(folder, 11, 4) <> '0000'
              THEN try_strptime(substr(folder, 7), '%d%m%Y%H%M%S') END AS run_time
  FROM packed_runs
), usable AS (
  SELECT *,
         row_number() OVER (PARTITION BY base_path ORDER BY run_time DESC, run_id DESC) AS recency
  FROM runs WHERE finished AND run_time IS NOT NULL
)"""

LAST_CHANGES_CTE = """last_changes AS (
  SELECT * FROM blob_changes
  WHERE change_type = 'delete' OR (change_type = 'put' AND content IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY changed_at DESC, change_id DESC) = 1
)"""
