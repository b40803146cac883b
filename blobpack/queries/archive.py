"""Queries that rewrite packed runs and restore files from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack.functions.payloads import payload_summary
from blobpack.plans import restore, rewrite
from blobpack.plans.archive import POSITION_KEY
from blobpack.plans.changes import withdrawn_uris
from blobpack.plans.entries import parse_entries
from blobpack.queries.common import (
    FILE_NAME_EXPR,
    RECORD_KEY_EXPR,
    LAST_CHANGES_CTE,
    PAYLOAD_EXPRS,
    RECORDS_CTE,
    RUNS_CTE,
    describe_records,
)
from blobpack.session import work_folder
from blobpack.sources.runs import read_pointers
from blobpack.sources.shards import read_runs
from blobpack.sources.stores import Mirror
from blobpack.sources.tables import read_tables

RECORDS_PER_SHARD = 25

_LATEST_COPY_ORDER = "run_time DESC, run_id DESC, file_name, pos"


def archive_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact each base's runs into one with the latest copy of every file, and read it back."""
    records, runs = read_tables(spark, sf_dir, "shard_records", "packed_runs")
    bases = Mirror(work_folder(spark, "compacted"))
    compacted = rewrite.compact(records, runs, bases=bases).select("base_path")
    current_runs = read_pointers(compacted, bases.locate("base_path"), "path")
    return describe_records(read_runs(current_runs), "base_path")


ARCHIVE_COMPACT_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE}, kept AS (
  SELECT base_path, uri, content FROM records JOIN usable USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY base_path, uri ORDER BY {_LATEST_COPY_ORDER}) = 1
), dealt AS (
  SELECT kept.*, (row_number() OVER (PARTITION BY base_path ORDER BY uri) - 1)
                   % greatest(num_shards, 1) AS shard
  FROM kept JOIN usable USING (base_path) WHERE recency = 1
)
SELECT base_path, {FILE_NAME_EXPR} AS file_name,
       row_number() OVER (PARTITION BY base_path, shard ORDER BY {RECORD_KEY_EXPR}) - 1 AS pos,
       {RECORD_KEY_EXPR} AS record_key, {PAYLOAD_EXPRS}
FROM dealt
"""


def archive_reshard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard finished runs evenly without reading the source files, and read them back."""
    records, runs = read_tables(spark, sf_dir, "shard_records", "packed_runs")
    resharded = rewrite.reshard(
        records, runs, RECORDS_PER_SHARD, work_folder(spark, "resharded")
    )
    run_paths = resharded.select("run_id", F.col("run").alias("path"))
    return describe_records(read_runs(run_paths), "run_id")


ARCHIVE_RESHARD_SQL = f"""
WITH {RECORDS_CTE}, dealt AS (
  SELECT run_id, uri, content,
         row_number() OVER (PARTITION BY run_id ORDER BY file_name, pos) - 1 AS seq,
         seq % (count(*) OVER (PARTITION BY run_id) // 25 + 1) AS shard
  FROM records JOIN packed_runs USING (run_id) WHERE finished
)
SELECT run_id, {FILE_NAME_EXPR} AS file_name,
       row_number() OVER (PARTITION BY run_id, shard ORDER BY {RECORD_KEY_EXPR}, seq) - 1 AS pos,
       {RECORD_KEY_EXPR} AS record_key, {PAYLOAD_EXPRS}
FROM dealt
"""


def archive_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge deleted files from every run, rewriting only the affected shard files."""
    records, changes = read_tables(spark, sf_dir, "shard_records", "blob_changes")
    purged = rewrite.purge(
        records, withdrawn_uris(changes), work_folder(spark, "purged")
    )
    return purged.drop("copy_path")


ARCHIVE_PURGE_SQL = f"""
WITH {RECORDS_CTE}, {LAST_CHANGES_CTE}, marked AS (
  SELECT run_id, file_name, octet_length(content) AS size,
         uri IN (SELECT uri FROM last_changes WHERE change_type = 'delete') AS removed
  FROM records
)
SELECT run_id, file_name, count(*) FILTER (removed) AS n_removed,
       CAST(sum(if(removed, size, 0)) AS BIGINT) AS removed_bytes,
       count(*) FILTER (NOT removed) AS n_left,
       CAST(sum(if(removed, 0, size)) AS BIGINT) AS left_bytes
FROM marked GROUP BY run_id, file_name HAVING bool_or(removed)
"""


def archive_unpack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the latest copy of every packed file as a standalone file, and read it back."""
    records, runs = read_tables(spark, sf_dir, "shard_records", "packed_runs")
    mirror = Mirror(work_folder(spark, "restored"))
    outcomes = restore.unpack(records, runs, mirror)
    restored = mirror.fetch(mirror.index(spark).select("uri")).select(
        "uri", *payload_summary()
    )
    return outcomes.join(restored, "uri", "left")


ARCHIVE_UNPACK_SQL = rf"""
WITH {RECORDS_CTE}, {RUNS_CTE}, chosen AS (
  SELECT *, regexp_matches(uri, '^$|/$|(^|/)\.\.(/|$)') AS refused
  FROM records JOIN usable USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY {_LATEST_COPY_ORDER}) = 1
)
SELECT uri, run_id, if(refused, 'refused', 'restored') AS status, {PAYLOAD_EXPRS}
FROM (SELECT * REPLACE (if(refused, NULL, content) AS content) FROM chosen)
"""


def archive_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the latest packed copy of each listed file as of its listing time."""
    lines, records, runs = read_tables(
        spark, sf_dir, "manifest_lines", "shard_records", "packed_runs"
    )
    results = restore.lookup_records_as_of(
        parse_entries(lines, "listed_at"), records, runs
    )
    return results.drop("uri", "listed_at")


ARCHIVE_LOOKUP_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE}, copies AS (
  SELECT uri, run_time, run_id, file_name, pos, {PAYLOAD_EXPRS} FROM records JOIN usable USING (run_id)
)
SELECT manifest_id, line_offset, run_id, file_name, pos, n_bytes, content_md5
FROM manifest_lines l LEFT JOIN copies c
  ON l.uri = c.uri AND coalesce(epoch_us(run_time) <= epoch_us(listed_at), true)
WHERE l.uri <> ''
QUALIFY row_number() OVER (PARTITION BY manifest_id, line_offset ORDER BY {_LATEST_COPY_ORDER}) = 1
"""


def current_runs_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each base's pointer and export the current runs' files to a single table."""
    tables = read_tables(spark, sf_dir, "shard_records", "packed_runs", "run_pointers")
    folder = work_folder(spark, "current-runs")
    restore.export_current_runs(*tables, folder)
    exported = restore.exported_files(spark, folder).read()
    return exported.select("base_path", *POSITION_KEY, "uri", *payload_summary())


CURRENT_RUNS_EXPORT_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE}
SELECT base_path, run_id, file_name, pos, uri, {PAYLOAD_EXPRS}
FROM run_pointers JOIN runs USING (base_path, run_path) JOIN records USING (run_id) WHERE finished
"""
