"""Queries that pack files stored in tables. Each result is read back from the written shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack.functions.keys import file_name_shard
from blobpack.functions.payloads import payload_summary
from blobpack.plans import incremental, layouts, pack, quarantine
from blobpack.plans.archive import record_uri
from blobpack.plans.audit import summarize_shards
from blobpack.plans.entries import LISTING_ORDER, parse_entries
from blobpack.queries.common import (
    ENTRIES_CTE,
    FILE_NAME_EXPR,
    FILES_CTE,
    RECORD_KEY_EXPR,
    LAST_CHANGES_CTE,
    NUM_SHARDS,
    PAYLOAD_EXPRS,
    READABLE_ENTRIES_CTE,
    RECORDS_CTE,
)
from blobpack.session import work_folder
from blobpack.sources.runs import read_current
from blobpack.sources.sequencefile_sink import export_sequencefiles
from blobpack.sources.shards import read_shards
from blobpack.sources.stores import INLINE_CONTENT, BlobTable
from blobpack.sources.tables import read_table, read_tables

TAGGED_SHARDS = 16
SHARD_CAP_BYTES = 262_144

_SHARD_SUMMARY_EXPRS = f"""{FILE_NAME_EXPR} AS file_name, count(*) AS n_records,
  count(DISTINCT record_key) AS n_keys, CAST(sum(octet_length(content)) AS BIGINT) AS n_bytes,
  min(record_key) AS first_key, max(record_key) AS last_key"""


def _readable_blobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "blobs").where(F.col("content").isNotNull())


def _load_entries_and_store(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, BlobTable]:
    lines, blobs = read_tables(spark, sf_dir, "manifest_lines", "blobs")
    return parse_entries(lines), BlobTable(blobs)


def sequencefile_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the readable files as SequenceFiles keyed by untagged URI."""
    output_dir = work_folder(spark, "export")
    records = _readable_blobs(spark, sf_dir).withColumnRenamed("uri", "record_key")
    export_sequencefiles(records, output_dir)
    written_records = read_shards(spark, output_dir, positions=False)
    return written_records.select("record_key", "file_name", *payload_summary())


def named_shard_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write records partitioned by the shard tag in their keys and summarize each shard file."""
    records = read_table(spark, sf_dir, "shard_records")
    run = pack.pack_tagged(records, TAGGED_SHARDS, work_folder(spark, "named-shards"))
    return summarize_shards(read_shards(spark, run.path))


NAMED_SHARD_WRITE_SQL = f"""
WITH {RECORDS_CTE}
SELECT {_SHARD_SUMMARY_EXPRS} FROM (SELECT *, tag AS shard FROM records) WHERE shard < 16 GROUP BY shard
"""


def pack_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack readable manifest entries, quarantine the rest and return each entry's outcome."""
    entries, store = _load_entries_and_store(spark, sf_dir)
    base_path = work_folder(spark, "quarantined")
    return describe_outcomes(
        quarantine.pack_with_quarantine(entries, store, NUM_SHARDS, base_path)
    )


def describe_outcomes(run: pack.PackedRun) -> DataFrame:
    """Return the outcome of every entry in a run, read back from its shards or quarantine."""
    packed = read_shards(run.report.sparkSession, run.path).select(
        F.lit("packed").alias("outcome"),
        "record_key",
        "file_name",
        "pos",
        *payload_summary(),
    )
    quarantined = run.report.select(
        F.col("reason").alias("outcome"), "record_key", *LISTING_ORDER
    )
    return packed.unionByName(quarantined, allowMissingColumns=True)


# SQL equivalent of describe_outcomes for entries packed from a table named ``store``.
OUTCOMES_QUERY_BODY = f"""{ENTRIES_CTE}, dealt AS (
  SELECT entries.*, seq % 32 AS shard, content, store.uri IS NOT NULL AS found
  FROM entries LEFT JOIN store ON entries.uri = store.uri
)
SELECT 'packed' AS outcome, {RECORD_KEY_EXPR} AS record_key, {FILE_NAME_EXPR} AS file_name,
       row_number() OVER (PARTITION BY shard ORDER BY {RECORD_KEY_EXPR}) - 1 AS pos, {PAYLOAD_EXPRS}
FROM dealt WHERE content IS NOT NULL
UNION ALL BY NAME
SELECT if(found, 'unreadable', 'missing') AS outcome, {RECORD_KEY_EXPR} AS record_key, manifest_id, line_offset
FROM dealt WHERE content IS NULL
"""

PACK_WITH_QUARANTINE_SQL = f"WITH store AS (SELECT * FROM blobs), {OUTCOMES_QUERY_BODY}"


def pack_counter_per_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack with the round-robin counter reset per manifest and summarize each shard file."""
    entries, store = _load_entries_and_store(spark, sf_dir)
    base_path = work_folder(spark, "per-manifest")
    pack.pack_counting_per_manifest(
        store.readable(entries), store, NUM_SHARDS, base_path
    )
    return summarize_shards(read_current(spark, base_path))


PACK_COUNTER_PER_MANIFEST_SQL = f"""
WITH {READABLE_ENTRIES_CTE}
SELECT {_SHARD_SUMMARY_EXPRS}
FROM (SELECT content, entry_no % 32 AS shard, {RECORD_KEY_EXPR} AS record_key FROM entries) GROUP BY shard
"""


def pack_size_capped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack each manifest into as many shards as the shard size limit requires."""
    entries, store = _load_entries_and_store(spark, sf_dir)
    output_dir = work_folder(spark, "size-capped")
    return layouts.pack_size_capped(
        store.readable(entries), store, SHARD_CAP_BYTES, output_dir
    )


PACK_SIZE_CAPPED_SQL = f"""
WITH RECURSIVE {READABLE_ENTRIES_CTE}, summed AS MATERIALIZED (
  SELECT manifest_id, line_offset, entry_no, octet_length(content) AS size,
         sum(size) OVER (PARTITION BY manifest_id ORDER BY entry_no) AS total
  FROM entries
), openers AS (
  SELECT manifest_id, 0 AS shard, entry_no, total - size AS before FROM summed WHERE entry_no = 0
  UNION ALL
  SELECT manifest_id, shard + 1, min(s.entry_no), min(total - size)
  FROM openers o JOIN summed s USING (manifest_id)
  WHERE s.entry_no > o.entry_no AND total - before > 262144 GROUP BY manifest_id, shard
)
SELECT manifest_id, shard, min(line_offset) AS first_offset, max(line_offset) AS last_offset,
       count(*) AS n_records, CAST(sum(size) AS BIGINT) AS n_bytes
FROM summed ASOF JOIN openers USING (manifest_id, entry_no) GROUP BY ALL
"""


def pack_byte_balanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all readable files into shards of approximately equal byte size."""
    store = BlobTable(read_table(spark, sf_dir, "blobs"))
    base_path = work_folder(spark, "balanced")
    layouts.pack_byte_balanced(store.files(), store, NUM_SHARDS, base_path)
    records = read_current(spark, base_path, positions=False)
    return records.select(
        record_uri(), file_name_shard().alias("shard"), *payload_summary()
    )


def pack_sorted_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all readable files into shards range-partitioned by URI."""
    blobs = _readable_blobs(spark, sf_dir)
    base_path = work_folder(spark, "sorted-ranges")
    layouts.pack_sorted_ranges(blobs, INLINE_CONTENT, NUM_SHARDS, base_path)
    records = read_current(spark, base_path)
    return records.select(
        "record_key", file_name_shard().alias("shard"), "pos", *payload_summary()
    )


def pack_image_size_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all readable files, with each image's height and width in its key."""
    base_path = work_folder(spark, "image-sizes")
    run = layouts.pack_with_image_sizes(
        read_table(spark, sf_dir, "blobs"), NUM_SHARDS, base_path
    )
    written_records = read_current(spark, base_path, positions=False).select(
        "record_key", "file_name", F.md5("content").alias("content_md5")
    )
    return written_records.join(run.report, ["record_key", "content_md5"]).select(
        "uri", "record_key", "file_name", "format", "height", "width", "content_md5"
    )


def pack_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack only the listed files whose current content is not in any finished run."""
    lines, blobs, records, runs = read_tables(
        spark, sf_dir, "manifest_lines", "blobs", "shard_records", "packed_runs"
    )
    entries = parse_entries(lines)
    base_path = work_folder(spark, "incremental")
    run = incremental.pack_incremental(
        entries, blobs, records, runs, NUM_SHARDS, base_path
    )
    written_records = read_current(spark, base_path, positions=False)
    return (
        written_records.select("record_key", "file_name", *payload_summary())
        .join(run.report, "record_key")
        .select("record_key", "file_name", "reason", "n_bytes", "content_md5")
    )


PACK_INCREMENTAL_SQL = f"""
WITH {FILES_CTE}, {RECORDS_CTE}, archived AS (
  SELECT uri, content FROM records JOIN packed_runs USING (run_id) WHERE finished
), due AS (
  SELECT *, (row_number() OVER (ORDER BY uri) - 1) % 32 AS shard
  FROM files SEMI JOIN manifest_lines USING (uri) ANTI JOIN archived USING (uri, content)
  WHERE uri <> ''
)
SELECT {RECORD_KEY_EXPR} AS record_key, {FILE_NAME_EXPR} AS file_name,
       if(uri IN (SELECT uri FROM archived), 'changed', 'new') AS reason, {PAYLOAD_EXPRS}
FROM due
"""


def archive_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the store, then merge its change feed into that run, preserving shard assignments."""
    store = BlobTable(read_table(spark, sf_dir, "blobs"))
    base_path = work_folder(spark, "upserted")
    initial_run = pack.pack_files(store.files(), store, NUM_SHARDS, base_path)
    changes = read_table(spark, sf_dir, "blob_changes")
    merged_run = incremental.merge_changes(initial_run, changes, NUM_SHARDS, base_path)
    origin = F.coalesce("origin", F.lit("kept")).alias("origin")
    return (
        read_current(spark, base_path, positions=False)
        .select("record_key", "file_name", *payload_summary())
        .join(merged_run.report, "record_key", "left")
        .select("record_key", "file_name", origin, "n_bytes", "content_md5")
    )


ARCHIVE_UPSERT_SQL = f"""
WITH {FILES_CTE}, {LAST_CHANGES_CTE}, merged AS (
  SELECT uri, (seq - 1) % 32 AS shard, if(change_type IS NULL, 'kept', 'replaced') AS origin,
         coalesce(last_changes.content, packed.content) AS content
  FROM (SELECT *, row_number() OVER (ORDER BY uri) AS seq FROM files) packed
  LEFT JOIN last_changes USING (uri) WHERE change_type IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT uri, ((SELECT count(*) FROM files) + row_number() OVER (ORDER BY uri) - 1) % 32, 'added',
         content
  FROM last_changes ANTI JOIN files USING (uri) WHERE change_type = 'put'
)
SELECT {RECORD_KEY_EXPR} AS record_key, {FILE_NAME_EXPR} AS file_name, origin, {PAYLOAD_EXPRS} FROM merged
"""
