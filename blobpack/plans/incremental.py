"""Update the archive incrementally, without a full repack."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.functions.payloads import fingerprint
from blobpack.operators.joins import salted_join
from blobpack.operators.numbering import number_rows
from blobpack.operators.sharding import deal, parse_keys, shard_count
from blobpack.plans.archive import POSITION_KEY, filter_finished_records, record_uri
from blobpack.plans.changes import is_delete, is_effective, last_changes
from blobpack.plans.pack import PackedRun
from blobpack.session import checkpoint, qualify_path
from blobpack.sources.runs import new_run, write_report
from blobpack.sources.shards import PatchedRun, locate_shard_records, write_shards
from blobpack.sources.stores import BlobTable


def find_unarchived_files(
    entries: DataFrame, blobs: DataFrame, records: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the listed, readable URIs whose current content is not in any finished run.

    ``reason`` is ``changed`` if a finished run has different content for the URI, else ``new``.
    """
    candidates = (
        blobs.where(F.col("content").isNotNull())
        .select("uri", fingerprint().alias("fingerprint"))
        .join(entries.select("uri").distinct(), "uri", "left_semi")
    )
    archived = filter_finished_records(
        records.select(*POSITION_KEY, record_uri(), fingerprint().alias("fingerprint")),
        runs,
    )
    archived_versions = archived.select("uri", "fingerprint").distinct()
    archived_uris = archived.select("uri", F.lit("changed").alias("reason")).distinct()
    return (
        candidates.join(archived_versions, ["uri", "fingerprint"], "left_anti")
        .join(archived_uris, "uri", "left")
        .select("uri", F.coalesce("reason", F.lit("new")).alias("reason"))
    )


def pack_incremental(
    entries: DataFrame,
    blobs: DataFrame,
    records: DataFrame,
    runs: DataFrame,
    num_shards: int,
    base: str,
    run_time: datetime | None = None,
) -> PackedRun:
    """Pack the files from ``find_unarchived_files``. The report lists each key's ``reason``."""
    pending = deal(
        number_rows(find_unarchived_files(entries, blobs, records, runs), ["uri"]),
        num_shards,
    )
    with new_run(blobs.sparkSession, base, run_time, num_shards) as run:
        write_shards(
            pending,
            run,
            BlobTable(blobs, sparse=True),
            even_shards=shard_count(num_shards),
        )
        report = write_report(pending.select("record_key", "reason"), run, "reasons")
    return PackedRun(run, report)


def merge_changes(
    source_run: str,
    changes: DataFrame,
    num_shards: int,
    base: str,
    run_time: datetime | None = None,
) -> PackedRun:
    """Merge a change feed into a run's records and write a new run, preserving shard assignments.

    A delete removes a URI's records and an upload replaces their payload. New URIs continue the
    source run's round-robin shard assignment. The report lists the ``origin`` of each key that
    was ``replaced``, ``added`` or ``deleted``. Only the new payloads are shuffled.
    """
    spark = changes.sparkSession
    source_run = qualify_path(spark, source_run)
    existing = parse_keys(locate_shard_records(spark, source_run))
    latest = checkpoint(
        last_changes(changes.where(is_effective()), "change_type", "content")
    )
    uploads = latest.where(~is_delete()).select("uri", F.col("content").alias("patch"))

    origin = F.when(is_delete(), "deleted").otherwise("replaced").alias("origin")
    matched = salted_join(existing, latest.select("uri", origin), ["uri"])
    new_uris = uploads.select("uri").join(
        existing.select("uri").distinct(), "uri", "left_anti"
    )
    numbered = number_rows(new_uris, ["uri"]).withColumn(
        "seq", F.col("seq") + existing.count()
    )
    added = deal(numbered, num_shards).drop("seq").withColumn("origin", F.lit("added"))

    with new_run(spark, base, run_time, num_shards) as run:
        merged = write_report(
            matched.unionByName(added, allowMissingColumns=True), run, "merged"
        )
        unchanged = salted_join(existing, latest.select("uri"), ["uri"], "left_anti")
        upserts = salted_join(merged, uploads, ["uri"])
        records = unchanged.unionByName(upserts, allowMissingColumns=True)
        write_shards(
            records, run, PatchedRun(source_run), even_shards=shard_count(num_shards)
        )
    return PackedRun(run, merged.select(added.columns))
