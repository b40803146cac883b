"""Quarantine unreadable manifest entries during packing and backfill them once readable."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack.functions.keys import file_name_shard
from blobpack.operators.sharding import deal, shard_count
from blobpack.plans.entries import with_listing_seq
from blobpack.plans.pack import PackedRun
from blobpack.session import checkpoint, qualify_path
from blobpack.sources.runs import new_run, read_report, read_shard_count, write_report
from blobpack.sources.shards import PatchedRun, locate_shard_records, write_shards
from blobpack.sources.stores import Store

QUARANTINE = "quarantine"


def split_unreadable(entries: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Split entries into readable and unreadable, adding a ``reason`` to the unreadable ones."""
    with_sizes = checkpoint(store.measure(entries))
    is_readable = F.col("n_bytes").isNotNull()
    reason = F.when(F.col("found"), "unreadable").otherwise("missing").alias("reason")
    return with_sizes.where(is_readable), with_sizes.where(~is_readable).select(
        *entries.columns, reason
    )


def pack_with_quarantine(
    entries: DataFrame,
    store: Store,
    num_shards: int,
    base: str,
    run_time: datetime | None = None,
) -> PackedRun:
    """Pack the readable entries and quarantine the rest with their position, key and reason.

    All entries are numbered first, so an unreadable entry does not shift the others and keeps its
    shard assignment for a later repair.
    """
    readable, unreadable = split_unreadable(
        deal(with_listing_seq(entries), num_shards), store
    )
    with new_run(entries.sparkSession, base, run_time, num_shards) as run:
        quarantine = write_report(unreadable, run, QUARANTINE)
        write_shards(readable, run, store, even_shards=shard_count(num_shards))
    return PackedRun(run, quarantine)


def repair_run(
    spark: SparkSession,
    source_run: str,
    store: Store,
    base: str,
    run_time: datetime | None = None,
) -> PackedRun:
    """Copy a run to a new one, backfilling the quarantined entries that ``store`` can now read.

    Recovered entries use their reserved shard and key, as if they had been packed originally.
    The rest are quarantined in the new run, so the repair can be repeated.
    """
    source_run = qualify_path(spark, source_run)
    existing = locate_shard_records(spark, source_run).withColumn(
        "shard", file_name_shard()
    )
    source_quarantine = read_report(spark, source_run, QUARANTINE)
    readable, unreadable = split_unreadable(source_quarantine.drop("reason"), store)
    recovered = checkpoint(store.fetch(readable)).withColumnRenamed("content", "patch")
    with new_run(spark, base, run_time, read_shard_count(source_run)) as run:
        quarantine = write_report(unreadable, run, QUARANTINE)
        records = existing.unionByName(recovered, allowMissingColumns=True)
        write_shards(records, run, PatchedRun(source_run))
    return PackedRun(run, quarantine)
