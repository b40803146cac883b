"""Compact, reshard and purge packed runs from their own records. Source runs are never modified."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions.payloads import payload_size
from blobpack.functions.uris import join_path, sanitize_name
from blobpack.operators.joins import (
    hint_by_size,
    size_aware_join,
    prefilter_by_keys,
    salted_join,
)
from blobpack.operators.numbering import number_rows_by_group
from blobpack.operators.sharding import deal, sort_files
from blobpack.plans.archive import (
    FILE_KEY,
    POSITION_KEY,
    get_latest_copies,
    record_uri,
    usable_runs,
    with_payloads,
)
from blobpack.session import checkpoint, qualify_path
from blobpack.sources.runs import mark_finished, new_runs, publish_runs, run_path_column
from blobpack.sources.sequencefile_sink import write_sequencefiles
from blobpack.sources.shards import split_by_span, write_runs
from blobpack.sources.stores import LIVE, FileStore


def compact(
    records: DataFrame,
    runs: DataFrame,
    run_time: datetime | None = None,
    bases: FileStore = LIVE,
) -> DataFrame:
    """Compact each base's usable runs into a new current run with the latest copy of every file.

    The new run uses the shard count requested by the base's latest usable run. Returns
    ``base_path`` and ``run``, the new run's location in ``bases``.
    """
    latest = checkpoint(get_latest_copies(records, runs, ["base_path"]))
    run = run_path_column(bases.locate("base_path"), run_time)
    targets = checkpoint(
        usable_runs(runs)
        .groupBy("base_path")
        .agg(F.max_by("num_shards", F.struct("run_time", "run_id")).alias("num_shards"))
        .join(latest.select("base_path").distinct(), "base_path", "left_semi")
        .withColumn("run", run)
    )
    with_targets = salted_join(latest, targets, ["base_path"])
    sharded = deal(
        number_rows_by_group(with_targets, ["base_path"], ["uri"]), "num_shards"
    )
    candidate_records = prefilter_by_keys(records, latest, FILE_KEY)
    output_records = with_payloads(
        sharded.select(*POSITION_KEY, "run", "shard", "record_key"), candidate_records
    )
    with new_runs(targets):
        write_runs(output_records, "run", sizes=sharded.withColumn("size", F.lit(1)))
    return targets.select("base_path", "run")


def reshard(
    records: DataFrame, runs: DataFrame, max_shard_records: int, folder: str
) -> DataFrame:
    """Rewrite each finished run into balanced shards of at most ``max_shard_records`` records.

    Each run is written to ``<folder>/<run_id>`` with all its records preserved. Returns ``run_id``
    and ``run``, the output location.
    """
    folder = qualify_path(records.sparkSession, folder)
    storage.make_new_folder(folder)
    targets = checkpoint(
        records.groupBy("run_id")
        .agg(F.expr(f"count(*) div {max_shard_records} + 1").alias("num_shards"))
        .join(runs.where("finished"), "run_id", "left_semi")
        .withColumn("run", join_path(F.lit(folder), "run_id"))
    )
    keys = salted_join(records.select(*POSITION_KEY, record_uri()), targets, ["run_id"])
    sharded = deal(
        number_rows_by_group(keys, ["run_id"], ["file_name", "pos"]), "num_shards"
    )
    output_records = with_payloads(
        sharded.select(*POSITION_KEY, "run", "shard", "record_key", "seq"), records
    )
    write_runs(
        output_records,
        "run",
        ties_by=["seq"],
        scratch_in=folder,
        max_records=max_shard_records,
    )
    publish_runs(targets, as_current=F.lit(False))
    return targets.select("run_id", "run")


def purge(records: DataFrame, deleted_uris: DataFrame, folder: str) -> DataFrame:
    """Copy each shard file that contains any of ``deleted_uris``, omitting those records.

    Copies are written to ``<folder>/<run_id>/<file_name>``, ready to replace the originals. No
    copy is written if all of a file's records are removed. Returns each affected file's removed
    and remaining totals and its ``copy_path``, which ends in a digest if the file name is invalid.
    """
    folder = qualify_path(records.sparkSession, folder)
    storage.make_new_folder(folder)
    is_removed = F.col("withdrawn").isNotNull()
    flagged = checkpoint(
        salted_join(
            records.select(
                *POSITION_KEY, record_uri(), payload_size().alias("n_bytes")
            ),
            deleted_uris.select("uri", F.lit(True).alias("withdrawn")).distinct(),
            ["uri"],
            "left",
        ).drop("uri")
    )
    affected_files = checkpoint(
        flagged.groupBy(FILE_KEY)
        .agg(
            F.count_if(is_removed).alias("n_removed"),
            F.sum(F.when(is_removed, F.col("n_bytes"))).alias("removed_bytes"),
            F.count_if(~is_removed).alias("n_left"),
            F.sum(F.when(is_removed, 0).otherwise(F.col("n_bytes"))).alias(
                "left_bytes"
            ),
        )
        .where(F.col("n_removed") > 0)
    )
    candidate_records = size_aware_join(
        records, affected_files.select(FILE_KEY), FILE_KEY, "left_semi"
    )
    remaining = candidate_records.join(
        hint_by_size(flagged.where(is_removed).select(POSITION_KEY)),
        POSITION_KEY,
        "left_anti",
    )
    copy_path = join_path(
        join_path(F.lit(folder), "run_id"), sanitize_name("file_name")
    )
    sizes = affected_files.withColumn("size", F.col("n_left"))
    for group, spanning in split_by_span(remaining, copy_path, folder, sizes):
        sorted_records = sort_files(group, FILE_KEY, ["pos"], spanning)
        write_sequencefiles(sorted_records, copy_path, folder, spanning=spanning)
    mark_finished(folder)
    return affected_files.withColumn(
        "copy_path", F.when(F.col("n_left") > 0, copy_path)
    )
