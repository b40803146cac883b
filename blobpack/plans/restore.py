"""Restore, look up and export files from packed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions.payloads import payload_summary
from blobpack.functions.uris import is_safe_file_uri
from blobpack.operators.joins import (
    asof_join,
    size_aware_join,
    prefilter_by_keys,
    salted_join,
)
from blobpack.plans.archive import (
    FILE_KEY,
    POSITION_KEY,
    latest_copy,
    get_latest_copies,
    record_uri,
    run_path,
    usable_runs,
    with_payloads,
)
from blobpack.session import checkpoint, parallelism
from blobpack.sources.stored_table import StoredTable
from blobpack.sources.stores import Mirror

_NO_TIME_LIMIT = (1 << 63) - 1


def unpack(records: DataFrame, runs: DataFrame, mirror: Mirror) -> DataFrame:
    """Restore the latest copy of every packed URI as a file in a new mirror.

    Returns ``uri, run_id, status``. URIs with no file name or with a ``..`` segment are
    ``refused``. The rest are ``restored``, and the mirror's index records their locations.
    """
    status = F.when(is_safe_file_uri("uri"), "restored").otherwise("refused")
    latest = checkpoint(get_latest_copies(records, runs).withColumn("status", status))
    to_restore = latest.where(F.col("status") == "restored")
    files = with_payloads(to_restore, prefilter_by_keys(records, to_restore, FILE_KEY))
    mirror.write(files.repartition(parallelism(records.sparkSession), *POSITION_KEY))
    return latest.select("uri", "run_id", "status")


def lookup_records_as_of(
    entries: DataFrame, records: DataFrame, runs: DataFrame
) -> DataFrame:
    """Look up the latest copy of each entry's file packed at or before its ``listed_at``.

    Adds the record's position, ``n_bytes`` and ``content_md5``, all null if no usable run
    contained the file by that time. A null ``listed_at`` selects the latest copy.
    """
    run_times = usable_runs(runs).select("run_id", "run_time")
    copies = (
        salted_join(
            records.select(*POSITION_KEY, record_uri(), *payload_summary()),
            run_times,
            ["run_id"],
        )
        .groupBy("uri", F.unix_micros("run_time").alias("at"))
        .agg(latest_copy("n_bytes", "content_md5").alias("copy"))
    )
    lookups = entries.withColumn(
        "at", F.coalesce(F.unix_micros("listed_at"), F.lit(_NO_TIME_LIMIT))
    )
    return asof_join(lookups, copies, ["uri"], "at", "copy").select(
        *entries.columns, "copy.*"
    )


def export_current_runs(
    records: DataFrame, runs: DataFrame, pointers: DataFrame, folder: str
) -> None:
    """Export the files in every base's current run under their original URIs.

    A pointer is followed only if it exactly matches a finished run in the same base. Overwrites
    the ``exported_files`` and ``unfollowed_pointers`` tables in ``folder``.
    """
    spark = records.sparkSession
    known_runs = runs.select(
        "base_path", run_path().alias("run_path"), "run_id", "finished"
    )
    problem = (
        F.when(F.col("run_path").isNull(), "unreadable")
        .when(F.col("run_id").isNull(), "no such run")
        .when(~F.col("finished"), "unfinished run")
    )
    checked_pointers = checkpoint(
        pointers.join(known_runs, ["base_path", "run_path"], "left").withColumn(
            "problem", problem
        )
    )
    current_runs = checked_pointers.where(F.col("problem").isNull()).select(
        "run_id", "base_path"
    )
    current_records = size_aware_join(
        records.select(*POSITION_KEY, record_uri(), "content"), current_runs, ["run_id"]
    )

    exported_files(spark, folder).replace(current_records)
    unfollowed_pointers(spark, folder).replace(
        checked_pointers.where(F.col("problem").isNotNull())
    )


def exported_files(spark: SparkSession, folder: str) -> StoredTable:
    schema = "base_path string, run_id long, file_name string, pos long, uri string, content binary"
    return StoredTable(spark, storage.join(folder, "files"), schema)


def unfollowed_pointers(spark: SparkSession, folder: str) -> StoredTable:
    schema = "base_path string, run_path string, problem string"
    return StoredTable(spark, storage.join(folder, "unfollowed"), schema)
