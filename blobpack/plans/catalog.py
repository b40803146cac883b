"""Run maintenance: cataloging, pointer validation and repair, diffs and retention planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.functions.payloads import fingerprint, payload_size
from blobpack.functions.times import run_time
from blobpack.operators.joins import salted_join
from blobpack.plans.archive import (
    POSITION_KEY,
    record_uri,
    run_path,
    usable_runs,
    with_recency_rank,
)
from blobpack.plans.audit import file_totals
from blobpack.session import checkpoint
from blobpack.sources.files import write_texts
from blobpack.sources.runs import pointer_path_column
from blobpack.sources.stores import LIVE, FileStore, Store


def catalog_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """List every run with its time, size and ``recency`` rank among its base's usable runs."""
    recency = with_recency_rank(usable_runs(runs)).select("run_id", "recency")
    sizes = (
        file_totals(records)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    return (
        runs.select(
            "run_id", run_path().alias("run_path"), run_time().alias("run_time")
        )
        .join(recency, "run_id", "left")
        .join(sizes, "run_id", "left")
        .fillna(0, ["n_files", "n_records", "n_bytes"])
    )


def check_pointers(pointers: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify each base's pointer as ``absent``, ``dangling``, ``unusable``, ``stale`` or ``ok``.

    ``old_path`` is the pointer's current target and ``new_path`` is the base's latest usable run.
    """
    latest_runs = (
        usable_runs(runs)
        .groupBy("base_path")
        .agg(F.max_by(run_path(), F.struct("run_time", "run_id")).alias("new_path"))
    )
    bases = runs.select("base_path").distinct().join(latest_runs, "base_path", "left")
    is_usable = F.col("finished") & run_time().isNotNull()
    targets = runs.select(
        "base_path", run_path().alias("run_path"), is_usable.alias("usable")
    )
    status = (
        F.when(F.col("run_path").isNull(), "absent")
        .when(F.col("usable").isNull(), "dangling")
        .when(~F.col("usable"), "unusable")
        .when(F.col("run_path") != F.col("new_path"), "stale")
        .otherwise("ok")
    )
    return (
        pointers.join(targets, ["base_path", "run_path"], "left")
        .join(bases, "base_path", "full")
        .withColumns({"status": status, "old_path": F.col("run_path")})
        .select("base_path", "status", "old_path", "new_path")
    )


def repair_pointers(
    pointers: DataFrame, runs: DataFrame, store: FileStore = LIVE
) -> DataFrame:
    """Update non-``ok`` pointers to their base's latest usable run. Returns pre-repair statuses."""
    statuses = checkpoint(check_pointers(pointers, runs))
    repairable = statuses.where(
        (F.col("status") != "ok") & F.col("new_path").isNotNull()
    )
    write_texts(repairable, pointer_path_column(store.locate("base_path")), "new_path")
    return statuses


def diff_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the URIs ``added``, ``removed`` or ``changed`` between consecutive usable runs.

    Only the sets of distinct contents are compared. Each file version is counted twice, for its own
    run and for the next, which avoids pairing or collecting the versions of a heavily repeated URI.
    """
    ranked = with_recency_rank(usable_runs(runs)).select(
        "base_path", "recency", "run_id"
    )
    previous_runs = ranked.select(
        "base_path",
        (F.col("recency") - 1).alias("recency"),
        F.col("run_id").alias("previous_run_id"),
    )
    run_pairs = ranked.join(previous_runs, ["base_path", "recency"]).select(
        F.struct("run_id", "previous_run_id").alias("pair"),
        F.explode(F.array("run_id", "previous_run_id")).alias("run_id"),
    )
    copies = records.select(
        *POSITION_KEY, record_uri(), fingerprint().alias("fingerprint")
    )
    is_after = F.col("run_id") == F.col("pair.run_id")
    change_type = (
        F.when(F.col("n_before") == 0, "added")
        .when(F.col("n_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        salted_join(copies, run_pairs, ["run_id"])
        .groupBy("pair", "uri", "fingerprint")
        .agg(F.count_if(~is_after).alias("before"), F.count_if(is_after).alias("after"))
        .groupBy("pair", "uri")
        .agg(
            F.sum("before").alias("n_before"),
            F.sum("after").alias("n_after"),
            F.bool_or(F.least("before", "after") == 0).alias("differs"),
        )
        .where("differs")
        .select("pair.*", "uri", change_type.alias("change"), "n_before", "n_after")
    )


def plan_retention(
    records: DataFrame,
    runs: DataFrame,
    pointers: DataFrame,
    store: Store,
    keep_newest: int,
) -> DataFrame:
    """Assign a retention decision to each run without deleting anything.

    ``keep`` applies to a base's latest ``keep_newest`` usable runs and any run a pointer targets.
    ``hold`` applies to a run with an at-risk file: one that is in neither the store nor a retained,
    finished run. All other runs are marked ``drop``.
    """
    recent_runs = with_recency_rank(usable_runs(runs)).where(
        F.col("recency") <= keep_newest
    )
    targets = pointers.select("run_path").distinct()
    referenced_runs = runs.join(targets, run_path() == F.col("run_path"), "left_semi")
    retained_runs = (
        recent_runs.select("run_id").union(referenced_runs.select("run_id")).distinct()
    )
    run_status = checkpoint(
        runs.select("run_id", "finished")
        .join(retained_runs.withColumn("kept", F.lit(True)), "run_id", "left")
        .fillna(False, ["kept"])
    )
    record_sizes = records.select(
        *POSITION_KEY, record_uri(), payload_size().alias("n_bytes")
    )
    run_files = checkpoint(
        salted_join(record_sizes, run_status, ["run_id"])
        .groupBy("run_id", "uri", (F.col("kept") & F.col("finished")).alias("safe"))
        .agg(F.sum("n_bytes").alias("n_bytes"))
    )
    unretained = (
        run_files.groupBy("uri")
        .agg(F.bool_or("safe").alias("safe"))
        .where(~F.col("safe"))
    )
    at_risk = store.measure(unretained).select(
        "uri", F.col("n_bytes").isNull().alias("at_risk")
    )
    totals = (
        salted_join(run_files, at_risk.where("at_risk"), ["uri"], "left")
        .groupBy("run_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.count("at_risk").alias("n_at_risk"))
    )
    decision = (
        F.when(F.col("kept"), "keep")
        .when(F.col("n_at_risk") > 0, "hold")
        .otherwise("drop")
    )
    return (
        run_status.join(totals, "run_id", "left")
        .fillna(0, ["n_bytes", "n_at_risk"])
        .select("run_id", decision.alias("decision"), "n_bytes", "n_at_risk")
    )
