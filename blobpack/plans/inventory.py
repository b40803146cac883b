"""File store reports: folders worth packing, file size distributions and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.functions.payloads import payload_size
from blobpack.functions.uris import parent_folder, folders_of, store_of
from blobpack.plans.archive import POSITION_KEY, filter_finished_records, record_uri
from blobpack.plans.entries import explode_manifest_bodies

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def report_folders(blobs: DataFrame, small_bytes: int) -> DataFrame:
    """Roll up file, byte and owner counts by folder; ``n_small`` files are under ``small_bytes``.

    Files are pre-aggregated by parent folder and owner. Only those totals are exploded to ancestor
    folders, so the root receives one row per owner rather than one row per file.
    """
    metric_cols = ["n_files", "n_direct", "n_unreadable", "n_small", "n_bytes"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    leaf_totals = blobs.groupBy(parent_folder("uri").alias("leaf"), "owned_by").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("content").isNull()).alias("n_unreadable"),
        F.count_if(payload_size() < small_bytes).alias("n_small"),
        F.coalesce(F.sum(payload_size()), F.lit(0)).alias("n_bytes"),
    )
    n_direct = F.when(F.col("folder") == F.col("leaf"), F.col("n_files")).otherwise(0)
    return (
        leaf_totals.withColumn("folder", F.explode(folders_of("leaf")))
        .withColumn("n_direct", n_direct)
        .groupBy("folder", "owned_by")
        .agg(*sum_exprs)
        .groupBy("folder")
        .agg(*sum_exprs, F.count("owned_by").alias("n_owners"))
    )


def size_quantiles(blobs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of readable file sizes, per store and overall (``all``)."""
    percentiles = [50, 90, 99]
    quantiles = F.percentile_approx(
        "size", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        blobs.where(F.col("content").isNotNull())
        .select(store_of().alias("store"), payload_size().alias("size"))
        .rollup("store")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size").alias("n_bytes"),
            F.max("size").alias("max_bytes"),
            *(quantiles[i].alias(f"p{p}_bytes") for i, p in enumerate(percentiles)),
        )
        .fillna("all", ["store"])
    )


def find_uncovered(
    blobs: DataFrame,
    lines: DataFrame,
    manifests: DataFrame,
    records: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Return the stored files that are not in any manifest or finished run."""
    archived = filter_finished_records(
        records.select(*POSITION_KEY, record_uri()), runs
    )
    covered_uris = (
        lines.select("uri")
        .union(explode_manifest_bodies(manifests).select("uri"))
        .union(archived.select("uri"))
        .distinct()
    )
    files = blobs.select(
        "uri", "owned_by", "modified_at", payload_size().alias("n_bytes")
    )
    return files.join(covered_uris, "uri", "left_anti")
