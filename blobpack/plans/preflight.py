"""Preflight checks and estimates computed from a run's manifests, before packing any payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.functions.keys import shard_file_name
from blobpack.functions.lines import entries_of, is_entry
from blobpack.functions.times import utc_date
from blobpack.functions.uris import store_of
from blobpack.operators.numbering import number_rows_by_group
from blobpack.operators.sharding import assign_shards, deal, shard_count
from blobpack.plans.entries import LISTING_ORDER, parse_entries, visible_manifests
from blobpack.session import checkpoint
from blobpack.sources.stores import Store
from blobpack.sources.tables import write_table

LINE_CLASSES = ["blank", "readable", "unreadable", "padded", "missing"]
PROBLEM_CLASSES = LINE_CLASSES[2:]

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def plan_shards(entries: DataFrame, num_shards: int) -> DataFrame:
    """Add the ``shard, record_key, file_name, pos`` that each numbered entry would be assigned."""
    planned = number_rows_by_group(
        deal(entries, num_shards), ["shard"], ["record_key", "seq"], "pos"
    )
    return planned.withColumn("file_name", shard_file_name())


def check_manifests(lines: DataFrame, store: Store, problems_path: str) -> DataFrame:
    """Count each manifest's lines by ``LINE_CLASSES`` and flag whether it is ``packable``.

    Lines that would fail a run are written to a table at ``problems_path``.
    """
    with_sizes = checkpoint(store.measure(parse_entries(lines)))
    is_readable = F.col("n_bytes").isNotNull()
    problems = write_table(
        _classify_unreadable_lines(with_sizes.where(~is_readable), store), problems_path
    )
    readable = with_sizes.where(is_readable).withColumn("class", F.lit("readable"))
    blank = lines.where(~is_entry()).select(
        *LISTING_ORDER, "uri", F.lit("blank").alias("class")
    )
    classified = readable.unionByName(
        problems.unionByName(blank), allowMissingColumns=True
    )
    return classified.groupBy("manifest_id").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("class") == name).alias(f"n_{name}")
            for name in LINE_CLASSES
        ),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n_bytes"),
        (~F.bool_or(F.col("class").isin(PROBLEM_CLASSES))).alias("packable"),
    )


def _classify_unreadable_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Classify unreadable lines. ``padded`` lines match a file after trimming spaces and tabs."""
    trimmed = lines.select(
        *LISTING_ORDER,
        F.col("uri").alias("line"),
        F.col("found").alias("found_as_listed"),
        F.btrim("uri", F.lit(" \t")).alias("uri"),
    )
    line_class = F.when(F.col("found_as_listed"), "unreadable").when(
        F.col("found"), "padded"
    )
    return store.measure(trimmed).select(
        *LISTING_ORDER,
        F.col("line").alias("uri"),
        line_class.otherwise("missing").alias("class"),
    )


def find_duplicate_uris(entries: DataFrame, store: Store, num_shards: int) -> DataFrame:
    """Return the duplicate URIs in numbered entries and the ``extra_bytes`` they add."""
    duplicates = checkpoint(
        assign_shards(entries, num_shards)
        .groupBy("uri")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("manifest_id").alias("n_manifests"),
            # A second distinct count would triple the rows; this set is bounded by the shard count.
            F.size(F.collect_set("shard")).alias("n_shards"),
            F.min("seq").alias("first_seq"),
        )
        .where(F.col("n_entries") > 1)
    )
    extra_bytes = (F.col("n_entries") - 1) * F.col("n_bytes")
    return store.measure(duplicates).select(
        *duplicates.columns, extra_bytes.alias("extra_bytes")
    )


def count_entries(manifests: DataFrame, num_shards: int) -> DataFrame:
    """Return one row with the ``approx_count`` to pass to a run and the resulting batch size.

    The count is exact: computing text sizes already needs a full scan, so sampling saves nothing.
    """
    return (
        visible_manifests(manifests)
        .agg(
            F.count("*").alias("n_manifests"),
            F.sum(F.octet_length("body")).alias("n_text_bytes"),
            F.sum(F.size(entries_of())).alias("approx_count"),
        )
        .fillna(0)
        .withColumn(
            "batch_size", F.expr(f"approx_count div {shard_count(num_shards)} + 1")
        )
    )


def estimate_distinct_files(entries: DataFrame) -> DataFrame:
    """Estimate distinct URIs per ``store`` and ``listed_day``, with rollups labeled ``all``.

    Each entry updates one HyperLogLog sketch; rollups merge sketches rather than entries.
    """
    day = F.coalesce(utc_date("listed_at").cast("string"), F.lit("unknown"))
    return (
        entries.groupBy(store_of().alias("store"), day.alias("listed_day"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("uri", _SKETCH_PRECISION).alias("sketch"),
        )
        .cube("store", "listed_day")
        .agg(
            F.sum("n").alias("n_entries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_files"),
        )
        .fillna("all", ["store", "listed_day"])
    )
