"""Shared helpers for jobs on packed runs: usable runs, recency ranking and latest file copies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.functions.keys import uri_from_key
from blobpack.functions.times import run_time
from blobpack.operators.joins import broadcast_if_small, salted_join
from blobpack.operators.numbering import number_rows_by_group

FILE_KEY = ["run_id", "file_name"]
POSITION_KEY = [*FILE_KEY, "pos"]


def run_path() -> Column:
    return F.concat("base_path", "folder")


def record_uri() -> Column:
    return uri_from_key().alias("uri")


def usable_runs(runs: DataFrame) -> DataFrame:
    """Return the finished runs whose folder name parses to a valid ``run_time``."""
    return (
        runs.where("finished")
        .withColumn("run_time", run_time())
        .dropna(subset=["run_time"])
    )


def with_recency_rank(runs: DataFrame) -> DataFrame:
    """Rank usable runs from 1 per base path: latest first, ties broken by highest ``run_id``."""
    newest_first = [F.desc("run_time"), F.desc("run_id")]
    ranked = number_rows_by_group(runs, ["base_path"], newest_first, "recency")
    return ranked.withColumn("recency", (F.col("recency") + 1).cast("int"))


def filter_finished_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    return salted_join(
        records, runs.where("finished").select("run_id"), ["run_id"], "left_semi"
    )


def latest_copy(*columns: str) -> Column:
    """Build an aggregate that picks the latest run's first copy, by file name and position."""
    # Bitwise NOT reverses the order of IDs and, unlike negation, cannot overflow.
    sort_key = F.struct(
        -F.unix_seconds("run_time"), F.bitwise_not("run_id"), "file_name", "pos"
    )
    return F.min_by(F.struct(*POSITION_KEY, *columns), sort_key)


def get_latest_copies(
    records: DataFrame, runs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the position of each URI's latest copy, optionally per ``group_cols`` of the runs.

    Copies are selected by key only, without reading any payloads.
    """
    usable = usable_runs(runs).select("run_id", "run_time", *group_cols)
    return (
        salted_join(records.select(*POSITION_KEY, record_uri()), usable, ["run_id"])
        .groupBy(*group_cols, "uri")
        .agg(latest_copy().alias("best"))
        .select(*group_cols, "uri", "best.*")
    )


def with_payloads(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``content`` of the record at each position.

    Payloads are not shuffled if ``positions`` can be broadcast. Join keys are unique, so there is
    no skew.
    """
    return records.select(*POSITION_KEY, "content").join(
        broadcast_if_small(positions), POSITION_KEY
    )
