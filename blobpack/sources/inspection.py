"""Integrity checks for SequenceFiles and recovery of their valid records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blobpack.operators.sharding import repartition_sorted
from blobpack.sources.splits import (
    Cutting,
    body_splits,
    read_split_offsets,
    read_split_records,
    compute_split_stats,
    with_split_stats,
)

INTACT = "intact"
DAMAGED = "damaged"
FOREIGN = "foreign"


@dataclass(frozen=True)
class Inspection:
    """Inspection results that classify each file as ``intact``, ``damaged`` or ``foreign``.

    ``reports`` has one row per file with its ``status``, the ``reason`` it is not intact, the
    recoverable ``n_records`` and ``n_bytes``, ``lost_bytes`` and ``last_key``. A file is foreign
    unless its header declares Text keys, BytesWritable values and, if ``plain_only`` is set, no
    compression.
    """

    reports: DataFrame
    _splits_with_status: Callable[[str], DataFrame]
    # Task count based on the total file size, if known.
    tasks: int | None = None

    def records(self, status: str = INTACT) -> DataFrame:
        """Return ``pos, record_key, content`` for the valid records in files with ``status``.

        Each file's records are contiguous and ordered, within and across partitions.
        """
        return read_split_records(
            self._splits_with_status(status), strict=status == INTACT
        )

    def offsets(self) -> DataFrame:
        """Return ``record_offset, record_key, payload_offset, n_bytes`` for the intact files."""
        return read_split_offsets(self._splits_with_status(INTACT))

    def rejected(self) -> DataFrame:
        """Return the reports for files that are not intact."""
        return self.reports.where(F.col("status") != INTACT)


def inspect_files(files_df: DataFrame, plain_only: bool = True) -> Inspection:
    """Inspect the files given by ``path`` and ``file_bytes``, passing other columns through."""
    split_plan = Cutting.of(files_df)
    splits_df = split_plan.tallied_splits(files_df, plain_only)
    nonempty_split_start = F.when(F.col("tally.n_records") > 0, F.col("split.start"))
    file_stats_df = splits_df.groupBy(*files_df.drop("file_bytes").columns).agg(
        *(
            F.sum(f"tally.{name}").alias(name)
            for name in ("n_records", "n_bytes", "lost_bytes")
        ),
        F.max_by("tally.last_key", nonempty_split_start).alias("last_key"),
        F.max("tally.reason").alias("reason"),
    )
    file_lost_bytes = F.sum("tally.lost_bytes").over(Window.partitionBy("path"))

    def get_splits_by_status(status: str) -> DataFrame:
        filtered_df = _filter_splits_by_status(splits_df, file_lost_bytes, status)
        return repartition_sorted(
            filtered_df, ["path", "split.start"], split_plan.tasks
        )

    return Inspection(
        _add_status(file_stats_df), get_splits_by_status, split_plan.tasks
    )


def inspect_bodies(df: DataFrame) -> Inspection:
    """Inspect file contents stored in the ``body`` column, without a shuffle."""
    splits_df = body_splits(df)
    stats_df = compute_split_stats(splits_df, plain_only=True).select("*", "tally.*")

    def get_splits_by_status(status: str) -> DataFrame:
        return _filter_splits_by_status(
            with_split_stats(splits_df, plain_only=True),
            F.col("tally.lost_bytes"),
            status,
        )

    return Inspection(
        _add_status(stats_df.drop("tally", "entered", "left")), get_splits_by_status
    )


def _status(reason: Column, lost_bytes: Column) -> Column:
    return (
        F.when(reason.isNotNull(), FOREIGN)
        .when(lost_bytes > 0, DAMAGED)
        .otherwise(INTACT)
    )


def _add_status(file_stats_df: DataFrame) -> DataFrame:
    reason = F.col("reason")
    lost_bytes = F.col("lost_bytes")
    corruption_reason = F.when(
        lost_bytes > 0,
        F.format_string("%d bytes belong to no sound record", lost_bytes),
    )
    return file_stats_df.withColumns(
        {
            "status": _status(reason, lost_bytes),
            "reason": F.coalesce(reason, corruption_reason),
        }
    )


def _filter_splits_by_status(
    splits_df: DataFrame, file_lost_bytes: Column, status: str
) -> DataFrame:
    """Return the non-empty splits of files with the given ``status``."""
    with_status_df = splits_df.withColumn(
        "status", _status(F.col("tally.reason"), file_lost_bytes)
    )
    return with_status_df.where(
        (F.col("status") == status) & (F.col("tally.n_records") > 0)
    ).drop("status")
