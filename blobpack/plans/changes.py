"""Filters and aggregations for the store's change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_upload() -> Column:
    """Match successful uploads: puts with non-null content."""
    return (F.col("change_type") == "put") & F.col("content").isNotNull()


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def is_effective() -> Column:
    """Match successful uploads and deletes; failed uploads and other change types are no-ops."""
    return is_upload() | is_delete()


def last_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return ``uri`` and ``columns`` of each URI's latest change by event time, not arrival order.

    Partial aggregation emits one row per URI per task, however often a URI was overwritten.
    """
    latest = F.max_by(F.struct(*columns), F.struct("changed_at", "change_id"))
    return changes.groupBy("uri").agg(latest.alias("last")).select("uri", "last.*")


def withdrawn_uris(changes: DataFrame) -> DataFrame:
    """Return the URIs whose latest effective change is a delete."""
    latest = last_changes(changes.where(is_effective()), "change_type")
    return latest.where(is_delete()).select("uri")
