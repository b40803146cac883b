"""Maintain a table of files by upserting from the store's change feed.

Changed URIs are spread across the whole table, so an in-place merge would rewrite all of it for
every micro-batch. Instead, there is a base table of files and a change table with the latest change
per URI, which overrides the base. Deletes are kept as tombstones, so a late-arriving upload cannot
restore a deleted file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blobpack import storage
from blobpack.operators.joins import broadcast_if_small
from blobpack.plans.changes import is_effective, is_upload, last_changes
from blobpack.sources.stored_table import StoredTable
from blobpack.streaming.deliveries import MergeOnReadTable, start_foreach_batch

_FILES_SCHEMA = "uri string, content binary, modified_at timestamp, change_id long"
_CHANGES_SCHEMA = "uri string, change_type string, content binary, changed_at timestamp, change_id long"


class FileTable:
    """A table of the store's files (``uri, content, modified_at, change_id``) in ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._folder = table_dir
        self._bulk = StoredTable(spark, storage.join(table_dir, "bulk"), _FILES_SCHEMA)
        self._changes = MergeOnReadTable(
            spark,
            storage.join(table_dir, "changes"),
            _CHANGES_SCHEMA,
            _latest_change_per_uri,
        )

    def seed(self, blobs: DataFrame) -> None:
        """Initialize the table from a snapshot of the store. No-op if it already exists."""
        if not self._bulk.exists():
            null_change_id = F.lit(None).cast("long").alias("change_id")
            self._bulk.replace(
                blobs.select("uri", "content", "modified_at", null_change_id)
            )

    def follow(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Merge a stream of changes into the table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._changes.add(_latest_change_per_uri(batch_df), batch_id)

        return start_foreach_batch(
            changes.where(is_effective()), process_batch, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        latest_changes = self._changes.read().where(is_effective())
        uploads = latest_changes.where(is_upload()).select(
            "uri", "content", F.col("changed_at").alias("modified_at"), "change_id"
        )
        changed_uris = broadcast_if_small(latest_changes.select("uri"))
        return (
            self._bulk.read()
            .join(changed_uris, "uri", "left_anti")
            .unionByName(uploads)
        )

    def compact(self) -> None:
        """Move the changed payloads into the base table. The stream must be stopped.

        Each applied change is retained without its content, so it still supersedes older changes
        that arrive late.
        """
        self._bulk.replace(self.read())
        applied_columns = {
            "change_type": F.lit("applied"),
            "content": F.lit(None).cast("binary"),
        }
        self._changes.replace(self._changes.read().withColumns(applied_columns))


def _latest_change_per_uri(changes: DataFrame) -> DataFrame:
    return last_changes(changes, "change_type", "content", "changed_at", "change_id")
