"""Shared helpers for starting streaming queries and persisting their results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blobpack import storage
from blobpack.session import ship_library
from blobpack.sources.stored_table import StoredTable

_PARTS_PER_COMPACTION = 16


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint under ``state_dir``.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. If None, the query
    processes the available data and stops. After a failure, ``process_batch`` receives the last
    micro-batch again with the same batch id.
    """
    ship_library(stream.sparkSession)
    checkpoint_path = storage.to_spark_path(storage.join(state_dir, "_progress"))
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


class MergeOnReadTable:
    """A merge-on-read table whose write cost is proportional to the micro-batch size.

    Each micro-batch is appended, and ``merge_fn`` merges the rows at read time. It must accept its
    own output as input because compaction is tiered: 16 batches are merged into one part, 16 such
    parts into one, and so on. Each row is therefore rewritten only a few times.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._table = StoredTable(spark, table_dir, schema)
        self._fold = merge_fn

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        n_parts_to_compact = 0
        write_count = self._table.n_writes() + 1
        while write_count % _PARTS_PER_COMPACTION == 0:
            n_parts_to_compact = n_parts_to_compact + _PARTS_PER_COMPACTION - 1
            write_count = write_count // _PARTS_PER_COMPACTION
        if n_parts_to_compact:
            df = self._fold(
                self._table.read(n_parts_to_compact).unionByName(self._table.fit(df))
            )
        self._table.replace(df, batch_id, newest_parts=n_parts_to_compact)

    def replace(self, df: DataFrame) -> None:
        self._table.replace(df)

    def unfolded(self) -> DataFrame:
        return self._table.read()

    def read(self) -> DataFrame:
        return self._fold(self.unfolded())
