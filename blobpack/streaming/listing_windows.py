"""Hourly totals of the entries queued for packing from each store.

A watermark would drop rows that arrive after their window closes. The totals are stored in a table
instead of Spark's state store, so every window accepts late data at no memory cost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blobpack import storage
from blobpack.functions.lines import is_entry
from blobpack.functions.times import utc_hour
from blobpack.functions.uris import store_of
from blobpack.session import checkpoint
from blobpack.sources.stores import Store
from blobpack.streaming.deliveries import MergeOnReadTable, start_foreach_batch

_TOTALS_SCHEMA = (
    "hour_start timestamp, store string, n_entries long, n_failing long, n_bytes long"
)


def track_listings(
    lines: DataFrame, store: Store, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of collected manifest lines into the totals stored in ``output_dir``."""

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so that a frequently repeated URI is looked up once per hourly window.
        uri_counts = checkpoint(entries.groupBy("hour_start", "uri").count())
        count = F.col("count")
        metrics = store.measure(uri_counts).select(
            "hour_start",
            store_of().alias("store"),
            count.alias("n_entries"),
            F.when(F.col("n_bytes").isNull(), count).otherwise(0).alias("n_failing"),
            F.coalesce(count * F.col("n_bytes"), F.lit(0)).alias("n_bytes"),
        )
        _open_totals_table(entries.sparkSession, output_dir).add(
            _aggregate_totals(metrics), batch_id
        )

    entries = lines.where(is_entry() & F.col("listed_at").isNotNull())
    hourly_entries = entries.select(utc_hour("listed_at").alias("hour_start"), "uri")
    return start_foreach_batch(
        hourly_entries, process_batch, output_dir, trigger_interval
    )


def read_listing_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the entry count, unreadable entry count and readable bytes per UTC hour and store."""
    return _open_totals_table(spark, output_dir).read()


def _open_totals_table(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, storage.join(output_dir, "totals"), _TOTALS_SCHEMA, _aggregate_totals
    )


def _aggregate_totals(amounts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_entries", "n_failing", "n_bytes"))
    return amounts.groupBy("hour_start", "store").agg(*sums)
