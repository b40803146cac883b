"""Watch a directory for manifests and pack each one exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blobpack import storage
from blobpack.operators.sharding import deal
from blobpack.plans.quarantine import split_unreadable
from blobpack.session import qualify_path
from blobpack.sources import runs
from blobpack.sources.manifests import entry_lines, number_within_manifests, pin_lines
from blobpack.sources.shards import write_shards
from blobpack.sources.stores import LIVE, Store
from blobpack.streaming.deliveries import MergeOnReadTable, start_foreach_batch

_QUARANTINE_SCHEMA = (
    "path string, seq long, uri string, record_key string, reason string"
)


def watch_manifests(
    spark: SparkSession,
    input_dir: str,
    num_shards: int,
    base_path: str,
    store: Store = LIVE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pack the manifests that arrive under ``input_dir``, publishing one run per micro-batch.

    Manifests must be added by atomic rename. Each is sharded round-robin from shard 0, so its keys
    do not depend on the other manifests in the batch. Unreadable entries keep their sequence number
    and are written to ``quarantine``.
    """
    base_path = qualify_path(spark, base_path)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        run_path = _get_or_claim_batch_run(base_path, batch_id)
        if not runs.is_finished(run_path):
            entries = number_within_manifests(pin_lines(lines)).withColumnRenamed(
                "entry_no", "seq"
            )
            readable, unreadable = split_unreadable(deal(entries, num_shards), store)
            write_shards(readable, run_path, store)
            quarantine(spark, base_path).add(unreadable, batch_id)
            runs.mark_finished(run_path, num_shards)
        runs.update_pointer_to_latest(base_path)

    # By default Spark would skip a manifest that was written a week before it is moved here.
    reader = spark.readStream.option("maxFileAge", "36500d")
    line_stream = entry_lines(
        reader.text(storage.to_spark_path(input_dir), recursiveFileLookup=True)
    )
    return start_foreach_batch(line_stream, process_batch, base_path, trigger_interval)


def quarantine(spark: SparkSession, base_path: str) -> MergeOnReadTable:
    """Open the table of entries that were not packed, with manifest paths and sequence numbers."""
    return MergeOnReadTable(
        spark, storage.join(base_path, "_reports", "quarantine"), _QUARANTINE_SCHEMA
    )


def _get_or_claim_batch_run(base_path: str, batch_id: int) -> str:
    """Return the batch's run path, recorded before any data is written so that a replay reuses it."""
    marker_path = storage.join(base_path, "_progress", "runs", str(batch_id))
    run_path = storage.read_text(marker_path)
    if run_path is None:
        run_path = runs.claim_next_run(base_path)
        storage.write_bytes(marker_path, run_path.encode())
    return run_path
