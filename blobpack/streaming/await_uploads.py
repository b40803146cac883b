"""Track manifest entries listed before their file exists, until the upload arrives.

A stream-stream join would match every entry for a URI with each of its uploads, and could expire
entries only by dropping late data. Instead, each micro-batch runs one as-of join against stored
tables. A late-arriving upload still updates the entries that it matches.

Stored rows include a ``day`` column so that each micro-batch can prune irrelevant history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blobpack import storage
from blobpack.functions.payloads import payload_size
from blobpack.functions.times import add_duration, utc_date
from blobpack.operators.joins import asof_join, broadcast_if_small
from blobpack.plans.changes import is_upload
from blobpack.plans.entries import parse_entries
from blobpack.session import checkpoint
from blobpack.sources.stored_table import StoredTable
from blobpack.sources.stores import Store
from blobpack.streaming.deliveries import MergeOnReadTable, start_foreach_batch

_ENTRY_COLUMNS = ["manifest_id", "line_offset", "uri", "listed_at"]
_ENTRY_SCHEMA = "manifest_id long, line_offset long, uri string, listed_at timestamp"
# Field order defines the sort order, so the minimum struct is the preferred (earliest) upload.
_UPLOAD_SCHEMA = "upload struct<changed_at: timestamp, change_id: long, n_bytes: long>"
_OUTCOME_TABLE_SCHEMA = f"{_ENTRY_SCHEMA}, {_UPLOAD_SCHEMA}, day date"
_UPLOAD_TABLE_SCHEMA = f"uri string, {_UPLOAD_SCHEMA}, day date"


class PendingEntryTracker:
    """Track entries without a readable file, and their outcomes, in ``state_dir``.

    An entry is released by the first upload of its URI between ``lookback`` before its listing time
    and ``max_wait`` after. It expires once any upload is seen that is more than ``grace_period``
    past the end of that window.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        lookback: timedelta = timedelta(hours=1),
        max_wait: timedelta = timedelta(hours=24),
        grace_period: timedelta = timedelta(days=3),
    ) -> None:
        self._folder = state_dir
        self._lead = lookback
        self._patience = max_wait
        self._grace = grace_period
        self._waiting = StoredTable(
            spark, storage.join(state_dir, "waiting"), _ENTRY_SCHEMA
        )
        self._decided = MergeOnReadTable(
            spark,
            storage.join(state_dir, "decided"),
            _OUTCOME_TABLE_SCHEMA,
            _compact_outcomes,
        )
        self._uploads = MergeOnReadTable(
            spark,
            storage.join(state_dir, "uploads"),
            _UPLOAD_TABLE_SCHEMA,
            _compact_uploads,
        )

    def follow(
        self,
        lines: DataFrame,
        changes: DataFrame,
        store: Store,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that matches a stream of manifest lines against a stream of changes."""
        entries = parse_entries(lines, "listed_at").where(
            F.col("listed_at").isNotNull()
        )
        upload = F.struct("changed_at", "change_id", payload_size().alias("n_bytes"))
        uploads = changes.where(is_upload()).select("uri", upload.alias("upload"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._decide(checkpoint(batch_df), store, batch_id)

        events = entries.unionByName(uploads, allowMissingColumns=True)
        return start_foreach_batch(
            events, process_batch, self._folder, trigger_interval
        )

    def close(self) -> None:
        """Expire all pending entries. Call only after the stream has stopped permanently."""
        self._decided.add(self.waiting().withColumn("day", utc_date("listed_at")))
        self._waiting.replace(self.waiting().where(F.lit(False)))

    def waiting(self) -> DataFrame:
        return self._waiting.read()

    def decided(self) -> DataFrame:
        """Return each ``released`` or ``expired`` entry with its matching upload, if any."""
        status = F.when(F.col("upload").isNull(), "expired").otherwise("released")
        upload_columns = ["upload.change_id", "upload.changed_at", "upload.n_bytes"]
        return _select_earliest_upload(self._decided.unfolded()).select(
            *_ENTRY_COLUMNS, status.alias("status"), *upload_columns
        )

    def _decide(self, batch_df: DataFrame, store: Store, batch_id: int) -> None:
        upload = F.col("upload")
        previous_upload = F.col("earlier")
        event_time = F.unix_micros(F.coalesce("listed_at", "upload.changed_at"))
        time_bounds = batch_df.agg(
            F.min(event_time),
            F.max(event_time),
            F.max(F.when(upload.isNotNull(), event_time)),
        )
        min_time, max_time, max_upload_time = (
            F.timestamp_micros(F.lit(micros).cast("long"))
            for micros in time_bounds.first()
        )

        uploads = batch_df.where(upload.isNotNull()).select("uri", "upload")
        sized_entries = store.measure(
            batch_df.where(upload.isNull()).select(_ENTRY_COLUMNS)
        )
        new_pending = checkpoint(
            sized_entries.where(F.col("n_bytes").isNull()).select(_ENTRY_COLUMNS)
        )
        pending = new_pending.union(self.waiting()).withColumn("undecided", F.lit(True))

        # Only stored rows with this batch's URIs and near its event time range can be affected.
        window_duration = self._lead + self._patience
        day_range = utc_date(add_duration(min_time, -window_duration)), utc_date(
            add_duration(max_time, window_duration)
        )
        uris = broadcast_if_small(
            uploads.select("uri").union(new_pending.select("uri")).distinct()
        )
        past_uploads, past_outcomes = (
            table.unfolded()
            .where(F.col("day").between(*day_range))
            .join(uris, "uri", "left_semi")
            for table in (self._uploads, self._decided)
        )
        past_entries = _select_earliest_upload(past_outcomes).withColumnRenamed(
            "upload", "earlier"
        )
        entries = pending.unionByName(past_entries, allowMissingColumns=True)
        matched = checkpoint(
            self._first_uploads(entries, uploads.union(past_uploads.drop("day")))
        )

        deadline = add_duration("listed_at", self._patience + self._grace)
        is_expired = F.coalesce(deadline < max_upload_time, F.lit(False))
        has_better_match = upload.isNotNull() & (
            previous_upload.isNull() | (upload < previous_upload)
        )
        resolved = matched.where(has_better_match | (F.col("undecided") & is_expired))
        still_pending = matched.where(
            F.col("undecided") & upload.isNull() & ~is_expired
        )

        # Overwrite the pending entries last so that a replayed batch starts from the same set.
        self._decided.add(resolved.withColumn("day", utc_date("listed_at")), batch_id)
        self._uploads.add(
            uploads.withColumn("day", utc_date("upload.changed_at")), batch_id
        )
        self._waiting.replace(still_pending, batch_id)

    def _first_uploads(self, entries: DataFrame, uploads: DataFrame) -> DataFrame:
        """Add each entry's earliest ``upload``. Times and ids are negated for a forward as-of join."""
        left_df = entries.withColumn(
            "at", -F.unix_micros(add_duration("listed_at", -self._lead))
        )
        right_df = uploads.select(
            "uri",
            (-F.unix_micros("upload.changed_at")).alias("at"),
            F.struct(F.bitwise_not("upload.change_id"), "upload").alias("first"),
        )
        first_upload = F.col("first.upload")
        is_in_window = first_upload["changed_at"] <= add_duration(
            "listed_at", self._patience
        )
        return asof_join(left_df, right_df, ["uri"], "at", "first").select(
            *entries.columns, F.when(is_in_window, first_upload).alias("upload")
        )


def _select_earliest_upload(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(*_ENTRY_COLUMNS, "day").agg(F.min("upload").alias("upload"))


def _compact_outcomes(verdicts: DataFrame) -> DataFrame:
    return _select_earliest_upload(verdicts).orderBy("day", *_ENTRY_COLUMNS)


def _compact_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.distinct().orderBy("day", "upload")
