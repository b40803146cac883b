"""Payload sources for listed URIs: live file stores, a mirror directory or a blob table.

Every packing job takes a ``Store`` and works with any of the three.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions import ColumnOrName, as_column
from blobpack.functions.payloads import payload_size
from blobpack.functions.uris import (
    parent_folder,
    harmless_folder,
    join_path,
    name_digest,
    basename,
    store_folder,
    store_of,
    store_prefix,
)
from blobpack.operators.joins import (
    fits_broadcast,
    prefilter_by_keys,
    salted_join,
    is_auto_broadcastable,
)
from blobpack.operators.sharding import repartition_sorted
from blobpack.operators.skew import HotKeys, expand_copies, row_hash
from blobpack.session import SCHEME_PATTERN, checkpoint, default_location
from blobpack.sources.files import (
    MISSING,
    UNREADABLE,
    add_failure_reason,
    fetch_files,
    stat_files,
    write_files_lazily,
)
from blobpack.sources.tables import write_table

LayoutTransform = Callable[[DataFrame], DataFrame]

# When detecting hot URIs, a row with a payload counts as this many metadata-only rows.
_PAYLOAD_WEIGHT = 10
# The task that reads a hot payload replicates it once per salt, so cap the number of salts.
_PAYLOAD_REPLICAS = 1024


class PayloadSource(ABC):
    """Provides record payloads at write time."""

    # Columns required to look up a record's payload.
    needs: ClassVar[Sequence[str]] = ("uri",)

    @abstractmethod
    def load(self, entries: DataFrame, layout: LayoutTransform) -> DataFrame:
        """Partition and sort the rows with ``layout``, and add the column the sink requires.

        That column is either ``content`` or the ``location`` to read it from. An unreadable file
        fails the job with an error that includes its URI.
        """


class _InlineContentSource(PayloadSource):
    needs = ("content",)

    def load(self, entries: DataFrame, layout: LayoutTransform) -> DataFrame:
        return layout(entries)


# Source for records whose payload is already in the ``content`` column.
INLINE_CONTENT = _InlineContentSource()


class Store(PayloadSource):
    """Looks up metadata and content for the files referenced by the ``uri`` column."""

    @abstractmethod
    def measure(self, entries: DataFrame) -> DataFrame:
        """Add ``found`` and ``n_bytes`` columns. ``n_bytes`` is null for unreadable files."""

    @abstractmethod
    def fetch(self, entries: DataFrame, strict: bool = True) -> DataFrame:
        """Add a ``content`` column. Row order is not guaranteed.

        With ``strict=False``, ``content`` is null for files that cannot be read.
        """

    def readable(self, entries: DataFrame) -> DataFrame:
        """Filter to entries whose file is readable and add ``n_bytes``."""
        return self.measure(entries).where(F.col("n_bytes").isNotNull()).drop("found")

    def explain(self, entries: DataFrame) -> DataFrame:
        """Add a failure ``reason`` to unreadable entries returned by ``measure``."""
        return entries.withColumn(
            "reason", F.when(F.col("found"), UNREADABLE).otherwise(MISSING)
        )

    def for_distinct_uris(self) -> PayloadSource:
        """Return the payload source to use when entries have no duplicate URIs."""
        return self


class FileStore(Store):
    """Store that reads each file from the file system given by its URI scheme.

    Rows are partitioned and sorted before the sink fetches payloads, so no payload is shuffled.
    """

    def locate(self, uri: ColumnOrName = "uri") -> Column:
        """Resolve a URI to a location, using Hadoop's default file system if it has no scheme."""
        uri = as_column(uri)
        storage.share_store_settings()
        default_fs, working_dir = default_location(SparkSession.active())
        return (
            F.when(uri.rlike(SCHEME_PATTERN), uri)
            .when(uri.startswith("/"), F.concat(F.lit(default_fs), uri))
            .otherwise(join_path(F.lit(working_dir), uri))
        )

    def identify(self, files: DataFrame) -> DataFrame:
        """Add the ``uri`` that identifies the file at each row's ``path``."""
        return files.withColumn("uri", F.col("path"))

    def measure(self, entries: DataFrame) -> DataFrame:
        return stat_files(_repartition_by_uri(entries), self.locate())

    def explain(self, entries: DataFrame) -> DataFrame:
        return add_failure_reason(entries, self.locate())

    def readable(self, entries: DataFrame) -> DataFrame:
        # Checkpoint because recomputing would query the stores again and could change the result.
        return checkpoint(super().readable(entries))

    def load(self, entries: DataFrame, layout: LayoutTransform) -> DataFrame:
        return layout(entries).withColumn("location", self.locate())

    def fetch(self, entries: DataFrame, strict: bool = True) -> DataFrame:
        return fetch_files(
            _repartition_by_uri(entries), self.locate(), strict, label="uri"
        )


LIVE = FileStore()


@dataclass(frozen=True)
class Mirror(FileStore):
    """Copies of files from any number of stores, kept under ``root``.

    ``hdfs://nn/a/b.jpg`` maps to ``<root>/files/hdfs-nn~<digest>/a/b~<digest>.jpg``. The digest of
    the full URI prevents path collisions on any file system. The human-readable components are
    sanitized so that no URI can escape the root or exceed name length limits.
    ``<root>/index`` is a table of ``uri`` and ``path``.
    """

    root: str

    def tree(self, store: ColumnOrName) -> Column:
        """Return the directory that holds a store's mirrored files."""
        return F.concat(F.lit(storage.join(self.root, "files/")), store_folder(store))

    def locate(self, uri: ColumnOrName = "uri") -> Column:
        storage.share_store_settings()
        parent_dir = F.substr(parent_folder(uri), F.length(store_prefix(uri)) + 1)
        name = F.translate(basename(uri), ":\0", "--")
        suffix = F.concat(F.lit("."), F.substring_index(name, ".", -1))
        extension = F.when(
            F.length(suffix) < F.least(F.length(name), F.lit(10)), suffix
        )
        stem = F.left(name, F.length(name) - F.zeroifnull(F.length(extension)))
        return F.concat_ws(
            "",
            self.tree(store_of(uri)),
            harmless_folder(parent_dir),
            F.left(stem, F.lit(40)),
            F.lit("~"),
            name_digest(uri),
            extension,
        )

    def identify(self, files: DataFrame) -> DataFrame:
        # Use the digest in the file name as the join key, since listings format the root differently.
        digest = F.regexp_extract(basename("path"), r"(?s)^.*~([0-9a-f]{32})", 1)
        lookup = self.index(files.sparkSession).select(
            "uri", name_digest("uri").alias("_digest")
        )
        keyed = files.withColumn(
            "_digest", F.coalesce(F.nullif(digest, F.lit("")), "path")
        )
        # Files added externally are not in the index, so fall back to their path as the URI.
        joined = keyed.join(lookup, "_digest", "left").withColumn(
            "uri", F.coalesce("uri", "path")
        )
        return joined.drop("_digest")

    def write(self, files: DataFrame) -> None:
        """Create the mirror from rows of ``uri`` and ``content``. URIs must be unique."""
        storage.make_new_folder(storage.join(self.root, "files"))
        written = write_files_lazily(files.select("uri", "content"), self.locate())
        write_table(written, storage.join(self.root, "index"))

    def index(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema("uri string, path string")
        return reader.parquet(storage.to_spark_path(storage.join(self.root, "index")))


class BlobTable(Store):
    """Store backed by a table with a unique ``uri`` and its ``content`` (null if unreadable).

    Set ``sparse`` if each call looks up a small fraction of the table, as streaming micro-batches
    do. When few URIs are requested, the table is then prefiltered to them before the shuffle.
    """

    def __init__(self, blobs: DataFrame, sparse: bool = False) -> None:
        self._blobs = blobs.select("uri", "content")
        self._sparse = sparse

    @cached_property
    def sizes(self) -> DataFrame:
        """The ``uri`` and ``n_bytes`` of every file, computed in one pass over the payloads."""
        return checkpoint(self._blobs.select("uri", payload_size().alias("n_bytes")))

    def files(self) -> DataFrame:
        """Return ``uri`` and ``n_bytes`` for each readable file."""
        return self.sizes.where(F.col("n_bytes").isNotNull())

    def measure(self, entries: DataFrame) -> DataFrame:
        lookup = self.sizes.select("uri", F.lit(True).alias("found"), "n_bytes")
        joined = salted_join(entries, self._narrowed(lookup, entries), ["uri"], "left")
        return joined.fillna(False, ["found"])

    def fetch(self, entries: DataFrame, strict: bool = True) -> DataFrame:
        return self._with_content(entries, self._hot_uris(entries), strict)

    def load(self, entries: DataFrame, layout: LayoutTransform) -> DataFrame:
        """Join entries to their payloads and apply ``layout``.

        Duplicate rows of a hot URI are collapsed before the shuffle and expanded afterwards, so
        the payload is shuffled only once per set of duplicates.
        """
        hot_keys = self._hot_uris(entries)
        if not hot_keys:
            return layout(self._with_content(entries, hot_keys))
        deduplicated = hot_keys.count_copies(entries, "_copies")
        return expand_copies(
            layout(self._with_content(deduplicated, hot_keys)), "_copies"
        )

    def for_distinct_uris(self) -> PayloadSource:
        return _BroadcastJoinSource(self, self._blobs)

    @cached_property
    def _is_small(self) -> bool:
        """Whether the table is small enough to broadcast.

        On-disk size alone is unreliable because duplicate payloads compress to almost nothing.
        """
        return is_auto_broadcastable(self._blobs) and fits_broadcast(self._blobs)

    def _hot_uris(self, entries: DataFrame) -> HotKeys | None:
        if self._is_small:
            return None
        return HotKeys.find(entries, ["uri"], _PAYLOAD_WEIGHT).with_salts_up_to(
            _PAYLOAD_REPLICAS
        )

    def _with_content(
        self, df: DataFrame, hot_keys: HotKeys | None, strict: bool = True
    ) -> DataFrame:
        if self._is_small:
            joined = df.join(F.broadcast(self._blobs), "uri", "left")
        else:
            blobs = self._narrowed(self._blobs, df).hint("merge")
            joined = salted_join(df, blobs, ["uri"], "left", hot=hot_keys)
        read_error = F.raise_error(F.concat(F.lit("cannot read "), "uri"))
        return (
            joined.withColumn("content", F.coalesce("content", read_error))
            if strict
            else joined
        )

    def _narrowed(self, table: DataFrame, entries: DataFrame) -> DataFrame:
        return prefilter_by_keys(table, entries, ["uri"]) if self._sparse else table


@dataclass(frozen=True)
class _BroadcastJoinSource(PayloadSource):
    """Broadcasts the entries when they are small enough, so the join does not shuffle payloads."""

    table: BlobTable
    blobs: DataFrame

    def load(self, entries: DataFrame, layout: LayoutTransform) -> DataFrame:
        entries = checkpoint(entries)
        if (
            fits_broadcast(entries)
            and entries.join(self.table.files(), "uri", "anti").isEmpty()
        ):
            return layout(self.blobs.join(F.broadcast(entries), "uri"))
        return self.table.load(entries, layout)


def _repartition_by_uri(entries: DataFrame) -> DataFrame:
    """Co-locate duplicate URIs so they share a request, while letting a hot URI span tasks."""
    return repartition_sorted(entries, ["uri", row_hash(entries)])
