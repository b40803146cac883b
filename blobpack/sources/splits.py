"""Divide SequenceFiles into input splits that tasks scan in parallel between sync markers.

Files are rows of ``path`` and ``file_bytes``. A split is a file row with a ``split`` struct, which
executor-side functions receive as a dict. All other columns are passed through.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.session import checkpoint, cores, parallelism, split_bytes
from blobpack.sources.framing import FormatError, RecordScanner
from blobpack.sources.tasks import flat_map_files

# Per-split scan statistics. A non-null ``reason`` explains why the file's format is unsupported.
_STATS_SCHEMA = (
    "tally struct<n_records: long, n_bytes: long, lost_bytes: long, last_key: string,"
    " reason: string, entered: long, left: long>"
)
_RECORD_SCHEMA = "pos long, record_key string, content binary"
_OFFSETS_SCHEMA = (
    "record_offset long, record_key string, payload_offset long, n_bytes long"
)
_TASK_BYTES = 1 << 30
_WHOLE_FILE = 1 << 62


@dataclass(frozen=True)
class Cutting:
    """Plan for reading files in splits of at most ``limit`` bytes across ``tasks`` tasks."""

    limit: int
    tasks: int
    cuts_a_file: bool

    @classmethod
    def of(cls, files: DataFrame) -> "Cutting":
        spark = files.sparkSession
        if files.isLocal():
            sizes = [file.file_bytes for file in files.collect()]
            largest, total = max(sizes, default=0), sum(sizes)
        else:
            largest, total = (
                files.agg(F.max("file_bytes"), F.sum("file_bytes")).fillna(0).first()
            )
        limit = split_bytes(spark, total)
        return cls(
            limit, max(parallelism(spark), total // _TASK_BYTES), largest > limit
        )

    def splits(self, files: DataFrame) -> DataFrame:
        last_byte = F.greatest(F.col("file_bytes") - 1, F.lit(0))
        starts = F.sequence(
            F.lit(0).cast("long"), last_byte, F.lit(self.limit).cast("long")
        )
        start = F.col("split")
        split = _split(F.col("path"), F.col("file_bytes"), start, start + self.limit)
        splits = files.withColumn("split", F.explode(starts)).withColumn("split", split)
        # Spark already distributes the rows of a local relation evenly across cores.
        is_balanced = files.isLocal() and self.tasks == cores(files.sparkSession)
        return (
            splits
            if is_balanced and not self.cuts_a_file
            else splits.repartition(self.tasks)
        )

    def tallied_splits(self, files: DataFrame, plain_only: bool) -> DataFrame:
        """Return splits with their ``tally`` stats and their first record's index in the file."""
        splits = checkpoint(with_split_stats(self.splits(files), plain_only))
        if not self.cuts_a_file:
            return splits
        file_window = Window.partitionBy("path").orderBy("split.start")
        preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)

        # A payload containing the file's own sync marker can misalign a split. Its scan then does
        # not start where the previous one ended, so rescan the whole file as a single split.
        misaligned = F.col("tally.entered") != F.last(
            "tally.left", ignorenulls=True
        ).over(preceding)
        to_rescan = (
            splits.withColumn("fooled", misaligned)
            .where("fooled")
            .select(files.columns)
            .distinct()
        )
        if to_rescan.count() > 0:
            rescanned = with_split_stats(
                Cutting(_WHOLE_FILE, self.tasks, False).splits(to_rescan), plain_only
            )
            splits = checkpoint(
                splits.join(to_rescan, "path", "left_anti").unionByName(rescanned)
            )
        first_pos = F.coalesce(F.sum("tally.n_records").over(preceding), F.lit(0))
        return splits.withColumn(
            "split", F.col("split").withField("first_pos", first_pos)
        )


def body_splits(df: DataFrame) -> DataFrame:
    """Replace the ``body`` column, which holds an entire file, with one split covering it."""
    size = F.octet_length("body")
    return df.withColumn("split", _split(F.col("body"), size, F.lit(0), size)).drop(
        "body"
    )


def compute_split_stats(splits: DataFrame, plain_only: bool) -> DataFrame:
    """Replace each split with its scan statistics in ``tally``.

    If ``plain_only`` is set, compressed files are reported as unsupported.
    """
    return flat_map_files(
        splits, partial(_scan_stats, plain_only), ["split"], _STATS_SCHEMA
    )


def with_split_stats(splits: DataFrame, plain_only: bool) -> DataFrame:
    stats = compute_split_stats(splits.withColumn("_split", F.col("split")), plain_only)
    return stats.withColumnRenamed("_split", "split")


def read_split_records(splits: DataFrame, strict: bool = True) -> DataFrame:
    """Expand splits into ``pos, record_key, content`` rows. If ``strict``, fail on corrupt data."""
    return _read(splits, partial(_scan_records, strict), _RECORD_SCHEMA)


def read_split_offsets(splits: DataFrame) -> DataFrame:
    """Expand splits into ``record_offset, record_key, payload_offset, n_bytes`` rows."""
    return _read(splits, _scan_offsets, _OFFSETS_SCHEMA)


def _split(source: Column, size: Column, start: Column, stop: Column) -> Column:
    fields = {"source": source, "size": size, "start": start, "stop": stop}
    first_pos = F.lit(0).cast("long").alias("first_pos")
    return F.struct(*(value.alias(name) for name, value in fields.items()), first_pos)


def _read(
    splits: DataFrame, reader: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    return flat_map_files(
        splits.drop("path", "file_bytes", "tally"), reader, ["split"], schema
    )


@contextmanager
def _open_scanner(split: dict) -> Iterator[RecordScanner]:
    source = split["source"]
    with (
        io.BytesIO(source)
        if isinstance(source, bytes)
        else storage.open_buffered(source)
    ) as file:
        yield RecordScanner(file, split["size"], split["start"], split["stop"])


@contextmanager
def _open_checked_scanner(split: dict, strict: bool) -> Iterator[RecordScanner]:
    try:
        with _open_scanner(split) as scanner:
            yield scanner
        if strict and scanner.lost_bytes:
            raise FormatError(f"{scanner.lost_bytes} bytes belong to no sound record")
    except FormatError as exc:
        raise OSError(f"cannot read {split['source']}: {exc}") from None


def _scan_stats(plain_only: bool, split: dict) -> Iterator[tuple]:
    n_records, n_bytes, key = 0, 0, None
    try:
        with _open_scanner(split) as scanner:
            if plain_only and scanner.header.compression:
                raise FormatError("compressed")
            for _, _, key, payload in scanner:
                n_records, n_bytes = n_records + 1, n_bytes + len(payload)
    except FormatError as exc:
        split_length = min(split["stop"], split["size"]) - split["start"]
        yield ((0, 0, split_length, None, str(exc), None, None),)
    else:
        yield (
            (
                n_records,
                n_bytes,
                scanner.lost_bytes,
                key,
                None,
                scanner.entered,
                scanner.left,
            ),
        )


def _scan_records(strict: bool, split: dict) -> Iterator[tuple]:
    with _open_checked_scanner(split, strict) as scanner:
        for pos, (_, _, key, payload) in enumerate(scanner, split["first_pos"]):
            yield pos, key, payload


def _scan_offsets(split: dict) -> Iterator[tuple]:
    with _open_checked_scanner(split, strict=True) as scanner:
        if scanner.header.compression:
            raise FormatError("the payloads of a compressed file have no offsets")
        for record_offset, payload_offset, key, payload in scanner:
            yield record_offset, key, payload_offset, len(payload)
