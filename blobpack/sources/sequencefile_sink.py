"""Write any number of named SequenceFiles in a single Spark job.

Tasks write to a staging directory and commit each file only once it is complete, so failed or
retried tasks leave no partial output. A file whose rows span multiple tasks is written as segments
that are concatenated afterwards, which distributes fetching, sorting and compression across the
cluster even for a single very large file.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import hadoop, storage
from blobpack.session import cores, qualify_path, ship_library
from blobpack.sources import framing
from blobpack.sources.files import fetch_step
from blobpack.sources.framing import Compression
from blobpack.sources.pieces import (
    BatchLoader,
    Payload,
    ChunkStream,
    chunk_payloads,
    gather_pieces,
)
from blobpack.sources.segments import join_segments, commit_temp_files

SUCCESS_MARKER = "_SUCCESS"
COMPRESS = "mapreduce.output.fileoutputformat.compress"

# Bytes of record data between sync markers. Readers can split a file at these markers.
_SYNC_INTERVAL = 100_000
_COMPRESSED_BLOCK_BYTES = 1_000_000

_SEGMENT_SCHEMA = pa.schema(dict.fromkeys(["path", "header", "draft"], pa.string()))


def configured_compression(spark: SparkSession) -> Compression | None:
    """Return the output compression from the Hadoop config. Raise if the codec is unsupported."""
    settings = hadoop.get_settings(spark, COMPRESS)
    compression_type = settings.get(f"{COMPRESS}.type", "RECORD").strip().upper()
    if (
        settings.get(COMPRESS, "").strip().lower() != "true"
        or compression_type == "NONE"
    ):
        return None
    if compression_type not in ("RECORD", "BLOCK"):
        raise ValueError(
            f"{COMPRESS}.type must be NONE, RECORD or BLOCK, not {compression_type}"
        )
    codec = settings.get(f"{COMPRESS}.codec", framing.DEFAULT_CODEC)
    return Compression(codec.strip(), in_blocks=compression_type == "BLOCK")


def write_sequencefiles(
    records: DataFrame,
    path: Column,
    scratch_in: str,
    *,
    spanning: bool = True,
    compression: Compression | None = None,
) -> None:
    """Write each row's ``record_key`` and payload to the file at its ``path``.

    Payloads come from the ``content`` column. If that column is absent, the write task reads the
    file given by ``location`` and ``uri`` directly, so its bytes never enter the JVM. In both
    cases, large payloads are streamed through the Python worker in chunks.

    Row order is preserved within and across partitions, and each file's rows must be contiguous.
    Pass ``spanning=False`` if no file's rows cross a partition boundary.
    ``scratch_in`` is the staging location for temp files, ideally on the output file system.
    """
    spark = records.sparkSession
    ship_library(spark)
    key_cols = path.alias("path"), F.col("record_key").cast("binary").alias("key")
    if "content" in records.columns:
        df = chunk_payloads(records.select(*key_cols, "content"))
        load = gather_pieces
    else:
        df = records.select(*key_cols, "location", "uri")
        load = fetch_step(spark, "location", "uri")
    with storage.scratch_folder(scratch_in) as scratch:
        write = partial(_write_partition, load, scratch, spanning, compression)
        segments = df.mapInArrow(write, "path string, header string, draft string")
        if not spanning:
            # Committing within the write stage would require a second Python worker per task.
            temp_files = segments.select("path", F.array("draft").alias("drafts"))
            commit_temp_files(temp_files.repartition(cores(spark), "path"))
            return
        # Each task returns at most two segments, and they are collected in partition order.
        segments_by_path = {}
        for output_path, header, temp_path in segments.collect():
            segments_by_path.setdefault(output_path, [header] if header else []).append(
                temp_path
            )
        join_segments(spark, segments_by_path)


def export_sequencefiles(
    records: DataFrame, output_dir: str, compressed: bool = False
) -> None:
    """Write ``record_key`` and ``content`` to a new directory, one file per non-empty partition.

    Does not shuffle. If the directory already exists, raises without modifying it.
    """
    output_dir = qualify_path(records.sparkSession, output_dir)
    storage.make_new_folder(output_dir)
    file_name = F.format_string("part-r-%05d", F.spark_partition_id())
    path = F.concat(F.lit(storage.join(output_dir, "")), file_name)
    compression = Compression(in_blocks=True) if compressed else None
    write_sequencefiles(
        records, path, output_dir, spanning=False, compression=compression
    )
    storage.write_bytes(storage.join(output_dir, SUCCESS_MARKER), b"")


def _write_partition(
    load: BatchLoader,
    scratch: str,
    spanning: bool,
    compression: Compression | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition, commit the files known to be complete and yield the remaining segments.

    The last file is never known to be complete: when a task fails or its executor dies, Arrow
    treats the closed connection as a normal end of input. The first file may continue one from an
    earlier partition, so its header goes to a separate temp file that concatenation can skip.
    """
    attempt_prefix = storage.join(scratch, uuid.uuid4().hex)
    may_continue = spanning and TaskContext.get().partitionId() > 0
    blocks = (
        block for loaded in load(batches) for block in _encode(*loaded, compression)
    )
    segments = []
    for file_index, (path, file_blocks) in enumerate(groupby(blocks, itemgetter(0))):
        if segments and segments[-1]["header"] is None:
            completed = segments.pop()
            storage.promote_temp_file(completed["draft"], completed["path"])
        # All segments of a file must share one sync marker, which payloads must not predict.
        sync_marker = hashlib.sha256((scratch + path).encode()).digest()[:16]
        segment = {
            "path": path,
            "header": None,
            "draft": f"{attempt_prefix}-{file_index}",
        }
        with storage.create_file(segment["draft"]) as file:
            if may_continue and file_index == 0:
                segment["header"] = f"{attempt_prefix}-header"
                storage.write_new(
                    segment["header"], framing.encode_header(sync_marker, compression)
                )
            else:
                file.write(framing.encode_header(sync_marker, compression))
            for _, block in file_blocks:
                file.write(framing.SYNC_ESCAPE + sync_marker)
                for chunk in block:
                    file.write(chunk)
        segments.append(segment)
    if segments:
        yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _encode(
    batch: pa.RecordBatch, chunks: ChunkStream | None, compression: Compression | None
) -> Iterable[tuple[str, Iterable[pa.Buffer | Payload]]]:
    """Encode a batch as ``(path, block)`` pairs. A sync marker must precede each block."""
    if any(column.null_count for column in batch.columns):
        raise ValueError("a record's path, key and content must not be null")
    paths = batch["path"]
    keys = batch["key"]
    payloads = batch["content"]
    if chunks:
        record = framing.encode_large_record(keys[0].as_py(), chunks, compression)
        return [(paths[0].as_py(), record)]
    interval = (
        _COMPRESSED_BLOCK_BYTES
        if compression and compression.in_blocks
        else _SYNC_INTERVAL
    )
    sizes = pc.binary_length(keys).to_numpy() + pc.binary_length(payloads).to_numpy()
    needs_sync = np.diff(np.cumsum(sizes, dtype=np.int64) // interval) > 0
    is_new_file = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
    starts = [0, *(np.flatnonzero(needs_sync | is_new_file) + 1).tolist()]
    blocks = framing.encode_records(
        keys, payloads, [*starts, batch.num_rows], compression
    )
    return zip(paths.take(starts).to_pylist(), ([block] for block in blocks))
