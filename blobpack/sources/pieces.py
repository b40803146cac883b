"""Streaming of arbitrarily large payloads through Python workers with bounded memory.

Small payloads are batched whole, while large ones are written in chunks. When Spark needs a large
payload as a single value, it is spooled to the executor's local disk.
"""

import mmap
import os
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.session import limit_batch_bytes

# A payload is considered large if it exceeds one chunk.
CHUNK_BYTES = 2 << 20
TOTAL_SIZE_COLUMN = "_whole_size"
# Roughly the time needed to send a few chunks over a local socket.
_RELEASE_SECONDS = 0.005

# In-memory bytes, or a view of a memory-mapped temporary file.
Payload = bytes | memoryview


@dataclass(frozen=True)
class ChunkStream:
    """A single-pass stream of chunks. Raises OSError if they do not total ``size`` bytes."""

    size: int
    parts: Iterable[bytes]

    def __iter__(self) -> Iterator[bytes]:
        n_bytes = 0
        for chunk in self.parts:
            n_bytes += len(chunk)
            yield chunk
        if n_bytes != self.size:
            raise OSError(f"expected {self.size} bytes, but got {n_bytes}")


# Either a batch with inline ``content``, or a single row and a chunk stream of its content.
LoadedBatch = tuple[pa.RecordBatch, ChunkStream | None]
BatchLoader = Callable[[Iterator[pa.RecordBatch]], Iterator[LoadedBatch]]


def chunk_payloads(df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per chunk, in order, and add ``TOTAL_SIZE_COLUMN``."""
    limit_batch_bytes(df.sparkSession)
    content = F.col("content").cast("binary")
    size = F.octet_length(content)
    chunk_starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(CHUNK_BYTES))
    chunk = F.substring(content, F.col("_piece_start"), F.lit(CHUNK_BYTES))
    exploded_df = df.withColumn("_piece_start", F.explode(chunk_starts))
    return exploded_df.withColumns({TOTAL_SIZE_COLUMN: size, "content": chunk}).drop(
        "_piece_start"
    )


def gather_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[LoadedBatch]:
    """Regroup the output of ``chunk_payloads`` into payloads within a task.

    Each chunk stream must be fully consumed before advancing to the next batch.
    """
    sub_batches = chain.from_iterable(
        isolate_rows(batch, pc.greater(batch[TOTAL_SIZE_COLUMN], CHUNK_BYTES))
        for batch in batches
    )
    for sub_batch, is_large in sub_batches:
        chunks = None
        if is_large:
            size = sub_batch[TOTAL_SIZE_COLUMN][0].as_py()
            remaining_rows = (
                row for row, _ in islice(sub_batches, (size - 1) // CHUNK_BYTES)
            )
            chunks = ChunkStream(
                size,
                (
                    row["content"][0].as_py()
                    for row in chain([sub_batch], remaining_rows)
                ),
            )
        yield sub_batch.drop_columns([TOTAL_SIZE_COLUMN]), chunks


def isolate_rows(
    batch: pa.RecordBatch, mask: pa.Array
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield ``(slice, is_isolated)`` pairs, giving each row selected by ``mask`` its own slice."""
    is_isolated = mask.fill_null(False).to_numpy(zero_copy_only=False)
    indices = np.flatnonzero(is_isolated)
    for start, end in pairwise(
        np.unique([0, *indices, *(indices + 1), len(is_isolated)]).tolist()
    ):
        yield batch[start:end], bool(is_isolated[start])


def read_chunks(file: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield the next ``length`` bytes of a file in chunks, stopping early at EOF."""
    while length > 0 and (chunk := file.read(min(length, CHUNK_BYTES))):
        length -= len(chunk)
        yield chunk


def read_payload(file: BinaryIO, length: int) -> Payload:
    """Read up to ``length`` bytes, spilling large results to disk."""
    return (
        file.read(length) if length <= CHUNK_BYTES else spool(read_chunks(file, length))
    )


def spool(chunks: Iterable[bytes]) -> Payload:
    """Concatenate chunks, spilling large results to an anonymous temporary file.

    The file is freed once the result is no longer referenced.
    """
    chunks = iter(chunks)
    buffered_chunks = []
    n_bytes = 0
    for chunk in chunks:
        buffered_chunks.append(chunk)
        n_bytes += len(chunk)
        if n_bytes > CHUNK_BYTES:
            return _spill_to_disk(chain(buffered_chunks, chunks))
    return b"".join(buffered_chunks)


def slice_payload(payload: Payload, start: int, end: int) -> Payload:
    """Slice a payload. Small slices are copied into memory; large ones stay on disk."""
    sliced = payload[start:end]
    return sliced if len(sliced) > CHUNK_BYTES else bytes(sliced)


def as_array(payload: Payload) -> pa.Array:
    """Wrap a payload in a single-element Arrow array without copying it."""
    offsets = np.array([0, len(payload)], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, *map(pa.py_buffer, (offsets, payload))]
    )


@contextmanager
def kept_on_disk(payload: Payload | None) -> Iterator[None]:
    """Periodically release a memory-mapped payload's pages while the context is active.

    Arrow sends a value in one call, which would otherwise leave the entire payload in the worker's
    resident memory.
    """
    if not isinstance(payload, memoryview):
        yield
        return
    stop_event = threading.Event()

    def release_pages() -> None:
        while not stop_event.wait(_RELEASE_SECONDS):
            payload.obj.madvise(mmap.MADV_DONTNEED)

    release_thread = threading.Thread(target=release_pages, daemon=True)
    release_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        release_thread.join()


def _spill_to_disk(chunks: Iterable[bytes]) -> memoryview:
    # Prefer Spark's spill directories, since the default temp directory may be memory-backed.
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    with tempfile.TemporaryFile(
        dir=next(filter(os.path.isdir, local_dirs), None)
    ) as file:
        file.writelines(chunks)
        file.flush()
        return memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
