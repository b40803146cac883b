"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is framed as follows, with all integers little-endian::

    uint64 length | uint32 masked CRC-32 of length | payload | uint32 masked CRC-32 of payload

This is the layout of TFRecord, but with zlib's CRC. The payload is::

    int64 doc_id | bool has_doc_id | uint8 bytes per token id | token ids

``index`` is a Parquet table stored alongside the record files. It is written last, so it also
serves as the commit marker.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions import long_array
from blobpack.llm import arrays, corpus
from blobpack.llm.corpus import KEY_COLUMNS
from blobpack.llm.token_ids import TokenEncoder, load_tokenizer
from blobpack.session import parallelism, qualify_path
from blobpack.sources.tables import write_table
from blobpack.sources.tasks import flat_map_files, map_files

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
# Added to the rotated CRC so that data with embedded CRCs can itself be checksummed safely.
_MASK_DELTA = 0xA282EAD8
_ENCODE_CHUNK_BYTES = 5 << 20
_INDEX_SCHEMA = (
    "doc_id long, file int, offset long, n_bytes long, start long, n_tokens long"
)


class CorruptRecordError(OSError):
    """A record is truncated or fails checksum validation."""


def encode_frame(payload: bytes) -> bytes:
    length_bytes = _LENGTH.pack(len(payload))
    return b"".join(
        [
            length_bytes,
            _masked_checksum(length_bytes),
            payload,
            _masked_checksum(payload),
        ]
    )


def read_frame(file: BinaryIO) -> bytes | None:
    """Read and validate the next record. Return its payload, or None at end of file."""
    offset = file.tell()
    if not (length_bytes := file.read(_LENGTH.size)):
        return None
    if file.read(_CHECKSUM.size) == _masked_checksum(length_bytes):
        payload = file.read(_LENGTH.unpack(length_bytes)[0])
        if file.read(_CHECKSUM.size) == _masked_checksum(payload):
            return payload
    raise CorruptRecordError(f"the record at byte {offset} is damaged")


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


@dataclass(frozen=True)
class TokenRecords:
    """A folder of record files. Readers return ``ids`` as a binary column of packed uint32s."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return each record's ``file``, ``offset``, ``n_bytes`` and global token offset."""
        path = storage.to_spark_path(storage.join(self.folder, "index"))
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(path)

    def scan(self) -> DataFrame:
        """Read each file sequentially, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        The job fails if a record is corrupt or a file's size does not match the index.
        """
        files = self.index().groupBy("file").agg(F.min("start"), F.sum("n_bytes"))
        n_files = (self.index().agg(F.max("file")).first()[0] or 0) + 1
        files = files.toDF("file", "first", "size").repartitionById(n_files, "file")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return flat_map_files(
            files, partial(_scan_file, self.folder), files.columns, schema
        )

    def fetch(self, index_df: DataFrame) -> DataFrame:
        """Add ``ids`` to index rows using byte-range reads, preserving row order."""
        range_cols = ["file", "offset", "n_bytes"]
        return map_files(
            index_df, partial(_fetch_record, self.folder), range_cols, "ids binary"
        )

    def shuffled(self, seed: int) -> DataFrame:
        """Return all records in an order determined solely by ``seed``, shuffling only the index."""
        sort_keys = [F.xxhash64("file", "offset", F.lit(seed)), "file", "offset"]
        partitioned_df = self.index().repartitionByRange(
            parallelism(self.spark), *sort_keys
        )
        return self.fetch(partitioned_df.sortWithinPartitions(*sort_keys))


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    text_per_file: int = 256 << 20,
) -> TokenRecords:
    """Tokenize each row, append ``end_id``, and write records to a new folder in ``doc_id`` order.

    Null or empty text is encoded as just ``end_id``. Rows with a null id sort first, and duplicate
    rows are kept. Each file holds the tokens for up to roughly ``text_per_file`` bytes of text.
    """
    spark = docs.sparkSession
    folder = qualify_path(docs.sparkSession, folder)
    definition = storage.read_bytes(tokenizer_file).decode()
    max_token_id = max(end_id, *load_tokenizer(definition).get_vocab().values())
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    storage.make_new_folder(folder)

    texts = corpus.keyed_texts(docs)
    n_files = corpus.estimate_num_tasks(
        spark, corpus.total_text_bytes(texts), text_per_file
    )
    sorted_df = texts.repartitionByRange(n_files, *KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )
    write_partition = partial(
        _write_file, folder, definition, np.array(end_id, token_dtype)
    )
    with corpus.scratch_tables(spark) as materialize:
        index_df = materialize(
            corpus.map_batches(sorted_df, write_partition, _INDEX_SCHEMA)
        )
        file_totals = dict(index_df.groupBy("file").sum("n_tokens").collect())
        preceding_totals = [
            file_totals.get(file, 0) for file in range(max(file_totals, default=0))
        ]
        file_starts = arrays.lengths_to_offsets(preceding_totals).tolist()
        global_start = F.col("start") + F.get(long_array(file_starts), "file")
        write_table(
            index_df.withColumn("start", global_start), storage.join(folder, "index")
        )
    return TokenRecords(spark, folder)


def _record_file_path(folder: str, file: int) -> str:
    return storage.join(folder, f"tokens-{file:07d}.records")


def _write_file(
    folder: str, definition: str, end_id: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Atomically write one partition's record file and yield its index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    file = TaskContext.get().partitionId()
    encoder = TokenEncoder(definition)
    entries = []

    def encode_chunks() -> Iterator[bytes]:
        offset = start = 0
        for chunk in corpus.chunk_batches(
            chain([first_batch], batches), _ENCODE_CHUNK_BYTES
        ):
            ids, bounds = encoder.encode(chunk["text"])
            ids, doc_ids = ids.astype(end_id.dtype), chunk["doc_id"].to_pylist()
            headers = (
                _HEAD.pack(id_ or 0, id_ is not None, ids.itemsize) for id_ in doc_ids
            )
            frames = [
                encode_frame(b"".join([header, ids[lo:hi], end_id]))
                for header, (lo, hi) in zip(headers, pairwise(bounds.tolist()))
            ]
            offsets = offset + arrays.lengths_to_offsets(list(map(len, frames)))
            starts = start + bounds + np.arange(len(bounds))
            extents = [offsets[:-1], np.diff(offsets), starts[:-1], np.diff(starts)]
            entries.append(
                [pa.array(doc_ids, pa.int64()), np.full(len(chunk), file), *extents]
            )
            offset, start = offsets[-1], starts[-1]
            yield b"".join(frames)

    storage.write_chunks(_record_file_path(folder, file), encode_chunks())
    yield from entries


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_doc_id, bytes_per_token = _HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_token}", offset=_HEAD.size)
    return doc_id if has_doc_id else None, ids.astype("<u4")


def _scan_file(folder: str, file: int, start: int, size: int) -> Iterator[tuple]:
    path = _record_file_path(folder, file)
    with storage.open_buffered(path) as stream, _error_context(path):
        while (payload := read_frame(stream)) is not None:
            doc_id, ids = _parse_payload(payload)
            yield doc_id, start, len(ids), ids.tobytes()
            start += len(ids)
        if stream.tell() != size:
            raise CorruptRecordError(
                f"the file has {stream.tell()} bytes instead of {size}"
            )


def _fetch_record(folder: str, file: int, offset: int, n_bytes: int) -> tuple[bytes]:
    path = _record_file_path(folder, file)
    with storage.open_file(path) as stream, _error_context(
        f"{path}, from byte {offset}"
    ):
        if (payload := read_frame(io.BytesIO(stream.read_at(n_bytes, offset)))) is None:
            raise CorruptRecordError("the file is cut off")
    return (_parse_payload(payload)[1].tobytes(),)


@contextmanager
def _error_context(place: str) -> Iterator[None]:
    try:
        yield
    except CorruptRecordError as error:
        raise CorruptRecordError(f"{place}: {error}") from None
