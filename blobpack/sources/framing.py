"""Encoding and decoding of the ``SequenceFile<Text, BytesWritable>`` binary format.

The Hadoop classes accessible from PySpark write one automatically named file per task, do not
report byte offsets and stop at the first corrupt record. The sink and source therefore implement
their own record framing; the tests verify both against Hadoop.
"""

import io
import os
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blobpack.sources.pieces import (
    CHUNK_BYTES,
    Payload,
    ChunkStream,
    slice_payload,
    read_payload,
    spool,
)

# Fixed header fields, and the int32 -1 escape that starts a sync marker.
MAGIC = b"SEQ\x06"
KEY_CLASS = b"org.apache.hadoop.io.Text"
VALUE_CLASS = b"org.apache.hadoop.io.BytesWritable"
SYNC_ESCAPE = b"\xff\xff\xff\xff"

DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"
GZIP_CODEC = "org.apache.hadoop.io.compress.GzipCodec"
# The zlib ``wbits`` value that selects each codec's container format.
_WINDOW_BITS = {
    DEFAULT_CODEC: 15,
    "org.apache.hadoop.io.compress.DeflateCodec": 15,
    GZIP_CODEC: 31,
}

_INT = struct.Struct(">i")
_TWO_INTS = struct.Struct(">ii")
_SEARCH_BYTES = 1 << 20

# (record offset, payload offset, key, payload)
Record = tuple[int, int | None, str, Payload]


class FormatError(Exception):
    """Raised when data does not match the expected SequenceFile format."""


@dataclass(frozen=True)
class Compression:
    """A Hadoop codec used for record-level or block-level compression."""

    codec: str = DEFAULT_CODEC
    in_blocks: bool = False

    def __post_init__(self) -> None:
        if self.codec not in _WINDOW_BITS:
            raise FormatError(f"cannot use the codec {self.codec}")

    def pack(self, data: bytes) -> bytes:
        return zlib.compress(data, wbits=_WINDOW_BITS[self.codec])

    def pack_pieces(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        compressor = zlib.compressobj(wbits=_WINDOW_BITS[self.codec])
        yield from map(compressor.compress, chunks)
        yield compressor.flush()

    def unpack(self, data: Payload) -> Payload:
        return spool(self._unpack_pieces(data))

    def _unpack_pieces(self, data: Payload) -> Iterator[bytes]:
        """Decompress in chunks. Output chunks are capped too, since input can expand 1000x."""
        decompressor = zlib.decompressobj(_WINDOW_BITS[self.codec])
        with suppress(zlib.error):
            for start in range(0, len(data), CHUNK_BYTES):
                remaining = data[start : start + CHUNK_BYTES]
                while decompressed := decompressor.decompress(remaining, CHUNK_BYTES):
                    yield decompressed
                    remaining = decompressor.unconsumed_tail
                if decompressor.unused_data:
                    break
            if decompressor.eof and not decompressor.unused_data:
                return
        raise FormatError("data does not decompress")


@dataclass(frozen=True)
class Header:
    marker: bytes
    compression: Compression | None
    length: int


def encode_header(sync: bytes, compression: Compression | None) -> bytes:
    flags = b"\x00\x00"
    if compression:
        flags = bytes([True, compression.in_blocks]) + _length_prefixed(
            compression.codec.encode()
        )
    return (
        MAGIC
        + _length_prefixed(KEY_CLASS)
        + _length_prefixed(VALUE_CLASS)
        + flags
        + _INT.pack(0)
        + sync
    )


def empty_file() -> bytes:
    """Return a valid SequenceFile with no records."""
    return encode_header(os.urandom(16), None)


def encode_records(
    keys: pa.Array,
    payloads: pa.Array,
    bounds: Sequence[int],
    compression: Compression | None = None,
) -> Iterator[pa.Buffer | bytes]:
    """Encode the records into one buffer per pair of consecutive ``bounds``."""
    key_fields = _concat(_encode_vints(_binary_lengths(keys)), keys)
    value_parts = [_encode_ints(_binary_lengths(payloads)), payloads]
    value_lengths = 4 + _binary_lengths(payloads)
    if compression and compression.in_blocks:
        return _encode_blocks(key_fields, _concat(*value_parts), bounds, compression)
    if compression:
        value_parts = [
            pa.array(
                map(compression.pack, _concat(*value_parts).to_pylist()),
                pa.large_binary(),
            )
        ]
        value_lengths = _binary_lengths(value_parts[0])
    key_lengths = _binary_lengths(key_fields)
    length_fields = _encode_ints(key_lengths + value_lengths), _encode_ints(key_lengths)
    return _slice_buffers(_concat(*length_fields, key_fields, *value_parts), bounds)


def encode_large_record(
    key: bytes, payload: ChunkStream, compression: Compression | None = None
) -> Iterator[Payload]:
    """Stream one encoded record, or a single-record block if block compression is used."""
    key_field = _length_prefixed(key)
    uncompressed_size = 4 + payload.size
    value_parts = chain([_INT.pack(payload.size)], payload)
    size = uncompressed_size
    if compression:
        value_parts = [spool(compression.pack_pieces(value_parts))]
        size = len(value_parts[0])
    if compression and compression.in_blocks:
        sections = (
            _encode_vint(len(key_field)),
            key_field,
            _encode_vint(uncompressed_size),
        )
        yield _encode_vint(1) + b"".join(
            _length_prefixed(compression.pack(section)) for section in sections
        ) + _encode_vint(size)
    else:
        yield _TWO_INTS.pack(len(key_field) + size, len(key_field)) + key_field
    yield from value_parts


def _encode_blocks(
    keys: pa.Array, values: pa.Array, bounds: Sequence[int], compression: Compression
) -> Iterator[bytes]:
    """Encode blocks: record count, then compressed key lengths, keys, value lengths and values."""
    columns = (
        _encode_vints(_binary_lengths(keys)),
        keys,
        _encode_vints(_binary_lengths(values)),
        values,
    )
    for (start, end), *sections in zip(
        pairwise(bounds), *(_slice_buffers(c, bounds) for c in columns)
    ):
        yield _encode_vint(end - start) + b"".join(
            _length_prefixed(compression.pack(section)) for section in sections
        )


def read_header(file: BinaryIO, size: int) -> Header:
    def read_exact(length: int) -> bytes:
        if not 0 <= length <= size - file.tell():
            raise FormatError("header is cut off")
        return file.read(length)

    def read_text() -> bytes:
        return read_exact(_read_vint(file))

    if file.read(len(MAGIC)) != MAGIC:
        raise FormatError("not a version 6 SequenceFile")
    if read_text() != KEY_CLASS:
        raise FormatError("keys are not Text")
    if read_text() != VALUE_CLASS:
        raise FormatError("values are not BytesWritable")
    is_compressed, is_block_compressed = map(bool, read_exact(2))
    compression = (
        Compression(read_text().decode(errors="replace"), is_block_compressed)
        if is_compressed
        else None
    )
    (n_metadata_entries,) = _INT.unpack(read_exact(4))
    if n_metadata_entries < 0 or is_block_compressed > is_compressed:
        raise FormatError("header is malformed")
    for _ in range(2 * n_metadata_entries):
        read_text()
    return Header(SYNC_ESCAPE + read_exact(16), compression, file.tell())


class RecordScanner:
    """Iterates over the valid records that follow the sync markers in ``[start, stop)``.

    The split that starts at 0 also reads the records before the first marker. Corrupt data is
    skipped up to the next marker and counted in ``lost_bytes``. After iteration, ``entered`` and
    ``left`` are the start and end offsets of the scan; both are None if the split has no marker.
    """

    def __init__(self, file: BinaryIO, size: int, start: int, stop: int) -> None:
        self._file = file
        self._size = size
        self._start = start
        self._stop = stop
        self.header = read_header(file, size)
        self.entered = self.left = None
        self.lost_bytes = 0

    def __iter__(self) -> Iterator[Record]:
        offset = self.header.length
        if self._start > 0:
            offset = self._find_marker(max(offset, self._start), self._stop)
            if offset is None:
                return
        self.entered = offset
        is_block_compressed = (
            self.header.compression and self.header.compression.in_blocks
        )
        read_fn = self._read_block if is_block_compressed else self._read_records
        while offset < self._size:
            if self._find_marker(offset, offset + 1) is not None:
                if offset >= self._stop:
                    break
                offset += len(self.header.marker)
            valid_end = yield from read_fn(offset)
            offset = self._find_marker(valid_end, valid_end + 1)
            offset = offset or self._find_marker(valid_end, self._size) or self._size
            self.lost_bytes += offset - valid_end
        self.left = offset

    def _find_marker(self, start: int, stop: int) -> int | None:
        """Return the offset of the first complete sync marker starting in ``[start, stop)``."""
        marker = self.header.marker
        stop = min(stop, self._size)
        for offset in range(start, stop, _SEARCH_BYTES):
            self._file.seek(offset)
            window = self._file.read(
                min(_SEARCH_BYTES, stop - offset) + len(marker) - 1
            )
            if marker in window:
                return offset + window.index(marker)
        return None

    def _read_records(self, offset: int) -> Iterator[Record]:
        """Yield consecutive valid records and return the end offset of the last one."""
        self._file.seek(offset)
        read = self._file.read
        size = self._size
        compression = self.header.compression
        while offset + 8 <= size:
            record_length, key_length = _TWO_INTS.unpack(read(8))
            n_bytes = record_length - key_length - 4
            end = offset + 8 + record_length
            if key_length < 1 or n_bytes < 0 or end > size:
                break
            key = _decode_key(read(key_length))
            if key is None:
                break
            if compression:
                try:
                    value = compression.unpack(read_payload(self._file, 4 + n_bytes))
                    yield offset, None, key, _decode_payload(value)
                except FormatError:
                    break
            elif int.from_bytes(read(4)) == n_bytes:
                yield offset, end - n_bytes, key, read_payload(self._file, n_bytes)
            else:
                break
            offset = end
        return offset

    def _read_block(self, offset: int) -> Iterator[Record]:
        """Yield the records of a valid compressed block and return its end offset."""
        self._file.seek(offset)
        try:
            count = _read_vint(self._file)
            keys = [_decode_key(bytes(key)) for key in self._read_items(count)]
            payloads = [_decode_payload(value) for value in self._read_items(count)]
        except FormatError:
            return offset
        if None in keys:
            return offset
        for key, payload in zip(keys, payloads):
            yield offset, None, key, payload
        return self._file.tell()

    def _read_items(self, count: int) -> list[Payload]:
        lengths = io.BytesIO(self._read_part())
        items = self._read_part()
        bounds = list(
            accumulate((_read_vint(lengths) for _ in range(count)), initial=0)
        )
        if lengths.read(1) or bounds[-1] != len(items):
            raise FormatError("the lengths in a block disagree")
        return [slice_payload(items, start, end) for start, end in pairwise(bounds)]

    def _read_part(self) -> Payload:
        length = _read_vint(self._file)
        if length > self._size - self._file.tell():
            raise FormatError("a block is cut off")
        return self.header.compression.unpack(read_payload(self._file, length))


def _decode_payload(value: Payload) -> Payload:
    if int.from_bytes(value[:4]) != len(value) - 4:
        raise FormatError("a value has another size than it says")
    return slice_payload(value, 4, len(value))


def _binary_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).to_numpy()


def _encode_ints(numbers: np.ndarray) -> pa.Array:
    data = pa.py_buffer(numbers.astype(">i4").tobytes())
    return pa.Array.from_buffers(pa.binary(4), len(numbers), [None, data])


def _encode_vints(numbers: np.ndarray) -> pa.Array:
    unique_values, inverse_indices = np.unique(numbers, return_inverse=True)
    return pa.array(map(_encode_vint, unique_values.tolist()), pa.binary()).take(
        inverse_indices
    )


def _concat(*columns: pa.Array) -> pa.LargeBinaryArray:
    large_binary_columns = (column.cast(pa.large_binary()) for column in columns)
    return pc.binary_join_element_wise(
        *large_binary_columns, pa.scalar(b"", pa.large_binary())
    )


def _slice_buffers(column: pa.Array, bounds: Sequence[int]) -> Iterator[pa.Buffer]:
    """Yield a zero-copy slice of the Arrow data buffer for each pair of consecutive bounds."""
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    for start, end in pairwise(np.frombuffer(offsets, np.int64)[bounds].tolist()):
        yield data[start:end]


def _encode_vint(number: int) -> bytes:
    """Encode a non-negative integer in Hadoop's variable-length (VInt) format."""
    if number < 128:
        return bytes([number])
    width = (number.bit_length() + 7) // 8
    return bytes([0x90 - width]) + number.to_bytes(width, "big")


def _length_prefixed(data: bytes) -> bytes:
    return _encode_vint(len(data)) + data


def _read_vint(file: BinaryIO) -> int:
    first_byte = file.read(1)
    if first_byte and first_byte[0] < 128:
        return first_byte[0]
    width = 0x90 - first_byte[0] if first_byte else 0
    if 1 <= width <= 8 and len(value_bytes := file.read(width)) == width:
        return int.from_bytes(value_bytes, "big")
    raise FormatError("a length is negative or cut off")


def _decode_key(field: bytes) -> str | None:
    """Decode a Text key, or return None if its length prefix is wrong or it is not UTF-8."""
    try:
        if field and field[0] == len(field) - 1 < 128:
            return field[1:].decode()
        stream = io.BytesIO(field)
        length = _read_vint(stream)
        key_bytes = stream.read()
        return key_bytes.decode() if length == len(key_bytes) else None
    except (FormatError, UnicodeDecodeError):
        return None
