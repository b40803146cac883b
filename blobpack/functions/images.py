"""Parse image format, height and width from payload headers without decoding pixels."""

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.session import ship_library

# Magic bytes for each format, in hex.
SIGNATURES = {
    "png": ["89504E470D0A1A0A"],
    "jpeg": ["FFD8FF"],
    "gif": ["474946383761", "474946383961"],
    "bmp": ["424D"],
}
# Length and type of the first PNG chunk.
_PNG_IHDR = b"\x00\x00\x00\x0dIHDR"
# Lengths of the BMP info headers that hold 32-bit dimensions.
_BMP_HEADER_LENGTHS = [16, 40, 52, 56, 64, 108, 124]
# JPEG markers: start of frame, standalone (no length field) and stop (no frame header may follow).
_JPEG_SOF_MARKERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_STANDALONE_MARKERS = {0x01, *range(0xD0, 0xD8)}
_JPEG_STOP_MARKERS = {0x00, 0xD8, 0xD9, 0xDA}


def with_image_size(files_df: DataFrame) -> DataFrame:
    """Add ``format``, ``height`` and ``width`` parsed from ``content``, null where unknown."""
    ship_library(files_df.sparkSession)
    fmt = F.col("format")
    length = F.octet_length("content")

    def build_size(height: Column, width: Column) -> Column:
        return F.struct(height.alias("height"), width.alias("width"))

    # Only JPEG parsing needs a loop, so only JPEG payloads are sent to Python workers.
    jpeg_size_udf = F.arrow_udf(_jpeg_sizes, "height long, width long")
    size = (
        F.when(fmt == "jpeg", jpeg_size_udf(F.when(fmt == "jpeg", F.col("content"))))
        .when(
            (fmt == "png") & (length >= 24) & (_slice(8, 8) == F.lit(_PNG_IHDR)),
            build_size(_big_endian(20, 4), _big_endian(16, 4)),
        )
        .when(
            (fmt == "gif") & (length >= 10),
            build_size(_little_endian(8, 2), _little_endian(6, 2)),
        )
        .when(
            (fmt == "bmp")
            & (length >= 26)
            & _little_endian(14, 4).isin(_BMP_HEADER_LENGTHS),
            build_size(
                _abs_int32(_little_endian(22, 4)), _abs_int32(_little_endian(18, 4))
            ),
        )
    )
    parsed_df = files_df.withColumn("format", _image_format()).withColumn("_size", size)
    return parsed_df.select(*files_df.columns, "format", "_size.*")


def size_tag() -> Column:
    """Return ``@@<height>X<width>@@``, or an empty string if either dimension is null."""
    tag = F.concat(F.lit("@@"), "height", F.lit("X"), "width", F.lit("@@"))
    return F.coalesce(tag, F.lit(""))


def _image_format() -> Column:
    return F.coalesce(
        *(
            F.when(F.hex(_slice(0, len(signatures[0]) // 2)).isin(signatures), name)
            for name, signatures in SIGNATURES.items()
        )
    )


def _slice(offset: int, length: int) -> Column:
    return F.substring("content", offset + 1, length)


def _unsigned(data: Column) -> Column:
    return F.conv(F.hex(data), 16, 10).cast("long")


def _big_endian(offset: int, length: int) -> Column:
    return _unsigned(_slice(offset, length))


def _little_endian(offset: int, length: int) -> Column:
    return _unsigned(
        F.concat(*(_slice(offset + i, 1) for i in reversed(range(length))))
    )


def _abs_int32(unsigned: Column) -> Column:
    """Return the absolute value of a 32-bit two's complement integer."""
    return F.least(unsigned, F.lit(1 << 32) - unsigned)


def _jpeg_sizes(payloads: pa.Array) -> pa.Array:
    sizes = [payload and _jpeg_size(payload) for payload in payloads.to_pylist()]
    return pa.array(sizes, pa.struct([("height", pa.int64()), ("width", pa.int64())]))


def _jpeg_size(data: bytes) -> tuple[int, int] | None:
    """Parse (height, width) from the first frame header, skipping any embedded thumbnail."""
    offset = 2
    while offset + 9 <= len(data) and data[offset] == 0xFF:
        marker, length, _, height, width = struct.unpack_from(
            ">BHBHH", data, offset + 1
        )
        if marker == 0xFF:
            offset += 1
        elif marker in _JPEG_STANDALONE_MARKERS:
            offset += 2
        elif marker in _JPEG_STOP_MARKERS or length < 2:
            return None
        elif marker in _JPEG_SOF_MARKERS:
            return (height, width) if length >= 7 else None
        else:
            offset += 2 + length
    return None
