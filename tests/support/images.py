"""Builders for synthetic image headers, and a reference header parser."""

import struct

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def png(height: int, width: int) -> bytes:
    return PNG_SIGNATURE + struct.pack(">I4sII", 13, b"IHDR", width, height)


def gif(height: int, width: int) -> bytes:
    return b"GIF89a" + struct.pack("<HH", width, height)


def bmp(height: int, width: int, header_length: int = 40) -> bytes:
    return b"BM" + bytes(12) + struct.pack("<Iii", header_length, width, height)


def make_jpeg_segment(marker: int, data: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data


def jpeg(
    height: int, width: int, leading_segments: bytes = b"", marker: int = 0xC0
) -> bytes:
    return (
        b"\xff\xd8"
        + leading_segments
        + make_jpeg_segment(marker, struct.pack(">BHHB3x", 8, height, width, 1))
    )


def parse_image_metadata(data: bytes) -> tuple[str | None, int | None, int | None]:
    """Return the image format, height and width of a payload."""
    parsers = {
        "png": (PNG_SIGNATURE, _parse_png_size),
        "jpeg": (b"\xff\xd8\xff", _parse_jpeg_size),
        "gif": (
            (b"GIF87a", b"GIF89a"),
            lambda data: struct.unpack("<HH", data[6:10])[::-1],
        ),
        "bmp": (b"BM", _parse_bmp_size),
    }
    for image_format, (signature, parse_size) in parsers.items():
        if data.startswith(signature):
            try:
                return image_format, *parse_size(data)
            except (struct.error, IndexError, ValueError):
                return image_format, None, None
    return None, None, None


def _parse_png_size(data: bytes) -> tuple[int, int]:
    length, chunk_type, width, height = struct.unpack(">I4sII", data[8:24])
    if (length, chunk_type) != (13, b"IHDR"):
        raise ValueError("no header chunk")
    return height, width


def _parse_bmp_size(data: bytes) -> tuple[int, int]:
    length, width, height = struct.unpack("<Iii", data[14:26])
    if length not in (16, 40, 52, 56, 64, 108, 124):
        raise ValueError("no info header")
    return abs(height), abs(width)


def _parse_jpeg_size(data: bytes) -> tuple[int, int]:
    remaining = data[2:]
    while remaining[0] == 0xFF:
        remaining = remaining.lstrip(b"\xff")
        marker, remaining = remaining[0], remaining[1:]
        if marker in (0x00, 0xD8, 0xD9, 0xDA):
            break
        if marker >> 4 == 0xC and marker not in (0xC4, 0xC8, 0xCC):
            return struct.unpack(">HH", remaining[3:7])
        if marker != 0x01 and not 0xD0 <= marker <= 0xD7:
            remaining = remaining[int.from_bytes(remaining[:2], "big") :]
    raise ValueError("no frame header")
