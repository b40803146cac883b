"""Test oracles for SequenceFiles: a simple, unoptimized reference model and Hadoop's own reader."""

from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.compare import read_table_rows

SYNC_HASH = bytes(range(100, 116))
SYNC_MARKER = b"\xff\xff\xff\xff" + SYNC_HASH
TEXT_CLASS = "org.apache.hadoop.io.Text"
BYTES_WRITABLE_CLASS = "org.apache.hadoop.io.BytesWritable"


def int32(number: int) -> bytes:
    return number.to_bytes(4, "big", signed=True)


def text(value: str | bytes) -> bytes:
    data = value.encode() if isinstance(value, str) else value
    if len(data) < 128:
        return bytes([len(data)]) + data
    if len(data) < 256:
        return b"\x8f" + bytes([len(data)]) + data
    return b"\x8e" + len(data).to_bytes(2, "big") + data


def header(
    value_class: str = BYTES_WRITABLE_CLASS, notes: dict[str, str] | None = None
) -> bytes:
    metadata = [text(name) + text(value) for name, value in (notes or {}).items()]
    classes = text(TEXT_CLASS) + text(value_class)
    return (
        b"SEQ\x06"
        + classes
        + b"\0\0"
        + int32(len(metadata))
        + b"".join(metadata)
        + SYNC_HASH
    )


def record(key: str | bytes, payload: bytes) -> bytes:
    value = int32(len(payload)) + payload
    return int32(len(text(key) + value)) + int32(len(text(key))) + text(key) + value


@dataclass
class ParsedShard:
    """A parsed shard file. ``records`` holds (record offset, key, payload offset, payload) tuples."""

    status: str = "intact"
    lost_bytes: int = 0
    records: list[tuple[int, str, int, bytes]] = field(default_factory=list)

    def pairs(self) -> list[tuple[str, bytes]]:
        return [(key, payload) for _, key, _, payload in self.records]

    def report(self) -> tuple[str, int, int, int, str | None]:
        """Return the status, record count, payload bytes, lost bytes and last key."""
        n_bytes = sum(len(payload) for _, payload in self.pairs())
        last_key = self.records[-1][1] if self.records else None
        return self.status, len(self.records), n_bytes, self.lost_bytes, last_key


def parse_shard_files(tables_dir: str) -> dict[str, ParsedShard]:
    return {
        row["file_path"]: parse_shard(row["body"])
        for row in read_table_rows(tables_dir, "shard_files")
    }


def parse_shard(body: bytes) -> ParsedShard:
    try:
        offset = _find_header_end(body)
    except ValueError:
        return ParsedShard("foreign", len(body))
    parsed = ParsedShard()
    marker = int32(-1) + body[offset - 16 : offset]
    while offset < len(body):
        if body.startswith(marker, offset):
            offset += len(marker)
            continue
        try:
            key, value_offset = _read_text(body, offset + 8)
            payload = _read_bytes(body, value_offset + 4, _read_int(body, value_offset))
            end = value_offset + 4 + len(payload)
            if (_read_int(body, offset), _read_int(body, offset + 4)) != (
                end - offset - 8,
                value_offset - offset - 8,
            ):
                raise ValueError("the lengths disagree")
            parsed.records.append((offset, key.decode(), value_offset + 4, payload))
        except ValueError:
            end = body.find(marker, offset) if marker in body[offset:] else len(body)
            parsed.status, parsed.lost_bytes = (
                "damaged",
                parsed.lost_bytes + end - offset,
            )
        offset = end
    return parsed


def _find_header_end(body: bytes) -> int:
    prefix = header()[:-20]
    if not body.startswith(prefix) or _read_int(body, len(prefix)) < 0:
        raise ValueError("another kind of file")
    offset = len(prefix) + 4
    for _ in range(2 * _read_int(body, len(prefix))):
        _, offset = _read_text(body, offset)
    return offset + len(_read_bytes(body, offset, 16))


def _read_bytes(body: bytes, offset: int, length: int) -> bytes:
    if length < 0 or offset + length > len(body):
        raise ValueError("outside the file")
    return body[offset : offset + length]


def _read_int(body: bytes, offset: int, length: int = 4) -> int:
    return int.from_bytes(_read_bytes(body, offset, length), "big", signed=True)


def _read_text(body: bytes, offset: int) -> tuple[bytes, int]:
    length = _read_int(body, offset, 1)
    offset = offset + 1
    if -120 <= length < -112:
        width = -112 - length
        length = int.from_bytes(_read_bytes(body, offset, width), "big")
        offset = offset + width
    return _read_bytes(body, offset, length), offset + length


def shard_contents(folder: str | Path) -> dict[str, list[tuple[str, bytes]]]:
    """Return the records of each data file in a directory, in file order. All files must be intact."""
    files = [
        path for path in Path(folder).iterdir() if not path.name.startswith(("_", "."))
    ]
    parsed = {path.name: parse_shard(path.read_bytes()) for path in files}
    assert all(shard.status == "intact" for shard in parsed.values())
    return {name: shard.pairs() for name, shard in parsed.items()}


def read_with_hadoop(
    spark: SparkSession, path: Path, splits: int = 1
) -> list[tuple[str, bytes]]:
    pairs = spark.sparkContext.sequenceFile(str(path), minSplits=splits).collect()
    return [(key, bytes(payload)) for key, payload in pairs]
