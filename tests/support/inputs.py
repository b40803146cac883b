"""Helpers for building test inputs."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from blobpack.sources.stores import BlobTable
from blobpack.sources.tables import SCHEMAS

RUN_TIME = datetime(2020, 3, 4, 5, 6, 7, tzinfo=UTC)
RUN_NAME = "IToSeq04032020050607"
POINTER_FILENAME = "IToSeq.outputlocation"


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the named table's schema, padding short rows with trailing nulls."""
    schema = DataType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame(
        [row + (None,) * (len(schema) - len(row)) for row in rows], schema
    )


def make_blob_table(
    spark: SparkSession, contents: Mapping[str, bytes | None]
) -> BlobTable:
    return BlobTable(table(spark, "blobs", contents.items()))


def make_numbered_uris(spark: SparkSession, uris: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(uris)), "seq long, uri string")


def write_files(output_dir: Path, contents: Mapping[str, bytes]) -> list[str]:
    for name, content in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return [str(output_dir / name) for name in contents]


def write_manifest(path: Path, uris: Iterable[object]) -> str:
    write_files(path.parent, {path.name: "".join(f"{uri}\n" for uri in uris).encode()})
    return str(path)


def snapshot_files(root_dir: str | Path) -> dict[str, tuple[int, bytes]]:
    """Return the modification time and content of every file under a directory, keyed by path."""
    files = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_mtime_ns, path.read_bytes()) for path in files}
