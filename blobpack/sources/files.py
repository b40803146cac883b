"""Distributed listing, stat, read and write operations for small files, one row per file.

Spark's ``binaryFile`` source is unsuitable here: it skips empty and hidden files, treats paths as
glob patterns, and requires the full list of paths in a single process.
"""

from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce

from pyarrow import ArrowInvalid, RecordBatch
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.clients import UnknownSchemeError
from blobpack.functions import ColumnOrName, as_column
from blobpack.session import checkpoint, parallelism
from blobpack.sources.framing import GZIP_CODEC, Compression
from blobpack.sources.pieces import (
    CHUNK_BYTES,
    BatchLoader,
    LoadedBatch,
    Payload,
    ChunkStream,
    read_payload,
    read_chunks,
    isolate_rows,
)
from blobpack.sources.tasks import (
    BatchTransform,
    execute,
    flat_map_files,
    map_files,
    map_files_sequentially,
    map_payloads,
    map_step,
)

MISSING = "missing"
UNREADABLE = "unreadable"
UNKNOWN_SCHEME = "unknown scheme"

_LISTING_SCHEMA = "path string, file_bytes long, is_folder boolean"
_FETCH_RESULT_SCHEMA = (
    "content binary, large struct<path: string, label: string, size: long>"
)
# After listing this many entries, a task returns its unvisited directories for redistribution.
_NAMES_PER_VISIT = 20_000
_GZIP = Compression(GZIP_CODEC)


def stat_files(df: DataFrame, path: ColumnOrName) -> DataFrame:
    """Add ``found`` and ``n_bytes`` for the file at ``path``. Directories count as not found."""
    with_path_df = df.withColumn("_path", as_column(path))
    return map_files(with_path_df, _stat, ["_path"], "found boolean, n_bytes long")


def add_failure_reason(df: DataFrame, path: ColumnOrName) -> DataFrame:
    """Add a ``reason`` column explaining why the file at ``path`` cannot be read."""
    return map_files(
        df.withColumn("_path", as_column(path)),
        _get_failure_reason,
        ["_path"],
        "reason string",
    )


def fetch_files(
    df: DataFrame,
    path: ColumnOrName,
    strict: bool = True,
    label: ColumnOrName | None = None,
) -> DataFrame:
    """Read the whole file at ``path`` into a ``content`` column, without a shuffle.

    A missing file or denied permission fails the job with an error that includes ``label``, or
    yields null if ``strict`` is false. Any other read error always fails the task, so that Spark
    retries it instead of treating an outage as a missing file.
    """
    label = path if label is None else label
    with_path_df = df.withColumns(
        {"_path": as_column(path), "_label": as_column(label)}
    )
    return map_files(
        with_path_df, partial(_fetch, strict), ["_path", "_label"], "content binary"
    )


def fetch_step(spark: SparkSession, path: str, label: str) -> BatchLoader:
    """Return a batch loader that performs a strict ``fetch_files`` within a task.

    The loader consumes the ``path`` and ``label`` columns. Small files are prefetched; large files
    are streamed lazily in chunks.
    """
    return partial(
        _load_payloads,
        map_step(spark, _fetch_if_small, [path, label], _FETCH_RESULT_SCHEMA),
    )


def fetch_ranges(
    df: DataFrame, path: ColumnOrName, offset: ColumnOrName, length: ColumnOrName
) -> DataFrame:
    """Read ``length`` bytes at ``offset`` into ``content``, which is null if ``path`` is null.

    Consecutive rows reuse the file handle, so rows sorted by path and offset read sequentially.
    """
    ranges = {
        "_path": as_column(path),
        "_offset": as_column(offset),
        "_length": as_column(length),
    }
    return map_files_sequentially(
        df.withColumns(ranges), _read_ranges, list(ranges), "content binary"
    )


def write_files_lazily(
    df: DataFrame, path: ColumnOrName, watched: bool = False, gzip_by_name: bool = False
) -> DataFrame:
    """Return the rows without ``content``, writing it to ``path`` when they are evaluated.

    Set ``watched`` to write atomically if the files may already exist or have concurrent readers.
    With ``gzip_by_name``, files whose path ends in ``.gz`` are compressed on write.
    """
    with_path_df = df.withColumn("_path", as_column(path))
    return map_payloads(
        with_path_df, partial(_write, watched, gzip_by_name), ["_path"], "path string"
    )


def write_texts(df: DataFrame, path: ColumnOrName, text: ColumnOrName) -> None:
    """Write one small UTF-8 file per row, replacing each atomically."""
    files_df = df.select(
        as_column(path).alias("_path"), F.encode(text, "UTF-8").alias("content")
    )
    execute(
        write_files_lazily(
            files_df.repartition(parallelism(df.sparkSession)), "_path", watched=True
        )
    )


def list_files(folders_df: DataFrame, recursive: bool = False) -> DataFrame:
    """Expand each directory ``path`` into one row per file, with ``path`` and ``file_bytes``.

    Empty and hidden files are included. Recursive listing runs in rounds, redistributing the
    remaining subtrees across all tasks each time to avoid skew from one very large tree. The
    result is a checkpointed snapshot.
    """
    num_partitions = parallelism(folders_df.sparkSession)
    walk_fn = partial(_walk_tree, _NAMES_PER_VISIT if recursive else 0)
    file_dfs = []
    while True:
        listing_df = checkpoint(
            flat_map_files(
                folders_df.repartition(num_partitions),
                walk_fn,
                ["path"],
                _LISTING_SCHEMA,
            )
        )
        file_dfs.append(listing_df.where(~F.col("is_folder")).drop("is_folder"))
        folders_df = listing_df.where("is_folder").select(*folders_df.columns)
        if not recursive or folders_df.count() == 0:
            return reduce(DataFrame.unionByName, file_dfs)


def list_folders(folders_df: DataFrame) -> DataFrame:
    """Expand each directory ``path`` into one row per immediate subdirectory."""
    repartitioned_df = folders_df.repartition(parallelism(folders_df.sparkSession))
    listing_df = flat_map_files(
        repartitioned_df, partial(_walk_tree, 0), ["path"], _LISTING_SCHEMA
    )
    return listing_df.where("is_folder").select(*folders_df.columns)


def _stat(path: str) -> tuple[bool, int | None]:
    try:
        file_info = storage.info(path)
    except PermissionError:
        return True, None
    except (ArrowInvalid, OSError) as error:
        if storage.is_invalid_path_error(error):
            return False, None
        raise
    if not file_info.is_file:
        storage.require_store(path)
    return file_info.is_file, file_info.size if file_info.is_file else None


def _get_failure_reason(path: str) -> tuple[str]:
    try:
        storage.resolve(path)
    except UnknownSchemeError:
        return (UNKNOWN_SCHEME,)
    return (UNREADABLE if _stat(path)[0] else MISSING,)


def _fetch(strict: bool, path: str, label: str) -> tuple[Payload | None]:
    try:
        with storage.open_file(path) as file:
            return (read_payload(file, file.size()),)
    except (ArrowInvalid, OSError) as error:
        if not strict and (
            isinstance(error, PermissionError) or _stat(path)[1] is None
        ):
            return (None,)
        raise _make_read_error(label, error) from error


def _load_payloads(
    fetch_small: BatchTransform, batches: Iterator[RecordBatch]
) -> Iterator[LoadedBatch]:
    for batch in fetch_small(batches):
        for sub_batch, is_large in isolate_rows(batch, batch["large"].is_valid()):
            file_info = sub_batch["large"][0].as_py()
            chunks = (
                ChunkStream(file_info["size"], _stream_file(**file_info))
                if is_large
                else None
            )
            yield sub_batch.drop_columns(["large"]), chunks


def _fetch_if_small(path: str, label: str) -> tuple[bytes, tuple[str, str, int] | None]:
    try:
        with storage.open_file(path) as file:
            size = file.size()
            return (
                (file.read(size), None)
                if size <= CHUNK_BYTES
                else (b"", (path, label, size))
            )
    except (ArrowInvalid, OSError) as error:
        raise _make_read_error(label, error) from error


def _stream_file(path: str, label: str, size: int) -> Iterator[bytes]:
    try:
        with storage.open_file(path) as file:
            yield from ChunkStream(size, read_chunks(file, file.size()))
    except (ArrowInvalid, OSError) as error:
        raise _make_read_error(label, error) from error


def _make_read_error(label: str, error: Exception) -> OSError:
    return OSError(f"cannot read {label}: {error}")


def _read_ranges(ranges: list[tuple]) -> Iterator[tuple[Payload | None]]:
    with ExitStack() as stack:
        current_path = None
        for path, offset, length in ranges:
            if path is None:
                yield (None,)
                continue
            if path != current_path:
                stack.close()
                current_path, file = path, stack.enter_context(
                    storage.open_buffered(path)
                )
            file.seek(offset)
            content = read_payload(file, length)
            if len(content) != length:
                raise OSError(f"{path} is shorter than its index says")
            yield (content,)


def _write(
    watched: bool, gzip_by_name: bool, path: str, content: bytes | ChunkStream
) -> tuple[str]:
    if isinstance(content, ChunkStream):
        write = storage.write_chunks if watched else storage.write_new_chunks
        compress = _GZIP.pack_pieces
    else:
        write = storage.write_bytes if watched else storage.write_new
        compress = _GZIP.pack
    write(path, compress(content) if gzip_by_name and path.endswith(".gz") else content)
    return (path,)


def _walk_tree(max_names: int, root: str) -> Iterator[tuple[str, int | None, bool]]:
    """Yield files breadth-first until ``max_names`` is exceeded, then any unvisited directories."""
    pending_folders, n_entries = deque([root]), 0
    while pending_folders and n_entries <= max_names:
        for entry_path, size in storage.stream_folder(pending_folders.popleft()):
            n_entries += 1
            if size is None:
                pending_folders.append(entry_path)
            else:
                yield entry_path, size, False
    for folder in pending_folders:
        yield folder, None, True
