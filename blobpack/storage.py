"""Single-file I/O by location, on both the driver and the executors.

A location is ``scheme://authority/path`` or an absolute local path. Only the scheme and the
authority are parsed. The path is literal: ``%20``, ``#``, ``?`` and brackets have no special
meaning, and ``.gz`` files are not decompressed.

Store connections use the Hadoop configuration. The Spark setting
``spark.blobpack.mount.<scheme>://<authority>`` overrides it with either a PyArrow URI such as
``s3://bucket?region=eu-west-1`` or a directory where the store is mounted on every node.
"""

import errno
import io
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from blobpack import clients, hadoop

MOUNT_PREFIX = "spark.blobpack.mount."

# PyArrow type names of the stores where a file becomes visible only once it is closed.
_OBJECT_STORES = {"s3", "gcs"}
_LOCATION = re.compile(r"([A-Za-z0-9+.-]+):(?://([^/]*)|(?=/))(.*)", re.DOTALL)
_LOCAL = fs.LocalFileSystem()
_CHUNK_BYTES = 8 << 20
_READ_AHEAD_BYTES = 1 << 20


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``location`` to a filesystem and a path within it."""
    filesystem, root, path = _resolve(location)
    return filesystem, root.rstrip("/") + path


def _resolve(location: str) -> tuple[fs.FileSystem, str, str]:
    match = _LOCATION.match(location)
    if match is None:
        return _LOCAL, "", location
    scheme, authority, path = match.groups(default="")
    if scheme == "file":
        return _LOCAL, "", path
    store = f"{scheme}://{authority}"
    settings = _store_settings()
    mount = _spark_setting(MOUNT_PREFIX + store)
    if (
        scheme == "viewfs"
        and not mount
        and (link := clients.resolve_viewfs_link(authority, path, settings))
    ):
        target, subpath = link
        return *resolve(target), subpath
    return *clients.connect(store, mount, settings), path


def require_store(location: str) -> None:
    """Raise if the mount directory of the location's store is missing, e.g. due to a typo."""
    filesystem, root, _ = _resolve(location)
    is_mounted = root and isinstance(filesystem, fs.LocalFileSystem)
    if is_mounted and filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise clients.StoreUnavailableError(
            f"the store of {location} is mounted on the absent {root}"
        )


def to_spark_path(location: str) -> str:
    """Convert a location to a path for Spark's readers and writers, which ignore mount settings."""
    match = _LOCATION.match(location)
    mount = match and _spark_setting(f"{MOUNT_PREFIX}{match[1]}://{match[2] or ''}")
    if mount and mount.startswith("/"):
        mount = f"file://{mount}"
    is_directory = (
        mount and mount.startswith(("file:", "hdfs:", "viewfs:")) and "?" not in mount
    )
    return mount.rstrip("/") + match[3] if is_directory else location


def share_store_settings() -> None:
    """Propagate Hadoop's schemes, endpoints and credentials to the tasks that open files."""
    spark = SparkSession.active()
    hadoop_settings = hadoop.get_settings(spark, "fs.", "dfs.")
    spark.conf.set(
        clients.STORE_SETTINGS_KEY, json.dumps(hadoop_settings, sort_keys=True)
    )


def _store_settings() -> str:
    if TaskContext.get() is None:
        share_store_settings()
    return _spark_setting(clients.STORE_SETTINGS_KEY) or "{}"


def _spark_setting(name: str) -> str | None:
    context = TaskContext.get()
    return (
        context.getLocalProperty(name)
        if context
        else SparkSession.active().conf.get(name, None)
    )


def join(directory: str, *names: str) -> str:
    return "/".join([directory.removesuffix("/"), *names])


def parent(location: str) -> str:
    return location.rstrip("/").rpartition("/")[0] + "/"


def normalize(location: str) -> tuple[str, str]:
    """Return the store and the Hadoop-normalized path, without empty, ``.`` or ``..`` segments."""
    match = _LOCATION.match(location)
    scheme, authority, path = (
        match.groups(default="") if match else ("file", "", location)
    )
    return f"{scheme}://{authority}", posixpath.normpath("/" + path.lstrip("/"))


def info(location: str) -> fs.FileInfo:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path)


def is_invalid_path_error(error: Exception) -> bool:
    """Return whether an error indicates an invalid path rather than a storage failure."""
    is_too_long = getattr(error, "errno", 0) == errno.ENAMETOOLONG
    return is_too_long or isinstance(
        error, (pa.ArrowInvalid, clients.UnknownSchemeError)
    )


def exists(location: str) -> bool:
    return info(location).type != fs.FileType.NotFound


def list_folder(location: str) -> list[fs.FileInfo]:
    """List a directory's direct children, or return an empty list if it does not exist."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def stream_folder(location: str) -> Iterator[tuple[str, int | None]]:
    """Yield the location and size of each direct child; the size of a subdirectory is None.

    Local directories are listed lazily, and symlinks to directories are skipped to avoid cycles.
    """
    filesystem, path = resolve(location)
    if not isinstance(filesystem, fs.LocalFileSystem):
        for child in list_folder(location):
            yield join(location, child.base_name), child.size if child.is_file else None
    elif exists(location):
        with os.scandir(path.encode()) as children:
            for child in children:
                if child.is_file():
                    yield join(location, child.name.decode()), child.stat().st_size
                elif child.is_dir(follow_symlinks=False):
                    yield join(location, child.name.decode()), None


def make_folder(location: str) -> None:
    filesystem, path = resolve(location)
    filesystem.create_dir(path)


def make_new_folder(location: str) -> None:
    """Create a directory, or raise without side effects if the path already exists."""
    if exists(location):
        raise FileExistsError(f"output folder already exists: {location}")
    make_folder(location)


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def open_buffered(location: str) -> io.BufferedReader:
    """Open a file with a read-ahead buffer, for many small reads."""
    filesystem, path = resolve(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    file = io.FileIO(path.encode()) if is_local else filesystem.open_input_file(path)
    return io.BufferedReader(file, _READ_AHEAD_BYTES)


def create_file(location: str) -> pa.NativeFile:
    """Open a file for writing, creating any missing parent directories."""
    filesystem, path = resolve(location)
    try:
        return filesystem.open_output_stream(path, compression=None)
    except FileNotFoundError:
        make_folder(parent(location))
        return filesystem.open_output_stream(path, compression=None)


def read_bytes(location: str) -> bytes:
    with open_file(location) as file:
        return file.read()


def read_text(location: str) -> str | None:
    """Return a small UTF-8 file's text, or None if there is no such file."""
    return read_bytes(location).decode(errors="replace") if exists(location) else None


def read_chunks(location: str) -> Iterator[bytes]:
    with open_file(location) as file:
        while chunk := file.read(_CHUNK_BYTES):
            yield chunk


def write_chunks(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically: readers see the old or the new content, never a partial write."""
    temp_location = join(parent(location), f".{uuid.uuid4().hex}.tmp")
    filesystem, temp_path = resolve(temp_location)
    try:
        with create_file(temp_location) as file:
            for chunk in chunks:
                file.write(chunk)
        if TaskContext.get() is None and hadoop.is_on_hdfs(to_spark_path(location)):
            hadoop.atomic_replace(to_spark_path(temp_location), to_spark_path(location))
        else:
            filesystem.move(temp_path, resolve(location)[1])
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_bytes(location: str, content: bytes) -> None:
    write_chunks(location, [content])


def write_new(location: str, content: bytes) -> None:
    """Write a file that has no readers yet, avoiding the cost of a rename where possible.

    Concurrent task attempts may write the same bytes, so the file must never be truncated.
    """
    filesystem, path = resolve(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        try:
            _write_local_file(path, [content])
        except FileNotFoundError:
            make_folder(parent(location))
            _write_local_file(path, [content])
    elif filesystem.type_name in _OBJECT_STORES:
        with create_file(location) as file:
            file.write(content)
    else:
        write_bytes(location, content)


def write_new_chunks(location: str, chunks: Iterable[bytes]) -> None:
    """Like ``write_new``, but ``chunks`` may fail midway, so object stores also need the rename."""
    filesystem, path = resolve(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        make_folder(parent(location))
        _write_local_file(path, chunks)
    else:
        write_chunks(location, chunks)


def _write_local_file(path: str, chunks: Iterable[bytes]) -> None:
    fd = os.open(path.encode(), os.O_WRONLY | os.O_CREAT, 0o666)
    try:
        for remaining in map(memoryview, chunks):
            while remaining:
                remaining = remaining[os.write(fd, remaining) :]
    finally:
        os.close(fd)


def promote_temp_file(draft: str, location: str) -> None:
    """Move the completed temp file ``draft`` to ``location``, copying it across stores."""
    (temp_filesystem, temp_path), (filesystem, path) = resolve(draft), resolve(location)
    if temp_filesystem is filesystem:
        make_folder(parent(location))
        # A rename also fails across devices or encryption zones within one filesystem.
        with suppress(OSError):
            filesystem.move(temp_path, path)
            return
    write_chunks(location, read_chunks(draft))


@contextmanager
def scratch_folder(inside: str, prefix: str = "_scratch-") -> Iterator[str]:
    """Create a hidden, uniquely named temporary directory and delete it on exit."""
    location = join(inside, prefix + uuid.uuid4().hex)
    filesystem, path = resolve(location)
    filesystem.create_dir(path)
    try:
        yield location
    finally:
        # Cancelled tasks may still be writing here; a cleanup error must not mask the job's result.
        with suppress(OSError):
            filesystem.delete_dir(path)
