"""Spark session utilities: configuration, shared storage and reliable checkpoints."""

import atexit
import io
import re
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blobpack import hadoop, storage

HOT_KEY_ROWS = "spark.blobpack.hotRows"
SPLIT_BYTES = "spark.blobpack.splitBytes"
BROADCAST_BYTES = "spark.blobpack.broadcastBytes"
IO_THREADS = "spark.blobpack.ioThreads"
FILE_TASKS = "spark.blobpack.fileTasks"
TASK_BYTES = "spark.blobpack.taskBytes"
SPAN_SHARDS = "spark.blobpack.spanShards"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SCHEME_PATTERN = r"^[A-Za-z0-9+.-]+:/"

_ship_lock = threading.Lock()
_shipped_apps: set[str] = set()


def build_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Return the active session, or create one with the library's defaults."""
    defaults = {
        "spark.app.name": "blobpack",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a call site for every column makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the SequenceFile input split size in bytes.

    By default, files are split only as much as needed to keep all tasks busy, because the records
    of a split file must be counted before they can be numbered.
    """
    default_split_bytes = min(
        max(total_bytes // parallelism(spark), 128 << 20), 4 << 30
    )
    return int(spark.conf.get(SPLIT_BYTES, str(default_split_bytes)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a key set is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def io_threads(spark: SparkSession) -> int:
    """Return the number of concurrent small-file requests per task, used to hide remote latency."""
    return int(spark.conf.get(IO_THREADS, "1" if _is_local(spark) else "8"))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless already configured."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, 4 << 20)


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def parallelism(spark: SparkSession) -> int:
    """Return the task count for file I/O stages, whose cost Spark cannot infer from row size."""
    min_tasks = (
        1 if _is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return int(spark.conf.get(FILE_TASKS, str(max(cores(spark), min_tasks))))


def tasks_to_sort(rows: DataFrame) -> int:
    """Return the number of sort tasks, which is at least ``parallelism``.

    If ``rows`` contains payloads, the count scales with the size of its source tables.
    """
    spark = rows.sparkSession
    if "content" not in rows.columns:
        return parallelism(spark)
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    tables = (
        scan for scan in scans if scan.getClass().getSimpleName() == "LogicalRelation"
    )
    total_bytes = sum(table.relation().sizeInBytes() for table in tables)
    return max(parallelism(spark), total_bytes // task_bytes(spark))


def task_bytes(spark: SparkSession) -> int:
    """Return the target number of payload bytes per sort task."""
    return int(spark.conf.get(TASK_BYTES, str(1 << 30)))


def spans_shards(spark: SparkSession, location: str) -> bool:
    """Return whether multiple tasks should write a single shard file.

    Enabled by default only on HDFS, where the parts can be concatenated without copying.
    """
    supports_concat = hadoop.is_on_hdfs(storage.to_spark_path(location))
    return spark.conf.get(SPAN_SHARDS, str(supports_concat)).lower() == "true"


def default_location(spark: SparkSession) -> tuple[str, str]:
    """Return Hadoop's default filesystem prefix and working directory, used to qualify paths."""
    fs = spark._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsc.hadoopConfiguration()
    )
    working_dir_uri = fs.getWorkingDirectory().toUri()
    scheme = working_dir_uri.getScheme()
    fs_prefix = (
        "" if scheme == "file" else f"{scheme}://{working_dir_uri.getAuthority() or ''}"
    )
    return fs_prefix, fs_prefix + working_dir_uri.getPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path so that it resolves the same way on every node."""
    if re.match(SCHEME_PATTERN, path):
        return path
    fs_prefix, working_dir = default_location(spark)
    return fs_prefix + path if path.startswith("/") else storage.join(working_dir, path)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which all machines can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="blobpack-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return qualify_path(spark, checkpoint_dir)


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return storage.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the application's Python workers."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it is in an archive already shipped by spark-submit.
        if app_id in _shipped_apps or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = work_folder(spark, package_dir.name) + ".zip"
        storage.write_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_apps.add(app_id)
