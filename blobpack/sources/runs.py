"""Run storage layout: a base directory holds timestamped runs and a pointer to the current one.

<base>/IToSeq04032020050607/n0-r-00000 ...   shard files
<base>/IToSeq04032020050607/_num_shards      requested shard count; empty shards have no file
<base>/IToSeq04032020050607/_SUCCESS         written when all shards are complete
<base>/IToSeq.outputlocation                 current run path, updated after _SUCCESS
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions import ColumnOrName
from blobpack.functions.times import RUN_FOLDER_PATTERN, RUN_PREFIX, RUN_TIME_FORMAT
from blobpack.functions.uris import join_path
from blobpack.session import parallelism, qualify_path
from blobpack.sources.files import fetch_files
from blobpack.sources.sequencefile_sink import SUCCESS_MARKER
from blobpack.sources.shards import read_shards
from blobpack.sources.tables import write_table
from blobpack.sources.tasks import execute, map_files

POINTER_FILE = "IToSeq.outputlocation"
SHARD_COUNT_FILE = "_num_shards"

_REPORTS_FOLDER = "_reports"
_SECOND = timedelta(seconds=1)

_log = logging.getLogger(__name__)


def run_name(run_time: datetime) -> str:
    """Return the directory name for a run. Naive datetimes are treated as UTC."""
    utc_time = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    return RUN_PREFIX + utc_time.strftime(RUN_TIME_FORMAT)


def run_path_column(base: ColumnOrName, run_time: datetime | None = None) -> Column:
    """Build the run path under each row's ``base`` for ``run_time``, which defaults to now."""
    return join_path(base, F.lit(run_name(run_time or datetime.now(UTC))))


@contextmanager
def new_run(
    spark: SparkSession,
    base: str,
    run_time: datetime | None = None,
    num_shards: int | None = None,
) -> Iterator[str]:
    """Yield the path of a new run, and publish it if the block succeeds.

    If ``run_time`` is given, its directory must not already exist. Otherwise the run uses the next
    available timestamp, so concurrent applications can safely share the base directory.
    """
    base = qualify_path(spark, base)
    run = claim_next_run(base) if run_time is None else claim_run(base, run_time)
    _log.info("writing run %s", run)
    yield run
    mark_finished(run, num_shards)
    if run_time is None:
        update_pointer_to_latest(base)
    else:
        write_pointer(run)
    _log.info("published run %s", run)


def claim_run(base: str, run_time: datetime) -> str:
    """Create a run directory, ensuring that at most one concurrent application succeeds.

    Few storage systems support exclusive creation, so each application creates a claim marker,
    checks for competing claims, and proceeds only if there are none.
    """
    run = storage.join(base, run_name(run_time))
    claim_prefix = f"_claim-{run_name(run_time)}-"
    with storage.scratch_folder(base, claim_prefix):
        if (
            sum(
                child.base_name.startswith(claim_prefix)
                for child in storage.list_folder(base)
            )
            > 1
        ):
            raise FileExistsError(f"another application is claiming {run}")
        storage.make_new_folder(run)
    return run


def claim_next_run(base: str) -> str:
    """Create a run directory for the current time, advancing one second on each conflict."""
    run_time = datetime.now(UTC)
    while True:
        with suppress(FileExistsError):
            return claim_run(base, run_time)
        run_time += _SECOND


def is_finished(run: str) -> bool:
    return storage.exists(storage.join(run, SUCCESS_MARKER))


def write_shard_count(folder: str, num_shards: int) -> None:
    storage.write_bytes(
        storage.join(folder, SHARD_COUNT_FILE), b"%d" % max(num_shards, 1)
    )


def read_shard_count(folder: str) -> int | None:
    """Return a directory's requested shard count, or None if it is missing or invalid."""
    count_text = storage.read_text(storage.join(folder, SHARD_COUNT_FILE)) or ""
    return int(count_text) if count_text.isdecimal() else None


def mark_finished(run: str, num_shards: int | None = None) -> None:
    if num_shards is not None:
        write_shard_count(run, num_shards)
    storage.write_bytes(storage.join(run, SUCCESS_MARKER), b"")


def write_pointer(run: str) -> None:
    storage.write_bytes(storage.join(storage.parent(run), POINTER_FILE), run.encode())


def update_pointer_to_latest(base: str) -> None:
    """Update the pointer file to reference the latest finished run.

    Each writer rechecks after writing, so a stale write caused by a race is corrected.
    """
    pointer_path = storage.join(base, POINTER_FILE)
    while True:
        runs = (
            storage.join(base, run_name(run_time))
            for run_time in reversed(_list_run_times(base))
        )
        latest_run = next(filter(is_finished, runs), None)
        if latest_run is None or latest_run == storage.read_text(pointer_path):
            return
        write_pointer(latest_run)


def current_run(spark: SparkSession, base: str) -> str | None:
    """Return the run path from the pointer file in ``base``, or None if there is no pointer."""
    return storage.read_text(storage.join(qualify_path(spark, base), POINTER_FILE))


def read_current(spark: SparkSession, base: str, positions: bool = True) -> DataFrame:
    """Read the records of the run referenced by the pointer file in ``base``."""
    run = current_run(spark, base)
    if run is None:
        raise FileNotFoundError(f"no run has been published in {base}")
    return read_shards(spark, run, positions)


def write_report(df: DataFrame, run: str, name: str) -> DataFrame:
    """Write a report table for a run to a subdirectory that shard readers skip."""
    return write_table(df, storage.join(run, _REPORTS_FOLDER, name))


def read_report(spark: SparkSession, run: str, name: str) -> DataFrame:
    return spark.read.parquet(
        storage.to_spark_path(storage.join(run, _REPORTS_FOLDER, name))
    )


@contextmanager
def new_runs(runs: DataFrame) -> Iterator[None]:
    """Publish the directories in the ``run`` column, one per base, if the block succeeds.

    Raises FileExistsError before entering the block if any of them already exists.
    """
    repartitioned_df = runs.select("run", F.col("run").alias("_path")).repartition(
        parallelism(runs.sparkSession)
    )
    checked_df = map_files(repartitioned_df, _check_exists, ["_path"], "taken boolean")
    (existing_run,) = checked_df.where("taken").agg(F.min("run")).first()
    if existing_run is not None:
        raise FileExistsError(f"output folder already exists: {existing_run}")
    yield
    publish_runs(runs, as_current=F.lit(True))


def publish_runs(runs: DataFrame, as_current: Column) -> None:
    """Mark each ``run`` as finished and record its ``num_shards``, if present.

    The pointer file is also updated for rows where ``as_current`` is true.
    """
    num_shards = (
        F.col("num_shards") if "num_shards" in runs.columns else F.lit(None).cast("int")
    )
    publish_df = runs.select(
        "run", num_shards.alias("num_shards"), as_current.alias("as_current")
    )
    repartitioned_df = publish_df.repartition(parallelism(runs.sparkSession))
    execute(map_files(repartitioned_df, _publish_run, publish_df.columns, "run string"))


def pointer_path_column(base: ColumnOrName) -> Column:
    return join_path(base, F.lit(POINTER_FILE))


def read_pointers(
    bases_df: DataFrame, base: ColumnOrName, output_col: str = "run_path"
) -> DataFrame:
    """Add ``output_col`` with the contents of each base's pointer file, or null if unreadable."""
    repartitioned_df = bases_df.repartition(parallelism(bases_df.sparkSession))
    pointers_df = fetch_files(repartitioned_df, pointer_path_column(base), strict=False)
    return pointers_df.withColumn(output_col, F.try_validate_utf8("content")).drop(
        "content"
    )


def _list_run_times(base: str) -> list[datetime]:
    run_times = []
    for child in storage.list_folder(base):
        if re.fullmatch(RUN_FOLDER_PATTERN, child.base_name):
            with suppress(ValueError):
                run_time = datetime.strptime(
                    child.base_name, RUN_PREFIX + RUN_TIME_FORMAT
                )
                run_times.append(run_time.replace(tzinfo=UTC))
    return sorted(run_times)


def _check_exists(path: str) -> tuple[bool]:
    return (storage.exists(path),)


def _publish_run(run: str, num_shards: int | None, as_current: bool) -> tuple[str]:
    mark_finished(run, num_shards)
    if as_current:
        write_pointer(run)
    return (run,)
