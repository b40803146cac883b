"""Discover bases by scanning files under root folders, then export them as tables or mirror them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions.times import RUN_PREFIX
from blobpack.functions.uris import parent_folder, is_hidden, basename
from blobpack.operators.joins import salted_join
from blobpack.operators.numbering import number_rows
from blobpack.plans.archive import run_path
from blobpack.session import checkpoint, parallelism
from blobpack.sources.bases import recorded_shard_count
from blobpack.sources.files import fetch_files, list_files, write_texts
from blobpack.sources.inspection import Inspection, inspect_files
from blobpack.sources.runs import POINTER_FILE, SHARD_COUNT_FILE
from blobpack.sources.sequencefile_sink import SUCCESS_MARKER
from blobpack.sources.stores import LIVE, FileStore
from blobpack.sources.tables import write_table
from blobpack.sources.tasks import execute, map_files

_RUN_KEY_COLUMNS = ["base_path", "folder"]
# Captures the base path, the outermost folder with the run prefix, and the path relative to it.
_RUN_FILE_PATTERN = rf"(?s)\A(|.*?/)({RUN_PREFIX}[^/]*)/(.*)\z"


@dataclass(frozen=True)
class Site:
    """A snapshot of scanned runs and pointers. Run IDs are valid only within the snapshot.

    ``files`` lists the runs' data files and success markers.
    """

    runs: DataFrame
    pointers: DataFrame
    files: DataFrame
    inspection: Inspection

    def bad_files(self) -> DataFrame:
        """Return the data files that failed inspection, with the reason for each."""
        return self.inspection.rejected().select("run_id", "file_name", "reason")

    def write_tables(self, folder: str) -> dict[str, DataFrame]:
        """Write the maintenance jobs' input tables and ``bad_files``, and return them by name."""
        records = self.inspection.records()
        tables = {
            "packed_runs": self.runs,
            "run_pointers": self.pointers,
            "shard_records": records.select(
                "run_id", "file_name", "pos", "record_key", "content"
            ),
            "bad_files": self.bad_files(),
        }
        return {
            name: write_table(df, storage.join(folder, f"{name}.parquet"))
            for name, df in tables.items()
        }


def scan_site(roots: DataFrame, store: FileStore = LIVE) -> Site:
    """Find and inspect every run and pointer under each row's ``path``. The scan is read-only."""
    path_cols = {
        name: F.regexp_extract("uri", _RUN_FILE_PATTERN, group)
        for group, name in enumerate([*_RUN_KEY_COLUMNS, "file_name"], 1)
    }
    listing = store.identify(
        list_files(roots.select("path"), recursive=True)
    ).withColumns(path_cols)
    listing = checkpoint(
        listing.repartition(parallelism(roots.sparkSession), "path").distinct()
    )
    run_files = listing.where(F.col("folder") != "")
    name = F.col("file_name")

    shard_count_files = fetch_files(
        run_files.where(name == SHARD_COUNT_FILE), "path", strict=False
    )
    runs = run_files.groupBy(_RUN_KEY_COLUMNS).agg(
        F.bool_or(name == SUCCESS_MARKER).alias("finished")
    )
    runs = runs.join(
        shard_count_files.select(
            *_RUN_KEY_COLUMNS, recorded_shard_count().alias("num_shards")
        ),
        _RUN_KEY_COLUMNS,
        "left",
    )
    runs = number_rows(checkpoint(runs), _RUN_KEY_COLUMNS, "run_id")

    pointer_files = listing.where(
        (F.col("folder") == "") & (basename("uri") == POINTER_FILE)
    )
    raw_pointers = map_files(
        pointer_files, _read_pointer, ["path"], "text binary, written_at timestamp"
    )
    pointer_text = F.try_validate_utf8("text").alias("run_path")
    pointers = checkpoint(
        raw_pointers.select(
            parent_folder("uri").alias("base_path"), pointer_text, "written_at"
        )
    )

    is_data = ~name.contains("/") & ~is_hidden("file_name")
    data_and_markers = run_files.where(is_data | (name == SUCCESS_MARKER))
    files = checkpoint(
        salted_join(
            data_and_markers, runs.select(*_RUN_KEY_COLUMNS, "run_id"), _RUN_KEY_COLUMNS
        ).drop(*_RUN_KEY_COLUMNS)
    )
    inspection = inspect_files(files.where(is_data).drop("uri"), plain_only=False)
    return Site(
        runs.select("run_id", *_RUN_KEY_COLUMNS, "num_shards", "finished"),
        pointers,
        files,
        inspection,
    )


def mirror_site(site: Site, prefix: str, store: FileStore = LIVE) -> DataFrame:
    """Copy each finished run with no bad files to ``prefix`` followed by its original path.

    Data files are copied first, then success markers, then pointers that reference a copied run
    in the same base, rewritten with the prefix. Files already in the mirror are not copied again.
    Returns ``kind, path, reason`` for the excluded runs and pointers.
    """
    num_tasks = site.inspection.tasks
    corrupt_runs = (
        site.bad_files().groupBy("run_id").agg(F.min("file_name").alias("bad_file"))
    )
    skip_reason = F.when(
        F.col("finished"), F.concat("bad_file", F.lit(" is not whole"))
    )
    runs = site.runs.join(corrupt_runs, "run_id", "left")
    runs = checkpoint(runs.withColumn("reason", skip_reason.otherwise("unfinished")))
    complete_runs = runs.where("reason is null").withColumn("run_path", run_path())

    def add_prefix(*parts: Column | str) -> Column:
        return F.concat(F.lit(prefix), *parts)

    files = salted_join(
        site.files, complete_runs.select("run_id"), ["run_id"], "left_semi"
    )
    is_marker = F.col("file_name") == SUCCESS_MARKER
    for batch in (files.where(~is_marker), files.where(is_marker)):
        copies = batch.select(
            "path", "file_bytes", store.locate(add_prefix("uri")).alias("target")
        )
        execute(
            map_files(
                copies.repartition(num_tasks), _copy_file, copies.columns, "path string"
            )
        )

    join_keys = ["base_path", "run_path"]
    pointers = site.pointers.join(complete_runs, join_keys, "left_semi").repartition(
        num_tasks
    )
    target = store.locate(add_prefix("base_path", F.lit(POINTER_FILE)))
    pointer_text = add_prefix("run_path")
    mirror_pointers = fetch_files(pointers, target, strict=False)
    write_texts(
        mirror_pointers.where(
            ~F.col("content").eqNullSafe(pointer_text.cast("binary"))
        ),
        target,
        pointer_text,
    )

    skipped_pointers = site.pointers.join(complete_runs, join_keys, "left_anti").select(
        F.lit("pointer"),
        F.concat("base_path", F.lit(POINTER_FILE)),
        F.lit("names no complete run"),
    )
    skipped_runs = runs.where("reason is not null").select(
        F.lit("run"), run_path(), "reason"
    )
    return skipped_runs.union(skipped_pointers).toDF("kind", "path", "reason")


def _read_pointer(path: str) -> tuple:
    return storage.read_bytes(path), storage.info(path).mtime


def _copy_file(path: str, file_bytes: int, target: str) -> tuple[str]:
    if storage.info(target).size != file_bytes:
        storage.write_chunks(target, storage.read_chunks(path))
    return (target,)
