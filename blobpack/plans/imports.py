"""Import, index, salvage and merge external shard files.

The jobs take an ``Inspection`` of files whose original name is in ``file_path``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions.uris import parent_folder
from blobpack.operators.sharding import sort_files, repartition_sorted
from blobpack.operators.skew import row_hash
from blobpack.plans.archive import record_uri
from blobpack.session import qualify_path
from blobpack.sources.files import fetch_ranges, stat_files, write_files_lazily
from blobpack.sources.framing import Compression, empty_file
from blobpack.sources.inspection import DAMAGED, INTACT, Inspection
from blobpack.sources.sequencefile_sink import write_sequencefiles
from blobpack.sources.shards import split_by_span
from blobpack.sources.stores import LIVE, FileStore, Mirror
from blobpack.sources.tables import write_table
from blobpack.sources.tasks import execute


def import_records(inspection: Inspection, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``records`` table (from intact files) and the ``rejected`` table."""
    records = write_table(inspection.records(), storage.join(folder, "records"))
    return records, write_table(inspection.rejected(), storage.join(folder, "rejected"))


def index_offsets(inspection: Inspection, folder: str) -> DataFrame:
    """Write an index of intact files that maps each URI to its payload's file and byte range."""
    index = inspection.offsets().select(
        "file_path", "record_offset", record_uri(), "payload_offset", "n_bytes"
    )
    return write_table(index, folder)


def fetch_by_offset(index_rows: DataFrame, store: FileStore = LIVE) -> DataFrame:
    """Add ``content`` to offset index rows using range reads instead of a full scan."""
    ordered = repartition_sorted(
        index_rows, ["file_path", "payload_offset", row_hash(index_rows)]
    )
    return fetch_ranges(ordered, store.locate("file_path"), "payload_offset", "n_bytes")


def salvage(inspection: Inspection, folder: str) -> DataFrame:
    """Write each damaged file's valid records, in order, to an intact file in a new folder.

    Returns the persisted report for all files; ``salvaged_to`` is a damaged file's output path.
    """
    mirror = _new_mirror(inspection, folder)
    target = mirror.locate("file_path")
    write_sequencefiles(inspection.records(DAMAGED), target, mirror.root)

    is_damaged = F.col("status") == DAMAGED
    reports = inspection.reports.withColumn("salvaged_to", F.when(is_damaged, target))
    reports = write_table(reports, storage.join(mirror.root, "report"))
    unrecoverable = reports.where(is_damaged & (F.col("n_records") == 0)).select(
        "salvaged_to"
    )
    execute(
        write_files_lazily(
            unrecoverable.withColumn("content", F.lit(empty_file())), "salvaged_to"
        )
    )
    return reports


def merge_folders(inspection: Inspection, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merge the intact files of each source folder into one sorted, compressed file.

    Equal keys are ordered by source file and position. Writes and returns two tables: ``merged``,
    with ``folder, path, file_bytes`` for each new file, and ``rejected``, with the skipped files.
    """
    mirror = _new_mirror(inspection, folder)
    source_folder = parent_folder("file_path").alias("folder")
    target = mirror.locate(F.concat("folder", F.lit("merged.seq")))
    records = inspection.records().select("*", source_folder)
    source_files = inspection.reports.where(
        (F.col("status") == INTACT) & (F.col("n_records") > 0)
    )
    sizes = source_files.select(source_folder, F.col("n_records").alias("size"))
    sort_cols = ["record_key", "file_path", "pos"]
    compression = Compression(in_blocks=True)
    for group, spanning in split_by_span(records, F.col("folder"), mirror.root, sizes):
        ordered = sort_files(group, ["folder"], sort_cols, spanning, inspection.tasks)
        write_sequencefiles(
            ordered, target, mirror.root, spanning=spanning, compression=compression
        )

    output_paths = (
        source_files.select(source_folder).distinct().withColumn("path", target)
    )
    merged = (
        stat_files(output_paths, "path")
        .drop("found")
        .withColumnRenamed("n_bytes", "file_bytes")
    )
    return (
        write_table(merged, storage.join(mirror.root, "merged")),
        write_table(inspection.rejected(), storage.join(mirror.root, "rejected")),
    )


def _new_mirror(inspection: Inspection, folder: str) -> Mirror:
    """Create an output folder that uses ``Mirror`` file naming, as imported paths are untrusted."""
    folder = qualify_path(inspection.reports.sparkSession, folder)
    storage.make_new_folder(folder)
    return Mirror(folder)
