"""Run layouts for specific consumers: sharded by size or key range, or with image sizes in keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions import floor_index, string_array
from blobpack.functions.images import size_tag, with_image_size
from blobpack.functions.keys import shard_file_name, tagged_key
from blobpack.functions.uris import join_path
from blobpack.operators.balancing import balance_bytes
from blobpack.operators.capping import assign_capped_shards
from blobpack.operators.joins import hint_by_size
from blobpack.operators.numbering import number_rows
from blobpack.operators.sharding import assign_shards, shard_count, tag_keys
from blobpack.plans.pack import PackedRun
from blobpack.session import checkpoint, qualify_path
from blobpack.sources import runs
from blobpack.sources.sequencefile_source import read_sequencefiles
from blobpack.sources.shards import list_shards, write_runs, write_shards
from blobpack.sources.stores import BlobTable, PayloadSource, Store

KEY_RANGES = "key_ranges"


def pack_byte_balanced(
    files: DataFrame,
    store: Store,
    num_shards: int,
    base: str,
    run_time: datetime | None = None,
) -> str:
    """Pack ``uri, n_bytes`` rows into shards of nearly equal byte size. Returns the run's path."""
    records = tag_keys(balance_bytes(files.select("uri", "n_bytes"), num_shards))
    with runs.new_run(files.sparkSession, base, run_time, num_shards) as run:
        write_shards(
            records, run, store.for_distinct_uris(), even_shards=shard_count(num_shards)
        )
    return run


def pack_size_capped(
    entries: DataFrame, store: Store, max_bytes: int, folder: str
) -> DataFrame:
    """Pack each manifest, in listing order, into shards of at most ``max_bytes`` payload bytes.

    ``entries`` must be readable and have ``n_bytes``. Manifest m is written to ``<folder>/<m>``.
    Returns one row per shard, with the range of manifest line offsets that it covers.
    """
    folder = qualify_path(entries.sparkSession, folder)
    storage.make_new_folder(folder)
    sharded = checkpoint(
        assign_capped_shards(entries, max_bytes, "manifest_id", ["line_offset"])
    )
    shard_stats = checkpoint(
        sharded.groupBy("manifest_id", "shard").agg(
            F.min("line_offset").alias("first_offset"),
            F.max("line_offset").alias("last_offset"),
            F.count("*").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    # The size limit does not bound the record count, since empty files add no payload bytes.
    (max_records,) = shard_stats.agg(F.max("n_records")).first()
    records = tag_keys(sharded).withColumn(
        "run", join_path(F.lit(folder), "manifest_id")
    )
    write_runs(records, "run", store, scratch_in=folder, max_records=max_records)
    runs.mark_finished(folder)
    return shard_stats


def pack_sorted_ranges(
    files: DataFrame,
    source: PayloadSource,
    max_shards: int,
    base: str,
    run_time: datetime | None = None,
) -> str:
    """Range-partition distinct, untagged URIs into equal-count shards. Returns the run's path.

    A file's shard depends only on its URI and the range boundaries, so rows with
    ``INLINE_CONTENT`` are shuffled only once. The run's ``key_ranges`` report lists each shard's
    first and last key, for use by ``find_in_ranges``.
    """
    ranked = number_rows(checkpoint(files.select("uri")), ["uri"])
    n_files = max(ranked.count(), 1)
    num_shards = min(shard_count(max_shards), n_files)
    shard = F.expr(f"seq * {num_shards} div {n_files}").cast("int").alias("shard")
    key_ranges = ranked.groupBy(shard).agg(
        F.min("uri").alias("first_key"),
        F.max("uri").alias("last_key"),
        F.count("*").alias("n_records"),
    )
    with runs.new_run(files.sparkSession, base, run_time, num_shards) as run:
        report = key_ranges.withColumn("file_name", shard_file_name())
        first_keys, _ = _range_boundaries(runs.write_report(report, run, KEY_RANGES))
        records = files.withColumns(
            {"shard": floor_index(first_keys, "uri"), "record_key": F.col("uri")}
        )
        write_shards(records, run, source, even_shards=num_shards)
    return run


def find_in_ranges(uris: DataFrame, run: str) -> DataFrame:
    """Look up URIs in a range-partitioned run, pruning shards that cannot contain a match.

    Returns one ``uri, file_name, content`` row for each distinct URI found in the run.
    """
    spark = uris.sparkSession
    first_keys, last_keys = _range_boundaries(runs.read_report(spark, run, KEY_RANGES))
    sharded = (
        uris.select("uri")
        .distinct()
        .withColumn("shard", floor_index(first_keys, "uri"))
    )
    candidates = checkpoint(
        sharded.where(F.col("uri") <= F.get(string_array(last_keys), "shard"))
    )
    shard_names = candidates.select(shard_file_name().alias("file_name")).distinct()
    shards = checkpoint(
        list_shards(spark, run).join(shard_names, "file_name", "left_semi")
    )
    records = read_sequencefiles(shards, positions=False).withColumnRenamed(
        "record_key", "uri"
    )
    return records.join(hint_by_size(candidates), "uri", "left_semi")


def _range_boundaries(key_ranges: DataFrame) -> tuple[list[str], list[str]]:
    """Collect the first and last keys of a run's shards; the report has one row per shard."""
    shards = sorted(key_ranges.select("shard", "first_key", "last_key").collect())
    return [shard.first_key for shard in shards], [shard.last_key for shard in shards]


def pack_with_image_sizes(
    blobs: DataFrame, num_shards: int, base: str, run_time: datetime | None = None
) -> PackedRun:
    """Pack a table's readable files under keys like ``a.jpg@@480X640@@_r_3``.

    The report has each file's ``uri, format, height, width, content_md5, record_key``.
    """
    images = with_image_size(
        blobs.where(F.col("content").isNotNull()).select("uri", "content")
    )
    metadata = checkpoint(
        images.withColumn("content_md5", F.md5("content")).drop("content")
    )
    sharded = assign_shards(number_rows(metadata, ["uri"]), num_shards)
    records = sharded.withColumn("record_key", tagged_key(F.concat("uri", size_tag())))
    with runs.new_run(blobs.sparkSession, base, run_time, num_shards) as run:
        source = BlobTable(blobs).for_distinct_uris()
        write_shards(records, run, source, even_shards=shard_count(num_shards))
        report = runs.write_report(records.drop("seq", "shard"), run, "images")
    return PackedRun(run, report)
