"""Pack uploads into daily directories as they arrive, to avoid accumulating small files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blobpack import storage
from blobpack.functions.keys import file_name_shard, shard_file_name
from blobpack.functions.payloads import payload_size
from blobpack.functions.times import utc_date
from blobpack.functions.uris import join_path, is_hidden, basename
from blobpack.operators.joins import hint_by_size
from blobpack.operators.sharding import assign_shards, tag_keys
from blobpack.plans.changes import is_upload
from blobpack.session import checkpoint, qualify_path
from blobpack.sources.files import list_files
from blobpack.sources.runs import (
    new_runs,
    read_shard_count,
    run_path_column,
    write_shard_count,
)
from blobpack.sources.sequencefile_sink import write_sequencefiles
from blobpack.sources.sequencefile_source import read_sequencefiles
from blobpack.sources.shards import write_runs
from blobpack.streaming.deliveries import start_foreach_batch

_PART_BYTES = 1 << 30


def pack_uploads(
    changes: DataFrame,
    num_shards: int,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pack each upload in a change stream exactly once, even if it is late or duplicated.

    An upload is written to ``<output_dir>/days/<UTC day>/n2-r-00002.<batch_id>``, where its shard
    is ``change_id`` mod ``num_shards``. Above 1 GiB, additional files end in ``-1``, ``-2`` and so
    on. Replays are idempotent because they write the same file names. Packed ids are stored in the
    table ``<output_dir>/ids`` and checked separately from the payloads, which are shuffled once.
    """
    output_dir = qualify_path(changes.sparkSession, output_dir)
    storage.make_folder(storage.join(output_dir, "ids"))
    write_shard_count(output_dir, max(num_shards, read_shard_count(output_dir) or 1))

    def process_batch(uploads: DataFrame, batch_id: int) -> None:
        new_ids = _register_new_change_ids(
            uploads, storage.join(output_dir, "ids"), batch_id
        )
        # Split each (day, shard) into part files by size; the file count sets the number of tasks.
        n_parts = F.greatest(F.ceil(F.sum("n_bytes") / _PART_BYTES), F.lit(1)).alias(
            "n_parts"
        )
        part_counts = (
            assign_shards(new_ids, num_shards, "change_id")
            .groupBy("day", "shard")
            .agg(n_parts)
        )
        new_uploads = uploads.join(
            hint_by_size(new_ids.select("change_id")), "change_id", "left_semi"
        )
        partition_columns = ["day", "shard", "part"]
        records = (
            tag_keys(assign_shards(new_uploads, num_shards, "change_id"))
            .join(hint_by_size(part_counts), ["day", "shard"])
            .withColumn("part", F.pmod(F.xxhash64("change_id"), "n_parts"))
            .repartition(
                part_counts.agg(F.sum("n_parts")).first()[0] or 1, *partition_columns
            )
        )
        file_window = Window.partitionBy(partition_columns).orderBy(
            "record_key", "change_id"
        )
        is_duplicate = (
            F.lag("change_id").over(file_window).eqNullSafe(F.col("change_id"))
        )
        deduplicated = records.withColumn("is_repeat", is_duplicate).where(
            "not is_repeat"
        )
        relative_path = F.format_string(
            f"%s/%s.{batch_id:08d}", "day", shard_file_name()
        )
        relative_path = F.concat_ws("-", relative_path, F.nullifzero("part"))
        path = join_path(F.lit(storage.join(output_dir, "days")), relative_path)
        sorted_records = deduplicated.sortWithinPartitions(
            *partition_columns, "record_key", "change_id"
        )
        write_sequencefiles(sorted_records, path, output_dir, spanning=False)

    uploads = changes.where(is_upload()).select(
        "change_id",
        "uri",
        "content",
        utc_date("changed_at").cast("string").alias("day"),
    )
    return start_foreach_batch(uploads, process_batch, output_dir, trigger_interval)


def _register_new_change_ids(
    uploads: DataFrame, table_path: str, batch_id: int
) -> DataFrame:
    """Record the ids not seen in earlier batches and return their ``change_id, day, n_bytes``."""
    table_path = storage.to_spark_path(table_path)
    ids = checkpoint(
        uploads.select("change_id", "day", payload_size().alias("n_bytes")).distinct()
    )
    min_id, max_id = ids.agg(F.min("change_id"), F.max("change_id")).first()
    known_ids = uploads.sparkSession.read.schema(
        "change_id long, delivery long"
    ).parquet(table_path)
    # Ids mostly increase over time, so the range filter lets the scan skip most of the table.
    previous_ids = known_ids.where(
        (F.col("delivery") < batch_id) & F.col("change_id").between(min_id, max_id)
    )
    new_ids = checkpoint(ids.join(previous_ids, "change_id", "left_anti"))
    id_records = new_ids.select(
        "change_id", F.lit(batch_id).cast("long").alias("delivery")
    )
    id_records.sortWithinPartitions("change_id").write.mode("append").parquet(
        table_path
    )
    return new_ids


def read_packed_uploads(
    spark: SparkSession, output_dir: str, day_filter: Column | None = None
) -> DataFrame:
    """Read the output of ``pack_uploads`` as ``upload_day, shard, record_key, content``.

    ``day_filter`` is a predicate on ``upload_day``; files for other days are not opened.
    """
    return read_sequencefiles(
        _list_packed_files(spark, output_dir, day_filter), positions=False
    )


def merge_days(
    spark: SparkSession,
    output_dir: str,
    day_filter: Column | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compact each day's micro-batch files into a standard run with one file per shard.

    The run is published under the base path ``<output_dir>/merged/<day>``. If late uploads arrive,
    merging the day again publishes a newer run. The run records the largest shard count the stream
    has used. The micro-batch files are retained. Returns ``upload_day, base_path``.
    """
    output_dir = qualify_path(spark, output_dir)
    files = _list_packed_files(spark, output_dir, day_filter)
    base_path = join_path(F.lit(storage.join(output_dir, "merged")), "upload_day")
    files_with_run = files.withColumn("run", run_path_column(base_path, run_time))
    targets = checkpoint(
        files_with_run.select(
            "upload_day", base_path.alias("base_path"), "run"
        ).distinct()
    )
    with new_runs(
        targets.withColumn(
            "num_shards", F.lit(read_shard_count(output_dir)).cast("int")
        )
    ):
        sizes = files_with_run.withColumn("size", F.col("file_bytes"))
        write_runs(read_sequencefiles(files_with_run), "run", sizes=sizes)
    return targets.drop("run")


def _list_packed_files(
    spark: SparkSession, output_dir: str, day_filter: Column | None
) -> DataFrame:
    root = F.lit(storage.join(qualify_path(spark, output_dir), "days"))
    files = list_files(spark.range(1).select(root.alias("path")), recursive=True)
    packed_files = files.where(~is_hidden("path")).withColumns(
        {
            "upload_day": F.element_at(F.split("path", "/"), -2).cast("date"),
            "shard": file_name_shard(F.substring_index(basename("path"), ".", 1)),
        }
    )
    return packed_files if day_filter is None else packed_files.where(day_filter)
