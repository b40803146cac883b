"""Read trusted SequenceFiles into DataFrames. Corrupt or unsupported files raise an error.

Input files are rows of ``path`` and ``file_bytes``; other columns are passed through. Files may be
uncompressed or compressed with zlib or gzip. Large files are split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.sources.splits import Cutting, read_split_offsets, read_split_records


def read_sequencefiles(files: DataFrame, positions: bool = True) -> DataFrame:
    """Return ``pos, record_key, content`` for every record.

    Computing ``pos`` requires an extra pass to count the records in files with multiple splits.
    Pass ``positions=False`` to skip that pass and omit the column.
    """
    plan = Cutting.of(files)
    if positions and plan.cuts_a_file:
        needs_split = F.col("file_bytes") > plan.limit
        counted = plan.tallied_splits(files.where(needs_split), plain_only=False).drop(
            "tally"
        )
        splits = plan.splits(files.where(~needs_split)).unionByName(counted)
        return read_split_records(splits.repartition(plan.tasks))
    records = read_split_records(plan.splits(files))
    return records if positions else records.drop("pos")


def locate_records(files: DataFrame) -> DataFrame:
    """Return ``record_offset, record_key, payload_offset, n_bytes`` per uncompressed record."""
    return read_split_offsets(Cutting.of(files).splits(files))


def read_through_hadoop(spark: SparkSession, path: str) -> DataFrame:
    """Read ``record_key, content`` from a path or glob using Hadoop's SequenceFile reader.

    This is slower and provides no record positions, but supports every codec on the cluster.
    """
    pair_rdd = spark.sparkContext.sequenceFile(storage.to_spark_path(path))
    return spark.createDataFrame(pair_rdd, "record_key string, content binary")
