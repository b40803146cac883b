"""Concatenation of segments written by multiple tasks, and commit to the final output path.

HDFS concatenates files as a metadata-only operation. On other storage systems the segments are
copied in order, using one task per output file.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from itertools import chain

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from blobpack import hadoop, storage
from blobpack.sources.tasks import execute, map_files

_log = logging.getLogger(__name__)


def join_segments(
    spark: SparkSession, drafts_by_path: Mapping[str, Sequence[str]]
) -> None:
    """Concatenate and commit the temporary files for each output path.

    Each output's temporary files must be listed in order and share one staging directory.
    """
    if drafts_by_path:
        drafts = [_try_concat_files(drafts) for drafts in drafts_by_path.values()]
        files_table = pa.table({"path": list(drafts_by_path), "drafts": drafts})
        commit_temp_files(spark.createDataFrame(files_table))


def commit_temp_files(files_df: DataFrame) -> None:
    """Commit each row's temporary files (``drafts``) to its ``path`` by renaming or copying."""
    execute(map_files(files_df, _commit_file, ["path", "drafts"], "path string"))


def _try_concat_files(drafts: Sequence[str]) -> Sequence[str]:
    """Try a metadata-only HDFS concat, returning the merged path or else the original paths."""
    merged_path = storage.join(storage.parent(drafts[0]), uuid.uuid4().hex)
    if len(drafts) == 1 or not hadoop.is_on_hdfs(storage.to_spark_path(merged_path)):
        return drafts
    try:
        hadoop.concat_files(
            [storage.to_spark_path(temp_path) for temp_path in drafts],
            storage.to_spark_path(merged_path),
        )
    except (Py4JJavaError, PySparkException) as error:
        # HDFS can reject a concat, e.g. in encryption zones. It is atomic, so copying is safe.
        _log.warning(
            "copying %d segments that could not be spliced: %s", len(drafts), error
        )
        return drafts
    return [merged_path]


def _commit_file(path: str, drafts: list[str]) -> tuple[str]:
    if len(drafts) > 1:
        storage.write_chunks(
            path, chain.from_iterable(map(storage.read_chunks, drafts))
        )
    elif storage.exists(drafts[0]) or not storage.exists(path):
        # Skipped on retry if an earlier task attempt already renamed the file.
        storage.promote_temp_file(drafts[0], path)
    return (path,)
