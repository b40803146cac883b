"""Tests for packing under cluster settings, including misconfiguration and invalid arguments."""

import gzip

import pytest
from pyspark.sql import functions as F

from blobpack import session, storage, write_shards
from blobpack.sources import sequencefile_sink
from blobpack.sources.framing import DEFAULT_CODEC, GZIP_CODEC
from blobpack.sources.stores import LIVE
from tests.support.fixtures import settings
from tests.support.shards import read_with_hadoop, shard_contents


def test_endpoint_and_credentials_propagate_to_executor_client(spark):
    def get_client_options(location):
        return storage.resolve(location)[0].__reduce__()[1][0]

    # The endpoint and credentials are dummy values, and no request is sent.
    s3a_conf = {
        "endpoint": "s3.invalid",
        "endpoint.region": "eu-west-1",
        "access.key": "other",
    }
    s3a_conf |= {
        "bucket.photos.access.key": "made-up-id",
        "secret.key": "made-up-secret",
    }
    session.ship_library(spark)
    with settings(spark, {f"fs.s3a.{name}": value for name, value in s3a_conf.items()}):
        location = LIVE.locate(F.lit("s3a://photos/a"))
        (options,) = (
            spark.range(1)
            .select(F.udf(lambda x: str(get_client_options(x)))(location))
            .first()
        )
    assert all(
        value in options for value in ("s3.invalid", "made-up-id", "made-up-secret")
    )


def test_skips_segment_copy_when_store_does_not_support_concat(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(sequencefile_sink, "join_segments")
    records = spark.range(99).selectExpr(
        "0 shard", "string(id) record_key", "binary('x') content"
    )
    write_shards(records, str(tmp_path / "run"), even_shards=1)
    assert len(shard_contents(tmp_path / "run")["n0-r-00000"]) == 99


def test_sort_task_count_scales_with_table_size(spark, data_dir):
    tables = [
        spark.read.parquet(f"{data_dir}/{sf}/blobs.parquet")
        for sf in ("sf0.01", "sf0.1")
    ]
    with settings(spark, {session.TASK_BYTES: 20_000}):
        small_table_tasks, large_table_tasks = map(session.tasks_to_sort, tables)
    assert session.parallelism(spark) < small_table_tasks < large_table_tasks
