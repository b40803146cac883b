"""Fixtures for the Spark session and the input table directories used by query tests."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrame, SparkSession

from blobpack import session
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import assert_matches_sql
from tests.support.scrambled import write_fuzzed_tables

hypothesis_settings.register_profile(
    "steady", deadline=None, derandomize=True, database=None
)
hypothesis_settings.load_profile("steady")

_SEEDS = os.environ.get("TEST_SEEDS", "").split()

# Force small inputs through the large-scale code paths: range partitioning, salting, splits and threads.
DISTRIBUTED_CONF = {
    session.HOT_KEY_ROWS: 7,
    session.SPLIT_BYTES: 700,
    session.BROADCAST_BYTES: 0,
    session.IO_THREADS: 3,
    session.SPAN_SHARDS: True,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": 9000,
    "spark.sql.files.openCostInBytes": 1000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 11,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Allow two attempts per task so that tests can inject a task failure.
    spark_session = session.build_session(
        {
            "spark.master": "local[4,2]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "5",
            "spark.driver.memory": "4g",
            # Small jobs finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        }
    )
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    with settings(spark, DISTRIBUTED_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module", params=["regular", "awkward", *_SEEDS])
def tables(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the sample tables with default settings, then the edge cases with ``DISTRIBUTED_CONF``.

    Each seed in ``TEST_SEEDS`` adds a directory of fuzzed tables; odd seeds use ``DISTRIBUTED_CONF``.
    """
    if request.param == "regular":
        tables_dir = request.getfixturevalue("data_dir") / "sf0.01"
        distributed = False
    elif request.param == "awkward":
        tables_dir = request.getfixturevalue("awkward_dir")
        distributed = True
    else:
        seed = int(request.param)
        tables_dir = request.getfixturevalue("tmp_path_factory").mktemp("scrambled")
        distributed = seed % 2
        write_fuzzed_tables(tables_dir, seed)
    with settings(spark, DISTRIBUTED_CONF if distributed else {}):
        yield str(tables_dir)


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession, tables: str
) -> dict:
    """Compare the module's selected queries with their SQL and return completed futures by query.

    Queries run concurrently because a small job leaves most cores idle.
    """

    def compare(query: Callable[[SparkSession, str], DataFrame], sql: str) -> None:
        assert_matches_sql(query(spark, tables), sql, tables)

    sql_by_query = {
        test.callspec.params["query"]: test.callspec.params["sql"]
        for test in request.session.items
        if test.module is request.module and "comparisons" in test.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare, query, sql)
            for query, sql in sql_by_query.items()
        }
