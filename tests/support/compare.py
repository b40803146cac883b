"""Helpers for comparing query results against DuckDB or a reference model."""

import hashlib
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(tables_dir) / f"{name}.parquet").to_pylist()


def get_size_and_md5(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.md5(content).hexdigest()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting lists to tuples and timestamps to naive UTC."""
    return [tuple(map(_normalize_value, row)) for row in df.collect()]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"extra: {extra[:3]!r:.600}, lacking: {missing[:3]!r:.600}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    with duckdb.connect() as conn:
        for table_path in Path(tables_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
        rows = expected.fetchall()
    assert rows, "the tables give this query nothing to do"
    assert_rows_equal(
        df, (tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_query_sql_params(modules: Iterable[ModuleType]) -> list:
    """Return pytest params pairing each ``NAME_SQL`` constant with its module's ``name`` function."""
    return [
        pytest.param(getattr(module, name), sql, id=name)
        for module in modules
        for constant, sql in vars(module).items()
        if (name := constant.removesuffix("_SQL").lower()) != constant.lower()
    ]
