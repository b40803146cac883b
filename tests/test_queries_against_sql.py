"""Every query with reference SQL must match DuckDB's columns, types and rows exactly."""

import pytest

from blobpack.queries import (
    housekeeping,
)
from blobpack.queries.__main__ import main
from tests.support.compare import assert_matches_sql


def test_cli_writes_query_result_to_parquet(spark, data_dir, tmp_path):
    tables_dir = str(data_dir / "sf0.001")
    output_dir = str(tmp_path / "out")
    main(["run_diff", tables_dir, output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), housekeeping.RUN_DIFF_SQL, tables_dir
    )
