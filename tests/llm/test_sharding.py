"""Test extendible hashing against a reference implementation that splits buckets recursively."""

import random

import pytest

from blobpack.llm import sharding
from blobpack.llm.sharding import Directory
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support.compare import assert_rows_equal, get_executed_plan


def make_corpus():
    rng = random.Random(18)
    rows = [(i, generate_text(rng, int(rng.paretovariate(1)) * 3)) for i in range(400)]
    return [
        *rows,
        *make_edge_case_rows(500),
        (None, None),
        (None, "no id"),
        *[(600, "again " * 20)] * 30,
    ]


def split(rows, max_bytes, shard=1):
    total_bytes = sum(n_bytes for _, _, n_bytes in rows)
    if total_bytes <= max_bytes or len({doc_hash for _, doc_hash, _ in rows}) == 1:
        return [(doc_id, shard, total_bytes) for doc_id, _, _ in rows]
    child_buckets = [
        [row for row in rows if row[1] >> 62 - shard.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return split(child_buckets[0], max_bytes, 2 * shard) + split(
        child_buckets[1], max_bytes, 2 * shard + 1
    )


@pytest.mark.parametrize("limit", [40, 2000, 10**9])
def test_only_oversized_buckets_are_split(spark, spread_out, limit):
    docs = table(spark, make_corpus())
    hashed_rows = docs.select(
        "doc_id", sharding._doc_hash(), sharding.text_size()
    ).collect()
    assigned_df = Directory.build(docs, limit).assign(docs)
    assert_rows_equal(
        assigned_df.select("row.doc_id", "shard", "shard_bytes"),
        split(hashed_rows, limit),
    )
    assert not any(
        node in get_executed_plan(assigned_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_writes_one_file_per_shard_with_all_columns(spark, tmp_path):
    docs = table(spark, make_corpus())
    directory = Directory.build(docs, 8000)
    written_df = directory.write(
        docs.selectExpr("*", "'old' as shard"), str(tmp_path / "shards")
    )
    assert_rows_equal(written_df.drop("shard"), map(tuple, docs.collect()))
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard={row.shard}" for row in directory.shards().collect()
    )


def test_handles_empty_table(spark, tmp_path):
    docs = table(spark, [])
    assert Directory.build(docs).write(docs, str(tmp_path / "shards")).isEmpty()
