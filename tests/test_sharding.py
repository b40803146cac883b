import random
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from blobpack.operators.balancing import balance_bytes, find_min_shards
from blobpack.operators.batching import batch_entries, batch_size, explode_batches
from blobpack.operators.capping import assign_capped_shards
from blobpack.operators.sharding import assign_shards, deal, route_shards, sort_shards
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.fixtures import settings
from tests.support.inputs import make_numbered_uris


@pytest.mark.parametrize("num_shards", [1, 0, -4])
def test_shard_count_is_clamped_to_at_least_one(spark, num_shards):
    assert (
        collect_rows(
            assign_shards(make_numbered_uris(spark, "abc"), num_shards).select("shard")
        )
        == [(0,)] * 3
    )
    assert batch_size(7, num_shards) == 8


def test_each_shard_gets_its_own_partition(spark):
    partitioned_df = route_shards(
        assign_shards(make_numbered_uris(spark, "abcdefghijklmnop"), 8), 8
    )
    assert_rows_equal(
        partitioned_df.select("shard", F.spark_partition_id()),
        [(s, s) for s in range(8)] * 2,
    )


@pytest.mark.parametrize("shard", [None, -1, 4])
def test_rejects_null_or_out_of_range_shard(spark, shard):
    with pytest.raises(Exception, match="not between 0 and 3"):
        route_shards(spark.createDataFrame([(0,), (shard,)], "shard int"), 4).collect()


def test_shards_are_sorted_by_utf8_bytes_of_tagged_key(spark):
    sorted_uris = [
        "B",
        "a.jpg",
        "a",
        "img10",
        "img2",
        "\N{FULLWIDTH TILDE}",
        "\U0001f600",
    ]
    records = sort_shards(
        route_shards(deal(make_numbered_uris(spark, reversed(sorted_uris)), 1), 1)
    )
    assert [row.uri for row in records.collect()] == sorted_uris


def test_batch_and_explode_round_trip(spark):
    batches = batch_entries(
        make_numbered_uris(spark, "gfedcba").repartition(3),
        approx_count=7,
        num_shards=3,
    )
    assert_rows_equal(
        batches, [(0, 3, tuple("gfe")), (1, 3, tuple("dcb")), (2, 1, ("a",))]
    )
    entries = explode_batches(batches.select("batch_id", "uris"))
    assert_rows_equal(
        entries, [(*divmod(i, 3), uri) for i, uri in enumerate("gfedcba")]
    )


def test_text_batch_splits_on_line_feeds_only(spark):
    text_df = spark.createDataFrame([("a\r\n\n b\n",)], "text string")
    assert collect_rows(explode_batches(text_df, "text")) == [(0, "a\r"), (1, " b")]


def test_rejects_negative_approx_count(spark):
    with pytest.raises(ValueError, match="negative"):
        batch_entries(make_numbered_uris(spark, "a"), approx_count=-1, num_shards=3)


def assign_shards_sequentially(sizes, max_bytes):
    shard, shard_bytes = 0, None
    for size in sizes:
        if shard_bytes is not None and shard_bytes + size > max_bytes:
            shard, shard_bytes = shard + 1, 0
        shard_bytes = (shard_bytes or 0) + size
        yield shard


@pytest.mark.parametrize(
    "sizes",
    [
        [0, 1, 7, 30, 99, 100, 101, 500],
        [7],
        [0],
        [0, 0, 0, 0, 0, 0, 0, 1],
        [0, 101],
        [50, 0],
    ],
    ids=str,
)
def test_capped_shards_are_independent_of_partition_boundaries(
    spark, spread_out, sizes
):
    rng, expected = random.Random(5), []
    for group, length in enumerate([1, 400, 2, 3, 90]):
        file_sizes = rng.choices(sizes, k=length)
        expected += zip(
            [group] * length,
            range(length),
            file_sizes,
            assign_shards_sequentially(file_sizes, 100),
        )
    entries = spark.createDataFrame(
        [row[:3] for row in expected], "g long, n long, n_bytes long"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        assert_rows_equal(assign_capped_shards(entries, 100, "g", ["n"]), expected)


def test_oversized_files_get_dedicated_shards(spark):
    sizes = [10**6, 50_000, *range(100, 400)]
    files = spark.createDataFrame(
        [(str(n), n) for n in sizes], "uri string, n_bytes long"
    )
    bytes_by_shard = Counter()
    for row in balance_bytes(files, 8).collect():
        bytes_by_shard[row.shard] += row.n_bytes
    assert [bytes_by_shard.pop(0), bytes_by_shard.pop(1)] == sizes[:2]
    assert max(bytes_by_shard.values()) <= 1.001 * min(bytes_by_shard.values())


@pytest.mark.parametrize(
    "sizes, limit",
    [
        ([5, 5, 5], 15),
        ([0, 0], 0),
        ([9, 0, 0, 0, 0, 0] * 20, 45),
        # No two of these files fit in one shard. The longer list needs several search passes.
        ([6] * 40, 11),
        ([6] * 160, 11),
    ],
)
def test_finds_minimum_shard_count_within_size_limit(spark, sizes, limit):
    min_shards = next(
        k for k in count(1) if all(sum(sizes[s::k]) <= limit for s in range(k))
    )
    entries = spark.createDataFrame(list(enumerate(sizes)), "seq long, n_bytes long")
    expected = [
        (min_shards, s, len(sizes[s::min_shards]), sum(sizes[s::min_shards]))
        for s in range(min_shards)
    ]
    assert_rows_equal(find_min_shards(entries, limit), expected)


def test_find_min_shards_rejects_file_above_size_limit(spark):
    with pytest.raises(ValueError, match="fits no shard"):
        find_min_shards(spark.createDataFrame([(0, 11)], "seq long, n_bytes long"), 10)
