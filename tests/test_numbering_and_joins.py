import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blobpack import session
from blobpack.operators.joins import (
    asof_join,
    broadcast_if_small,
    size_aware_join,
    prefilter_by_keys,
    salted_join,
)
from blobpack.operators.numbering import (
    number_rows,
    number_rows_by_group,
    running_total,
)
from tests.support.compare import assert_rows_equal, get_executed_plan, collect_rows
from tests.support.fixtures import settings

pytestmark = pytest.mark.usefixtures("spread_out")

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 24}


def make_skewed_rows(n_rows=600):
    rng = random.Random(7)
    keys = ["hot"] * 12 + [None, None] + list("abcdefghij")
    return [
        (rng.choice(keys), n, rng.randrange(5)) for n in rng.sample(range(9999), n_rows)
    ]


def make_skewed_df(spark, n_rows=600):
    return spark.createDataFrame(
        make_skewed_rows(n_rows), "key string, n long, weight long"
    )


def get_max_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    expected = enumerate(sorted((n for _, n, _ in make_skewed_rows()), reverse=True))
    assert_rows_equal(
        number_rows(make_skewed_df(spark), [F.desc("n")]).select("seq", "n"), expected
    )


def test_row_numbers_are_unaffected_by_downstream_filter(spark):
    numbered_df = number_rows(spark.range(0, 1000, 10), ["id"])
    assert collect_rows(numbered_df.where("id = 730").select("seq")) == [(73,)]


def test_running_total_resets_per_group_including_null_key(spark):
    totals, expected = defaultdict(int), []
    for key, n, weight in sorted(make_skewed_rows(), key=lambda row: row[1]):
        expected.append((key, n, weight, totals[key]))
        totals[key] += weight
    assert_rows_equal(
        running_total(make_skewed_df(spark), "before", "weight", ["key"], ["n"]),
        expected,
    )


def test_skewed_group_is_numbered_across_multiple_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(
                number_rows_by_group(make_skewed_df(spark, 3000), ["key"], ["n"])
            )
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4)], "key string, v int"
    )
    expected_df = make_skewed_df(spark).join(lookup_df, "key", how)
    assert_rows_equal(
        salted_join(make_skewed_df(spark), lookup_df, ["key"], how),
        collect_rows(expected_df),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, v int")
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(
                make_skewed_df(spark, 3000).join(lookup_df, "key", "left")
            )
            > 0.45
        )
        assert (
            get_max_partition_fraction(
                salted_join(make_skewed_df(spark, 3000), lookup_df, ["key"], "left")
            )
            < 0.25
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_salted_join_distributes_small_input_with_high_fan_out(spark, broadcast_limit):
    left_df = spark.range(0, 200, numPartitions=1).withColumn(
        "key", F.col("id") - F.col("id")
    )
    right_df = spark.range(50).select((F.col("id") - F.col("id")).alias("key"))
    base_conf = {
        session.HOT_KEY_ROWS: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": True,
    }
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit, **base_conf}
    ):
        assert (
            get_max_partition_fraction(salted_join(left_df, right_df, ["key"], "left"))
            == 1
        )
        joined_df = salted_join(left_df, right_df, ["key"], "left", fan_out=50)
        assert joined_df.count() == 200 * 50
        assert get_max_partition_fraction(joined_df) < 0.5


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(make_skewed_df(spark), make_skewed_df(spark), ["key"], "full")


@pytest.mark.parametrize("limit, broadcasts", [(1_000_000, True), (1_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(spark, limit, broadcasts):
    auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    with settings(spark, {session.BROADCAST_BYTES: limit, **auto_broadcast_conf}):
        keys_df = broadcast_if_small(spark.range(500).toDF("n"))
        assert (
            "Broadcast" in get_executed_plan(make_skewed_df(spark).join(keys_df, "n"))
        ) is broadcasts


@pytest.mark.parametrize("limit, fits", [(1_000_000, True), (10, False)])
def test_broadcast_join_and_prefilter_apply_only_when_keys_fit_limit(
    spark, limit, fits
):
    df = make_skewed_df(spark)
    keys_df = spark.createDataFrame([("hot",), ("a",)], ["key"])
    matching_rows = [row for row in make_skewed_rows() if row[0] in ("hot", "a")]
    with settings(spark, {session.BROADCAST_BYTES: limit}):
        joined_df = size_aware_join(df, keys_df, ["key"])
        assert ("Broadcast" in get_executed_plan(joined_df)) is fits
        assert_rows_equal(joined_df, matching_rows)
        assert_rows_equal(
            prefilter_by_keys(df, keys_df, ["key"]),
            matching_rows if fits else make_skewed_rows(),
        )


def test_asof_join_returns_latest_value_at_or_before_timestamp(spark):
    rng = random.Random(3)
    right_rows = [
        (rng.choice(["hot", "hot", "a"]), rng.randrange(5, 40), n) for n in range(90)
    ]
    left_rows = [(key, n % 45, n) for key, n, _ in make_skewed_rows(300) if key]

    def get_latest_value(key, as_of):
        candidates = [
            (ts, value)
            for right_key, ts, value in right_rows
            if right_key == key and ts <= as_of
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key string, at long, n long"),
        spark.createDataFrame(right_rows, "key string, at long, value long"),
        ["key"],
        "at",
        "value",
    )
    assert_rows_equal(
        joined_df, [(key, ts, n, get_latest_value(key, ts)) for key, ts, n in left_rows]
    )
