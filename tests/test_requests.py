import fnmatch
from datetime import timedelta
from itertools import product

from pyspark.sql import functions as F

from blobpack.plans.requests import _pattern_candidates, pack_requests, resolve_inputs
from tests.support.compare import assert_rows_equal
from tests.support.fixtures import settings
from tests.support.inputs import (
    POINTER_FILENAME,
    RUN_NAME,
    RUN_TIME,
    make_blob_table,
    snapshot_files,
    table,
    write_files,
)
from tests.support.shards import shard_contents


def test_resolve_inputs_handles_files_directories_and_globs(spark):
    paths = ["/m/a", "/m/a/b", "/m/aba", "/m/a_a", "/m/_a", "/m/c/d"]
    manifests_df = table(spark, "manifest_files", [(path, "x") for path in paths])
    matches_by_input = {
        "/m/a": ["/m/a"],
        "/m/a/": ["/m/a/b"],
        "/m/c": ["/m/c/d"],
        "/m/*": ["/m/a", "/m/aba", "/m/a_a"],
        "/m/a*a": ["/m/aba", "/m/a_a"],
        "/m/*_*": ["/m/a_a"],
    }
    matches_by_input |= dict.fromkeys(["/m/_a", "/*/a", "/m/a?a", "", None], [None])
    requests_df = table(
        spark, "pack_requests", [(1, RUN_TIME, [*matches_by_input, "/m/a"])]
    )
    expected = [
        (i, path)
        for i, matches in enumerate(matches_by_input.values())
        for path in matches
    ]
    assert_rows_equal(
        resolve_inputs(requests_df, manifests_df).select("input_no", "manifest_path"),
        expected,
    )


def test_short_globs_agree_with_fnmatch_without_duplicates(spark):
    def generate_paths(alphabet, max_length):
        lengths = range(1, max_length + 1)
        return [
            "/m/" + "".join(name)
            for n in lengths
            for name in product(alphabet, repeat=n)
        ]

    names = generate_paths("ab", 3)
    patterns = [path for path in generate_paths("ab*", 4) if "*" in path]
    manifests_df = table(spark, "manifest_files", [(name, "x") for name in names])
    resolved_df = resolve_inputs(
        table(spark, "pack_requests", [(1, RUN_TIME, patterns)]), manifests_df
    )
    expected = [
        (i, n)
        for i, p in enumerate(patterns)
        for n in fnmatch.filter(names, p) or [None]
    ]
    assert_rows_equal(resolved_df.select("input_no", "manifest_path"), expected)


def test_infix_glob_candidates_are_limited_to_paths_containing_literal(spark):
    ids_df = spark.range(300)
    manifests_df = ids_df.selectExpr(
        "concat('/m/a-', id, '-b') as manifest_path", "'/m/' as folder"
    )
    inputs_df = ids_df.selectExpr("concat('/m/*-', id, '-*') as input")
    assert (
        _pattern_candidates(
            inputs_df.withColumn("pattern", F.col("input")), manifests_df
        ).count()
        == 300
    )


def test_long_literal_between_wildcards_must_match_in_full(spark):
    paths = [
        "/m/a-2025-01-01T10:00-é",
        "/m/a-2025-01-01T10:30-é",
        "/m/é-2025-01-01T10:00-a",
    ]
    manifests_df = table(spark, "manifest_files", [(path, "x") for path in paths])
    requests_df = table(
        spark, "pack_requests", [(1, RUN_TIME, ["/m/*2025-01-01T10:00*é*"])]
    )
    assert_rows_equal(
        resolve_inputs(requests_df, manifests_df).select("manifest_path"), [(paths[0],)]
    )


def test_only_successful_requests_write_output_and_rerun_is_idempotent(spark, tmp_path):
    later_time = RUN_TIME + timedelta(seconds=1)
    base = str(tmp_path / "base")
    rows = [
        (1, RUN_TIME, ["/bad"], 0, 1, base),
        (2, RUN_TIME, ["/good"], 0, 2, base + "/"),
        (3, RUN_TIME, ["/nowhere"], 0, 1, base),
        (0, later_time, ["/empty"], 0, 0, base),
        (4, later_time, ["/good", "/nowhere"], 0, 1, str(tmp_path / "other")),
        (5, later_time, ["/good"], -1, 1, str(tmp_path / "other")),
    ]
    requests_df = table(spark, "pack_requests", rows)
    store = make_blob_table(spark, {"a": b"1", "b": b"2"})
    bodies = {"/good": "b\na\na", "/bad": "a\nc", "/empty": ""}
    manifests_df = table(spark, "manifest_files", bodies.items())

    statuses_df = pack_requests(requests_df, manifests_df, store).select(
        "request_id", "status"
    )
    expected_statuses = ["done", "unreadable", "done", "exists", "no_input", "invalid"]
    assert_rows_equal(statuses_df, enumerate(expected_statuses))
    assert [path.name for path in tmp_path.iterdir()] == ["base"]
    assert (
        tmp_path / "base" / POINTER_FILENAME
    ).read_text() == f"{base}/IToSeq04032020050608"
    assert shard_contents(tmp_path / "base" / RUN_NAME) == {
        "n0-r-00000": [("a_r_0", b"1"), ("b_r_0", b"2")],
        "n1-r-00001": [("a_r_1", b"1")],
    }

    before = snapshot_files(tmp_path)
    assert (
        pack_requests(requests_df, manifests_df, store).where("status = 'done'").count()
        == 0
    )
    assert snapshot_files(tmp_path) == before


def test_request_resumes_only_its_own_unfinished_run(spark, tmp_path):
    write_files(tmp_path / "foreign" / RUN_NAME, {"n3-r-00003": b"stale"})
    bases = [str(tmp_path / name) for name in ("foreign", "own")]
    rows = [(n, RUN_TIME, ["/m"], 0, 1, base) for n, base in enumerate(bases)]
    requests_df = table(spark, "pack_requests", rows)
    manifest_rows = [("/m", "a")]
    args = (
        requests_df,
        table(spark, "manifest_files", manifest_rows),
        make_blob_table(spark, {"a": b"1"}),
    )
    before = snapshot_files(tmp_path / "foreign")
    for _ in range(2):
        statuses_df = pack_requests(*args).select("request_id", "status")
        assert_rows_equal(statuses_df, [(0, "exists"), (1, "done")])
        (tmp_path / "own" / RUN_NAME / "_SUCCESS").unlink()
    assert snapshot_files(tmp_path / "foreign") == before


def test_hot_directory_expansion_is_distributed_across_tasks(spark):
    manifests_df = table(
        spark, "manifest_files", [(f"/m/{n}", "x") for n in range(2000)]
    )
    requests_df = table(
        spark, "pack_requests", [(n, RUN_TIME, ["/m"]) for n in range(500)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        resolved_df = resolve_inputs(requests_df, manifests_df)
        partition_sizes = [
            n for _, n in resolved_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 350_000
