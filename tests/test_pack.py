import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blobpack import LIVE, FileStore, current_run, write_shards
from blobpack.__main__ import main
from blobpack.operators.sharding import deal, route_shards, sort_shards
from blobpack.plans.quarantine import pack_with_quarantine, repair_run
from blobpack.plans.trees import pack_trees
from blobpack.sources.runs import claim_next_run, new_run, read_shard_count
from tests.support.compare import assert_rows_equal, get_executed_plan
from tests.support.inputs import (
    POINTER_FILENAME,
    RUN_TIME,
    make_numbered_uris,
    table,
    write_files,
    write_manifest,
)
from tests.support.shards import read_with_hadoop, shard_contents

LATER_RUN_TIME = RUN_TIME + timedelta(days=1)


@pytest.fixture
def manifest(tmp_path):
    return write_manifest(
        tmp_path / "list.txt", write_files(tmp_path, {"a": b"1", "b": b"2"})
    )


@pytest.fixture
def base(tmp_path):
    return tmp_path / "base"


@settings(max_examples=6)
@given(
    payloads=st.lists(st.binary(max_size=20), min_size=1, max_size=8),
    picks=st.lists(st.integers(0, 7), max_size=30),
    num_shards=st.integers(1, 9),
)
def test_round_robin_shards_are_balanced_sorted_and_complete(
    spark, tmp_path_factory, payloads, picks, num_shards
):
    folder = tmp_path_factory.mktemp("listing")
    paths = write_files(folder, {f"f{i}": data for i, data in enumerate(payloads)})
    entries = [
        (paths[index % len(paths)], payloads[index % len(paths)]) for index in picks
    ]
    records_df = deal(
        make_numbered_uris(spark, [path for path, _ in entries]), num_shards
    )
    write_shards(records_df, str(folder / "fetched-last"), LIVE, even_shards=num_shards)
    write_shards(LIVE.fetch(records_df), str(folder / "fetched-first"))

    expected = {
        f"n{s}-r-{s:05d}": sorted(
            (f"{path}_r_{s}", data) for path, data in entries[s::num_shards]
        )
        for s in range(min(num_shards, len(entries)))
    }
    for run in (folder / "fetched-last", folder / "fetched-first"):
        assert (shard_contents(run) if run.exists() else {}) == expected


def test_no_payload_is_shuffled(spark):
    records_df = deal(make_numbered_uris(spark, "abc"), 2)
    plan = get_executed_plan(
        LIVE.load(records_df, lambda df: sort_shards(route_shards(df, 2)))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("location") < plan.index("Sort") < plan.index("Exchange")
    assert "content" not in plan


def test_single_key_shard_write_is_distributed_across_tasks(spark, tmp_path):
    partition_sizes = []

    class SpyFileStore(FileStore):
        def load(self, entries, arrange):
            partition_sizes.extend(map(len, arrange(entries).rdd.glom().collect()))
            return super().load(entries, arrange)

    (path,) = write_files(tmp_path, {"placeholder": b"p"})
    write_shards(
        deal(make_numbered_uris(spark, [path] * 2000), 1),
        str(tmp_path / "run"),
        SpyFileStore(),
    )
    assert max(partition_sizes) < 700
    assert shard_contents(tmp_path / "run") == {
        "n0-r-00000": [(f"{path}_r_0", b"p")] * 2000
    }


def test_concurrent_writers_claim_distinct_runs(base):
    with ThreadPoolExecutor(16) as pool:
        claimed_runs = list(pool.map(claim_next_run, [str(base)] * 100))
    assert sorted(claimed_runs) == sorted(str(path) for path in base.iterdir())


def test_shared_pointer_always_references_finished_run_and_converges_to_latest(
    spark, base
):
    success_checks = []
    claim_barrier = threading.Barrier(12)

    def run_once(_):
        with new_run(spark, str(base)) as run:
            claim_barrier.wait(timeout=60)
        success_checks.append(
            (Path(current_run(spark, str(base))) / "_SUCCESS").exists()
        )
        return run

    with ThreadPoolExecutor(12) as pool:
        runs = list(pool.map(run_once, range(12)))
    assert success_checks == [True] * 12
    latest_run = max(
        runs, key=lambda run: (run[-10:-6], run[-12:-10], run[-14:-12], run[-6:])
    )
    assert current_run(spark, str(base)) == latest_run


def test_quarantine_preserves_shard_assignments(spark, tmp_path, base):
    a, b = write_files(tmp_path, {"a": b"1", "b": b"2"})
    entries_df = table(
        spark, "manifest_lines", [(1, 0, a), (1, 9, "/absent"), (2, 0, b)]
    )
    run = pack_with_quarantine(entries_df, LIVE, 3, str(base))
    assert set(shard_contents(run.path)) == {"n0-r-00000", "n2-r-00002"}
    quarantined_df = run.report.select(
        "manifest_id", "line_offset", "record_key", "reason"
    )
    assert_rows_equal(quarantined_df, [(1, 9, "/absent_r_1", "missing")])


def test_repaired_run_matches_run_with_no_missing_files(spark, tmp_path, base):
    lines = [(1, offset, str(tmp_path / name)) for offset, name in enumerate("dbcadcb")]
    entries_df = table(spark, "manifest_lines", lines)
    write_files(tmp_path, {"a": b"1", "d": b""})
    run = pack_with_quarantine(entries_df, LIVE, 3, str(base))
    for name, n_missing in [("b", 2), ("c", 0)]:
        write_files(tmp_path, {name: name.encode()})
        run = repair_run(spark, run.path, LIVE, str(base))
        assert run.report.count() == n_missing

    assert current_run(spark, str(base)) == run.path
    baseline_run = pack_with_quarantine(entries_df, LIVE, 3, str(tmp_path / "other"))
    assert shard_contents(run.path) == shard_contents(baseline_run.path)
    assert read_shard_count(run.path) == 3


def test_pack_trees_creates_one_run_per_directory_tree(spark, tmp_path):
    write_files(tmp_path, {"t1/_a": b"", "t1/x/y/.b": b"b", "t2/c": b"c"})
    rows = [(str(tmp_path / f"t{i}"), str(tmp_path / f"base{i}")) for i in (1, 2)]
    trees_df = spark.createDataFrame(rows, "root string, base string")
    pack_trees(trees_df, 1, RUN_TIME)

    runs = [(tmp_path / f"base{i}" / POINTER_FILENAME).read_text() for i in (1, 2)]
    assert list(map(shard_contents, runs)) == [
        {
            "n0-r-00000": [
                (f"{tmp_path}/t1/_a_r_0", b""),
                (f"{tmp_path}/t1/x/y/.b_r_0", b"b"),
            ]
        },
        {"n0-r-00000": [(f"{tmp_path}/t2/c_r_0", b"c")]},
    ]
    with pytest.raises(FileExistsError):
        pack_trees(trees_df, 1, RUN_TIME)


def test_cli_prints_run_path_and_exits_nonzero_on_missing_file(
    spark, tmp_path, manifest, capsys
):
    assert main([manifest, "2", "-1", str(tmp_path / "base")]) == 0
    assert list(shard_contents(capsys.readouterr().out.strip())) == ["n0-r-00000"]
    bad_manifest = write_manifest(tmp_path / "faulty.txt", ["/absent"])
    assert (
        main(["--concurrent", manifest, bad_manifest, "2", "2", str(tmp_path / "base")])
        == 3
    )
