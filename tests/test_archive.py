"""Tests for the files written by jobs on packed runs. Their rows are tested separately against SQL."""

from pathlib import Path

from pyspark.sql import functions as F

from blobpack import Mirror, current_run, read_shards
from blobpack.plans import catalog, incremental, layouts, preflight, restore, rewrite
from blobpack.sources.runs import read_report
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.inputs import (
    POINTER_FILENAME,
    RUN_NAME,
    RUN_TIME,
    make_blob_table,
    make_numbered_uris,
    snapshot_files,
    table,
    write_files,
)
from tests.support.shards import shard_contents

# The older run name sorts after the newer one lexicographically.
OLD = "IToSeq31122019000000"
NEW = "IToSeq01012020000000"


def test_incremental_pack_leaves_no_unarchived_files(spark, tmp_path):
    blobs = table(
        spark,
        "blobs",
        [("same", b"1"), ("changed", b"2"), ("new", b""), ("other", b"")],
    )
    record_rows = [(1, "f", 0, "same_r_0", b"1"), (1, "f", 1, "changed", b"")]
    records = table(spark, "shard_records", record_rows)
    runs = table(
        spark, "packed_runs", [(1, "/b/", OLD, 1, True), (2, "/b/", NEW, 1, True)]
    )
    entries = make_numbered_uris(spark, ["same", "changed", "new", "new", "absent"])

    run = incremental.pack_incremental(entries, blobs, records, runs, 2, str(tmp_path))
    assert_rows_equal(run.report, [("changed_r_0", "changed"), ("new_r_1", "new")])
    records = records.unionByName(
        read_shards(spark, run.path).withColumn("run_id", F.lit(2))
    )
    assert incremental.find_unarchived_files(entries, blobs, records, runs).count() == 0


def test_compaction_publishes_latest_record_per_uri(spark, tmp_path):
    base = f"{tmp_path}/b/"
    empty_base = f"{tmp_path}/bare/"
    run_rows = [
        (1, base, NEW, 1, True),
        (2, base, OLD, 5, True),
        (3, empty_base, OLD, 1, True),
    ]
    record_rows = [
        (2, "f", 0, "a_r_4", b"old"),
        (2, "f", 1, "b_r_4", b"only"),
        (1, "f", 0, "a", b"new"),
    ]
    records = table(spark, "shard_records", record_rows)
    runs = table(spark, "packed_runs", run_rows)
    rewrite.compact(records, runs, RUN_TIME)

    assert [path.name for path in tmp_path.iterdir()] == ["b"]
    assert current_run(spark, base) == base + RUN_NAME
    expected = [("a_r_0", b"new"), ("b_r_0", b"only")]
    assert shard_contents(base + RUN_NAME) == {"n0-r-00000": expected}


def test_purge_rewrites_only_affected_files_and_preserves_order(spark, tmp_path):
    keys_by_file = {
        "mixed": ["z", "gone_r_1", "a"],
        "emptied": ["gone_r_2"],
        "clean": ["b"],
    }
    rows = [
        (7, name, *indexed_key, b"x")
        for name, keys in keys_by_file.items()
        for indexed_key in enumerate(keys)
    ]
    rewrite.purge(
        table(spark, "shard_records", rows),
        make_numbered_uris(spark, ["gone"]),
        f"{tmp_path}/out",
    )
    assert shard_contents(tmp_path / "out" / "7") == {
        "mixed": [("z", b"x"), ("a", b"x")]
    }


def test_unpack_rejects_path_traversal_and_empty_file_names(spark, tmp_path):
    keys = ["/a_r_0", "/a/b_r_0", "/../../x_r_0", "/d/_r_0", "_r_0"]
    records = table(
        spark,
        "shard_records",
        [(1, "f", *indexed_key, b"") for indexed_key in enumerate(keys)],
    )
    mirror = Mirror(str(tmp_path / "restored"))
    runs = table(spark, "packed_runs", [(1, "/", OLD, 1, True)])
    outcomes = restore.unpack(records, runs, mirror)

    assert_rows_equal(
        outcomes.where("status = 'restored'").select("uri"), [("/a",), ("/a/b",)]
    )
    indexed_paths = [
        path for (path,) in collect_rows(mirror.index(spark).select("path"))
    ]
    assert sorted(indexed_paths) == sorted(
        snapshot_files(tmp_path / "restored" / "files")
    )
    assert len(indexed_paths) == 2


def test_export_overwrites_previous_export(spark, tmp_path):
    runs = table(
        spark, "packed_runs", [(1, "/b/", OLD, 1, True), (2, "/b/", NEW, 1, True)]
    )
    record_rows = [(1, "f", 0, "a_r_0", b"1"), (2, "f", 0, "b_r_0", b"2")]
    records = table(spark, "shard_records", record_rows)
    for run_name in (OLD, NEW):
        pointers = table(
            spark, "run_pointers", [("/b/", "/b/" + run_name), ("/c/", "/b/" + OLD)]
        )
        restore.export_current_runs(records, runs, pointers, str(tmp_path))

    exported = restore.exported_files(spark, str(tmp_path)).read()
    assert_rows_equal(exported, [("/b/", 2, "f", 0, "b", b"2")])
    unresolved = restore.unfollowed_pointers(spark, str(tmp_path)).read()
    assert_rows_equal(unresolved, [("/c/", "/b/" + OLD, "no such run")])


def test_repair_writes_only_repairable_pointers(spark, tmp_path):
    targets = {
        "ok": f"{tmp_path}/ok/{NEW}",
        "stale": f"{tmp_path}/stale/{OLD}",
        "hopeless": "?",
    }
    write_files(
        tmp_path,
        {
            f"{base}/{POINTER_FILENAME}": target.encode()
            for base, target in targets.items()
        },
    )
    pointers = table(
        spark, "run_pointers", [(f"{tmp_path}/{b}/", t) for b, t in targets.items()]
    )
    run_locations = [
        (f"{tmp_path}/{b}/", run)
        for b in ("ok", "stale", "absent")
        for run in (OLD, NEW)
    ]
    runs = table(
        spark,
        "packed_runs",
        [(i, *location, 1, True) for i, location in enumerate(run_locations)],
    )

    before = snapshot_files(tmp_path)
    catalog.repair_pointers(pointers, runs)
    written = {
        path: state[1]
        for path, state in snapshot_files(tmp_path).items() - before.items()
    }
    assert written == {
        f"{tmp_path}/{base}/{POINTER_FILENAME}": f"{tmp_path}/{base}/{NEW}".encode()
        for base in ("stale", "absent")
    }


def test_preflight_reports_invalid_manifest_lines(spark, tmp_path):
    uris = ["a", "", None, "locked", "\ta ", "A"]
    lines = table(spark, "manifest_lines", [(1, *line) for line in enumerate(uris)])
    store = make_blob_table(spark, {"a": b"1", "locked": None})
    preflight.check_manifests(lines, store, str(tmp_path / "problems"))
    expected = [
        (1, 3, "locked", "unreadable"),
        (1, 4, "\ta ", "padded"),
        (1, 5, "A", "missing"),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "problems")), expected)


def test_size_capped_pack_writes_one_directory_per_manifest(spark, tmp_path):
    store = make_blob_table(spark, {"b": b"22", "a": b"1", "huge": b"4444"})
    manifest_rows = [(5, 0, "b"), (5, 1, "a"), (5, 2, "huge"), (5, 3, "a"), (6, 0, "a")]
    entries = store.readable(table(spark, "manifest_lines", manifest_rows))
    layouts.pack_size_capped(entries, store, 3, str(tmp_path / "out"))
    assert shard_contents(tmp_path / "out" / "5") == {
        "n0-r-00000": [("a_r_0", b"1"), ("b_r_0", b"22")],
        "n1-r-00001": [("huge_r_1", b"4444")],
        "n2-r-00002": [("a_r_2", b"1")],
    }
    assert shard_contents(tmp_path / "out" / "6") == {"n0-r-00000": [("a_r_0", b"1")]}


def test_key_range_lookup_prunes_shards(spark, tmp_path):
    store = make_blob_table(spark, {uri: uri.encode() for uri in "bcefhi"})
    run = layouts.pack_sorted_ranges(
        make_numbered_uris(spark, "bcefhi"), store, 3, str(tmp_path)
    )
    ranges = read_report(spark, run, layouts.KEY_RANGES).select(
        "shard", "first_key", "last_key"
    )
    assert_rows_equal(ranges, [(0, "b", "c"), (1, "e", "f"), (2, "h", "i")])

    # Deliberately corrupt this shard so that any lookup that opens it fails.
    Path(run, "n1-r-00001").write_bytes(b"ruined")
    matches = layouts.find_in_ranges(make_numbered_uris(spark, "accdghz"), run)
    assert_rows_equal(matches.select("uri", "content"), [("c", b"c"), ("h", b"h")])
