"""Tests for skewed file sizes on storage without concat: only a dominant file is written twice."""

from pathlib import Path

import pytest

from blobpack import write_shards
from blobpack.plans import imports, rewrite
from blobpack.sources import sequencefile_sink
from blobpack.sources.inspection import inspect_bodies
from blobpack.sources.shards import write_runs
from tests.support.compare import collect_rows
from tests.support.inputs import make_numbered_uris, table
from tests.support.shards import read_with_hadoop, shard_contents

SCHEMA = "shard int, record_key string, content binary"
UNEVEN = [30, 1, 25, 28, 20, 22]
DOMINATED = [5, 1, 400, 7, 9, 3]


@pytest.fixture
def joined(monkeypatch):
    """Record the names of the files that ``join_segments`` assembles from segments."""
    file_names = []
    original_join_segments = sequencefile_sink.join_segments

    def spy_on_join_segments(spark, segments_by_path):
        file_names.extend(Path(path).name for path in segments_by_path)
        original_join_segments(spark, segments_by_path)

    monkeypatch.setattr(sequencefile_sink, "join_segments", spy_on_join_segments)
    return file_names


def pairs(count):
    return [(f"k{n:03}", bytes([n % 256])) for n in range(count)]


def make_records_df(spark, counts):
    rows = [
        (shard, *pair) for shard, count in enumerate(counts) for pair in pairs(count)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def expected_shards(counts):
    return {
        f"n{shard}-r-{shard:05}": pairs(count) for shard, count in enumerate(counts)
    }


@pytest.mark.parametrize(
    "counts, spanning", [(UNEVEN, []), (DOMINATED, ["n2-r-00002"])]
)
def test_only_heavily_skewed_shard_is_written_in_segments(
    spark, tmp_path, joined, counts, spanning
):
    records = make_records_df(spark, counts)
    write_shards(records, str(tmp_path / "one"))
    write_runs(records.selectExpr("*", f"'{tmp_path}/many' run"), "run")
    assert shard_contents(tmp_path / "one") == expected_shards(counts)
    assert shard_contents(tmp_path / "many") == expected_shards(counts)
    assert joined == 2 * spanning


def test_empty_input_writes_no_shard_files(spark, tmp_path):
    write_shards(make_records_df(spark, []), str(tmp_path / "run"))
    assert not list(tmp_path.rglob("n*"))


def test_merged_files_are_written_once(spark, tmp_path, joined):
    write_shards(make_records_df(spark, UNEVEN), str(tmp_path / "run"))
    bodies = [
        (f"/{name}/f", (tmp_path / "run" / name).read_bytes())
        for name in expected_shards(UNEVEN)
    ]
    inspection = inspect_bodies(table(spark, "shard_files", bodies))
    merged_df, _ = imports.merge_folders(inspection, str(tmp_path / "out"))
    assert expected_shards(UNEVEN) == {
        folder.strip("/"): read_with_hadoop(spark, Path(path))
        for folder, path in collect_rows(merged_df.select("folder", "path"))
    }
    assert joined == []


def test_purged_files_are_written_once_and_reported_by_output_path(
    spark, tmp_path, joined
):
    file_names = ["a", "b", "c", "..", "long" * 99]
    indexed_keys = list(enumerate(["z", "gone_r_1", "a"]))
    records = table(
        spark,
        "shard_records",
        [
            (7, n, *pos_and_key, b"x")
            for n in file_names
            for pos_and_key in indexed_keys
        ],
    )
    report = rewrite.purge(
        records, make_numbered_uris(spark, ["gone"]), str(tmp_path / "out")
    )
    output_paths = [Path(path) for (path,) in collect_rows(report.select("copy_path"))]
    expected = {
        output_path.name: [("z", b"x"), ("a", b"x")] for output_path in output_paths
    }
    assert shard_contents(tmp_path / "out" / "7") == expected and len(expected) == len(
        file_names
    )
    assert joined == []
