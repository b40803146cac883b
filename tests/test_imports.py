from pathlib import Path

import pytest

from blobpack.plans import imports
from blobpack.sources.inspection import inspect_bodies
from tests.support import awkward, shards
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.inputs import table

PARSED_SHARDS = {
    path: shards.parse_shard(body) for path, body in awkward.shard_files().items()
}
DAMAGED_SHARD_ROWS = [
    (path,) for path, shard in PARSED_SHARDS.items() if shard.status != "intact"
]


@pytest.fixture
def inspection(spark):
    return inspect_bodies(table(spark, "shard_files", awkward.shard_files().items()))


def test_import_stores_payloads_and_reports_rejection_reasons(inspection, tmp_path):
    records_df, rejected_df = imports.import_records(inspection, str(tmp_path))
    expected = [
        (path, pos, *pair)
        for path, shard in PARSED_SHARDS.items()
        if shard.status == "intact"
        for pos, pair in enumerate(shard.pairs())
    ]
    assert_rows_equal(records_df, expected)
    assert_rows_equal(
        rejected_df.where("reason <> ''").select("file_path"), DAMAGED_SHARD_ROWS
    )


def test_salvage_writes_valid_file_for_each_damaged_file(spark, inspection, tmp_path):
    report_df = imports.salvage(inspection, str(tmp_path / "out"))
    salvaged = dict(collect_rows(report_df.select("file_path", "salvaged_to").dropna()))
    assert set(salvaged) == {
        path for path, shard in PARSED_SHARDS.items() if shard.status == "damaged"
    }
    for path, target in salvaged.items():
        assert shards.parse_shard(Path(target).read_bytes()).status == "intact"
        assert (
            shards.read_with_hadoop(spark, Path(target)) == PARSED_SHARDS[path].pairs()
        )


def test_merged_files_are_compressed_and_readable_by_hadoop(
    spark, inspection, tmp_path
):
    merged_df, skipped_df = imports.merge_folders(inspection, str(tmp_path / "out"))
    assert_rows_equal(skipped_df.select("file_path"), DAMAGED_SHARD_ROWS)
    targets = dict(collect_rows(merged_df.select("folder", "path")))
    assert set(targets) == {"/i/a/", "/i/a/b/", ""}

    sources = sorted(
        path for path in PARSED_SHARDS if path.rpartition("/")[0] == "/i/a"
    )
    expected = sorted(
        (pair for s in sources for pair in PARSED_SHARDS[s].pairs()), key=lambda p: p[0]
    )
    assert shards.read_with_hadoop(spark, Path(targets["/i/a/"])) == expected
    assert Path(targets["/i/a/"]).stat().st_size < sum(
        len(payload) for _, payload in expected
    )
