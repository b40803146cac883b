"""Tests for discovering base directories in storage and mirroring them."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from blobpack.plans.rewrite import compact
from blobpack.plans.sites import mirror_site, scan_site
from blobpack.sources.runs import claim_next_run
from tests.support.compare import assert_rows_equal
from tests.support.inputs import POINTER_FILENAME, snapshot_files, write_files
from tests.support.shards import header, record, shard_contents

INTACT_SHARD = header() + record("k", b"v")


@pytest.fixture
def site(spark, tmp_path):
    # The truncated shard and the non-UTF-8 pointer file are synthetic corruption cases.
    files = {
        "a [1]/IToSeq1/n0": INTACT_SHARD,
        "a [1]/IToSeq1/_SUCCESS": b"",
        "a [1]/IToSeq1/_num_shards": b"4",
        "a [1]/IToSeq1/IToSeq-nested/n0": INTACT_SHARD,
        f"a [1]/{POINTER_FILENAME}": f"{tmp_path}/site/a [1]/IToSeq1".encode(),
        "a [1]/inner/IToSeq2/_temporary/n0": INTACT_SHARD,
        "b/IToSeq3/n0": INTACT_SHARD[:-1],
        "b/IToSeq3/_SUCCESS": b"",
        f"b/{POINTER_FILENAME}": b"\xff",
    }
    write_files(tmp_path / "site", files)
    return scan_site(spark.createDataFrame([(f"{tmp_path}/site",)], ["path"]))


def test_site_tables_match_scanned_files(tmp_path, site):
    tables = site.write_tables(str(tmp_path / "tables"))
    root = f"{tmp_path}/site"
    expected_runs = [
        (0, f"{root}/a [1]/", "IToSeq1", 4, True),
        (1, f"{root}/a [1]/inner/", "IToSeq2", None, False),
        (2, f"{root}/b/", "IToSeq3", None, True),
    ]
    assert_rows_equal(tables["packed_runs"], expected_runs)
    assert_rows_equal(
        tables["run_pointers"].select("run_path"), [(f"{root}/a [1]/IToSeq1",), (None,)]
    )
    assert_rows_equal(tables["shard_records"], [(0, "n0", 0, "k", b"v")])
    assert_rows_equal(tables["bad_files"].drop("reason"), [(2, "n0")])


def test_mirror_copies_only_complete_runs_and_is_idempotent(tmp_path, site):
    skipped_df = mirror_site(site, mirror := str(tmp_path / "mirror"))
    snapshot = snapshot_files(mirror)
    base = f"{mirror}{tmp_path}/site/a [1]"
    assert {path: content for path, (_, content) in snapshot.items()} == {
        f"{base}/IToSeq1/n0": INTACT_SHARD,
        f"{base}/IToSeq1/_SUCCESS": b"",
        f"{base}/{POINTER_FILENAME}": f"{base}/IToSeq1".encode(),
    }
    reasons = [("unfinished",), ("n0 is not whole",), ("names no complete run",)]
    assert_rows_equal(skipped_df.select("reason"), reasons)
    mirror_site(site, mirror)
    assert snapshot_files(mirror) == snapshot


def test_future_dated_run_does_not_affect_next_run_name(tmp_path):
    (tmp_path / "IToSeq01012099000000").mkdir()
    run_timestamp = datetime.strptime(
        Path(claim_next_run(str(tmp_path))).name, "IToSeq%d%m%Y%H%M%S"
    )
    assert abs(run_timestamp.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=1
    )
