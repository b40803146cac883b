from datetime import timedelta
from pathlib import Path

import pytest

from blobpack import LIVE, current_run
from blobpack.plans.resume import pack_resumable
from blobpack.session import FILE_TASKS, SPAN_SHARDS
from tests.support.fixtures import settings
from tests.support.inputs import (
    RUN_NAME,
    RUN_TIME,
    make_numbered_uris,
    snapshot_files,
    write_files,
)
from tests.support.shards import shard_contents

FILE_CONTENTS = {f"files/{n:02d}": bytes([n]) for n in range(24)}


@pytest.fixture
def resume(spark, tmp_path):
    def run_pack(
        base="base", run_time=RUN_TIME, num_shards=8, names=FILE_CONTENTS, **options
    ):
        entries_df = make_numbered_uris(spark, [str(tmp_path / name) for name in names])
        args = entries_df, LIVE, num_shards, str(tmp_path / base), run_time
        return pack_resumable(*args, order_by=["seq"], **options)

    return run_pack


def test_run_resumed_twice_matches_uninterrupted_run(spark, tmp_path, resume):
    write_files(tmp_path, FILE_CONTENTS)
    previous_run = resume(run_time=RUN_TIME - timedelta(days=1))
    run = resume(stop_before_shard=3)
    partial_snapshot = snapshot_files(run)
    assert len(shard_contents(run)) == 3
    resume(stop_before_shard=5)
    assert current_run(spark, str(tmp_path / "base")) == previous_run

    resume()
    assert partial_snapshot.items() <= snapshot_files(run).items()
    assert shard_contents(run) == shard_contents(previous_run)
    assert current_run(spark, str(tmp_path / "base")) == run


def test_mid_shard_failure_leaves_no_partial_file(spark, tmp_path, resume):
    *existing_names, missing_name = FILE_CONTENTS
    write_files(tmp_path, {name: FILE_CONTENTS[name] for name in existing_names})
    with pytest.raises(Exception, match=f"cannot read .*{missing_name}"):
        resume()
    assert "n7-r-00007" not in shard_contents(tmp_path / "base" / RUN_NAME)
    assert current_run(spark, str(tmp_path / "base")) is None

    write_files(tmp_path, {missing_name: FILE_CONTENTS[missing_name]})
    run, baseline_run = resume(), resume(base="other")
    assert shard_contents(run) == shard_contents(baseline_run)
    assert len(list(Path(run).iterdir())) == len(list(Path(baseline_run).iterdir()))


def test_resumed_run_uses_original_entries(tmp_path, resume):
    missing_name, *existing_names = FILE_CONTENTS
    write_files(tmp_path, {name: FILE_CONTENTS[name] for name in existing_names})
    baseline_run = resume(base="other", skip_unreadable=True)
    resume(skip_unreadable=True, stop_before_shard=3)

    write_files(
        tmp_path,
        {missing_name: b"uploaded meanwhile", "files/new": b"listed meanwhile"},
    )
    run = resume(skip_unreadable=True, names=["files/new", *FILE_CONTENTS])
    assert shard_contents(run) == shard_contents(baseline_run)


def test_restart_after_success_is_noop(tmp_path, resume):
    write_files(tmp_path, FILE_CONTENTS)
    resume()
    resume(run_time=RUN_TIME + timedelta(days=1))
    before = snapshot_files(tmp_path)
    resume()
    assert snapshot_files(tmp_path) == before


def test_resume_rejects_changed_arguments_and_unrelated_run_directory(tmp_path, resume):
    write_files(tmp_path, FILE_CONTENTS | {f"foreign/{RUN_NAME}/n0-r-00000": b""})
    resume(stop_before_shard=1)
    with pytest.raises(ValueError, match="cannot go on"):
        resume(num_shards=4)
    with pytest.raises(FileExistsError):
        resume(base="foreign")


@pytest.mark.parametrize("spanning", [False, True])
def test_failure_preserves_finished_shards_with_high_task_count(
    spark, tmp_path, resume, spanning
):
    names = [f"files/{n:02d}" for n in range(96)]
    write_files(tmp_path, dict.fromkeys(names[:-1], b"x"))
    with settings(spark, {FILE_TASKS: 200, SPAN_SHARDS: spanning}):
        with pytest.raises(Exception, match=f"cannot read .*{names[-1]}"):
            resume(num_shards=32, names=names)
    partial_snapshot = snapshot_files(run := tmp_path / "base" / RUN_NAME)
    assert len(shard_contents(run)) >= 24

    write_files(tmp_path, {names[-1]: b"x"})
    resume(num_shards=32, names=names)
    assert (
        partial_snapshot.items() <= snapshot_files(run).items()
        and len(shard_contents(run)) == 32
    )
