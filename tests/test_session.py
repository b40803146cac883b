from types import SimpleNamespace

import pytest

from blobpack import session


def make_fake_session(master, conf):
    """Build a minimal SparkSession stub that records ``setCheckpointDir`` calls in ``chosen``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared"})
    assert session.work_folder(spark, "job").startswith("hdfs://nn/shared/job-")
    assert spark.chosen == ["hdfs://nn/shared"]


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_fake_session("yarn", {}))


def test_local_session_sets_checkpoint_dir_once(monkeypatch):
    monkeypatch.setattr(session, "default_location", lambda spark: ("", "/"))
    spark = make_fake_session("local[2]", {})
    assert (
        [session.shared_folder(spark)] == [session.shared_folder(spark)] == spark.chosen
    )


def test_paths_without_scheme_resolve_to_default_filesystem(monkeypatch):
    monkeypatch.setattr(
        session, "default_location", lambda _: ("hdfs://nn", "hdfs://nn/user/etl")
    )
    qualified = [
        session.qualify_path(None, path) for path in ["/a", "a", "file:/a", "s3a://b/a"]
    ]
    assert qualified == ["hdfs://nn/a", "hdfs://nn/user/etl/a", "file:/a", "s3a://b/a"]
