import errno
import gzip
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from blobpack import LIVE, BlobTable, Mirror, hadoop, storage
from blobpack.sources import files
from blobpack.sources.tables import write_table
from tests.support import awkward
from tests.support.compare import assert_rows_equal, get_executed_plan, collect_rows
from tests.support.inputs import (
    make_blob_table,
    make_numbered_uris,
    snapshot_files,
    table,
    write_files,
)

FILE_CONTENTS = {
    "empty.bin": b"",
    "_u.bin": b"underscore",
    ".d.bin": b"dot",
    "x[1].bin": b"brackets",
    "x1.bin": b"no brackets",
    "a b": b"space",
    "a%20b": b"escape",
    "a#b?c": b"marks",
    "packed.gz": gzip.compress(b"stays compressed"),
    "folder/all-bytes": bytes(range(256)),
}


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_fetch_treats_file_names_literally(spark, spread_out, tmp_path, prefix):
    uris = [prefix + path for path in write_files(tmp_path, FILE_CONTENTS)] * 3
    fetched_df = LIVE.fetch(make_numbered_uris(spark, uris))
    assert_rows_equal(
        fetched_df.select("uri", "content"), zip(uris, list(FILE_CONTENTS.values()) * 3)
    )


def test_relative_uri_resolves_against_working_directory(spark):
    (resolved_row,) = collect_rows(
        make_numbered_uris(spark, ["a/b"]).select(LIVE.locate())
    )
    assert resolved_row == (str(Path.cwd() / "a/b"),)


def test_missing_or_invalid_path_returns_null_unless_strict(spark, tmp_path):
    write_files(tmp_path, FILE_CONTENTS)
    names = [
        "absent",
        "folder",
        "x*.bin",
        "x1.bin/below",
        "X1.BIN",
        "n" * 100_000,
        "a\0b",
    ]
    entries = make_numbered_uris(
        spark, [f"{tmp_path}/{name}" for name in names] + ["nowhere://host/x"]
    )
    assert_rows_equal(
        LIVE.fetch(entries, strict=False).select("content"), [(None,)] * 8
    )
    assert_rows_equal(
        LIVE.measure(entries).select("found", "n_bytes"), [(False, None)] * 8
    )
    with pytest.raises(Exception, match=f"cannot read {tmp_path}/absent"):
        LIVE.fetch(entries.where("seq = 0")).collect()


def test_timeout_is_not_treated_as_missing_file(monkeypatch):
    def raise_timeout(location):
        raise OSError(errno.ETIMEDOUT, "timed out")

    monkeypatch.setattr(storage, "read_bytes", raise_timeout)
    monkeypatch.setattr(storage, "info", raise_timeout)
    with pytest.raises(OSError, match="timed out"):
        files._fetch(False, "/remote/file", "/remote/file")


@pytest.mark.parametrize("sparse", [False, True])
def test_blob_table_distinguishes_missing_from_unreadable(spark, sparse):
    store = BlobTable(
        table(spark, "blobs", [("a", b"12"), ("b", None), ("d", b"")]), sparse
    )
    sizes_df = store.measure(make_numbered_uris(spark, "abc")).select(
        "uri", "found", "n_bytes"
    )
    assert_rows_equal(sizes_df, [("a", True, 2), ("b", True, None), ("c", False, None)])


def test_blob_table_load_error_includes_unreadable_uri(spark):
    with pytest.raises(Exception, match="cannot read b"):
        make_blob_table(spark, {"a": b"1", "b": None}).load(
            make_numbered_uris(spark, "ab"), lambda df: df
        ).collect()


def test_mirror_maps_uris_to_distinct_paths_under_root(spark, tmp_path):
    uris = awkward.LISTABLE_URIS + awkward.UNLISTABLE_URIS
    contents = [(uri, str(i).encode()) for i, uri in enumerate(uris)]
    mirror = Mirror(str(tmp_path / "deep" / "down" / "mirror"))
    mirror.write(table(spark, "blobs", contents))

    assert_rows_equal(
        mirror.fetch(make_numbered_uris(spark, uris)).select("uri", "content"), contents
    )
    assert all(path.startswith(mirror.root + "/") for path in snapshot_files(tmp_path))
    index = mirror.index(spark)
    assert_rows_equal(
        mirror.identify(index.select("path")).select("uri", "path"), collect_rows(index)
    )


def test_unindexed_mirror_file_uses_its_path_as_uri(spark, tmp_path):
    mirror = Mirror(str(tmp_path))
    mirror.write(table(spark, "blobs", [("/a.tar.gz", b"")]))
    (unindexed_path,) = write_files(tmp_path / "files", {"stray": b""})
    root = spark.createDataFrame([(str(tmp_path / "files"),)], "path string")
    identified_df = mirror.identify(files.list_files(root, recursive=True))
    assert_rows_equal(identified_df.select("uri"), [("/a.tar.gz",), (unindexed_path,)])


def test_hot_key_payload_is_shuffled_once(spark, spread_out):
    store = make_blob_table(spark, {"hot": b"h", "twice": b"t", "once": b"o"})
    shuffled_rows = []

    def capture_shuffle_input(df):
        shuffled_rows.extend(collect_rows(df.select("content")))
        return df

    uris = ["hot"] * 9000 + ["twice", "once", "twice"]
    loaded_df = store.load(
        make_numbered_uris(spark, uris).select("uri"), capture_shuffle_input
    )
    assert sorted(shuffled_rows) == [(b"h",), (b"o",), (b"t",)]
    assert_rows_equal(loaded_df, [(uri, uri[0].encode()) for uri in uris])


@pytest.mark.parametrize("n_copies, broadcasts", [(10, True), (1000, False)])
def test_blob_table_broadcast_depends_on_uncompressed_size(
    spark, tmp_path, n_copies, broadcasts
):
    blobs_df = spark.range(n_copies).select(
        F.col("id").cast("string"), F.lit(bytes(100_000))
    )
    store = BlobTable(
        write_table(blobs_df.toDF("uri", "content"), str(tmp_path / "tiny-on-disk"))
    )
    assert (
        "Broadcast" in get_executed_plan(store.fetch(make_numbered_uris(spark, "12")))
    ) is broadcasts


def test_fetch_ranges_reads_in_any_order_and_raises_past_eof(spark, tmp_path):
    a, b = write_files(tmp_path, {"a": b"01234", "b": b"xyz"})
    ranges = [(a, 3, 2), (None, None, None), (a, 0, 1), (b, 3, 0), (a, 1, 1), (b, 2, 2)]
    ranges_df = spark.createDataFrame(ranges, "path string, at long, n long").coalesce(
        1
    )
    fetched_df = files.fetch_ranges(ranges_df.limit(5), "path", "at", "n")
    assert [row.content for row in fetched_df.collect()] == [
        b"34",
        None,
        b"0",
        b"",
        b"1",
    ]
    with pytest.raises(Exception, match="shorter than its index says"):
        files.fetch_ranges(ranges_df, "path", "at", "n").collect()


def test_hadoop_only_scheme_uses_hadoop_client(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {"a b": b"1"})
    requested_filesystems = []

    def make_fake_client(host, port, extra_conf):
        requested_filesystems.append(extra_conf["fs.defaultFS"])
        return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())

    monkeypatch.setattr(fs, "HadoopFileSystem", make_fake_client)
    assert storage.read_bytes("webhdfs://edge.example:9870/a b") == b"1"
    assert requested_filesystems == ["webhdfs://edge.example:9870"]


def test_late_partial_write_does_not_truncate_complete_file(tmp_path):
    path = tmp_path / "new" / "file"
    storage.write_new(str(path), b"whole")
    storage.write_new(str(path), b"wh")
    assert path.read_bytes() == b"whole"


def test_recursive_listing_finds_all_files_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_NAMES_PER_VISIT", 2)
    contents = {f"{a}/{b}/_c/.{a}{b}": bytes(b) for a in range(3) for b in range(3)} | {
        "top": b""
    }
    paths = write_files(tmp_path, contents)
    (tmp_path / "0" / "loop").symlink_to(tmp_path)
    roots = spark.createDataFrame([("t", str(tmp_path))], "tree string, path string")
    expected = [("t", path, len(data)) for path, data in zip(paths, contents.values())]
    assert_rows_equal(files.list_files(roots, recursive=True), expected)


def test_failed_write_preserves_existing_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("disk full")

    (path,) = write_files(tmp_path, {"pointer": b"old"})
    before = snapshot_files(tmp_path)
    with pytest.raises(OSError, match="disk full"):
        storage.write_chunks(path, yield_chunk_then_fail())
    assert snapshot_files(tmp_path) == before


def test_hadoop_replaces_file_atomically(spark, tmp_path, monkeypatch):
    # Hadoop's local filesystem stands in for HDFS.
    monkeypatch.setattr(hadoop, "_SCHEMES", ("file:",))
    for payload in (b"first", b"second"):
        storage.write_bytes(f"file:{tmp_path}/a b%20/pointer", payload)
        assert [content for _, content in snapshot_files(tmp_path).values()] == [
            payload
        ]
