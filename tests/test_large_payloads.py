"""Tests for payloads too large to fit in worker memory. All test data is synthetic."""

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blobpack import LIVE, BlobTable, Mirror, export_sequencefiles, read_current
from blobpack.functions.keys import uri_from_key
from blobpack.plans.layouts import pack_byte_balanced, pack_sorted_ranges
from blobpack.plans.quarantine import pack_with_quarantine
from blobpack.plans.rewrite import reshard
from blobpack.session import SPLIT_BYTES
from blobpack.sources import segments
from blobpack.sources.files import fetch_ranges, fetch_step, write_files_lazily
from blobpack.sources.framing import DEFAULT_CODEC, GZIP_CODEC, FormatError, Compression
from blobpack.sources.pieces import CHUNK_BYTES, TOTAL_SIZE_COLUMN, gather_pieces
from blobpack.sources.sequencefile_sink import COMPRESS
from blobpack.sources.sequencefile_source import read_through_hadoop
from blobpack.sources.shards import read_runs, read_shards
from blobpack.sources.stores import INLINE_CONTENT
from blobpack.streaming.pack_manifests import watch_manifests
from tests.support.fixtures import settings
from tests.support.memory import workers_grow_less_than

HUGE_PAYLOAD_BYTES = 160 << 20
CHUNK_BOUNDARY_SIZES = [
    0,
    1,
    *(n * CHUNK_BYTES + delta for n in (1, 2) for delta in (-4, -1, 0, 1)),
    2,
]


class PayloadFiles:
    """Test files written to disk, with their MD5 digests keyed by URI."""

    def __init__(self, spark, folder, contents):
        self.spark = spark
        self.folder = folder
        self.digests = {}
        (folder / "lists").mkdir()
        for index, content in enumerate(contents):
            path = folder / f"{index:02d}.bin"
            path.write_bytes(content)
            self.digests[str(path)] = hashlib.md5(content).hexdigest()
        self.manifest = str(folder / "lists" / "all.txt")
        Path(self.manifest).write_text("\n".join(self.digests))

    def entries(self):
        rows = [
            (0, i, uri, Path(uri).stat().st_size) for i, uri in enumerate(self.digests)
        ]
        return self.spark.createDataFrame(
            rows, ["manifest_id", "line_offset", "uri", "n_bytes"]
        )

    def table(self):
        """Return ``uri`` and ``content`` rows, adding the empty files that ``binaryFile`` skips."""
        binary_df = self.spark.read.format("binaryFile").load(list(self.digests))
        non_empty_df = binary_df.select(
            F.substring("path", 6, 1000).alias("uri"), "content"
        )
        empty_files_df = self.entries().where("n_bytes = 0").select("uri", F.lit(b""))
        return non_empty_df.union(empty_files_df)

    def assert_are(self, df, uri_col="uri"):
        actual = df.select(uri_col, F.md5("content")).collect()
        assert sorted(map(tuple, actual)) == sorted(self.digests.items())

    def assert_packed_in(self, base):
        self.assert_are(read_current(self.spark, str(base)), uri_from_key())


@pytest.fixture(scope="module")
def huge(spark, tmp_path_factory):
    content = (
        np.arange(HUGE_PAYLOAD_BYTES >> 12, dtype=np.uint32).repeat(1 << 10).tobytes()
    )
    return PayloadFiles(
        spark,
        tmp_path_factory.mktemp("huge"),
        [b"before", b"", content, b"x", b"after"],
    )


@pytest.fixture(scope="module")
def borderline(spark, tmp_path_factory):
    contents = map(random.Random(1).randbytes, CHUNK_BOUNDARY_SIZES)
    return PayloadFiles(spark, tmp_path_factory.mktemp("borderline"), contents)


def test_mirror_round_trips_huge_file_in_bounded_memory(huge, tmp_path):
    mirror = Mirror(str(tmp_path))
    with workers_grow_less_than(HUGE_PAYLOAD_BYTES):
        mirror.write(huge.table())
        huge.assert_are(mirror.fetch(huge.entries()))
        huge.assert_are(
            fetch_ranges(huge.entries(), mirror.locate(), F.lit(0), "n_bytes")
        )


def test_duplicate_large_file_entries_are_each_fetched_in_full(borderline, spread_out):
    duplicated_df = borderline.entries().union(borderline.entries())
    fetched = LIVE.fetch(duplicated_df).select("uri", F.md5("content")).collect()
    assert sorted(map(tuple, fetched)) == sorted(2 * list(borderline.digests.items()))


@pytest.mark.parametrize("change", [-1, 1])
def test_large_file_resized_during_fetch_raises_error_with_uri(spark, tmp_path, change):
    path = tmp_path / "file"
    path.write_bytes(bytes(2 * CHUNK_BYTES))
    batch = pa.record_batch({"location": [str(path)], "uri": ["listed.bin"]})
    ((_, chunks),) = fetch_step(spark, "location", "uri")([batch])
    path.write_bytes(bytes(2 * CHUNK_BYTES + change))
    with pytest.raises(OSError, match="cannot read listed.bin"):
        list(chunks)


def test_truncated_payload_raises_error():
    batch = pa.record_batch(
        {"content": [bytes(CHUNK_BYTES)], TOTAL_SIZE_COLUMN: [CHUNK_BYTES + 1]}
    )
    _, chunks = next(gather_pieces([batch]))
    with pytest.raises(OSError, match=f"expected {CHUNK_BYTES + 1} bytes"):
        list(chunks)


@pytest.fixture(
    params=[("RECORD", DEFAULT_CODEC), ("BLOCK", GZIP_CODEC)], ids=["record", "block"]
)
def compressing(request, spark):
    mode, codec = request.param
    with settings(
        spark, {COMPRESS: "true", f"{COMPRESS}.type": mode, f"{COMPRESS}.codec": codec}
    ):
        yield


def test_decompressing_large_payload_rejects_truncation_and_trailing_bytes():
    payload = random.Random(2).randbytes(CHUNK_BYTES) + bytes(3 * CHUNK_BYTES)
    compressed = Compression().pack(payload)
    assert Compression().unpack(compressed) == payload
    # These corruption cases are synthetic.
    for corrupted in (
        b"",
        compressed[:-1],
        compressed + b"x",
        compressed + bytes(2 * CHUNK_BYTES),
    ):
        with pytest.raises(FormatError):
            Compression().unpack(corrupted)


def test_manifest_stream_packs_huge_file_in_bounded_memory(spark, huge, tmp_path):
    with workers_grow_less_than(HUGE_PAYLOAD_BYTES):
        watch_manifests(
            spark, str(huge.folder / "lists"), 2, str(tmp_path)
        ).awaitTermination()
        huge.assert_packed_in(tmp_path)


def test_pack_with_quarantine_handles_huge_row_in_bounded_memory(huge, tmp_path):
    entries_df = huge.entries().drop("n_bytes")
    with workers_grow_less_than(HUGE_PAYLOAD_BYTES):
        pack_with_quarantine(entries_df, BlobTable(huge.table()), 2, str(tmp_path))
        huge.assert_packed_in(tmp_path)


@pytest.mark.parametrize("compressed", [False, True])
def test_export_preserves_order_and_duplicates_at_chunk_boundaries(
    spark, borderline, tmp_path, compressed
):
    duplicated_df = (
        borderline.table().union(borderline.table()).toDF("record_key", "content")
    )
    folder = str(tmp_path / "export")
    export_sequencefiles(
        duplicated_df.coalesce(1).sortWithinPartitions("record_key"), folder, compressed
    )
    actual = (
        read_through_hadoop(spark, folder)
        .select("record_key", F.md5("content"))
        .collect()
    )
    assert list(map(tuple, actual)) == sorted(2 * list(borderline.digests.items()))


def test_pack_sorted_ranges_handles_huge_row_in_bounded_memory(huge, tmp_path):
    with workers_grow_less_than(HUGE_PAYLOAD_BYTES):
        pack_sorted_ranges(huge.table(), INLINE_CONTENT, 2, str(tmp_path))
        huge.assert_packed_in(tmp_path)


def test_pack_byte_balanced_handles_huge_row_in_bounded_memory(huge, tmp_path):
    with workers_grow_less_than(HUGE_PAYLOAD_BYTES):
        pack_byte_balanced(huge.entries(), BlobTable(huge.table()), 2, str(tmp_path))
        huge.assert_packed_in(tmp_path)


def test_reshard_handles_huge_record_in_bounded_memory(spark, huge, tmp_path):
    location_cols = {
        "run_id": F.lit(1),
        "file_name": F.col("record_key"),
        "pos": F.lit(0),
    }
    records_df = huge.table().toDF("record_key", "content").withColumns(location_cols)
    runs_df = spark.createDataFrame([(1, True)], "run_id int, finished boolean")
    with workers_grow_less_than(HUGE_PAYLOAD_BYTES):
        resharded_df = reshard(records_df, runs_df, 2, str(tmp_path / "resharded"))
        huge.assert_are(
            read_runs(resharded_df.withColumnRenamed("run", "path")), uri_from_key()
        )


@pytest.mark.parametrize("watched", [False, True])
def test_huge_file_is_gzipped_in_bounded_memory(huge, tmp_path, watched):
    path = F.concat(F.lit(f"{tmp_path}/"), F.md5("uri"), F.lit(".gz"))
    with workers_grow_less_than(HUGE_PAYLOAD_BYTES):
        written = write_files_lazily(
            huge.table(), path, watched, gzip_by_name=True
        ).collect()
    decompressed = (
        (uri, gzip.decompress(Path(path).read_bytes())) for uri, path in written
    )
    assert {
        uri: hashlib.md5(content).hexdigest() for uri, content in decompressed
    } == huge.digests


def test_pack_sorted_ranges_uses_one_python_worker_per_task(
    borderline, tmp_path, monkeypatch, capsys
):
    original_execute = segments.execute
    monkeypatch.setattr(
        segments, "execute", lambda df: (df.explain(), original_execute(df))
    )
    run = pack_sorted_ranges(borderline.table(), INLINE_CONTENT, 2, str(tmp_path))
    stages = capsys.readouterr().out.split("Exchange")
    assert max(stage.count("MapInArrow") for stage in stages) == 1
    borderline.assert_are(read_through_hadoop(borderline.spark, run), "record_key")


def test_records_with_long_keys_are_read_in_small_batches(spark, tmp_path):
    n_records, folder = 4096, str(tmp_path / "export")
    key = F.lpad(
        F.col("id").cast("string"), HUGE_PAYLOAD_BYTES // n_records, "0"
    ).alias("record_key")
    records_df = spark.range(n_records, numPartitions=1).select(
        key, F.lit(b"x").alias("content")
    )
    export_sequencefiles(records_df, folder)
    with settings(spark, {SPLIT_BYTES: 2 * HUGE_PAYLOAD_BYTES}), workers_grow_less_than(
        HUGE_PAYLOAD_BYTES
    ):
        result_df = read_shards(spark, folder)
        actual = result_df.select(
            F.length("record_key"), F.right("record_key", F.lit(4))
        ).collect()
    assert actual == [
        (HUGE_PAYLOAD_BYTES // n_records, f"{index:04d}") for index in range(n_records)
    ]
