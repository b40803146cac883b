import io
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from blobpack import hadoop
from blobpack.operators.sharding import repartition_sorted
from blobpack.sources import framing
from blobpack.sources.inspection import inspect_files
from blobpack.sources.sequencefile_sink import export_sequencefiles, write_sequencefiles
from blobpack.sources.sequencefile_source import read_through_hadoop
from blobpack.sources.shards import list_shards, read_shards
from tests.support import awkward, shards
from tests.support.compare import assert_rows_equal, get_executed_plan, collect_rows
from tests.support.inputs import snapshot_files, write_files

SCHEMA = "record_key string, content binary"
COMPRESSIONS = [None] + [
    framing.Compression(codec, in_blocks)
    for codec in (framing.DEFAULT_CODEC, framing.GZIP_CODEC)
    for in_blocks in (False, True)
]
PAIRS_STRATEGY = st.lists(
    st.tuples(st.text(max_size=200), st.binary(max_size=40)), max_size=5
)


def make_sample_pairs():
    rng = random.Random(2)
    pairs = [(f"key{n:04d}", rng.randbytes(rng.randrange(2000))) for n in range(400)]
    long_keys = [("k" * length, b"") for length in (0, 127, 128, 256, 60_000)]
    return sorted([*pairs, *long_keys, ("\U0001f600", bytes(range(256)))])


def collect_in_file_order(records):
    return [(row.record_key, row.content) for row in records.orderBy("pos").collect()]


def to_arrow_columns(pairs):
    return [pa.array([pair[i] for pair in pairs], pa.binary()) for i in (0, 1)]


@given(PAIRS_STRATEGY)
def test_record_encoding_matches_reference_encoder(pairs):
    sliced = (column[1:] for column in to_arrow_columns([("left out", b"x"), *pairs]))
    (encoded,) = framing.encode_records(*sliced, [0, len(pairs)])
    assert bytes(encoded) == b"".join(shards.record(*pair) for pair in pairs)


@given(
    st.lists(PAIRS_STRATEGY, max_size=4),
    st.sampled_from(COMPRESSIONS),
    st.integers(1, 300),
)
def test_splits_of_any_size_cover_each_record_once(blocks, compression, split_size):
    bounds = [0, *accumulate(map(len, blocks))]
    encoded = framing.encode_records(
        *to_arrow_columns(sum(blocks, [])), bounds, compression
    )
    body = shards.SYNC_MARKER.join(
        [framing.encode_header(shards.SYNC_HASH, compression), *encoded]
    )
    starts = range(0, len(body), split_size)
    scanners = (
        framing.RecordScanner(io.BytesIO(body), len(body), start, start + split_size)
        for start in starts
    )
    assert [record[2:] for scanner in scanners for record in scanner] == sum(blocks, [])


@given(
    stretches=st.lists(PAIRS_STRATEGY, min_size=1, max_size=4),
    offset=st.integers(0, 400),
    noise=st.binary(max_size=30),
    data=st.data(),
)
def test_scanner_recovers_same_records_as_reference_parser(
    stretches, offset, noise, data
):
    # Simulate corruption by overwriting a byte range and optionally truncating the file.
    records = shards.SYNC_MARKER.join(
        b"".join(shards.record(*p) for p in pairs) for pairs in stretches
    )
    records = records[:offset] + noise + records[offset + len(noise) :]
    body = (
        shards.header() + records[: data.draw(st.none() | st.integers(0, len(records)))]
    )
    scanner = framing.RecordScanner(io.BytesIO(body), len(body), 0, len(body))
    reference = shards.parse_shard(body)
    assert [
        (record_offset, key, start, payload)
        for record_offset, start, key, payload in scanner
    ] == reference.records
    assert scanner.lost_bytes == reference.lost_bytes


@pytest.mark.parametrize("compressed", [False, True])
def test_hadoop_reads_file_written_by_multiple_tasks(
    spark, spread_out, tmp_path, compressed
):
    records = repartition_sorted(
        spark.createDataFrame(make_sample_pairs(), SCHEMA), ["record_key"]
    )
    target = tmp_path / "out" / "one"
    compression = framing.Compression(in_blocks=True) if compressed else None
    write_sequencefiles(
        records, F.lit(str(target)), str(tmp_path), compression=compression
    )

    assert list(snapshot_files(tmp_path)) == [str(target)]
    assert shards.read_with_hadoop(spark, target, splits=5) == make_sample_pairs()
    assert (
        collect_in_file_order(read_shards(spark, str(target.parent)))
        == make_sample_pairs()
    )


@pytest.mark.parametrize("client, splices", [("RawLocal", True), ("Local", False)])
def test_segment_merge_uses_hadoop_concat_or_falls_back_to_copy(
    spark, spread_out, tmp_path, monkeypatch, caplog, client, splices
):
    # Hadoop's two local filesystems stand in for HDFS: only one of them supports concat.
    monkeypatch.setattr(hadoop, "_SCHEMES", ("file:",))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    output_dir = f"file:{tmp_path}"
    hadoop_conf.set("fs.file.impl", f"org.apache.hadoop.fs.{client}FileSystem")
    hadoop_conf.set("fs.file.impl.disable.cache", "true")
    try:
        records = repartition_sorted(
            spark.createDataFrame(make_sample_pairs(), SCHEMA), ["record_key"]
        )
        write_sequencefiles(records, F.lit(f"{output_dir}/one"), output_dir)
    finally:
        hadoop_conf.unset("fs.file.impl")
        hadoop_conf.unset("fs.file.impl.disable.cache")

    assert shards.shard_contents(tmp_path) == {"one": make_sample_pairs()}
    assert ("could not be spliced" not in caplog.text) is splices


def test_file_starting_at_partition_boundary_has_header(spark, tmp_path):
    file_name = (F.col("id") / 4).cast("int").cast("string")
    records = spark.range(12, numPartitions=6).where("id >= 2")
    keyed_df = records.withColumns(
        {"record_key": F.col("id").cast("string"), "content": F.lit(b"")}
    )
    write_sequencefiles(
        keyed_df, F.concat(F.lit(f"{tmp_path}/"), file_name), str(tmp_path)
    )
    keys_by_file = {"0": range(2, 4), "1": range(4, 8), "2": range(8, 12)}
    assert shards.shard_contents(tmp_path) == {
        f: [(str(n), b"") for n in keys_by_file[f]] for f in keys_by_file
    }


@pytest.mark.parametrize("codec", [None, "org.apache.hadoop.io.compress.DefaultCodec"])
def test_reads_hadoop_written_file_in_splits(spark, spread_out, tmp_path, codec):
    pairs = [(key, bytearray(payload)) for key, payload in make_sample_pairs()]
    spark.sparkContext.parallelize(pairs, 1).saveAsSequenceFile(
        str(tmp_path / "out"), codec
    )
    records = read_shards(spark, str(tmp_path / "out"))
    assert_rows_equal(
        records.drop("file_name"),
        [(i, *pair) for i, pair in enumerate(make_sample_pairs())],
    )


def test_unsupported_codec_requires_hadoop_reader(spark, tmp_path):
    pairs = [("a", b"1"), ("b", b"")]
    output_dir = str(tmp_path / "out")
    rdd = spark.sparkContext.parallelize(pairs, 1).mapValues(bytearray)
    rdd.saveAsSequenceFile(output_dir, "org.apache.hadoop.io.compress.BZip2Codec")
    assert_rows_equal(read_through_hadoop(spark, output_dir), pairs)
    with pytest.raises(Exception, match="cannot use the codec .*BZip2Codec"):
        read_shards(spark, output_dir).collect()


def test_large_payload_round_trips(spark, tmp_path):
    pairs = [("large", random.Random(1).randbytes(17 << 20)), ("small", b"s")]
    export_sequencefiles(
        spark.createDataFrame(pairs, SCHEMA).coalesce(1), str(tmp_path / "out")
    )
    assert collect_in_file_order(read_shards(spark, str(tmp_path / "out"))) == pairs


def test_export_skips_empty_partitions_and_rejects_existing_directory(spark, tmp_path):
    records = spark.createDataFrame([("a", b"")], SCHEMA).repartition(6)
    output_dir = tmp_path / "out"
    export_sequencefiles(records, str(output_dir))
    assert list(shards.shard_contents(output_dir).values()) == [[("a", b"")]]

    before = snapshot_files(output_dir)
    with pytest.raises(FileExistsError):
        export_sequencefiles(records, str(output_dir))
    assert snapshot_files(output_dir) == before


def test_export_rejects_null_payload(spark, tmp_path):
    with pytest.raises(Exception, match="must not be null"):
        export_sequencefiles(
            spark.createDataFrame([("a", None)], SCHEMA), str(tmp_path / "out")
        )
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_task_retries_do_not_lose_or_duplicate_records(spark, spread_out, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    pairs = [(f"{n // 30:02d}/{n:03d}", bytes([n % 256])) for n in range(600)]
    records = repartition_sorted(spark.createDataFrame(pairs, SCHEMA), ["record_key"])
    path = F.concat(F.lit(f"{tmp_path}/out/"), F.substring("record_key", 1, 2))
    write_sequencefiles(
        records.mapInArrow(fail_on_first_attempt, SCHEMA), path, str(tmp_path)
    )

    files = shards.shard_contents(tmp_path / "out")
    assert [pair for name in sorted(files) for pair in files[name]] == pairs
    assert len(snapshot_files(tmp_path)) == 20


@pytest.mark.parametrize("spanning", [False, True])
def test_upstream_failure_does_not_commit_partial_files(
    spark, spread_out, tmp_path, spanning
):
    records = spark.range(0, 40_000, numPartitions=4).select(
        F.when(F.col("id") % 10_000 < 9000, "key").otherwise(
            F.raise_error(F.lit("broke off"))
        ),
        F.lit(bytes(100)),
        F.concat(F.lit(f"{tmp_path}/out/"), F.spark_partition_id().cast("string")),
    )
    with pytest.raises(Exception, match="broke off"):
        renamed_df = records.toDF("record_key", "content", "path")
        write_sequencefiles(renamed_df, F.col("path"), str(tmp_path), spanning=spanning)
    assert snapshot_files(tmp_path / "out") == {}


def test_read_shards_raises_on_corrupt_shard(spark, tmp_path):
    write_files(tmp_path, {"n0-r-00000": awkward.shard_files()["/i/c/cut"]})
    with pytest.raises(Exception, match="cannot read .*n0-r-00000"):
        read_shards(spark, str(tmp_path)).collect()


def test_split_inspection_matches_sequential_scan(spark, spread_out, tmp_path):
    bodies = {
        path.replace("/", "-"): body for path, body in awkward.shard_files().items()
    }
    write_files(tmp_path, bodies)
    references = {name: shards.parse_shard(body) for name, body in bodies.items()}
    inspection = inspect_files(list_shards(spark, str(tmp_path)))

    columns = ["file_name", "status", "n_records", "n_bytes", "lost_bytes", "last_key"]
    assert_rows_equal(
        inspection.reports.select(columns),
        [(n, *ref.report()) for n, ref in references.items()],
    )
    for status in ("intact", "damaged"):
        expected = [
            (name, pos, *pair)
            for name, reference in references.items()
            if reference.status == status
            for pos, pair in enumerate(reference.pairs())
        ]
        assert_rows_equal(inspection.records(status), expected)

    reasons = dict(collect_rows(inspection.rejected().select("file_name", "reason")))
    assert reasons["-i-d-text-values"] == "values are not BytesWritable"
    assert all(reasons.values())


def test_small_file_listing_does_not_trigger_broadcast_of_records(spark, tmp_path):
    write_files(tmp_path, {"n0-r-00000": shards.header()})
    records = read_shards(spark, str(tmp_path))
    assert "Broadcast" not in get_executed_plan(
        records.join(spark.range(10**9).toDF("pos"), "pos")
    )
