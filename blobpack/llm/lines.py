"""Deduplicate lines shared by many documents, shuffling 128-bit hashes instead of the text."""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.llm import arrays, corpus
from blobpack.llm.corpus import KEY_COLUMNS
from blobpack.operators.numbering import RANGE_COLUMN, checkpoint_ranges

_LINES_PER_TASK = 2_000_000
_LINE_SCHEMA = "doc_id long, version long, n_lines int, position int"


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_dropped`` and ``keep`` for documents with lines to drop.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lower-cased. A key of at least ``min_chars`` code points that occurs under at
    least ``min_docs`` document ids is kept only under the largest id, which retains all of its
    occurrences. ``keep`` is a zlib-compressed bitmap with one bit per line, most significant first.

    Rows are sorted by hash, descending id and position, so the document that keeps a line comes
    first. The id is part of the range partitioning key to avoid skew from frequent lines.
    """
    spark = docs.sparkSession
    texts = corpus.keyed_texts(docs).where("doc_id is not null")
    with corpus.scratch_tables(spark) as store:
        hash_lines = partial(_hash_lines, min_chars)
        lines = store(
            corpus.map_texts(texts, hash_lines, f"{_LINE_SCHEMA}, hash binary")
        )
        n_partitions = corpus.estimate_num_tasks(spark, lines.count(), _LINES_PER_TASK)
        sort_keys = ["hash", F.desc("doc_id")]
        partitioned_df = lines.repartitionByRange(n_partitions, *sort_keys)
        partitioned_df, _ = checkpoint_ranges(
            partitioned_df.sortWithinPartitions(*sort_keys, "position")
        )
    find_duplicates = partial(
        _iter_dropped_lines, min_docs, _boundary_max_ids(partitioned_df, min_docs)
    )
    return (
        corpus.map_batches(partitioned_df, find_duplicates, _LINE_SCHEMA)
        .groupBy(*KEY_COLUMNS, "n_lines")
        .agg(F.collect_set("position").alias("dropped"))
        .select(
            *KEY_COLUMNS,
            F.size("dropped").cast("long").alias("n_dropped"),
            F.arrow_udf(_compress_bitmaps, "binary")("n_lines", "dropped").alias(
                "keep"
            ),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the ``kept`` text.

    The output has one row per row of ``docs``. A null or empty text counts as one empty line.
    """
    corpus.prepare_workers(docs.sparkSession)
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    return corpus.join_results(corpus.repartition_if_small(docs), bitmaps).select(
        "doc_id",
        (n_newlines + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        _kept_text().alias("kept"),
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove duplicate lines according to ``bitmaps``, preserving all rows and null texts."""
    corpus.prepare_workers(docs.sparkSession)
    text = F.when(F.col("row.text").isNotNull(), _kept_text())
    joined_df = corpus.join_results(corpus.repartition_if_small(docs), bitmaps)
    return joined_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _hash_lines(min_chars: int, texts: pa.RecordBatch) -> list:
    lines = pc.split_pattern(pc.ascii_lower(texts["text"]), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    offsets = lines.offsets.to_numpy()
    line_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    row_idx = arrays.parent_indices(offsets)[line_idx]
    keys = keys.take(line_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [
        *(texts[name].take(row_idx) for name in KEY_COLUMNS),
        np.diff(offsets)[row_idx],
        line_idx - offsets[row_idx],
        list(map(xxhash.xxh3_128_digest, keys)),
    ]


def _boundary_max_ids(partitioned_df: DataFrame, min_docs: int) -> dict[bytes, int]:
    """Map each frequent hash that starts a partition (at most one per task) to its largest id."""
    boundary_hashes = partitioned_df.groupBy(RANGE_COLUMN).agg(
        F.min("hash").alias("hash")
    )
    return dict(
        partitioned_df.join(F.broadcast(boundary_hashes), "hash", "semi")
        .groupBy("hash")
        .agg(F.max("doc_id"), F.count_distinct("doc_id").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
        .collect()
    )


def _iter_dropped_lines(
    min_docs: int, keepers: dict[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the lines to drop, buffering a batch's last hash only while it is not yet frequent."""
    keepers, pending = dict(keepers), []
    for batch in batches:
        lines = pa.concat_batches([*pending, batch])
        hash_parts = arrays.byte_view(lines["hash"])[0].view("<u8")
        doc_ids = lines["doc_id"].to_numpy()
        offsets = arrays.run_offsets(hash_parts[::2], hash_parts[1::2])
        is_new_doc = arrays.is_run_start(hash_parts[::2], hash_parts[1::2], doc_ids)
        is_frequent = arrays.sum_lists(is_new_doc.astype(int), offsets) >= min_docs
        max_doc_ids = doc_ids[offsets[:-1]]
        for boundary in (0, -1):
            if (line_hash := lines["hash"][boundary].as_py()) in keepers:
                is_frequent[boundary], max_doc_ids[boundary] = True, keepers[line_hash]
        groups = arrays.parent_indices(offsets)
        yield lines.filter(
            is_frequent[groups] & (doc_ids != max_doc_ids[groups])
        ).columns[:4]
        if is_frequent[-1]:
            keepers[line_hash], pending = max_doc_ids[-1], []
        else:
            pending = [lines[offsets[-2] :]]


def _compress_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    positions, offsets = arrays.list_view(dropped)
    byte_offsets = arrays.lengths_to_offsets((n_lines.to_numpy() + 7) // 8)
    bits = np.ones(8 * byte_offsets[-1], bool)
    bits[8 * byte_offsets[arrays.parent_indices(offsets)] + positions] = False
    packed = np.packbits(bits)
    return pa.array(
        [zlib.compress(packed[a:b]) for a, b in pairwise(byte_offsets)], pa.binary()
    )


def _kept_text() -> Column:
    return F.arrow_udf(_keep_lines, "string")("text", "keep")


def _keep_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_lines(text: pa.Scalar, bitmap: bytes | None) -> bytes:
        if bitmap is None:
            return text.as_py()
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return b"\n".join(compress(text.as_py().split(b"\n"), bits.tolist()))

    return pa.array(
        map(filter_lines, texts.cast(pa.binary()), bitmaps.to_pylist()), pa.string()
    )
