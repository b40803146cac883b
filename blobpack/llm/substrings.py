"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array is too large for one task, so sliding windows are partitioned by content:

1. A window's anchor (minimizer) is the minimum hash of its shorter substrings, so equal windows
   have equal anchors. Adjacent windows usually share an anchor and are shuffled as one fragment.
2. Fragments whose anchor occurs only once cannot contain duplicates and are never extracted.
3. The rest are partitioned by anchor. Each task builds suffix arrays for a few thousand fragments
   at a time and finds equal windows from the longest common prefixes (LCP) of adjacent suffixes.

Hashes are only used for routing. Every removal is verified by a byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blobpack.llm import arrays, corpus
from blobpack.llm.corpus import KEY_COLUMNS
from blobpack.llm.repeats import find_repeated_hashes
from blobpack.llm.suffix_array import common_prefix_lengths, sort_suffixes
from blobpack.operators.joins import salted_join
from blobpack.session import checkpoint

_WINDOW_BATCH_SIZE = 1 << 16
_FRAGMENT_CHUNK_BYTES = 4 << 20
_FRAGMENTS_PER_SORT = 4096
_FRAGMENTS_PER_TASK = 200_000
_SPAN_SCHEMA = "doc_id long, version long, start int, end int"
# Null content marks a fragment already known to be a full duplicate of an earlier one.
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, key int, content binary"


def find_repeated_spans(
    docs: DataFrame, width: int = 100, crowd: int = 50_000
) -> DataFrame:
    """Return ``doc_id``, ``version`` and sorted ``spans`` for each document with duplicate spans.

    A span is a maximal UTF-8 byte range [``start``, ``end``) covered by ``width``-byte windows that
    also occur earlier, either under a smaller id or at a lower offset in the same text. Different
    texts with the same id are ordered by ``version``.

    An anchor with more than ``crowd`` fragments, such as boilerplate in many different contexts,
    is treated as a hot key and partitioned per window. This bounds the size of each suffix array
    without changing the result.
    """
    if width < 8:
        raise ValueError("width must be at least 8 bytes")
    spark = docs.sparkSession
    texts = corpus.keyed_texts(docs).where("doc_id is not null")
    n_anchors = 2 * corpus.total_text_bytes(texts) / (width - _anchor_bytes(width) + 2)
    with corpus.scratch_tables(spark) as materialize:
        anchor_fn = partial(_anchor_runs, width)
        runs = materialize(
            find_repeated_hashes(texts, anchor_fn, n_anchors, ["start", "n_windows"])
        )
        hot_keys = runs.groupBy("key").count().where(F.col("count") > crowd)
        hot_keys = materialize(hot_keys.select("key", F.lit(True).alias("crowded")))
        columns = [F.col(name) for name in ("key", "start", "n_windows")]
        # This table grows with the corpus, so it is never broadcast.
        runs_by_doc = materialize(
            salted_join(runs, hot_keys, ["key"], "left")
            .groupBy("version")
            .agg(*map(F.collect_list, [*columns, F.col("crowded").isNotNull()]))
            .toDF("version", "keys", "starts", "n_windows", "crowded")
        )
        # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
        joined = texts.join(runs_by_doc.hint("merge"), "version").sortWithinPartitions(
            *KEY_COLUMNS
        )
        fragments = (
            corpus.map_batches(
                joined, partial(_extract_fragments, width), _FRAGMENT_SCHEMA
            )
            .repartition(
                corpus.estimate_num_tasks(spark, runs.count(), _FRAGMENTS_PER_TASK),
                "key",
            )
            .sortWithinPartitions("key")
        )
        spans = corpus.map_batches(
            fragments, partial(_find_duplicate_spans, width), _SPAN_SCHEMA
        )
        return checkpoint(_merge_spans(spans))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from each text and return ``doc_id, n_bytes, spans, kept``.

    A span may start or end inside a multi-byte character, so ``kept`` may not be valid UTF-8.
    """
    corpus.prepare_workers(docs.sparkSession)
    joined = corpus.join_results(corpus.repartition_if_small(docs), spans)
    joined = joined.withColumn("spans", F.coalesce("spans", F.array()))
    deduplicated = F.arrow_udf(_remove_byte_ranges, "binary")(
        "text", "spans.start", "spans.end"
    )
    n_bytes = F.octet_length("text").cast("long")
    return joined.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", deduplicated.alias("kept")
    )


def _anchor_bytes(width: int) -> int:
    """Return the largest power of two not exceeding half the window width, but at least 8."""
    return max(1 << (width // 2).bit_length() - 1, 8)


def _anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask of the windows that start a run.

    Both the hashes and the sliding minima are computed by doubling the covered length each step.
    """
    hashes = arrays.mix64(arrays.sliding_int_view(data, "<u8")[:-7].copy())
    length = 8
    while length < _anchor_bytes(width):
        hashes = arrays.mix64(hashes[:-length]) + hashes[length:]
        length = 2 * length
    anchors = hashes
    n_candidates = width - length + 1
    length = 1
    while step := min(length, n_candidates - length):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        length = length + step

    # A run can contain equal windows only if its anchor slides out of one window and also occurs in
    # the next. Split such a run once so that its anchor is detected as repeated.
    is_start = arrays.is_run_start(anchors)
    repeats = (
        np.flatnonzero((hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:]) + 1
    )
    is_start[
        repeats[arrays.is_run_start(np.searchsorted(np.flatnonzero(is_start), repeats))]
    ] = True
    return anchors, is_start


def _anchor_runs(width: int, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row index, anchor hash, start and length of each run of same-anchor windows."""
    data, offsets = arrays.byte_view(texts)
    stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.append(offsets, stops)
    for base in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        anchors, is_start = _anchors(
            data[base : base + _WINDOW_BATCH_SIZE + width - 1], width
        )
        is_start[
            boundaries[(base <= boundaries) & (boundaries < base + len(is_start))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        # Periodic text keeps the same anchor, so split long runs to keep fragments short.
        n_parts = -(-np.diff(starts, append=len(is_start)) // width)
        starts = np.repeat(starts, n_parts) + width * arrays.concat_ranges(0, n_parts)
        lengths, hashes = np.diff(starts, append=len(is_start)), arrays.mix64(
            anchors[starts]
        )
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts < stops[rows]
        yield tuple(
            arr[in_bounds]
            for arr in (rows, hashes, base + starts - offsets[rows], lengths)
        )


def _extract_fragments(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        data, text_offsets = arrays.byte_view(batch["text"])
        keys, key_offsets = arrays.list_view(batch["keys"])
        starts, n_windows, is_hot = (
            arrays.list_view(batch[name])[0]
            for name in ("starts", "n_windows", "crowded")
        )
        parent_rows = arrays.parent_indices(key_offsets)
        n_parts = np.where(is_hot, n_windows, 1)
        sizes = width + n_windows - n_parts
        # Texts with colliding versions get each other's runs, which are harmless if in bounds.
        n_parts[starts + n_windows + width - 1 > np.diff(text_offsets)[parent_rows]] = 0
        for chunk in arrays.chunk_slices(
            arrays.lengths_to_offsets(sizes * n_parts), _FRAGMENT_CHUNK_BYTES
        ):
            runs = np.repeat(np.arange(chunk.start, chunk.stop), n_parts[chunk])
            rows, start = parent_rows[runs], arrays.concat_ranges(
                starts[chunk], n_parts[chunk]
            )
            content = data[
                arrays.concat_ranges(text_offsets[rows] + start, sizes[runs])
            ]
            content = arrays.binary_array(
                content, arrays.lengths_to_offsets(sizes[runs])
            )
            key = keys[runs].view(np.uint32)
            hot_windows = content.filter(is_hot[runs]).to_pylist()
            key[is_hot[runs]] = list(map(xxhash.xxh32_intdigest, hot_windows))

            doc_id, version = (batch[name].to_numpy()[rows] for name in KEY_COLUMNS)
            is_first, is_duplicate = _mark_duplicates(
                content, _corpus_positions(doc_id, version, start)
            )
            key[is_duplicate] = version[is_duplicate]
            content = pc.if_else(is_duplicate, None, content)
            columns = [
                doc_id,
                version,
                start,
                start + sizes[runs],
                key.view(np.int32),
                content,
            ]
            yield [
                pa.array(column).filter(is_first | is_duplicate) for column in columns
            ]


def _corpus_positions(
    doc_id: np.ndarray, version: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Encode each ``(doc_id, version, start)`` as an integer that sorts in corpus order."""
    order = np.lexsort((version, doc_id))
    ranks = np.empty(len(start), np.int64)
    ranks[order] = np.cumsum(arrays.is_run_start(doc_id[order], version[order]))
    return ranks << 32 | start


def _mark_duplicates(
    content: pa.Array, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for first occurrences and later duplicates. Extra copies at the first position are in neither."""
    codes = content.dictionary_encode().indices.to_numpy()
    order = np.lexsort((positions, codes))
    first_indices = order[arrays.is_run_start(codes[order])]
    is_first = np.zeros(len(codes), bool)
    is_first[first_indices] = True
    return is_first, positions > positions[first_indices][codes]


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted fragments into small batches without splitting a key across batches."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _FRAGMENTS_PER_SORT):
            chunk = batch.slice(offset, _FRAGMENTS_PER_SORT)
            keys = chunk["key"].to_numpy()
            if pending and pending[-1]["key"][-1].as_py() != keys[-1]:
                boundary = int(np.searchsorted(keys, keys[-1]))
                yield pa.concat_batches([*pending, chunk[:boundary]])
                pending, chunk = [], chunk[boundary:]
            pending.append(chunk)
    if pending:
        yield pa.concat_batches(pending)


def _find_duplicate_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in _rebatch_by_key(batches):
        yield batch.filter(batch["content"].is_null()).columns[:4]
        if len(fragments := batch.drop_null()) == 0:
            continue
        doc_id, version, start = (column.to_numpy() for column in fragments.columns[:3])
        positions = _corpus_positions(doc_id, version, start)
        is_first, is_duplicate = _mark_duplicates(fragments["content"], positions)
        yield fragments.filter(is_duplicate).columns[:4]

        text, offsets = arrays.byte_view(fragments["content"].filter(is_first))
        is_duplicate_window = _mark_duplicate_windows(
            text, offsets, positions[is_first], width
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate_window, prepend=False)).reshape(-1, 2).T
        )
        fragment_indices = np.searchsorted(offsets, run_starts, "right") - 1
        rows = np.flatnonzero(is_first)[fragment_indices]
        shift = start[rows] - offsets[fragment_indices]
        yield [
            doc_id[rows],
            version[rows],
            run_starts + shift,
            run_ends + shift + width - 1,
        ]


def _mark_duplicate_windows(
    text: np.ndarray, offsets: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the fragment bytes that start a duplicate of an earlier window."""
    n_windows = np.diff(offsets) - width + 1
    position_at = np.zeros(len(text), np.int64)
    position_at[arrays.concat_ranges(offsets[:-1], n_windows)] = arrays.concat_ranges(
        positions, n_windows
    )
    suffixes = sort_suffixes(text, width)
    windows = suffixes[(position_at > 0)[suffixes]]
    group_starts = np.flatnonzero(common_prefix_lengths(text, windows, width) < width)
    earliest = np.minimum.reduceat(position_at[windows], group_starts)
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[windows] = position_at[windows] > earliest.repeat(
        np.diff(group_starts, append=len(windows))
    )
    return is_duplicate


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_byte_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    data, offsets = arrays.byte_view(texts)
    (starts, span_offsets), (ends, _) = arrays.list_view(starts), arrays.list_view(ends)
    shift = offsets[arrays.parent_indices(span_offsets)]
    boundaries = np.column_stack([starts + shift, ends + shift]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return arrays.binary_array(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )
