"""Detect verbatim and paraphrased benchmark items in a corpus.

Every document passage is compared with the benchmark passages in a latent semantic space. Short
excerpts contribute too little to a passage's vector to be detected this way, so word n-grams are
also matched exactly. Both methods only generate candidates, which are then verified by aligning
the surrounding words with the benchmark item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.llm import arrays, corpus, latent
from blobpack.llm.corpus import KEY_COLUMNS
from blobpack.llm.latent import BLOCK_WORDS, Passages, TermMatrix
from blobpack.operators.numbering import running_total
from blobpack.session import checkpoint
from blobpack.sources.tables import empty_dataframe

_LEAK_SCHEMA = (
    "doc_id long, version long, item_id long, share double, has_answer boolean"
)
_SCORE_BATCH_SIZE = 1 << 20
# Number of trailing words to use as the answer when an item does not provide one.
_TRAILING_WORDS = 5
_NGRAM_SLOTS = 1 << 20
_MATCH_BATCH_SIZE = 1 << 16

# (text index, item index, expected start of the item in the flattened word array)
_Candidate = tuple[int, int, int]


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class _Runs:
    """Index of ``width``-word n-grams, sorted by hash, with each one's item index and offset."""

    width: int
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    slot_is_used: np.ndarray

    @classmethod
    def of(
        cls, width: int, segments: Sequence[np.ndarray], offsets: Sequence[int]
    ) -> "_Runs":
        """Index the n-grams of one segment per item, given each segment's offset in its item."""
        hashes = [_ngram_hashes(segment, width) for segment in segments]
        counts = np.array([len(segment_hashes) for segment_hashes in hashes])
        hashes, item_indices = np.concatenate(hashes), np.repeat(
            np.arange(len(segments)), counts
        )
        positions = arrays.concat_ranges(np.array(offsets), counts)
        order = np.argsort(hashes)
        slot_is_used = np.zeros(_NGRAM_SLOTS, bool)
        slot_is_used[hashes & _NGRAM_SLOTS - 1] = True
        return cls(
            width, hashes[order], item_indices[order], positions[order], slot_is_used
        )

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[_Candidate]:
        """Yield a candidate for each pair of matching n-gram occurrences in a text and an item."""
        hashes = _ngram_hashes(words, self.width)
        hits = np.flatnonzero(self.slot_is_used[hashes & _NGRAM_SLOTS - 1])
        rows = np.searchsorted(bounds, hits, "right") - 1
        low, high = (
            np.searchsorted(self.hashes, hashes[hits], side)
            for side in ("left", "right")
        )
        counts = (high - low) * (hits + self.width <= bounds[rows + 1])
        for chunk in arrays.chunk_slices(
            arrays.lengths_to_offsets(counts), _MATCH_BATCH_SIZE
        ):
            ngram_indices = arrays.concat_ranges(low[chunk], counts[chunk])
            text_rows, positions = (
                np.repeat(arr[chunk], counts[chunk]) for arr in (rows, hits)
            )
            starts = positions - self.offsets[ngram_indices]
            yield from zip(
                text_rows.tolist(), self.owners[ngram_indices].tolist(), starts.tolist()
            )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for a block of items. Arrays after ``projection`` have one row per passage."""

    items: Sequence[_BenchmarkItem]
    runs: Sequence[_Runs]
    matrix: TermMatrix
    projection: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    vectors: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray

    def products(self, terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the exact TF-IDF dot product of each row of terms with its query's unit vector."""
        n_matches = np.zeros(terms.shape, np.int8)
        for column in self.terms[queries].T:
            n_matches += terms == column[:, None]
        return (n_matches * self.matrix.weights[terms] ** 2).sum(axis=1) / self.lengths[
            queries, 0
        ]


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a benchmark of ``item_id``, ``text`` and an optional ``answer``.

    Matching ignores case and punctuation. Items with null text or fewer than ``min_words`` words
    are skipped. Rows with a null id are still searched.

    Every contiguous excerpt that meets the thresholds below is detected, regardless of context. A
    paraphrase that preserves neither ``min_words`` consecutive words nor the first five words of
    the answer can only be detected through passage similarity.

    Attributes:
        rank, n_passes: Latent space dimensionality and the number of corpus passes used to fit it.
        min_cosine: Minimum estimated TF-IDF cosine similarity for a candidate passage.
        min_share: Minimum fraction of an item's words that must occur, in order, near a candidate.
        min_share_with_answer: Minimum fraction required when the answer is also present.
        min_run: Number of consecutive matching words that qualifies regardless of the fraction.
        min_words: Minimum number of words in common for any match.
        block_bytes: Bytes of benchmark text loaded at once. Larger benchmarks are split in blocks.
    """

    rank: int = 112
    n_passes: int = 1
    min_cosine: float = 0.35
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_run: int = 13
    min_words: int = 8
    block_bytes: int = 1 << 20

    def find_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``version``, ``item_id``, ``share`` and ``has_answer`` per match."""
        texts = corpus.keyed_texts(docs)
        idf = latent.compute_idf(texts)
        leak_dfs = [empty_dataframe(docs.sparkSession, _LEAK_SCHEMA)]
        for items in filter(None, map(self._read_items, self._blocks(benchmark))):
            search_fn = partial(self._search, self._index(texts, idf, items))
            leak_dfs.append(
                checkpoint(corpus.map_batches(texts, search_fn, _LEAK_SCHEMA))
            )
        return (
            reduce(DataFrame.union, leak_dfs)
            .groupBy(*KEY_COLUMNS, "item_id")
            .agg(F.max("share").alias("share"), F.max("has_answer").alias("has_answer"))
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum ``share`` per row."""
        leaks = self.find_leaks(docs, benchmark).groupBy(*KEY_COLUMNS)
        leaks = leaks.agg(
            F.collect_set("item_id").alias("item_ids"), F.max("share").alias("share")
        )
        return corpus.join_results(docs, leaks).select(
            "doc_id",
            F.col("share").isNotNull().alias("contaminated"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
            F.coalesce("share", F.lit(0.0)).alias("share"),
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that match any benchmark item."""
        leaks = self.find_leaks(docs, benchmark).select(*KEY_COLUMNS)
        return corpus.join_results(docs, leaks, "left_anti").select("row.*")

    def _blocks(self, benchmark: DataFrame) -> Iterator[pa.Table]:
        answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
        answer = F.coalesce(answer.cast("string"), F.lit("")).alias("answer")
        items = (
            benchmark.where("text is not null")
            .select("item_id", "text", answer)
            .distinct()
        )
        item_bytes = F.octet_length("text") + F.octet_length("answer")
        n_blocks = math.ceil(
            (items.agg(F.sum(item_bytes)).first()[0] or 0) / self.block_bytes
        )
        items = checkpoint(
            running_total(items, "before", item_bytes, [], items.columns)
        )
        for block_id in range(n_blocks):
            in_block = F.floor(F.col("before") / self.block_bytes) == block_id
            yield items.where(in_block).toArrow().sort_by("before")

    def _read_items(self, block: pa.Table) -> list[_BenchmarkItem]:
        def tokenize_column(name: str) -> list[np.ndarray]:
            words, bounds = latent.split_words(block[name].combine_chunks())
            return np.split(words, bounds[1:-1])

        rows = zip(
            block["item_id"].to_pylist(),
            tokenize_column("text"),
            tokenize_column("answer"),
        )
        return [
            _BenchmarkItem(
                item_id, words, answer if len(answer) else words[-_TRAILING_WORDS:]
            )
            for item_id, words, answer in rows
            if len(words) >= self.min_words
        ]

    def _index(
        self, texts: DataFrame, idf: np.ndarray, items: list[_BenchmarkItem]
    ) -> _BenchmarkIndex:
        bounds = arrays.lengths_to_offsets([len(item.words) for item in items])
        queries = list(
            Passages.cut(np.concatenate([item.words for item in items]), bounds)
        )
        matrix = TermMatrix.for_queries(idf, queries)
        basis = latent.fit_latent_basis(
            texts, matrix, queries, self.rank, self.n_passes
        )
        projection = matrix.weighted(basis)
        norms = np.vstack([matrix.lengths(passages) for passages in queries])
        vectors = (
            np.vstack([matrix.times(passages, projection) for passages in queries])
            / norms
        )
        # Rescale each vector so its own passage scores 1, compensating for projection loss.
        vectors /= (vectors * vectors).sum(axis=1, keepdims=True).clip(1e-12)
        item_indices = np.concatenate([passages.texts for passages in queries])
        offsets = (
            np.concatenate([passages.starts for passages in queries])
            - bounds[item_indices]
        )
        terms = np.vstack([passages.terms() for passages in queries])
        ngrams = self._runs(items)
        return _BenchmarkIndex(
            items,
            ngrams,
            matrix,
            projection,
            item_indices,
            offsets,
            vectors,
            terms,
            norms,
        )

    def _runs(self, items: list[_BenchmarkItem]) -> list[_Runs]:
        """Build n-gram indexes for the shortest qualifying excerpts and for answer prefixes."""
        texts = [item.words for item in items]
        prefixes = [item.answer[:_TRAILING_WORDS] for item in items]
        return [
            _Runs.of(min(self.min_run, self.min_words), texts, [0] * len(items)),
            _Runs.of(
                _TRAILING_WORDS,
                prefixes,
                [len(words) - _TRAILING_WORDS for words in texts],
            ),
        ]

    def _search(
        self, index: _BenchmarkIndex, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        for batch in corpus.chunk_batches(batches):
            words, bounds = latent.split_words(batch["text"])
            sources = [ngrams.candidates(words, bounds) for ngrams in index.runs]
            sources += [
                self._close_passages(index, chunk)
                for chunk in Passages.cut(words, bounds)
            ]
            leaks = [
                (row, index.items[item_idx].item_id, *match)
                for row, item_idx, start, end in _candidate_spans(
                    index.items, chain(*sources), bounds
                )
                if (match := self._verify(index.items[item_idx], words[start:end]))
            ]
            if leaks:
                rows, *columns = map(list, zip(*leaks))
                yield [*(batch[name].take(rows) for name in KEY_COLUMNS), *columns]

    def _close_passages(
        self, index: _BenchmarkIndex, passages: Passages
    ) -> Iterator[_Candidate]:
        norms = index.matrix.lengths(passages)
        vectors = index.matrix.times(passages, index.projection) / norms
        step = max(_SCORE_BATCH_SIZE // len(index.vectors), 1)
        for i in range(0, len(vectors), step):
            flat_hits = np.flatnonzero(
                vectors[i : i + step] @ index.vectors.T >= self.min_cosine
            )
            hits, queries = np.divmod(flat_hits, len(index.vectors))
            # Latent scores tend to produce false positives; the exact cosine is a cheap filter.
            cosines = (
                index.products(passages.terms(i + hits), queries) / norms[i + hits, 0]
            )
            hits, queries = (
                arr[cosines >= self.min_cosine / 1.5] for arr in (hits, queries)
            )
            starts = passages.starts[i + hits] - index.offsets[queries]
            text_rows = passages.texts[i + hits]
            item_indices = index.owners[queries]
            yield from zip(text_rows.tolist(), item_indices.tolist(), starts.tolist())

    def _verify(
        self, item: _BenchmarkItem, span: np.ndarray
    ) -> tuple[float, bool] | None:
        words = item.words.tolist()
        lcs_length, longest_run = align(words, span.tolist())
        if lcs_length < self.min_words:
            return None
        share = lcs_length / len(words)
        has_answer = item.answer.tobytes() in span.tobytes()
        threshold = self.min_share_with_answer if has_answer else self.min_share
        return (
            (share, has_answer)
            if share >= threshold or longest_run >= self.min_run
            else None
        )


def _ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words."""
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= 0x9E3779B97F4A7C15
        hashes += words[offset : offset + len(hashes)]
    return hashes


def _candidate_spans(
    items: Sequence[_BenchmarkItem],
    candidates: Iterator[_Candidate],
    bounds: np.ndarray,
) -> set[tuple[int, int, int, int]]:
    """Return the distinct word spans to verify, as (text index, item index, start, end)."""
    spans, bounds = set(), bounds.tolist()
    for row, item_idx, start in candidates:
        n_words = len(items[item_idx].words)
        margin = 2 * BLOCK_WORDS + n_words // 2
        low, high = bounds[row : row + 2]
        spans.add(
            (
                row,
                item_idx,
                max(start - margin, low),
                min(start + n_words + margin, high),
            )
        )
    return spans


def align(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the lengths of the longest common subsequence and the longest common substring.

    Uses a bit-parallel algorithm that packs each column of the dynamic programming table into one
    integer (Crochemore et al., 2001).
    """
    position_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    column = full_mask = (1 << len(pattern)) - 1
    runs, longest_run = [], 0
    for word in text:
        if matches := position_masks.get(word):
            active_matches = column & matches
            column = (column + active_matches | column - active_matches) & full_mask
            runs = [
                matches,
                *(extended for run in runs if (extended := run << 1 & matches)),
            ]
            longest_run = max(longest_run, len(runs))
        else:
            runs = []
    return len(pattern) - column.bit_count(), longest_run
