"""Latent semantic analysis of TF-IDF passage vectors, using a distributed randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blobpack.llm import arrays
from blobpack.llm.corpus import sum_over_texts

# Words per block. Passages are sliding windows of two blocks with a stride of one block.
BLOCK_WORDS = 16
# Words are hashed to term ids. Term 0 is reserved for padding.
_N_TERMS = 1 << 18
_PASSAGE_BATCH_SIZE = 8192
_ROW_BATCH_SIZE = 256
_OVERSAMPLING = 16


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lower-case words and return the word hashes and each text's offsets.

    Delimiters are non-alphanumeric ASCII characters, Latin-1 controls and symbols (U+0080 to
    U+00BF), and typographic spaces, dashes and quotes (U+2000 to U+203F).
    """
    data, offsets = arrays.byte_view(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    symbols = np.flatnonzero(data == 0xC2)
    leads = np.flatnonzero(data[:-2] == 0xE2)
    for starts, length in (
        (symbols[symbols + 1 < len(data)], 2),
        (leads[data[leads + 1] == 0x80], 3),
    ):
        in_word[starts[:, None] + np.arange(length)] = False
    return arrays.hash_words(data, offsets, in_word)


@dataclass(frozen=True)
class Passages:
    """A batch of passages, where passage i spans ``blocks[firsts[i]]`` and the next block.

    ``starts`` holds word offsets. Terms are deduplicated within each block so that a repeated word
    cannot dominate a passage.
    """

    blocks: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def cut(cls, word_hashes: np.ndarray, offsets: np.ndarray) -> Iterator["Passages"]:
        """Split texts into passages and yield them in batches of bounded size."""
        n_words = np.diff(offsets)
        n_blocks = np.maximum(-(-n_words // BLOCK_WORDS), 2) * (n_words > 0)
        block_offsets = arrays.lengths_to_offsets(n_blocks)
        n_passages = np.maximum(n_blocks - 1, 0)
        blocks = np.zeros((block_offsets[-1], BLOCK_WORDS), np.int32)
        terms = np.maximum(word_hashes & _N_TERMS - 1, 1)
        blocks.ravel()[
            arrays.concat_ranges(block_offsets[:-1] * BLOCK_WORDS, n_words)
        ] = terms
        blocks.sort()
        blocks[:, 1:] *= blocks[:, 1:] != blocks[:, :-1]
        text_idx = np.repeat(np.arange(len(n_words)), n_passages)
        positions = arrays.concat_ranges(0, n_passages)
        first_blocks = block_offsets[text_idx] + positions
        starts = offsets[text_idx] + positions * BLOCK_WORDS
        for batch_start in range(0, len(first_blocks), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            low, high = first_blocks[batch][[0, -1]]
            yield cls(
                blocks[low : high + 2],
                first_blocks[batch] - low,
                text_idx[batch],
                starts[batch],
            )

    def terms(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.hstack(
            [self.blocks[self.firsts[rows]], self.blocks[self.firsts[rows] + 1]]
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's distinct terms, their counts, and the passage offsets."""
        terms = np.sort(self.terms())
        is_start = np.ones(terms.shape, bool)
        np.not_equal(terms[:, 1:], terms[:, :-1], out=is_start[:, 1:])
        starts = np.flatnonzero(is_start)
        offsets = arrays.lengths_to_offsets(np.count_nonzero(is_start, axis=1))
        return terms.take(starts), np.diff(starts, append=terms.size), offsets


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF weight of each term, treating each passage as a document."""
    doc_freqs = sum_over_texts(texts, _add_document_frequencies, (_N_TERMS + 1,))
    weights = 1 + np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1)).astype(np.float32)
    weights[0] = 0
    return weights


def _add_document_frequencies(holders: np.ndarray, texts: pa.RecordBatch) -> None:
    for passages in Passages.cut(*split_words(texts["text"])):
        np.add.at(holders, passages.counts()[0], 1.0)
        holders[-1] += len(passages.firsts)


@dataclass(frozen=True)
class TermMatrix:
    """L2-normalised TF-IDF passage rows, with matrix products restricted to the query terms.

    Only query terms contribute to the cosine similarity with a query. All other terms map to
    column 0, which is kept at zero, and affect only the row norms.
    """

    weights: np.ndarray
    columns: np.ndarray
    terms: np.ndarray

    @classmethod
    def for_queries(cls, weights: np.ndarray, queries: list[Passages]) -> "TermMatrix":
        terms = np.unique(
            np.concatenate([[0], *(batch.blocks.ravel() for batch in queries)])
        )
        columns = np.zeros(_N_TERMS, np.min_scalar_type(len(terms)))
        columns[terms] = np.arange(len(terms))
        return cls(weights, columns, terms)

    def weighted(self, table: np.ndarray) -> np.ndarray:
        """Scale each term's row by its IDF weight. The products below leave this to the caller."""
        return (table * self.weights[self.terms, None]).astype(np.float32, order="C")

    def lengths(self, passages: Passages) -> np.ndarray:
        terms, counts, offsets = passages.counts()
        tfidf = self.weights.take(terms) * counts.astype(np.float32)
        return np.sqrt(arrays.sum_lists(tfidf * tfidf, offsets))[:, None]

    def times(self, passages: Passages, table: np.ndarray) -> np.ndarray:
        """Multiply the passages' term counts by ``table``, which has one row per matrix column."""
        block_sums = _sum_rows(table, self.columns[passages.blocks])
        return (block_sums[:-1] + block_sums[1:])[passages.firsts]

    def add_gram_product(
        self, total: np.ndarray, passages: Passages, table: np.ndarray
    ) -> None:
        """Add ``C.T @ C @ table`` to ``total``, where C is the term counts divided by row norms."""
        rows = self.times(passages, table) / self.lengths(passages) ** 2
        block_sums = np.zeros((len(passages.blocks) + 1, table.shape[1]), np.float32)
        block_sums[passages.firsts] = rows
        block_sums[passages.firsts + 1] += rows

        # Pad each column's blocks with the zero row so they can be summed in fixed-size groups.
        columns = self.columns[passages.blocks].ravel()
        counts = np.bincount(columns, minlength=len(total))
        block_idx = np.argsort(columns, kind="stable")[counts[0] :] // BLOCK_WORDS
        nonzero_cols = np.flatnonzero(counts[1:]) + 1
        offsets = arrays.lengths_to_offsets(-(-counts[nonzero_cols] // 8))
        groups = np.full((offsets[-1], 8), len(passages.blocks))
        groups.ravel()[
            arrays.concat_ranges(8 * offsets[:-1], counts[nonzero_cols])
        ] = block_idx
        total[nonzero_cols] += np.add.reduceat(
            _sum_rows(block_sums, groups), offsets[:-1]
        )


def _sum_rows(table: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` for each group of row indices."""
    sums = np.empty((len(groups), table.shape[1]), table.dtype)
    for batch_start in range(0, len(groups), _ROW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _ROW_BATCH_SIZE)
        table.take(groups[batch].T, axis=0).sum(axis=0, out=sums[batch])
    return sums


def fit_latent_basis(
    texts: DataFrame,
    matrix: TermMatrix,
    queries: list[Passages],
    rank: int,
    n_passes: int,
) -> np.ndarray:
    """Compute the leading right singular vectors of the stacked corpus and query passages.

    The queries get the same total weight as the corpus, which would otherwise dominate their rare
    terms. Each pass multiplies the Gram matrix by a random sketch, summing across tasks, and a
    Nystrom approximation turns the last product into singular vectors (Halko et al., 2011).
    """
    shape = len(matrix.terms), min(rank + _OVERSAMPLING, len(matrix.terms))

    def apply_query_gram(sketch: np.ndarray) -> np.ndarray:
        total = np.zeros(shape)
        table = matrix.weighted(sketch)
        for passages in queries:
            _accumulate_passages(matrix, total, passages, table)
        return to_weighted_mean(total)

    def apply_corpus_gram(sketch: np.ndarray) -> np.ndarray:
        accumulate = partial(_accumulate_texts, matrix, matrix.weighted(sketch))
        return to_weighted_mean(sum_over_texts(texts, accumulate, shape))

    def to_weighted_mean(total: np.ndarray) -> np.ndarray:
        return matrix.weighted(total / max(total[0, 0], 1)).astype(float)

    product = apply_query_gram(np.random.default_rng(0).standard_normal(shape))
    for _ in range(n_passes):
        sketch = np.linalg.qr(product)[0]
        product = apply_corpus_gram(sketch) + apply_query_gram(sketch)
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]


def _accumulate_passages(
    matrix: TermMatrix, total: np.ndarray, passages: Passages, table: np.ndarray
) -> None:
    """Add the Gram product to ``total``, tracking the passage count in its unused row 0."""
    matrix.add_gram_product(total, passages, table)
    total[0, 0] += len(passages.firsts)


def _accumulate_texts(
    matrix: TermMatrix, table: np.ndarray, total: np.ndarray, texts: pa.RecordBatch
) -> None:
    for passages in Passages.cut(*split_words(texts["text"])):
        _accumulate_passages(matrix, total, passages, table)
