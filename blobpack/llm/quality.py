"""A quality classifier: a support vector machine over Naive Bayes features (NBSVM).

Each n-gram in a text is weighted by the log-ratio of its frequencies in high- and low-quality texts
(Wang and Manning, 2012). The n-grams use raw bytes, so case and symbols contribute to the score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.llm import arrays
from blobpack.llm.corpus import keyed_texts, sum_over_texts, apply_text_udf
from blobpack.llm.linear import (
    LinearSVM,
    SparseRows,
    count_ngrams,
    fit_classifiers,
    sample_examples,
)
from blobpack.operators.joins import size_aware_join

_NGRAM_ORDERS = (1, 2, 3)
_HASH_BITS = 18
# This byte never occurs in valid UTF-8.
_REPEAT_MARKER = 0xFF


@dataclass(frozen=True)
class QualityModel:
    log_ratios: np.ndarray
    machine: LinearSVM

    def score(self, text: Column | str) -> Column:
        """Return the probability that a document is high quality, based only on its full text.

        Null and empty texts are scored on the bias alone. Without training data, all scores are 0.5.
        """
        return apply_text_udf(self._predict, "score double", text)["score"]

    def _predict(self, texts: pa.Array) -> list[np.ndarray]:
        return [self.machine.chances(_extract_features(self.log_ratios, texts))]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 3000, cost: float = 4.0
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null, invalid and conflicting labels are ignored, and duplicate labels count once. Log-count
    ratios are computed over all labelled documents. The SVM is fitted on a sample of at most
    ``sample_size`` distinct full texts per class.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .where(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    examples = size_aware_join(keyed_texts(docs), valid_labels, ["doc_id"]).select(
        "label", "text"
    )
    log_ratios = _log_ratios(
        sum_over_texts(examples, _count_by_label, (2, 1 << _HASH_BITS))
    )
    sample = sample_examples(
        examples, sample_size, partial(_extract_features, log_ratios)
    )
    training_set = sample.withColumns(
        {"machine": F.lit(0), "positive": F.col("label") == 1}
    )
    default_svm = LinearSVM(np.zeros_like(log_ratios), 0.0)
    return QualityModel(
        log_ratios, fit_classifiers(training_set, _HASH_BITS, cost).get(0, default_svm)
    )


def _ngrams(texts: pa.Array) -> SparseRows:
    """Extract byte n-grams, masking the third and later words in each run of identical words.

    The marker captures repetition, which binary features cannot otherwise represent.
    """
    data, offsets = arrays.byte_view(texts)
    starts, lengths = arrays.word_spans(offsets, arrays.is_not_space(data))
    row_indices = arrays.parent_indices(np.searchsorted(starts, offsets))
    is_repeat = ~arrays.is_run_start(
        arrays.hash_spans(data, starts, lengths), row_indices
    )
    repeats = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
    data = data.copy()
    data[arrays.concat_ranges(starts[repeats], lengths[repeats])] = _REPEAT_MARKER
    return count_ngrams(data, offsets, _NGRAM_ORDERS, _HASH_BITS)


def _count_by_label(counts: np.ndarray, examples: pa.RecordBatch) -> None:
    ngrams = _ngrams(examples["text"])
    labels = np.repeat(examples["label"].to_numpy(), np.diff(ngrams.bounds))
    np.add.at(counts.ravel(), labels << _HASH_BITS | ngrams.features, 1.0)


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log-count ratios. N-grams unseen in training get zero weight."""
    ratios = np.zeros(counts.shape[1], np.float32)
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    negative_freqs, positive_freqs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios[seen] = np.log(positive_freqs / negative_freqs)
    return ratios


def _extract_features(log_ratios: np.ndarray, texts: pa.Array) -> SparseRows:
    ngrams = _ngrams(texts)
    return ngrams.unit_rows(log_ratios.take(ngrams.features))
