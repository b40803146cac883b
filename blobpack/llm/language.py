"""Hierarchical language identification: predict the family, then the language within it."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.llm.arrays import byte_view
from blobpack.llm.corpus import repartition_if_small, apply_text_udf
from blobpack.llm.linear import (
    LinearSVM,
    SparseRows,
    count_ngrams,
    fit_classifiers,
    sample_examples,
)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Germanic": "af da de en is nb nl nn no sv".split(),
    "Romance": "ca es fr gl it pt ro".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Baltic": "lt lv".split(),
    "Finnic": "et fi".split(),
    "Turkic": "az kk tr uz".split(),
    "Indo-Aryan": "bn hi mr ne ur".split(),
    "Malayic": "id ms".split(),
}

_NGRAM_ORDERS = (2, 3, 4)
_HASH_BITS = 16
# Capped because all classifiers are sent to every task, at 256 KB each.
_MAX_CLASSIFIERS = 2048
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one binary SVM per pair of classes."""

    classes: Sequence[str]
    machines: Sequence[LinearSVM]

    def play(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class index and that class's lowest pairwise probability."""
        votes = np.zeros((len(self.classes), len(features)))
        min_probs = np.ones_like(votes)
        for pair, svm in zip(combinations(range(len(self.classes)), 2), self.machines):
            probs = svm.chances(features)
            for class_idx, class_probs in zip(pair, (probs, 1 - probs)):
                votes[class_idx] += class_probs > 0.5
                min_probs[class_idx] = np.minimum(min_probs[class_idx], class_probs)
        preds = (votes + min_probs).argmax(axis=0)
        return preds, min_probs[preds, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: Sequence[OneVsOneClassifier]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and its ``score`` in [0, 1], using only the full text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        had no training data. Ties are broken alphabetically.
        """
        return apply_text_udf(self._predict, "lang_pred string, score double", text)

    def _predict(self, texts: pa.Array) -> list[np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return [labels, scores]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        features = _extract_features(texts)
        family_preds, family_probs = self.families.play(features)
        for family in np.unique(family_preds):
            mask = has_letter & (family_preds == family)
            classifier = self.languages[family]
            lang_preds, lang_probs = classifier.play(features.where(mask))
            labels[mask] = np.array(classifier.classes, object)[lang_preds]
            scores[mask] = family_probs[mask] * lang_probs
        return [labels, scores]


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_size: int = 1500,
    cost: float = 4.0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Each class of a binary classifier, whether a family or a language, is trained on at most about
    ``sample_size`` distinct full texts.
    """
    examples = labelled_df.select(F.col("lang").alias("label"), "text").where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    family_codes = defaultdict(list)
    for (code,) in sorted(
        examples.select("label").distinct().take(_MAX_CLASSIFIERS + 2)
    ):
        family_codes[family_by_code.get(code, code)].append(code)
    family_codes = dict(sorted(family_codes.items()))

    # Each level maps its class labels to the language codes they cover.
    levels = [
        family_codes,
        *({code: [code] for code in codes} for codes in family_codes.values()),
    ]
    pairs = [pair for level in levels for pair in combinations(level.values(), 2)]
    if len(pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"more than {_MAX_CLASSIFIERS} machines; group the languages into families"
        )
    svms = iter(
        _fit_pairwise_classifiers(examples, pairs, sample_size, cost) if pairs else []
    )
    classifiers = [
        OneVsOneClassifier(list(level), [next(svms) for _ in combinations(level, 2)])
        for level in levels
    ]
    return LanguageModel(classifiers[0], classifiers[1:])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Drop documents whose language is undetermined or scores below ``min_score``."""
    pred = model.identify("text")
    return repartition_if_small(docs).where(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _fit_pairwise_classifiers(
    examples: DataFrame,
    pairs: Sequence[tuple[list[str], list[str]]],
    sample_size: int,
    cost: float,
) -> list[LinearSVM]:
    assignments = examples.sparkSession.createDataFrame(
        [
            (code, svm_id, is_positive, math.ceil(sample_size / len(codes)))
            for svm_id, pair in enumerate(pairs)
            for is_positive, codes in zip((True, False), pair)
            for code in codes
        ],
        "label string, machine int, positive boolean, share int",
    )
    sample = sample_examples(examples, sample_size, _extract_features).join(
        F.broadcast(assignments), "label"
    )
    svms = fit_classifiers(
        sample.where(F.col("draw") <= F.col("share")), _HASH_BITS, cost
    )
    return [svms[svm_id] for svm_id in range(len(pairs))]


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return L2-normalised square-root n-gram counts of lower-case words, padded by one space."""
    data, offsets = byte_view(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = _LETTERS_ONLY.take(data)
    is_extra_space = np.append(False, (data[1:] == _SPACE) & (data[:-1] == _SPACE))
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    counts = count_ngrams(data[~is_extra_space], offsets, _NGRAM_ORDERS, _HASH_BITS)
    return counts.unit_rows(np.sqrt(counts.values, dtype=np.float32))
