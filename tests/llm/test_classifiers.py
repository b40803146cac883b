"""Test held-out accuracy of the language and quality classifiers on synthetic text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blobpack.llm import linear
from blobpack.llm.arrays import byte_view
from blobpack.llm.language import fit_language_model, filter_by_language_score
from blobpack.llm.quality import fit_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    table,
    words,
)

# Three closely related languages, two from another family, and a code with no family.
SYLLABLES_BY_LANGUAGE = {
    "da": "og det er ikke af hvad øj",
    "nb": "og det er ikke av hva sjon",
    "sv": "och det är inte av vad sjö",
    "es": "de que la ción los ñe",
    "pt": "de que da ção os nhe",
    "zz": "梦 語 文 字 山",
}


def speech(rng, lang):
    return " ".join(words(rng, rng.randint(8, 60), SYLLABLES_BY_LANGUAGE[lang]))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (speech(rng, lang), lang) for lang in SYLLABLES_BY_LANGUAGE for _ in range(60)
    ]
    rows += [rows[0]] * 20 + [(None, "da"), ("123", "xx"), ("og det", None)]
    train_df = spark.createDataFrame(rows, "text string, lang string")
    return fit_language_model(train_df, sample_size=50)


def test_distinguishes_closely_related_languages(spark, language_model):
    rng = random.Random(2)
    true_langs = [lang for lang in SYLLABLES_BY_LANGUAGE for _ in range(40)]
    docs = table(
        spark, [(i, speech(rng, lang).upper()) for i, lang in enumerate(true_langs)]
    )
    predictions = docs.select("doc_id", language_model.identify("text")).collect()
    assert (
        np.mean([true_langs[doc_id] == lang for doc_id, (lang, _) in predictions])
        > 0.98
    )
    assert all(0 < score <= 1 for _, (_, score) in predictions)


def test_only_multi_language_families_have_subclassifiers(language_model):
    assert language_model.families.classes == ["Germanic", "Romance", "zz"]
    assert [len(family.machines) for family in language_model.languages] == [3, 1, 0]


def test_long_document_is_classified_on_full_text(spark, language_model):
    rng = random.Random(3)
    text = f"{speech(rng, 'es')} " * 50 + " ".join(
        words(rng, 200_000, SYLLABLES_BY_LANGUAGE["sv"])
    )
    assert (
        table(spark, [(1, text)]).select(language_model.identify("text")).first()[0][0]
        == "sv"
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, language_model):
    valid_row = (None, speech(random.Random(4), "pt"))
    docs = table(spark, [*make_edge_case_rows(0), valid_row, valid_row])
    predictions = dict(docs.select("text", language_model.identify("text")).collect())
    for text in EDGE_CASE_TEXTS:
        assert (tuple(predictions[text]) == ("und", 0.0)) == (
            not any(map(str.isalpha, text or ""))
        )
    filtered_df = filter_by_language_score(docs, language_model)
    assert filtered_df.columns == docs.columns
    assert (
        filtered_df.where("doc_id is null").count() == 2
        and filtered_df.where("doc_id < 6").isEmpty()
    )


@pytest.mark.parametrize("rows, expected", [([], "und"), ([("og det", "da")], "da")])
def test_fits_model_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert (
        table(spark, [(1, "que")]).select(model.identify("text")).first()[0][0]
        == expected
    )
    assert filter_by_language_score(table(spark, []), model).isEmpty()


def test_quality_model_separates_clean_and_corrupted_text(spark, spread_out):
    rng = random.Random(5)
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", " ~ "),
        lambda t: t.replace(" ", "@@ "),
    ]
    true_labels = [int(rng.random() < 0.8) for _ in range(400)]
    texts = [
        (str if is_clean else rng.choice(corruptions))(generate_text(rng, 40))
        for is_clean in true_labels
    ]
    label_rows = [
        *enumerate(true_labels[:300]),
        (0, true_labels[0]),
        (1, 1 - true_labels[1]),
        (None, 1),
        (301, None),
    ]
    docs = table(
        spark,
        [*enumerate(texts), (2, texts[2]), (None, "x"), *make_edge_case_rows(1000)],
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(label_rows, "doc_id long, quality int"), 100
    )
    scores = docs.select("doc_id", model.score("text")).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[i] >= 0.7 for i in range(300, 400)] == true_labels[300:]


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_quality_score_is_neutral_without_labels(spark, rows):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(table(spark, rows), labels_df)
    assert table(spark, [(1, "text")]).select(model.score("text")).first()[0] == 0.5


def test_ngram_counts_are_independent_of_batching(monkeypatch):
    def get_ngram_counts(texts):
        rows = linear.count_ngrams(*byte_view(pa.array(texts)), (1, 2, 4), 18)
        row_slices = [slice(*rows.bounds[i : i + 2]) for i in range(len(texts))]
        return [
            dict(zip(rows.features[row_slice], rows.values[row_slice]))
            for row_slice in row_slices
        ]

    texts = ["abababab", "", "x", "größer als"]
    unbatched_counts = [get_ngram_counts([text])[0] for text in texts]
    expected = Counter(texts[0][i : i + n] for n in (1, 2, 4) for i in range(9 - n))
    assert sorted(unbatched_counts[0].values()) == sorted(expected.values())
    monkeypatch.setattr(linear, "_BYTES_AT_ONCE", 3)
    assert get_ngram_counts(texts) == unbatched_counts


def test_dual_coordinate_descent_maximizes_margin():
    rows = linear.SparseRows(
        np.zeros(4, int), np.array([2, 5, -2, -7], np.float32), np.arange(5)
    )
    svm = linear.dual_coordinate_descent(
        rows, np.array([1, 1, -1, -1]), np.arange(4), 1, cost=10
    )
    assert (svm.weights[0], svm.bias) == pytest.approx((0.5, 0), abs=0.05)
