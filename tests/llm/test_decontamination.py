"""Test decontamination by injecting synthetic benchmark items into synthetic documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blobpack.llm import latent
from blobpack.llm.corpus import keyed_texts
from blobpack.llm.decontamination import Decontaminator, align
from tests.llm.support import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support.compare import assert_rows_equal


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_flags_only_copies_and_paraphrases(spark, block_bytes):
    rng = random.Random(15)
    items = [generate_text(rng, rng.randint(15, 70)) for _ in range(150)]
    perturbations = [
        str,
        lambda text: text.upper().replace(" ", "!! “"),
        lambda text: apply_random_edits(rng, text, len(text.split()) // 6),
        lambda text: " ".join(
            w + " indeed" * (i % 5 == 0) for i, w in enumerate(text.split())
        ),
    ]

    def add_context(text):
        return f"{generate_text(rng, rng.randrange(200))} {text} {generate_text(rng, rng.randrange(200))}"

    leaks = {i: add_context(perturbations[i % 4](item)) for i, item in enumerate(items)}
    leaks[0] = f"{generate_text(rng, 150_000)} {items[0]}"
    clean_docs = [add_context(" ".join(reversed(item.split()))) for item in items[:30]]
    clean_docs += [add_context(" ".join(item.split()[:6])) for item in items[:60]]
    clean_docs = [*enumerate(clean_docs, 1000), *make_edge_case_rows(2000)]
    docs = table(
        spark,
        [*leaks.items(), *clean_docs, (None, items[7]), (3, leaks[3]), (3, "other")],
    )
    edge_case_items = [(1, items[1]), (900, None), (901, ""), (902, "one")]
    benchmark_df = benchmark(spark, [*enumerate(items), *edge_case_items])
    expected = [(i, True, (i,)) for i in (*leaks, 3)] + [
        (None, True, (7,)),
        (3, False, ()),
    ]
    expected += [(doc_id, False, ()) for doc_id, _ in clean_docs]
    assert_rows_equal(
        Decontaminator(block_bytes=block_bytes)
        .report(docs, benchmark_df)
        .drop("share"),
        expected,
    )


def test_loose_paraphrase_is_dropped_only_if_answer_matches(spark, spread_out):
    rng = random.Random(16)
    question = generate_text(rng, 30)
    paraphrase = apply_random_edits(rng, question, 15)
    clean_docs = [
        (2, f"{paraphrase} It is 43 km."),
        (3, None),
        *((i, generate_text(rng, 80)) for i in range(4, 60)),
    ]
    docs = table(spark, [(1, f"{paraphrase} It is 42 km."), *clean_docs])
    benchmark_df = spark.createDataFrame(
        [(1, question, "42 KM")], ["item_id", "text", "answer"]
    )
    decontaminated_df = Decontaminator().decontaminate(docs, benchmark_df)
    assert decontaminated_df.columns == docs.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_docs)


def find_missed_leaks(spark, items, injected_leaks):
    """Return the (doc_id, item_id) pairs that meet the leak criteria but are not reported."""
    decontaminator = Decontaminator()
    columns = {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    parsed_items = decontaminator._read_items(pa.table(columns))
    for item_id, text in injected_leaks:
        assert decontaminator._verify(
            parsed_items[item_id], latent.split_words(pa.array([text]))[0]
        )
    docs = table(spark, [(i, text) for i, (_, text) in enumerate(injected_leaks)])
    reported_leaks = decontaminator.find_leaks(
        docs, benchmark(spark, list(enumerate(items)))
    ).collect()
    expected = {(i, item_id) for i, (item_id, _) in enumerate(injected_leaks)}
    return expected - {(leak.doc_id, leak.item_id) for leak in reported_leaks}


def test_detects_excerpts_at_every_offset(spark):
    rng = random.Random(18)
    item_and_excerpt_lengths = [(8, 8), (12, 8), (20, 12), (40, 13), (70, 13), (60, 15)]
    items = [generate_text(rng, n_words) for n_words, _ in item_and_excerpt_lengths]
    injected_leaks = [
        (
            item_id,
            " ".join(
                [
                    generate_text(rng, offset),
                    *items[item_id].split()[start:][:length],
                    generate_text(rng, 40),
                ]
            ),
        )
        for item_id, (n_words, length) in enumerate(item_and_excerpt_lengths)
        for start in range(n_words - length + 1)
        for offset in range(2 * latent.BLOCK_WORDS)
    ]
    assert len(find_missed_leaks(spark, items, injected_leaks)) == 0


@pytest.mark.parametrize("reworded", [False, True])
def test_detects_items_surrounded_by_a_repeated_word(spark, reworded):
    rng = random.Random(19)
    items = [generate_text(rng, rng.randint(12, 20)) for _ in range(30)]
    injected_leaks = []
    for item_id, offset in np.ndindex(len(items), latent.BLOCK_WORDS):
        words = items[item_id].split()
        filler = f"filler{item_id}x{offset} "
        if reworded:
            words[::-6] = ["other"] * len(words[::-6])
        injected_leaks.append(
            (item_id, f"{filler * (32 + offset)}{' '.join(words)} {filler * 40}")
        )
    assert len(find_missed_leaks(spark, items, injected_leaks)) == 0


def test_detects_items_with_heavily_edited_prefix_and_intact_suffix(spark):
    rng = random.Random(20)
    items = [generate_text(rng, 20) for _ in range(20)]
    injected_leaks = []
    for item_id, offset in np.ndindex(len(items), latent.BLOCK_WORDS):
        prefix, *suffix_words = items[item_id].rsplit(" ", 5)
        parts = [
            generate_text(rng, 32 + offset),
            apply_random_edits(rng, prefix, 12),
            *suffix_words,
            generate_text(rng, 40),
        ]
        injected_leaks.append((item_id, " ".join(parts)))
    assert len(find_missed_leaks(spark, items, injected_leaks)) == 0


def test_empty_benchmark_flags_nothing(spark):
    report_df = Decontaminator().report(
        table(spark, [(1, "text")]), benchmark(spark, [])
    )
    assert_rows_equal(report_df, [(1, False, (), 0.0)])


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_alignment_matches_dynamic_programming_reference(pattern, text):
    subsequence_dp, substring_dp = np.zeros((2, len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        is_match = pattern[i] == text[j]
        subsequence_dp[i + 1, j + 1] = max(
            subsequence_dp[i, j] + is_match,
            subsequence_dp[i, j + 1],
            subsequence_dp[i + 1, j],
        )
        substring_dp[i + 1, j + 1] = is_match * (substring_dp[i, j] + 1)
    assert align(pattern, text) == (subsequence_dp.max(), substring_dp.max())


def test_latent_basis_matches_dense_svd(spark):
    rng = random.Random(17)
    topics = [generate_text(rng, 12).split() for _ in range(4)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 90)))
        for _ in range(60)
    ]
    corpus, queries = (
        next(latent.Passages.cut(*latent.split_words(pa.array(batch))))
        for batch in (texts, list(map(" ".join, topics)))
    )
    docs = keyed_texts(table(spark, list(enumerate(texts))))
    matrix = latent.TermMatrix.for_queries(latent.compute_idf(docs), [queries])
    weighted_identity = matrix.weighted(np.eye(len(matrix.terms)))
    dense_blocks = [
        matrix.times(passages, weighted_identity) / matrix.lengths(passages)
        for passages in (corpus, queries)
    ]
    assert np.linalg.norm(dense_blocks[0], axis=1) == pytest.approx(1, abs=1e-5)
    exact_basis = np.linalg.svd(
        np.vstack([block / np.sqrt(len(block)) for block in dense_blocks])
    )[2][:4]
    basis = latent.fit_latent_basis(docs, matrix, [queries], rank=4, n_passes=2)
    assert np.linalg.svd(exact_basis @ basis)[1] == pytest.approx(1, abs=1e-3)
