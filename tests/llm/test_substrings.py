"""Test suffix sorting, and check substring deduplication against a sliding-window reference."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blobpack.llm.substrings import find_repeated_spans, remove_spans
from blobpack.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tests.llm.support import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
    remove_duplicate_spans,
)


@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=200).map(bytes),
    st.integers(2, 30),
)
def test_suffix_array_is_sorted_with_correct_lcp_lengths(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffixes = sort_suffixes(text, depth)
    assert sorted(suffixes) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert common_prefix_lengths(text, suffixes, depth)[1:].tolist() == expected_lcp


def make_corpus():
    rng = random.Random(9)
    passage = generate_text(rng, 60)
    phrase = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, 20)} {apply_random_edits(rng, passage, 2)} {generate_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [
        f"{n}{phrase[:size]}{n}" for n, size in enumerate([99, 99, 100, 100, 101, 101])
    ]
    texts += [
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "\0" * 300,
        passage,
        passage,
        passage * 3,
    ]
    # A repeat ending inside a multibyte character, and fragments that would match only across documents.
    texts += ["é" * 60 + "ä", "é" * 60 + "ö", passage[:70], passage[70:140]]
    texts += [
        f"{(long_text := generate_text(rng, 12_000))} {passage} {apply_random_edits(rng, long_text, 300)}"
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -3), *make_edge_case_rows(100)]
    return [*rows, *rows[:6]]


def collect_dedup_results(docs, **options):
    deduped_rows = remove_spans(docs, find_repeated_spans(docs, **options)).collect()
    return [(row.doc_id, bytes(row.kept), len(row.spans)) for row in deduped_rows]


@pytest.mark.parametrize("width, crowd", [(100, 50_000), (100, 3), (21, 10)])
def test_span_removal_matches_reference(spark, spread_out, width, crowd):
    expected = remove_duplicate_spans(rows := make_corpus(), width)
    actual = collect_dedup_results(table(spark, rows), width=width, crowd=crowd)
    assert sorted(actual) == sorted((doc_id, *expected[doc_id]) for doc_id, _ in rows)


def test_handles_null_and_duplicate_doc_ids(spark):
    text = generate_text(random.Random(10), 30)
    actual = collect_dedup_results(
        table(spark, [(None, text), (1, text + "a"), (1, text + "b")])
    )
    assert (None, text.encode(), 0) in actual
    assert sorted(
        len(kept_bytes) for doc_id, kept_bytes, _ in actual if doc_id == 1
    ) == [1, len(text) + 1]


def test_handles_empty_table(spark):
    assert collect_dedup_results(table(spark, [])) == []
