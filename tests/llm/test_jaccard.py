"""Test the Jaccard similarity join and connected components against brute-force results."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from blobpack.llm.components import connected_components
from blobpack.llm.corpus import scratch_tables
from blobpack.llm.jaccard import JaccardJoin
from tests.llm.support import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    shingles,
    smallest_reachable,
    table,
)
from tests.support.compare import assert_rows_equal


def make_corpus():
    rng = random.Random(7)
    base_text = generate_text(rng, 120)
    footer = generate_text(rng, 30)
    unique_words = [f"w{i}" for i in range(44)]
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(50)]
    texts += [f"{generate_text(rng, rng.randint(1, 12))} {footer}" for _ in range(30)]
    # Variants built from shared segments have no unique shingles, and few are near-duplicates.
    segments = [[generate_text(rng, 12) for _ in range(3)] for _ in range(4)]
    texts += [" ".join([footer, *map(rng.choice, segments)]) for _ in range(40)]
    edit_chain = [generate_text(rng, 60)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    # Include pairs with Jaccard similarity exactly at and just below the 0.75 threshold.
    texts += [
        *edit_chain,
        " ".join(unique_words),
        " ".join(unique_words[:34]),
        " ".join(unique_words[11:]),
    ]
    texts += [
        "a b",
        "A\tb\n",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x" * 70 + "1",
        "x" * 70 + "2",
    ]
    texts += [
        long_text := generate_text(rng, 100_000),
        apply_random_edits(rng, long_text, 900),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), *make_edge_case_rows(500), *make_edge_case_rows(600)]
    return [
        *rows,
        rows[0],
        rows[9],
        (None, base_text),
        (700, edit_chain[0]),
        (700, "a b c"),
        (500, None),
    ]


def expected_components(rows):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    return smallest_reachable((doc_id for doc_id, _ in shingle_sets), edges)


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(block_sets=4, n_orders=5)])
def test_components_match_brute_force(spark, spread_out, join):
    rows = make_corpus()
    component_by_id = expected_components(rows)
    expected = [
        (doc_id, len(shingles(text)), component_by_id.get(doc_id))
        for doc_id, text in rows
    ]
    assert_rows_equal(join.components(table(spark, rows)).drop("version"), expected)


def test_deduplicate_keeps_one_row_per_component(spark):
    docs = table(spark, rows := make_corpus())
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = {*expected_components(rows).values(), None}
    assert_rows_equal(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_additional_shingle_orderings_prune_candidates():
    shingle_sets = [[0, *range(10 * row + 1, 10 * row + 10)] for row in range(30)]
    tile = pa.table(
        {"shingles": shingle_sets, "rarities": [[1] * 10] * 30, "prefix": [3] * 30}
    )
    baseline_count, reduced_count = (
        sum(map(int.bit_count, JaccardJoin(n_orders=n)._candidates(tile)))
        for n in (1, 3)
    )
    assert baseline_count == 30 * 29 / 2 and reduced_count < baseline_count / 2


def test_connected_components_handles_long_paths_and_large_stars(spark, spread_out):
    path = random.Random(8).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((leaf, 999) for leaf in range(400, 500)),
        (5, 5),
        (600, 600),
    ]
    component_by_node = smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        )
        assert_rows_equal(
            components_df,
            [pair for pair in component_by_node.items() if pair[0] != pair[1]],
        )
