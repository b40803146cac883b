"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from blobpack.llm.corpus import scratch_tables
from blobpack.llm.embeddings import EmbeddingDedup
from blobpack.llm.proximity_graph import robust_prune
from tests.llm.support import smallest_reachable
from tests.support.compare import assert_rows_equal


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "vec_id % 3 as label", "1 as vector", "'x' as n_links")


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = smallest_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), roots[i], roots[i] == i)
        for i in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("shard_size", [1500, 25])
def test_links_match_brute_force(spark, shard_size):
    rng = np.random.default_rng(13)
    base = rng.standard_normal((150, 32))
    dense_cluster = make_vectors_at_cosine(rng, base[[0] * 120], 0.96)
    near_threshold = [
        make_vectors_at_cosine(rng, base[1:11], 0.9 + 1e-9),
        make_vectors_at_cosine(rng, base[11:21], 0.9 - 1e-9),
    ]
    vectors = rng.permutation(
        np.vstack(
            [base, dense_cluster, *near_threshold, base[[1] * 30], 5 * base[30:33]]
        )
    )
    dedup = EmbeddingDedup(shard_size=shard_size, min_recall=1.0)
    result = dedup.run(embeddings(spark, list(enumerate(vectors.tolist()))))
    assert_rows_equal(result.rows, brute_force_dedup(vectors))


def test_recall_near_threshold_is_high_and_matches_audit(spark):
    rng = np.random.default_rng(14)
    base = rng.standard_normal((2500, 64))
    vectors = np.vstack([base, make_vectors_at_cosine(rng, base[:1500], 0.905)])
    dedup = EmbeddingDedup(shard_size=300, audit_size=800)
    result = dedup.run(embeddings(spark, list(enumerate(vectors.tolist()))))
    n_links = np.array([row.n_links for row in result.rows.orderBy("vec_id").collect()])
    true_n_links = np.array([row[1] for row in brute_force_dedup(vectors)])
    assert (
        n_links <= true_n_links
    ).all() and n_links.sum() >= 0.93 * true_n_links.sum()
    assert result.recall == pytest.approx(n_links.sum() / true_n_links.sum(), abs=0.03)


def compute_true_and_audited_recall(spark, dedup, vectors):
    result = dedup.run(embeddings(spark, list(enumerate(vectors.tolist()))))
    n_links = sum(row.n_links for row in result.rows.collect())
    return n_links / sum(row[1] for row in brute_force_dedup(vectors)), result.recall


def test_audit_sample_without_links_does_not_report_full_recall(spark, monkeypatch):
    def return_no_matches(self, points, *_):
        return points.selectExpr("node", "0L as n_links", "node as root").limit(0)

    monkeypatch.setattr(EmbeddingDedup, "_search", return_no_matches)
    rng = np.random.default_rng(16)
    base = rng.standard_normal((60, 32))
    vectors = np.vstack([base, make_vectors_at_cosine(rng, base[:1], 0.95)])
    assert compute_true_and_audited_recall(
        spark, EmbeddingDedup(audit_size=8), vectors
    ) == (0, 0)


def test_audited_recall_is_not_inflated_by_centroid_training_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(17)
    base = rng.standard_normal((500, 768))
    vectors = np.vstack([base, make_vectors_at_cosine(rng, base, 0.905)])
    # Simulate a large table, where each centroid has few training vectors.
    dedup = EmbeddingDedup(
        overlap=1,
        shard_size=200,
        sample_values=12 * 768,
        audit_size=500,
        min_recall=0.0,
    )
    original_search = EmbeddingDedup._search
    overlaps = []

    def search_in_one_cell(self, *args):
        overlaps.append(self.overlap)
        return original_search(dedup, *args)

    monkeypatch.setattr(EmbeddingDedup, "_search", search_in_one_cell)
    true_recall, audited_recall = compute_true_and_audited_recall(spark, dedup, vectors)
    assert true_recall < 0.95 and audited_recall == pytest.approx(true_recall, abs=0.04)
    assert overlaps == [2], "a table of five shards starts above the least overlap"


def test_audit_sample_scales_with_table_and_is_excluded_from_training(spark):
    points = spark.range(2000).selectExpr(
        "array(1d, id / 1e4) vector", "id node", "1L weight"
    )
    dedup = EmbeddingDedup(audit_size=40, audit_linked=1)
    with scratch_tables(spark) as store:
        splits = dedup._audit(points, 2000, store)
        audit_nodes, train_nodes = (
            {row.node for row in split_df.collect()} for split_df in splits
        )
    assert (
        100 <= len(audit_nodes) < 200 and train_nodes == set(range(2000)) - audit_nodes
    )


def test_handles_edge_case_vectors(spark, spread_out):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (3, [1.0, 1.0, 0.0]),
        (4, [2.0]),
        (5, [3.0]),
        (6, [-3.0]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [
        (1, 1, 1, True),
        *[(2, 1, 1, False)] * 2,
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    expected += [(i, 0, i, True) for i in (None, 3, 6, *range(10, 22))]
    assert_rows_equal(EmbeddingDedup().run(embeddings(spark, rows)).rows, expected)
    assert EmbeddingDedup().run(embeddings(spark, [])).rows.isEmpty()


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(15)
    base = rng.standard_normal((60, 32))
    # After rounding, these pairs are closer to the threshold than single precision can resolve.
    vectors = np.vstack(
        [base, make_vectors_at_cosine(rng, base, 0.9), np.eye(32)[[0, 0]]]
    ).astype(np.float32)
    vectors[-1, 1] = -0.0
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result = EmbeddingDedup().run(
        df.withColumn("embedding", df.embedding.cast("array<float>"))
    )
    assert_rows_equal(result.rows, brute_force_dedup(vectors.astype(float)))


def test_robust_prune_drops_occluded_neighbours():
    angles = np.radians([0, 30, 35, -60])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([[3, 2, 1]]), points[None, [3, 2, 1], 0], 3, 1.2
    )
    assert neighbours.tolist() == [[1, 3, -1]]
