"""Find near-duplicate embeddings using range search on robust-pruned proximity graphs.

Identical vectors are first merged into one weighted point. Each point is assigned to the shards of
its nearest cells, and a graph is built per shard. Each point's adjacency lists are merged across
shards, then every shard is searched for pairs in range, which are verified in double precision.
A pair is counted only in the first cell its points share, so pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.llm import arrays, corpus
from blobpack.llm.cells import Cells, unit_vectors
from blobpack.llm.components import connected_components
from blobpack.llm.corpus import Store
from blobpack.llm.proximity_graph import Graph, build_edges, dot_products
from blobpack.operators.joins import salted_join
from blobpack.session import checkpoint
from blobpack.sources.tables import empty_dataframe

_SHARD_COLUMNS = ["cell", "blocks"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_POINT_BATCH_SIZE = 1024
_SHARDS_PER_TASK = 2
# A node's link count within one shard, and the smallest node in its shard-local component.
_MATCH_SCHEMA = "node long, n_links long, root long"


@dataclass(frozen=True)
class NearDuplicates:
    """``rows`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row."""

    rows: DataFrame
    recall: float


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors of the same dimension whose cosine similarity is at least ``threshold``.

    Null, empty and zero vectors are never linked, nor are those with null or non-finite elements.
    Rows with a null id are never linked and always kept. Rows that share an id are represented by
    their lexicographically smallest valid vector.

    Attributes:
        overlap: Minimum number of cells per point. More cells split more pairs across boundaries,
            so large tables assign each point to about ``log2(n_points / shard_size)`` cells.
        shard_size: Target number of points per cell. Cells over twice this size are split into
            blocks, and each pair of blocks forms a shard, which bounds task size under skew.
        degree, slack: Maximum number of edges per point after pruning, and the pruning distance
            factor.
        beam: Minimum beam width for graph search.
        sample_values: Maximum total number of vector elements in the sample used to fit the cells.
        audit_size: Target number of vectors per recall audit block. Audited vectors are compared
            with all rows and held out from fitting the cells, unless the whole table is audited.
        min_recall: Target mean recall for the audited vectors. The search is retried with twice
            the overlap and beam width until it is reached.
        audit_share, audit_linked: Minimum fraction of points, and minimum number of linked points,
            to audit. Blocks are added until both are met, so a table with too few links is audited
            in full.
    """

    threshold: float = 0.9
    overlap: int = 3
    shard_size: int = 1500
    degree: int = 16
    slack: float = 1.2
    beam: int = 8
    sample_values: int = 1 << 22
    audit_size: int = 4096
    min_recall: float = 0.95
    audit_share: float = 0.05
    audit_linked: int = 400

    def run(self, embeddings: DataFrame) -> NearDuplicates:
        """Find near-duplicate rows, reading only the ``vec_id`` and ``embedding`` columns."""
        spark = embeddings.sparkSession
        vec_id = F.col("vec_id").cast("long").alias("vec_id")
        with corpus.scratch_tables(spark) as store:
            vectors = store(_valid_embeddings(embeddings.select(vec_id, "embedding")))
            deduplicated = vectors.groupBy("vector").agg(F.min("vec_id"), F.count("*"))
            points = store(deduplicated.toDF("vector", "node", "weight"))
            results = [
                self._search_until_recalled(
                    points.where(F.size("vector") == dim), dim, n, store
                )
                for dim, n in points.groupBy(F.size("vector"))
                .count()
                .where("count > 1")
                .collect()
            ]
            empty_df = empty_dataframe(spark, _MATCH_SCHEMA)
            matches = reduce(DataFrame.union, (rows for rows, _ in results), empty_df)
            n_links = F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1
            linked = (
                _hash_vectors(points)
                .join(_link_totals(matches), "node", "left")
                .where(n_links > 0)
                .join(
                    connected_components(matches.select("node", "root"), store),
                    "node",
                    "left",
                )
                .select(*_DIGEST_COLUMNS, n_links, F.coalesce("component_id", "node"))
                .toDF(*_DIGEST_COLUMNS, "n_links", "component_id")
            )
            linked = checkpoint(
                salted_join(_hash_vectors(vectors), linked, _DIGEST_COLUMNS).drop(
                    *_DIGEST_COLUMNS
                )
            )
        component_id = F.coalesce("component_id", "vec_id")
        rows = salted_join(
            embeddings.select(vec_id), linked, ["vec_id"], "left"
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return NearDuplicates(rows, min((recall for _, recall in results), default=1.0))

    def _search_until_recalled(
        self, points: DataFrame, dim: int, n_points: int, store: Store
    ) -> tuple[DataFrame, float]:
        exact, train_points = self._audit(points, n_points, store)
        sample = _sample(
            train_points, train_points.count(), max(self.sample_values // dim, 2)
        )
        scaled_overlap = round(math.log2(n_points / self.shard_size))
        searcher = replace(self, overlap=max(self.overlap, scaled_overlap))
        while True:
            matches = store(
                searcher._search(points, n_points, _normalized_vectors(sample), store)
            )
            node_recall = F.least(
                F.coalesce("n_links", F.lit(0)) / F.col("n_true"), F.lit(1.0)
            )
            (recall,) = (
                exact.join(_link_totals(matches), "node", "left")
                .agg(F.avg(node_recall))
                .first()
            )
            # Recall is None only if the audit compared all pairs and found no links to miss.
            if recall is None or recall >= self.min_recall or searcher.beam >= n_points:
                return matches, 1.0 if recall is None else recall
            searcher = replace(
                searcher, overlap=2 * searcher.overlap, beam=2 * searcher.beam
            )

    def _audit(
        self, points: DataFrame, n_points: int, store: Store
    ) -> tuple[DataFrame, DataFrame]:
        """Return ground-truth link counts (``node, n_true``) and training points for the cells.

        Counts cover only audited points with links. Audited points are held out where possible,
        because training points lie closer to their cell centroids and would inflate recall.
        """
        n_blocks = math.ceil(n_points / self.audit_size)
        block = F.pmod(F.xxhash64(F.lit("audit"), "node"), n_blocks)
        count_dfs = []
        n_audited = 0
        n_linked = 0
        train_points = points
        for block_id in range(n_blocks):
            audited = points.where(block == block_id).toArrow()
            if not len(audited):
                continue
            count_fn = partial(
                _count_exact_links,
                self.threshold,
                audited["node"].to_numpy(),
                _normalized_vectors(audited),
            )
            links = corpus.map_batches(points, count_fn, "node long, n_links long")
            count_dfs.append(store(_link_totals(links).toDF("node", "n_true")))
            n_audited = n_audited + len(audited)
            n_linked = n_linked + count_dfs[-1].count()
            targets_met = (
                n_audited >= self.audit_share * n_points
                and n_linked >= self.audit_linked
            )
            if targets_met and n_audited < n_points:
                train_points = points.where(block > block_id)
                break
        return reduce(DataFrame.union, count_dfs), train_points

    def _search(
        self, points: DataFrame, n_points: int, sample: np.ndarray, store: Store
    ) -> DataFrame:
        n_cells = math.ceil(self.overlap * n_points / self.shard_size)
        n_tasks = corpus.estimate_num_tasks(
            points.sparkSession, n_cells, _SHARDS_PER_TASK
        )
        assign_fn = partial(_assign_cells, Cells.fit(sample, n_cells), self.overlap)
        vector_type = dict(points.dtypes)["vector"]
        schema = f"vector {vector_type}, node long, weight long, cells array<long>"
        assigned = store(corpus.map_batches(points, assign_fn, schema))
        n_blocks = F.ceil(F.count("*") / (2 * self.shard_size)).alias("n_blocks")
        sizes = store(
            assigned.select(F.explode("cells").alias("cell"))
            .groupBy("cell")
            .agg(n_blocks)
        )

        def assign_blocks(df: DataFrame) -> DataFrame:
            members = salted_join(
                df.withColumn("cell", F.explode("cells")), sizes, ["cell"]
            )
            return members.withColumn(
                "block", F.pmod(F.xxhash64("node", "cell"), "n_blocks")
            )

        blocks = assign_blocks(assigned).select("cell", "block", "node", "vector")
        schema = "node long, neighbours array<long>"
        adjacency = corpus.map_groups(
            blocks, ["cell", "block"], self._build_shard, schema, n_tasks
        )
        neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
            "neighbours"
        )
        shards = (
            assign_blocks(
                store(assigned.join(adjacency.groupBy("node").agg(neighbours), "node"))
            )
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
            )
            .withColumn("blocks", F.sort_array(F.array("block", "partner")))
        )
        (n_shards,) = sizes.agg(F.sum(F.col("n_blocks") ** 2)).first()
        n_tasks = corpus.estimate_num_tasks(
            points.sparkSession, n_shards, _SHARDS_PER_TASK
        )
        return corpus.map_groups(
            shards, _SHARD_COLUMNS, self._search_shard, _MATCH_SCHEMA, n_tasks
        )

    def _build_shard(self, shard: pa.Table) -> list:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        points = _normalized_vectors(shard).astype(np.float32)
        src, dst = build_edges(points, self.degree, self.beam, self.slack)
        bounds = np.searchsorted(src, np.arange(len(nodes) + 1))
        return [nodes, arrays.list_array(nodes[dst], bounds)]

    def _search_shard(self, shard: pa.Table) -> list:
        shard = shard.sort_by("node")
        nodes, weights, blocks = (
            shard[name].to_numpy() for name in ("node", "weight", "block")
        )
        is_cross_block = len(set(shard["blocks"][0].as_py())) == 2
        graph = self._united_graph(shard, is_cross_block)
        left, right = graph.pairs_in_range(self.beam, self.threshold)

        owned_by_shard = (blocks[left] != blocks[right]) == is_cross_block
        cells = arrays.list_view(shard["cells"])[0].reshape(len(shard), -1)
        for left_cells in np.where(cells < shard["cell"][0].as_py(), cells, -1).T:
            for right_cells in cells.T:
                owned_by_shard &= left_cells[left] != right_cells[right]
        left = left[owned_by_shard]
        right = right[owned_by_shard]
        verified = _cosine_similarities(_vectors(shard), left, right) >= self.threshold
        left, right = left[verified], right[verified]

        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, left, weights[right])
        np.add.at(n_links, right, weights[left])
        roots = nodes[_component_roots(len(nodes), left, right)]
        return [column[n_links > 0] for column in (nodes, n_links, roots)]

    def _united_graph(self, shard: pa.Table, is_cross_block: bool) -> Graph:
        """Build a graph from the merged adjacency lists, adding edges for cross-block shards."""
        nodes = shard["node"].to_numpy()
        points = _normalized_vectors(shard).astype(np.float32)
        neighbours, bounds = arrays.list_view(shard["neighbours"])
        dst = np.searchsorted(nodes, neighbours).clip(max=len(nodes) - 1)
        edges = np.stack([arrays.parent_indices(bounds), dst])[
            :, nodes[dst] == neighbours
        ]
        if is_cross_block:
            edges = np.hstack(
                [edges, build_edges(points, self.degree, self.beam, self.slack)]
            )
        return Graph.of_edges(points, *edges)


def _valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one valid vector per id, preserving float32 inputs to halve the shuffle size."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.min(vector).alias("vector"))


def _hash_vectors(df: DataFrame) -> DataFrame:
    """Replace ``vector`` with a 128-bit hash, the join key between vectors and their results."""
    digest_columns = {
        name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS
    }
    return df.withColumns(digest_columns).drop("vector")


def _sample(points: DataFrame, n_points: int, size: int) -> pa.Table:
    sample_key = F.pmod(F.xxhash64("node"), 1 << 52) / (1 << 52)
    return (
        points.where(sample_key * n_points < size + 64)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _link_totals(matches: DataFrame) -> DataFrame:
    return matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        arrays.list_view(rows["vector"])[0]
        .astype(float, copy=False)
        .reshape(len(rows), -1)
    )


def _normalized_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unit_vectors(_vectors(rows))


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair.

    Vectors are scaled by powers of two to prevent overflow without adding rounding error.
    """
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    return dot_products(vectors, left, right) / (norms[left] * norms[right])


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _POINT_BATCH_SIZE):
            yield batch.slice(offset, _POINT_BATCH_SIZE)


def _assign_cells(
    cells: Cells, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in _chunk_batches(batches):
        nearest = cells.nearest(_normalized_vectors(batch), overlap)
        bounds = np.arange(len(batch) + 1) * nearest.shape[1]
        yield [*batch.columns, arrays.list_array(nearest.ravel(), bounds)]


def _count_exact_links(
    threshold: float,
    nodes: np.ndarray,
    audited: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    n_links = np.zeros(len(nodes), np.int64)
    for batch in _chunk_batches(batches):
        rows, cols = np.nonzero(audited @ _normalized_vectors(batch).T >= threshold)
        not_self = nodes[rows] != batch["node"].to_numpy()[cols]
        np.add.at(n_links, rows[not_self], batch["weight"].to_numpy()[cols[not_self]])
    yield [nodes[n_links > 0], n_links[n_links > 0]]


def _component_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``n`` nodes with the smallest index in its connected component."""
    roots = np.arange(n)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
