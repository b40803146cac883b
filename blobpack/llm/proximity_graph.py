"""A flat proximity graph over the unit vectors of one shard (Subramanya et al., 2019)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from blobpack.llm.arrays import is_run_start, concat_ranges

_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2048
_UNSEEN = -np.inf
# A similarity just above the threshold in float64 can fall just below it in float32.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Graph:
    """Adjacency lists in compressed sparse row (CSR) format, with the medoid as the entry point."""

    points: np.ndarray
    neighbours: np.ndarray
    bounds: np.ndarray
    medoid: int

    @classmethod
    def of_edges(
        cls, points: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> "Graph":
        """Build a graph from an edge list, adding reverse edges to keep every point reachable."""
        n = len(points)
        edges = np.sort(np.append(sources * n + targets, targets * n + sources))
        edges = edges[is_run_start(edges)]
        offsets = np.searchsorted(edges, np.arange(n + 1) * n)
        return cls(
            points, edges % n, offsets, int((points @ points.sum(axis=0)).argmax())
        )

    def search(
        self, queries: np.ndarray, beam_width: int, threshold: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search for each query point, starting at the medoid and the point itself.

        A search stops once its top ``beam_width`` points are expanded. The beam widens by two for
        each point with cosine similarity of at least ``threshold``, so dense neighbourhoods are fully
        explored. Returns two query-by-point matrices: visited similarities and an expanded mask.
        """
        n = len(self.points)
        cosines = np.full((len(queries), n), _UNSEEN, np.float32)
        expanded = np.zeros(cosines.shape, bool)
        reached = np.zeros(cosines.shape, bool)
        active = np.arange(len(queries))
        reached[:, self.medoid] = reached[active, queries] = True
        while len(active):
            rows, nodes = np.divmod(
                np.flatnonzero(reached & (cosines[active] == _UNSEEN)), n
            )
            cosines[active[rows], nodes] = dot_products(
                self.points, queries[active[rows]], nodes
            )
            scores = cosines[active]
            widths = np.minimum(
                beam_width + 2 * np.count_nonzero(scores >= threshold, axis=1), n
            )
            cutoffs = np.sort(scores, axis=1)[np.arange(len(active)), n - widths].clip(
                -2
            )
            frontier = (scores >= cutoffs[:, None]) & ~expanded[active]
            has_frontier = frontier.any(axis=1)
            active = active[has_frontier]
            frontier = frontier[has_frontier]
            expanded[active] |= frontier
            rows, nodes = np.divmod(np.flatnonzero(frontier), n)
            degrees = np.diff(self.bounds)[nodes]
            reached = np.zeros(frontier.shape, bool)
            targets = self.neighbours[concat_ranges(self.bounds[nodes], degrees)]
            reached.ravel()[np.repeat(rows * n, degrees) + targets] = True
        return cosines, expanded

    def pairs_in_range(
        self, beam_width: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs i < j where either point's search finds the other at cosine >= ``threshold``."""
        is_match = np.zeros((len(self.points),) * 2, bool)
        for queries in _batch_queries(np.arange(len(self.points))):
            is_match[queries] = (
                self.search(queries, beam_width, threshold)[0]
                >= threshold - _ROUNDING_TOLERANCE
            )
        return np.nonzero(np.triu(is_match | is_match.T, 1))


def build_edges(
    points: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize random edges, then replace each point's neighbours with its pruned search results."""
    n, rng = len(points), np.random.default_rng(0)
    neighbours = np.full((n, max_degree), -1, np.int32)
    neighbours[:, : max_degree // 2] = rng.integers(n, size=(n, max_degree // 2))

    def get_edges() -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]

    for queries in _batch_queries(rng.permutation(n)):
        cosines, expanded = Graph.of_edges(points, *get_edges()).search(
            queries, beam_width
        )
        cosines[np.arange(len(queries)), queries] = _UNSEEN
        # The expanded points include the path from the medoid, which provides long-range edges.
        pool_size = min(2 * max_degree, n)
        pool = np.argpartition(
            cosines + np.float32(2) * expanded, n - pool_size, axis=1
        )[:, -pool_size:]
        neighbours[queries] = robust_prune(
            points, pool, np.take_along_axis(cosines, pool, 1), max_degree, alpha
        )
    return get_edges()


def robust_prune(
    points: np.ndarray,
    pool: np.ndarray,
    cosines: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` candidates per row, nearest first, and pad with -1.

    A candidate is pruned if it is closer to an already selected neighbour than to the row's own
    point by a factor of at least ``alpha``.
    """
    nearest_first = np.argsort(-cosines, axis=1, kind="stable")
    pool, cosines = (
        np.take_along_axis(array, nearest_first, 1) for array in (pool, cosines)
    )
    candidates = points[pool]
    # For unit vectors, 1 - cosine is half the squared Euclidean distance.
    pairwise_distances = 1 - candidates @ candidates.transpose(0, 2, 1)
    occludes = alpha**2 * pairwise_distances <= 1 - cosines[:, None, :]
    is_eligible = cosines > _UNSEEN
    n_selected = np.zeros(len(pool), int)
    selected = np.full((len(pool), max_degree), -1)
    for rank in range(pool.shape[1]):
        rows = np.flatnonzero(is_eligible[:, rank] & (n_selected < max_degree))
        selected[rows, n_selected[rows]] = pool[rows, rank]
        n_selected[rows] += 1
        is_eligible[rows] &= ~occludes[rows, rank]
    return selected


def dot_products(points: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = np.empty(len(left), points.dtype)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        operands = points.take(left[batch], axis=0), points.take(right[batch], axis=0)
        np.einsum("ij,ij->i", *operands, out=products[batch])
    return products


def _batch_queries(queries: np.ndarray) -> Iterator[np.ndarray]:
    return (
        queries[i : i + _QUERY_BATCH_SIZE]
        for i in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
