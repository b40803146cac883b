"""Overlapping vector clusters, defined as cells of an inverted multi-index with two codebooks.

Each half of a vector is clustered independently (Babenko and Lempitsky, 2012), so a few thousand
centroids define millions of cells and per-task memory does not grow with the table.
"""

import math
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_POINT_BATCH_SIZE = 2048


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, scaling by the largest component first to avoid over- or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Cells:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> "Cells":
        n_clusters = min(math.ceil(math.sqrt(n_cells)), len(sample))
        return cls(
            tuple(
                _k_means(half, n_clusters) for half in np.array_split(sample, 2, axis=1)
            )
        )

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the IDs of each point's ``k`` nearest cells, in ascending ID order."""
        candidates, half_distances = [], []
        for half, centroids in zip(np.array_split(points, 2, axis=1), self.codebooks):
            distances = _distances(half, centroids)
            candidates.append(np.argsort(distances, axis=1, kind="stable")[:, :k])
            half_distances.append(np.take_along_axis(distances, candidates[-1], 1))
        cell_ids = (
            candidates[0][:, :, None] * len(self.codebooks[1])
            + candidates[1][:, None, :]
        )
        distances = half_distances[0][:, :, None] + half_distances[1][:, None, :]
        top_k = np.argsort(distances.reshape(len(points), -1), axis=1, kind="stable")[
            :, :k
        ]
        return np.sort(
            np.take_along_axis(cell_ids.reshape(len(points), -1), top_k, 1), axis=1
        )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    batches = np.array_split(points, math.ceil(len(points) / _POINT_BATCH_SIZE))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_clusters)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
