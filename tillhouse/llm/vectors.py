"""Shared utilities for the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.batches import value_lengths

_KMEANS_ITERATIONS = 6


def is_finite(vector: Column) -> Column:
    """Return whether a vector of doubles is non-null and has only finite components."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``dim``."""
    lengths = value_lengths(vectors)
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow; zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def fit_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` k-means centroids, seeded with the first pre-shuffled ``points``."""
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels, cluster_sizes = np.unique(
            assign_clusters(points, centroids), return_inverse=True, return_counts=True
        )
        centroids = np.zeros((len(cluster_sizes), points.shape[1]), points.dtype)
        np.add.at(centroids, labels, points)
        centroids /= cluster_sizes[:, None]
    return centroids
