"""Spark, Arrow and NumPy helpers for embedding vector columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)


def magnitude(vector: Column) -> Column:
    """Return the largest absolute component, or null if the vector is null, empty or has a null or non-finite value."""
    # Spark orders NaN above infinity, and these functions skip nulls.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    has_nulls = F.array_contains(vector, F.lit(float("inf")).cast("float")).isNull()
    return F.when((max_abs < float("inf")) & ~has_nulls, max_abs)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors without nulls to a float64 matrix, one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / np.where(max_abs > 0, max_abs, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from every row to every centroid with a single matrix product."""
    return (
        np.einsum("ij,ij->i", rows, rows)[:, None]
        - 2 * rows @ centroids.T
        + (centroids * centroids).sum(axis=1)
    )


def sums_by_cluster(
    rows: np.ndarray, clusters: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Sum the rows of each cluster, with the cluster's row count appended as the last column."""
    sums = np.zeros((n_clusters, rows.shape[1] + 1), rows.dtype)
    sizes = np.bincount(clusters, minlength=n_clusters)
    sums[sizes > 0, :-1] = np.add.reduceat(
        rows[np.argsort(clusters)], (sizes.cumsum() - sizes)[sizes > 0]
    )
    sums[:, -1] = sizes
    return sums
