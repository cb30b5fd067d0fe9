"""Exact nearest-centroid assignment, accelerated with the geometric bounds of Ryšavý and Hamerly (2016).

Each vector keeps an upper bound on the distance to its assigned centroid and a lower bound on the distance to any
other. When centroids move, the triangle inequality would reduce the lower bound by the largest drift. However, a
cluster's vectors all lie in a sphere, and a centroid that moves past or away from that sphere gets little closer to
them, which gives a tighter bound. Only vectors whose bounds overlap are compared with all centroids.
"""

from typing import NamedTuple

import numpy as np

from kumopost.llm.embeddings import squared_distances
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

BOUNDS = np.dtype([("cluster", "<i4"), ("upper", "<f8"), ("lower", "<f8")])
# Widen the bounds by far more than any floating-point rounding error, so ties always trigger a full scan.
_MARGIN = 1e-6
_DISTANCES_PER_SCAN = 1 << 21


class CentroidUpdate(NamedTuple):
    """New integer centroids, the distance each moved (`drift`), and each cluster's lower-bound decrease (`approach`)."""

    centroids: np.ndarray
    drift: np.ndarray
    approach: np.ndarray


def greatest_approach(
    centers: np.ndarray, radii: np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Return an upper bound, per sphere, on how much closer any of its points is to `new` than to `old`.

    Points with the same decrease in distance form a hyperboloid around the line of movement, inside a cone with its
    apex at the midpoint of `old` and `new`. The decrease is therefore at most the drift times the cosine of the
    point's angle to the direction of movement, measured at the midpoint. In the plane containing that line and a
    sphere's center, the smallest such angle is that of a tangent to the circle.
    """
    drift = np.linalg.norm(new - old)
    if not drift:
        return np.zeros(len(centers))
    offsets = centers - (old + new) / 2
    direction = (new - old) / drift
    parallel = offsets @ direction
    perpendicular = np.linalg.norm(offsets - parallel[:, None] * direction, axis=1)
    distances = np.hypot(parallel, perpendicular)
    is_outside = distances > radii
    half_angle = np.where(
        is_outside, np.arcsin(radii / np.where(is_outside, distances, np.inf)), np.pi
    )
    tangent_bound = drift * np.cos(
        np.maximum(np.arctan2(perpendicular, parallel) - half_angle, 0)
    )
    # Even near the midpoint, the decrease is at most twice the point's distance beyond the bisecting hyperplane.
    return (
        np.maximum(np.minimum(tangent_bound, 2 * (parallel + radii)), 0)
        + _MARGIN * drift
    )


def compute_centroid_update(
    old: np.ndarray, new: np.ndarray, radii: np.ndarray
) -> CentroidUpdate:
    """Compute the update from `old` to `new` centroids, given each cluster's radius around its old centroid.

    The distance to a centroid can't decrease by more than its drift. Centroids are therefore processed in descending
    order of drift, and a cluster is pruned once the remaining drifts are below its largest decrease so far. This
    usually skips nearly all centroid pairs.
    """
    before = old.astype(np.float64)
    after = new.astype(np.float64)
    max_decrease = np.zeros(len(old))
    drift = np.linalg.norm(after - before, axis=1)
    active = np.arange(len(old))
    for centroid_id in np.argsort(-drift):
        active = active[max_decrease[active] < drift[centroid_id] * (1 + _MARGIN)]
        if not len(active):
            break
        others = active[active != centroid_id]
        decreases = greatest_approach(
            before[others], radii[others], before[centroid_id], after[centroid_id]
        )
        max_decrease[others] = np.maximum(max_decrease[others], decreases)
    return CentroidUpdate(new, drift, max_decrease)


def init_bounds(n_vectors: int) -> np.ndarray:
    """Return initial bounds that force a full scan for every vector."""
    return np.full(n_vectors, np.array((0, np.inf, 0), BOUNDS))


def distances_to_assigned_centroids(
    vectors: np.ndarray, centroids: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Return the exact squared distance from each integer vector to its assigned centroid."""
    differences = vectors - centroids[clusters]
    return np.einsum("ij,ij->i", differences, differences)


def reassign(
    vectors: np.ndarray, bounds: np.ndarray, update: CentroidUpdate
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated `BOUNDS` of integer vectors and the indices of rescanned rows. Ties go to the first centroid."""
    bounds = bounds.copy()
    clusters, upper, lower = (bounds[name] for name in BOUNDS.names)
    upper += update.drift[clusters]
    lower -= update.approach[clusters]

    def filter_ambiguous(rows: np.ndarray) -> np.ndarray:
        return rows[(upper[rows] + _MARGIN) * (1 + _MARGIN) >= lower[rows]]

    rows = filter_ambiguous(np.arange(len(bounds)))
    upper[rows] = np.sqrt(
        distances_to_assigned_centroids(vectors[rows], update.centroids, clusters[rows])
    )
    rows, batch_size = filter_ambiguous(rows), max(
        1, _DISTANCES_PER_SCAN // len(update.centroids)
    )
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        clusters[batch], upper[batch], lower[batch] = _find_nearest_centroids(
            vectors[batch], update.centroids
        )
    return bounds, rows


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and its distances to the nearest and second-nearest centroids."""
    max_difference = max(int(vectors.max()), -int(vectors.min())) + int(
        np.abs(centroids).max()
    )
    # float64 multiplies much faster than int64, and is exact as long as every sum stays below 2**53.
    dtype = np.float64 if vectors.shape[1] * max_difference**2 < 1 << 53 else np.int64
    squared = squared_distances(vectors.astype(dtype), centroids.astype(dtype))
    rows = np.arange(len(vectors))
    nearest = squared.argmin(axis=1)
    distances = np.sqrt(squared)
    min_distances = distances[rows, nearest]
    distances[rows, nearest] = np.inf
    return nearest, min_distances, distances.min(axis=1)
