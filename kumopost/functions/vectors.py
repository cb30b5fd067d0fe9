"""Matrix operations that run within a task on a single size-bounded tile of charts."""

from itertools import product

import numpy as np
import pyarrow as pa

# These batch sizes keep intermediate matrices within a few tens of megabytes.
_ROWS_PER_PRODUCT = 64
_SERIES_PER_PART = 256
# A smaller cell costs more to set up than to search.
CHARTS_PER_CELL = 128
# A variance this small relative to the sum of squares is rounding error, so the series is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def top_k_dot_products(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and values of each left row's `k` largest dot products with the right rows."""
    k = min(k, len(right))
    indexes, values = [], []
    for start in range(0, len(left), _ROWS_PER_PRODUCT):
        products = left[start : start + _ROWS_PER_PRODUCT] @ right.T
        top_k = (
            products.argmax(axis=1)[:, None]
            if k == 1
            else np.argpartition(products, -k)[:, -k:].copy()
        )
        indexes.append(top_k)
        values.append(np.take_along_axis(products, top_k, axis=1))
    return np.concatenate(indexes), np.concatenate(values)


def find_candidate_cells(
    charts: np.ndarray, pivots: np.ndarray, thresholds: np.ndarray, radius_factor: float
) -> np.ndarray:
    """Return a chart-by-pivot mask of the cells that may contain a dot product above the chart's threshold.

    Each threshold defines a search radius. A cell is a candidate if its boundary with the chart's own cell
    is within `radius_factor` times that radius.
    """
    dimensions = charts.shape[1]
    products = charts @ pivots.T
    pivot_distances = np.sqrt(
        np.maximum(2 * (dimensions - pivots[products.argmax(axis=1)] @ pivots.T), 1e-12)
    )
    radii = np.sqrt(2 * np.maximum(dimensions - thresholds, 0))
    limits = np.where(
        np.isinf(radii), np.inf, radius_factor * np.nan_to_num(radii, posinf=0)
    )
    return (
        products.max(axis=1, keepdims=True) - products
        <= limits[:, None] * pivot_distances
    )


def top_k_in_cells(
    left: np.ndarray,
    right: np.ndarray,
    k: int,
    thresholds: np.ndarray,
    radius_factor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `top_k_dot_products` on scaled charts, partitioning `right` into cells of about `CHARTS_PER_CELL` rows.

    Each left row probes its own cell first, then the candidate cells for the higher of its threshold and its
    k-th best dot product so far. Unfilled result slots have the value negative infinity.
    """
    pivots = right[::CHARTS_PER_CELL]
    right_cells, left_cells = (
        top_k_dot_products(side, pivots, 1)[0][:, 0] for side in (right, left)
    )
    members = {
        cell: np.flatnonzero(right_cells == cell) for cell in np.unique(right_cells)
    }
    indexes = np.zeros((len(left), k), np.int64)
    values = np.full((len(left), k), -np.inf)

    def probe_cell(cell: int, rows: np.ndarray) -> None:
        if len(rows):
            matches, products = top_k_dot_products(left[rows], right[members[cell]], k)
            matches = np.hstack((indexes[rows], members[cell][matches]))
            products = np.hstack((values[rows], products))
            top_k = np.argsort(-products, axis=1, kind="stable")[:, :k]
            indexes[rows], values[rows] = np.take_along_axis(
                matches, top_k, 1
            ), np.take_along_axis(products, top_k, 1)

    for cell in members:
        probe_cell(cell, np.flatnonzero(left_cells == cell))
    thresholds = np.maximum(thresholds, values[:, -1])
    batches = (
        slice(start, start + _SERIES_PER_PART)
        for start in range(0, len(left), _SERIES_PER_PART)
    )
    is_candidate = np.concatenate(
        [
            find_candidate_cells(left[batch], pivots, thresholds[batch], radius_factor)
            for batch in batches
        ]
    )
    for cell in members:
        probe_cell(cell, np.flatnonzero(is_candidate[:, cell] & (left_cells != cell)))
    return indexes, values


def _find_correlated_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, min_overlap: int
) -> np.ndarray:
    """Flag row pairs of x and y with correlation >= `threshold` over at least `min_overlap` shared finite columns."""
    has_x, has_y = (np.isfinite(side).astype(float) for side in (x, y))
    x, y = np.where(has_x, x, 0), np.where(has_y, y, 0)
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    squares_x = n * (x**2 @ has_y.T)
    squares_y = n * (has_x @ y.T**2)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    comparable = (
        (n >= min_overlap)
        & (scaled_var_x > _CONSTANT_TOLERANCE * squares_x)
        & (scaled_var_y > _CONSTANT_TOLERANCE * squares_y)
    )
    return comparable & (
        n * (x @ y.T) - sum_x * sum_y
        >= threshold * np.sqrt(np.abs(scaled_var_x * scaled_var_y))
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components in `roots` along new edges and return the lowest node id in each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_correlated_components(
    series: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    min_overlap: int,
) -> np.ndarray:
    """Label each series with the lowest row index in its connected component of correlated left-right pairs.

    Each series consists of the list columns `days` and `values`. A pair of batches is skipped if all of its
    rows are already in the same component.
    """
    series_days = series["days"].combine_chunks()
    days, columns = np.unique(series_days.flatten(), return_inverse=True)
    values = np.full((len(series), len(days)), np.nan)
    values[series_days.value_parent_indices().to_numpy(), columns] = (
        series["values"].combine_chunks().flatten()
    )
    roots = np.arange(len(series))
    batches = (
        np.split(side, range(_SERIES_PER_PART, len(side), _SERIES_PER_PART))
        for side in (left, right)
    )
    for left_batch, right_batch in product(*batches):
        if len(np.union1d(roots[left_batch], roots[right_batch])) > 1:
            left_idx, right_idx = np.nonzero(
                _find_correlated_pairs(
                    values[left_batch], values[right_batch], threshold, min_overlap
                )
            )
            roots = _merge_components(
                roots, left_batch[left_idx], right_batch[right_idx]
            )
    return roots
