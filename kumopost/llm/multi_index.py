"""An inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Vectors are split into two halves, each quantized with its own codebook. A cell is a pair of codewords, so two small
codebooks define a fine grid. A vector's squared distance to a cell is the sum of the squared distances of its halves.
The multi-sequence algorithm merges the two sorted distance lists to visit cells nearest first without sorting them all.
"""

from dataclasses import dataclass, replace

import numpy as np

from kumopost.llm.arrays import row_ids_to_offsets
from kumopost.llm.embeddings import squared_distances, sums_by_cluster, normalize_rows
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

DISTANCES_PER_BATCH = 1 << 20
_LLOYD_ROUNDS = 8
_TRIAL_PAIRS = 8192


@dataclass(frozen=True)
class MultiIndex:
    """Two-codebook index. A query probes cells whose squared distance is within `slack` of its nearest cell's."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float

    @property
    def n_cells(self) -> int:
        """Total number of cells. Ids are in row-major order, so cells with the same first codeword are contiguous."""
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return each vector's squared distance to every codeword minus that to its nearest one."""
        distances = map(
            squared_distances, np.array_split(vectors, 2, axis=1), self.codebooks
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]

    def nearest_cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cells within `slack`, nearest first, as a flat array with per-vector offsets.

        With both codebooks sorted by distance, the frontier tracks the next unvisited cell for each first codeword.
        Each iteration visits the nearest frontier cell, vectorized across all vectors that are still active.
        """
        excess_distances = self.detours(vectors)
        codeword_order = [
            np.argsort(half, axis=1, kind="stable") for half in excess_distances
        ]
        first_dists, second_dists = (
            np.take_along_axis(half, order, axis=1)
            for half, order in zip(excess_distances, codeword_order)
        )
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dists[
            :, : (first_dists <= self.slack).sum(axis=1).max()
        ].copy()
        second_ranks = np.zeros(frontier.shape, np.int64)
        rows = np.arange(len(vectors))
        visited = []
        while len(rows):
            first_ranks = frontier[rows].argmin(axis=1)
            within_slack = frontier[rows, first_ranks] <= self.slack
            rows = rows[within_slack]
            first_ranks = first_ranks[within_slack]
            cells = (
                codeword_order[0][rows, first_ranks] * len(self.codebooks[1])
                + codeword_order[1][rows, second_ranks[rows, first_ranks]]
            )
            visited.append((rows, cells))
            second_ranks[rows, first_ranks] += 1
            frontier[rows, first_ranks] = (
                first_dists[rows, first_ranks]
                + second_dists[rows, second_ranks[rows, first_ranks]]
            )
        rows, cells = map(np.concatenate, zip(*visited))
        order = np.argsort(rows, kind="stable")
        return cells[order], row_ids_to_offsets(rows[order], len(vectors))


def single_cell_index(dimensions: int) -> MultiIndex:
    """Build a single-cell index, which compares all vectors by brute force."""
    return MultiIndex(tuple(np.array_split(np.zeros((1, dimensions)), 2, axis=1)), 0.0)


def fit_multi_index(
    sample: np.ndarray, n_codewords: int, cosine: float, recall: float
) -> MultiIndex:
    """Fit an index on a sample of unit vectors, targeting `recall` for pairs at the given cosine similarity.

    The slack is calibrated on synthetic pairs: a sample vector and a copy rotated towards another until the pair has
    the given similarity. These pairs differ along the directions in which the data vary, which cells separate best.
    """
    rng = np.random.default_rng(0)
    codebooks = tuple(
        _fit_codebook(half, n_codewords, rng)
        for half in np.array_split(sample, 2, axis=1)
    )
    index = MultiIndex(codebooks, 0.0)
    required_slacks = []
    batch_size = max(1, DISTANCES_PER_BATCH // max(n_codewords, sample.shape[1]))
    for start in range(0, _TRIAL_PAIRS, batch_size):
        vectors, targets = sample[
            rng.integers(len(sample), size=(2, min(batch_size, _TRIAL_PAIRS - start)))
        ]
        # Add jitter, since the rotation direction is undefined for duplicate vectors.
        targets += rng.uniform(-1e-6, 1e-6, targets.shape)
        orthogonal = normalize_rows(
            targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
        )
        required_slacks.append(
            _compute_required_slack(
                index, vectors, cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
            )
        )
    return replace(
        index, slack=float(np.quantile(np.concatenate(required_slacks), recall)) + 1e-9
    )


def _compute_required_slack(
    index: MultiIndex, vectors: np.ndarray, neighbors: np.ndarray
) -> np.ndarray:
    """Return the minimum slack for each vector to probe its neighbor's cell, followed by the reverse direction."""
    rows = np.arange(len(vectors))
    excess_distances = (index.detours(vectors), index.detours(neighbors))
    return np.concatenate(
        [
            sum(query[rows, target.argmin(axis=1)] for query, target in zip(*pair))
            for pair in (excess_distances, excess_distances[::-1])
        ]
    )


def _fit_codebook(
    vectors: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `n_codewords` centroids with k-means. k-means++ seeding avoids wasting centroids on duplicates."""
    seed_indices = [0]
    min_distances = np.square(vectors - vectors[0]).sum(axis=1)
    while len(seed_indices) < n_codewords and min_distances.any():
        seed_indices.append(
            rng.choice(len(vectors), p=min_distances / min_distances.sum())
        )
        min_distances = np.minimum(
            min_distances, np.square(vectors - vectors[seed_indices[-1]]).sum(axis=1)
        )
    codebook, batches = vectors[seed_indices], np.array_split(
        vectors, 1 + len(vectors) * n_codewords // DISTANCES_PER_BATCH
    )
    for _ in range(_LLOYD_ROUNDS):
        assignments = np.concatenate(
            [squared_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = sums_by_cluster(vectors, assignments, len(codebook))
        sums = sums[sums[:, -1] > 0]
        codebook = sums[:, :-1] / sums[:, -1:]
    return codebook
