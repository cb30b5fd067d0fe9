"""Test bounded k-means against an integer implementation of Lloyd's algorithm, and test its geometric bounds."""

import hashlib
import math

import numpy as np
import pytest

from kumopost.llm import drift_bounds
from kumopost.llm.clustering import KMeansConfig, cluster_embeddings
from kumopost.llm.drift_bounds import (
    greatest_approach,
    compute_centroid_update,
    reassign,
    init_bounds,
)
from kumopost.llm.embeddings import normalize_rows
from tests.llm.support import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(rows, config):
    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        vector
        for _, vector in sorted(valid_rows, key=sampling_key)[: config.n_clusters]
    ]
    for _ in range(config.n_rounds):
        labels = [find_nearest_centroid(vector)[1] for _, vector in valid_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return (
        sorted(
            (
                (vec_id, *find_nearest_centroid(vector)[::-1])
                for vec_id, vector in valid_rows
            ),
            key=repr,
        ),
        centroids,
    )


def check(spark, rows, config):
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(3),
        "vector",
        "cluster",
        "block",
        "lot",
    )
    result = cluster_embeddings(embeddings, config)
    assert (
        sorted(map(tuple, result.members.collect()), key=repr),
        result.centroids.tolist(),
    ) == reference_kmeans(rows, config)
    return result


def make_blobs(seed, n_samples, dimensions):
    rng = np.random.default_rng(seed)
    return rng.normal(0, 6, (12, dimensions))[
        rng.integers(12, size=n_samples)
    ] + rng.normal(0, 1, (n_samples, dimensions))


def test_matches_lloyds_algorithm_while_skipping_most_scans(spark):
    result = check(
        spark,
        list(enumerate(make_blobs(0, 1500, 4).tolist())),
        KMeansConfig(dimensions=4, n_rounds=15),
    )
    first_count, *later_counts = result.n_scanned
    assert (
        first_count == 1500
        and later_counts[-1] < 300
        and sum(later_counts) < first_count * len(later_counts) / 3
    )


@pytest.mark.parametrize("seed", range(2))
def test_handles_cluster_becoming_empty_in_a_partition(spark, seed):
    """Range partitioning sorted 1-D input gives each task its own interval, which clusters move into and out of."""
    rows = list(
        enumerate(
            np.sort(
                np.random.default_rng(seed).exponential(9, (200, 1)), axis=0
            ).tolist()
        )
    )
    config = KMeansConfig(dimensions=1, n_rounds=6)
    result = cluster_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA).repartitionByRange(8, "vec_id"),
        config,
    )
    assert (
        sorted(map(tuple, result.members.collect()), key=repr),
        result.centroids.tolist(),
    ) == reference_kmeans(rows, config)


def test_handles_ties_invalid_vectors_and_duplicate_rows(spark):
    lattice = list(
        enumerate(
            np.random.default_rng(1).integers(-3, 4, (300, 2)).astype(float).tolist()
        )
    )
    edge_cases = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [0.0, -0.0],
    ]
    rows = (
        lattice
        + lattice[:40] * 2
        + list(enumerate(edge_cases, 400))
        + [(None, [2.5, -0.1]), (7, [-9.0, 9.0])]
    )
    check(spark, rows, KMeansConfig(n_clusters=9, n_rounds=4, dimensions=2, scale=1))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, [1.0, 2.0])], [(n, [1.0, 2.0]) for n in (None, 1, 2)]],
)
def test_fewer_distinct_vectors_than_clusters(spark, rows):
    check(spark, rows, KMeansConfig(dimensions=2))


def test_distances_are_exact_beyond_double_precision_and_overflow_raises(spark):
    rows = list(enumerate((10**9 + make_blobs(2, 100, 2)).tolist()))
    check(spark, rows, KMeansConfig(n_clusters=3, n_rounds=2, dimensions=2, scale=1))
    with pytest.raises(OverflowError):
        check(spark, rows, KMeansConfig(dimensions=2))


def test_outliers_with_one_huge_component_are_clustered_exactly(spark):
    outliers = [[sign * 1_480_000.0] + [0.5] * 63 for sign in (1, -1)]
    check(
        spark,
        list(enumerate(outliers + make_blobs(4, 8, 64).tolist())),
        KMeansConfig(n_rounds=2),
    )
    check(spark, list(enumerate(outliers)), KMeansConfig(n_clusters=1, n_rounds=0))


def test_centroid_update_prunes_most_centroid_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    n = 400
    evaluated = []
    old = rng.integers(-300, 300, (n, 16))
    radii = rng.uniform(0, 900, n)
    new = old + (rng.normal(size=old.shape) * rng.exponential(5, (n, 1))).astype(int)
    pairwise_bounds = np.array(
        [greatest_approach(old, radii, old[i], new[i]) for i in range(n)]
    )
    np.fill_diagonal(pairwise_bounds, 0)
    monkeypatch.setattr(
        drift_bounds,
        "greatest_approach",
        lambda *args: evaluated.extend(args[1]) or greatest_approach(*args),
    )
    assert compute_centroid_update(old, new, radii).approach == pytest.approx(
        pairwise_bounds.max(axis=0), rel=1e-12
    )
    assert len(evaluated) < n * n / 10


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
def test_distance_decrease_within_sphere_never_exceeds_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    for _ in range(100):
        old, new = rng.normal(0, 1, (2, dimensions))
        centers = rng.normal(0, 2, (20, dimensions))
        radii = rng.exponential(1.5, 20)
        offsets = normalize_rows(rng.normal(size=(200, dimensions))) * np.minimum(
            1, rng.uniform(0, 2, (200, 1))
        )
        points = centers[:, None] + radii[:, None, None] * offsets
        distance_decreases = np.linalg.norm(points - old, axis=2) - np.linalg.norm(
            points - new, axis=2
        )
        assert (
            distance_decreases.max(axis=1)
            <= greatest_approach(centers, radii, old, new)
        ).all()


def test_bound_equals_full_drift_only_when_centroid_moves_towards_cluster():
    centers = np.array(
        [[100.0, 0], [0, 100], [-100, 0]]
    )  # Ahead of, beside and behind the moving centroid.
    bounds = greatest_approach(
        centers, np.full(3, 10.0), np.array([-1.0, 0]), np.array([1.0, 0])
    )
    assert bounds == pytest.approx([2, 0.2, 0], abs=1e-4)


def test_geometric_bound_skips_scans_required_by_full_drift_bound():
    vectors = np.random.default_rng(3).integers(-10, 11, (200, 2))
    old = np.array([[0, 0], [100, 0]])
    new = np.array([[0, 0], [300, 0]])
    bounds, _ = reassign(
        vectors, init_bounds(200), compute_centroid_update(old, old, np.zeros(2))
    )
    update = compute_centroid_update(old, new, np.array([15.0, 0]))
    assert len(reassign(vectors, bounds, update)[1]) == 0
    assert (
        len(reassign(vectors, bounds, update._replace(approach=update.drift[::-1]))[1])
        == 200
    )
