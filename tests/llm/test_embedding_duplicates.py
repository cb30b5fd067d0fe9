"""Tests for embedding deduplication and multi-index traversal against brute-force references."""

import math

import numpy as np
import pytest

from kumopost.llm import embedding_duplicates
from kumopost.llm.embedding_duplicates import (
    CosineSearchConfig,
    Recall,
    embedding_duplicate_groups,
    measure_recall,
)
from kumopost.llm.embeddings import normalize_rows
from kumopost.llm.multi_index import fit_multi_index
from tests.llm.support import collect_sorted, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_components(vectors, labels, threshold=0.93):
    """Return each vector's link count and connected component ID by comparing all pairs."""
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= threshold) & (
        labels[:, None] == labels
    )
    components = np.arange(len(vectors))
    while (
        (min_component := np.where(adjacency, components, len(vectors)).min(axis=1))
        != components
    ).any():
        components = min_component[min_component]
    return adjacency.sum(axis=1) - 1, components


def collect_duplicate_groups(spark, rows, config=CosineSearchConfig(), **options):
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(3),
        "vector",
        "node",
        "row",
        "cells",
        "kept",
    )
    return collect_sorted(
        embedding_duplicate_groups(embeddings, config, **options), "*"
    )


def collect_link_counts_and_components(
    spark, vectors, labels, config=CosineSearchConfig()
):
    rows = collect_duplicate_groups(
        spark, list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), config
    )
    ids, n_links, components, is_kept = map(np.array, zip(*rows))
    assert (is_kept == (ids == components)).all()
    return n_links, components


def test_meets_target_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        (
            originals,
            3
            * rotate_vectors(rng, originals, np.repeat([0.9301, 0.9299], [1500, 500])),
        )
    )
    labels = np.tile(np.arange(2000) % 2, 2)
    (n_links, components), (true_links, true_components) = (
        collect_link_counts_and_components(spark, vectors, labels),
        brute_force_components(vectors, labels),
    )
    assert (
        true_links.sum() == 3000
        and n_links.sum() >= 0.975 * 3000
        and (n_links <= true_links).all()
    )
    assert (components == true_components)[n_links == true_links].all()


def test_links_in_dense_cluster_with_outliers_are_independent_of_block_size(spark):
    rng = np.random.default_rng(1)
    background = normalize_rows(rng.normal(size=(500, 16)))
    cluster = rotate_vectors(
        rng,
        np.repeat(background[:1], 900, axis=0),
        np.append(np.ones(200), 1 - rng.exponential(0.015, 700)),
    )
    vectors = rng.permutation(np.vstack((background, cluster)))
    labels = np.zeros(1400, int)
    results = [
        collect_link_counts_and_components(
            spark, vectors, labels, CosineSearchConfig(cell_rows=8, block_rows=n)
        )
        for n in (8192, 20)
    ]
    true_links, true_components = brute_force_components(vectors, labels)
    assert np.array_equal(*results)
    assert (results[0][0] <= true_links).all() and results[0][
        0
    ].sum() >= 0.995 * true_links.sum()
    assert (results[0][1] == true_components).all()


def test_splitting_tile_into_blocks_preserves_links_between_neighbouring_cells(spark):
    vectors = np.random.default_rng(5).normal(size=(2000, 6))
    labels = np.zeros(2000, int)
    single_block, multi_block = (
        collect_link_counts_and_components(
            spark, vectors, labels, CosineSearchConfig(block_rows=n)
        )
        for n in (8192, 250)
    )
    true_links, _ = brute_force_components(vectors, labels)
    assert multi_block[0].sum() == single_block[0].sum() >= 0.99 * true_links.sum()
    assert (
        np.array_equal(single_block, multi_block)
        and (multi_block[0] <= true_links).all()
    )


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    rng = np.random.default_rng(2)
    input_row_counts = []
    original_map_batches = embedding_duplicates.map_batches
    background = normalize_rows(rng.normal(size=(300, 32)))
    vectors = np.vstack(
        (
            background,
            rotate_vectors(rng, np.repeat(background[:1], 3000, axis=0), 0.999),
        )
    )
    monkeypatch.setattr(
        embedding_duplicates,
        "map_batches",
        lambda *args: input_row_counts.append(args[0].count())
        or original_map_batches(*args),
    )
    labels = np.zeros(3300, int)
    assert np.array_equal(
        collect_link_counts_and_components(
            spark, vectors, labels, CosineSearchConfig(block_rows=100)
        ),
        brute_force_components(vectors, labels),
    )
    assert input_row_counts[0] < 3 * 3300


def test_transitively_linked_vectors_form_one_component(spark):
    angles = np.random.default_rng(3).permutation(12) * 0.3
    n_links, components = collect_link_counts_and_components(
        spark, np.column_stack((np.cos(angles), np.sin(angles))), np.zeros(12, int)
    )
    assert sorted(n_links) == [1, 1] + [2] * 10 and not components.any()


def test_handles_edge_case_vectors_labels_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 20)]
    rows += [
        (None, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300] * 2, 1),
    ]
    rows += [
        (4, [1.0, 1.0], 2),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [-1.0, -1.0], 1),
    ]
    rows += [(8, [1.0] * 3000, 1), (9, [2.0] * 3000, 1), (10, [5.0], 1), (11, [0.5], 1)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, 4, 5, 6, 7, *range(20, 34))
    ]
    linked = [(1, 3, 1, True)] * 2 + [(2, 3, 1, False), (3, 3, 1, False)]
    other_dimensions = [
        (8, 1, 8, True),
        (9, 1, 8, False),
        (10, 1, 10, True),
        (11, 1, 10, False),
    ]
    assert sorted(collect_duplicate_groups(spark, rows), key=repr) == sorted(
        singletons + linked + other_dimensions, key=repr
    )


def test_handles_empty_input_and_no_label_column(spark):
    assert collect_duplicate_groups(spark, []) == []
    rows = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], None)]
    assert collect_duplicate_groups(spark, rows, label_col=None) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_measured_recall_reflects_links_missed_at_low_target_recall(spark):
    vectors = np.random.default_rng(6).normal(size=(1500, 6))
    labels = np.arange(1500) % 2
    edge_case_rows = [
        (None, vectors[0].tolist(), 0),
        (2000, None, 0),
        (2005, vectors[0].tolist(), None),
        (2010, [1.0], 0),
    ]
    embeddings = spark.createDataFrame(
        [*zip(range(1500), vectors.tolist(), labels.tolist()), *edge_case_rows],
        VECTOR_SCHEMA,
    )
    embeddings = with_conflicting_columns(
        embeddings.coalesce(3), "node", "row", "cells", "n_links"
    )
    config = CosineSearchConfig(target_recall=0.6, block_rows=40)
    groups = embedding_duplicate_groups(embeddings, config)
    n_found = sum(
        row.n_links for row in groups.dropna().collect() if row.vec_id % 5 == 0
    )
    recall = measure_recall(embeddings, groups, config, every=5)
    assert (
        recall == Recall(n_found, brute_force_components(vectors, labels)[0][::5].sum())
        and 0.5 < recall.share < 0.9
    )
    assert measure_recall(embeddings.limit(0), groups.limit(0)).share == 1


def test_nearest_cells_returns_small_subset_ordered_by_distance():
    vectors = normalize_rows(np.random.default_rng(4).normal(size=(2000, 33)))
    index = fit_multi_index(vectors, 40, 0.93, 0.99)
    cells, offsets = index.nearest_cells(vectors[:100])
    centroids = np.array(
        [
            np.concatenate((first, second))
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    for vector, actual_cells in zip(vectors, np.split(cells, offsets[1:-1])):
        distances = np.square(centroids - vector).sum(axis=1)
        assert (
            actual_cells.tolist()
            == np.argsort(distances)[
                : (distances <= distances.min() + index.slack).sum()
            ].tolist()
        )
    assert len(cells) < 0.05 * 100 * index.n_cells
