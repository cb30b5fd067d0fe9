"""Tests for near-duplicate grouping against all-pairs comparison, and for SuperMinHash signature properties."""

import random
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kumopost.llm import near_duplicates, superminhash
from kumopost.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    union_find,
)
from kumopost.llm.overlap_bounds import overlap_bounds
from kumopost.llm.superminhash import shingle_sets, compute_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    with_conflicting_columns,
    words,
)


def shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def brute_force_duplicate_groups(rows, n):
    doc_shingles = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        if group_ids[left_id] != group_ids[right_id] and 100 * len(
            left & right
        ) >= 80 * len(left | right):
            min_root, max_root = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def collect_duplicate_groups(spark, rows, **options):
    input_df = with_conflicting_columns(
        documents(spark, rows), "node", "bands", "kept", "component_id"
    )
    return Counter(
        map(
            tuple,
            near_duplicate_groups(input_df, SimilarityConfig(**options)).collect(),
        )
    )


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"w{rng.random()}"
    return edited


def make_duplicate_clusters(seed, most_edits):
    """Generate a near-threshold cluster, a chain of cumulative edits, exact duplicates and unrelated documents."""
    rng = random.Random(seed)
    base, chain = words(rng, 100), [words(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], most_edits // 2))
    cluster = [
        apply_random_edits(rng, base, rng.randint(most_edits // 3, most_edits))
        for _ in range(120)
    ]
    texts = [
        " ".join(tokens)
        for tokens in cluster
        + chain
        + [chain[7]] * 50
        + [words(rng, 50) for _ in range(30)]
    ] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    "n, most_edits, block_bytes", [(2, 7, 1 << 22), (2, 7, 30_000), (5, 3, 60_000)]
)
def test_groups_match_brute_force_for_any_block_size(spark, n, most_edits, block_bytes):
    rows = make_duplicate_clusters(n, most_edits)
    assert collect_duplicate_groups(
        spark, rows, shingle_words=n, block_bytes=block_bytes
    ) == brute_force_duplicate_groups(rows, n)


def make_templated_pages(body_lengths):
    """Generate pages that share a 100-shingle template, each with a unique body."""
    template = " ".join(f"t{n}" for n in range(104))
    return [
        (doc_id, " ".join([template, *(f"b{doc_id}-{n}" for n in range(k))]))
        for doc_id, k in enumerate(body_lengths)
    ]


@pytest.fixture
def visited_blocks(monkeypatch):
    """Record which nodes probe which blocks in each verification pass."""
    passes = []
    original_verified = near_duplicates._verified

    def record_probes(hosts, residents, probes, similarity):
        passes.append(probes.collect())
        return original_verified(hosts, residents, probes, similarity)

    monkeypatch.setattr(near_duplicates, "_verified", record_probes)
    return passes


def test_cluster_below_threshold_skips_cross_block_comparison(spark, visited_blocks):
    rows = make_templated_pages([13] * 300)
    rows += [(1000 + doc_id, f"{text} copied") for doc_id, text in rows[::10]]
    assert collect_duplicate_groups(
        spark, rows, block_bytes=50_000
    ) == brute_force_duplicate_groups(rows, 5)
    assert len(visited_blocks) == 1


def test_cluster_probes_only_block_with_page_meeting_threshold(spark, visited_blocks):
    rows = make_templated_pages([21] * 50 + [20, 21] * 125 + [5])
    actual = collect_duplicate_groups(spark, rows, block_bytes=50_000)
    assert (
        actual == brute_force_duplicate_groups(rows, 5)
        and sum(not is_kept for *_, is_kept in actual) == 125
    )
    first_pass_blocks, second_pass_blocks = (
        {probe.block for probe in probes if probe.node != rows[-1][0]}
        for probes in visited_blocks
    )
    assert len(first_pass_blocks) > 20 and len(second_pass_blocks) == 1


def product_pages(n):
    """Generate pages from a template with 12 slots of 3 values each, so no shingle is unique to one page."""
    rng = random.Random(n)
    slots = [
        [f"a{slot} b{slot} v{slot}-{value} c{slot}" for value in range(3)]
        for slot in range(12)
    ]
    return [(doc_id, " ".join(map(rng.choice, slots))) for doc_id in range(n)]


def test_block_probes_per_page_stay_bounded_as_cluster_grows(spark, visited_blocks):
    for rows in map(product_pages, (400, 1600)):
        actual = collect_duplicate_groups(
            spark, rows, shingle_words=2, block_bytes=100_000
        )
        assert (
            actual == brute_force_duplicate_groups(rows, 2)
            and 10 < sum(not is_kept for *_, is_kept in actual) < len(rows) - 100
        )
        assert len(visited_blocks[-1]) < 6 * len(rows)


def test_overlap_computation_runs_in_linear_time():
    n_shingles = 4_000_000
    sets = superminhash.ShingleSets(
        np.tile(np.arange(n_shingles), 2), np.arange(3) * n_shingles, np.zeros(0)
    )
    start_time = time.thread_time()
    assert (sets.overlaps(2) == n_shingles).all()
    assert time.thread_time() - start_time < 8


def test_overlap_bounds_count_shingles_unique_to_group_and_use_loosest_bound_per_node(
    spark,
):
    rows = [
        (1, 1, "a b c d x"),
        (2, 1, "a b c d x y"),
        (3, 3, "a b c d"),
        (3, 3, "p q"),
    ]
    texts_df = spark.createDataFrame(
        [(*row[:2], row[2].encode()) for row in rows],
        "node long, group long, text binary",
    )
    bounds_df = overlap_bounds(texts_df, 1, Fraction(4, 5), lambda df: df)
    assert collect_sorted(bounds_df, "node", "n_private", "tolerance") == [
        (1, 1, 0),
        (2, 2, -1),
        (3, 0, 1),
    ]


def test_repeating_decimal_threshold_is_compared_exactly(spark):
    rows = [
        (n, " ".join(f"w{position}" for position in range(n)))
        for n in (1000, 5000, 6000)
    ]
    actual = collect_duplicate_groups(spark, rows, shingle_words=1, threshold=5 / 6)
    assert {doc_id: group_id for doc_id, _, group_id, _ in actual} == {
        1000: 1000,
        5000: 5000,
        6000: 5000,
    }
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=80)


def test_handles_threshold_boundary_null_ids_and_very_long_texts(spark):
    long_text_words = words(random.Random(8), 100_000)
    rows = [
        (1, "a b c d e f"),
        (2, "A\tb c d\ne"),
        (3, "p q r s t"),
        (4, "p q r s"),
        (None, "p q r s"),
        (5, "É x"),
        (6, "é x"),
    ]
    rows += [
        (7, "m n"),
        (7, "m n"),
        (7, "u v"),
        (8, "u v"),
        (9, " ".join(long_text_words)),
        (10, " ".join(long_text_words[:85_000])),
    ]
    rows += [(11, " ".join(long_text_words[:60_000]))]
    actual = collect_duplicate_groups(spark, rows, shingle_words=2)
    assert actual == brute_force_duplicate_groups(rows, 2)
    assert {
        doc_id: group_id for doc_id, _, group_id, is_kept in actual if not is_kept
    } == {2: 1, 8: 7, 10: 9}


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    input_df = with_conflicting_columns(
        documents(
            spark,
            [(2, "a b"), (1, "A  b"), (1, "A  b"), (3, None), (4, None), (None, "a b")],
        ),
        "kept",
    )
    expected = [
        (None, "a b", "clash"),
        (1, "A  b", "clash"),
        (3, None, "clash"),
        (4, None, "clash"),
    ]
    assert collect_sorted(drop_near_duplicates(input_df), "*") == expected
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 60))
        for pair in range(500)
        for start in (0, 20)
    ]
    signatures = compute_signatures(shingle_sets(pa.array(texts), 1), 256)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 256)


def test_early_stopping_does_not_change_signatures(monkeypatch):
    sets = shingle_sets(
        pa.array([" ".join(words(random.Random(n), n)) for n in (0, 1, 5, 300)]), 1
    )
    monkeypatch.setattr(superminhash, "_DRAWS_PER_STEP", 1)
    early_stop_signatures = compute_signatures(sets, 64)
    monkeypatch.setattr(superminhash, "_DRAWS_PER_STEP", 10**9)
    assert (early_stop_signatures == compute_signatures(sets, 64)).all()
    assert sorted(early_stop_signatures[1] >> 48) == list(range(64))


def test_union_find_merges_shuffled_chain_into_one_component():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert union_find(501, chain[1:], chain[:-1]).tolist() == [0, *[1] * 499, 500]
