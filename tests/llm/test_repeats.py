"""Test repeated-passage removal against a brute-force index of all byte windows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kumopost.llm import repeats
from kumopost.llm.repeats import remove_repeats
from kumopost.llm.suffix_slices import COUNT, KEY, KEY_BITS, Slicer, Slices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_repeats(rows, window):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    results = Counter()
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[
            doc_id,
            len(data),
            sum(removal_mask),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def removed(spark, rows, **options):
    results = remove_repeats(
        with_conflicting_columns(
            documents(spark, rows), "id", "variant", "spans", "kept"
        ),
        **options,
    ).collect()
    assert all(row.id == row.variant == row.spans == "clash" for row in results)
    return Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            bytes(r.kept),
        )
        for r in results
    )


def make_overlapping_documents(seed):
    """Generate documents that share passages of varying length, with IDs independent of row order."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 40, "cc") for _ in range(6)]

    def make_fragment():
        start = rng.randrange(150)
        return (
            rng.choice(passages)[start : start + rng.randrange(20, 160)]
            if rng.random() < 0.5
            else generate_text(rng, 5, "cc")
        )

    texts = (
        ["".join(make_fragment() for _ in range(rng.randrange(8))) for _ in range(150)]
        + EDGE_CASE_TEXTS * 2
        + [passages[0]] * 60
    )
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


@pytest.mark.parametrize("window", [1, 9, 50, 64])
def test_results_match_brute_force(spark, window):
    assert removed(
        spark, make_overlapping_documents(window), window_bytes=window
    ) == brute_force_repeats(make_overlapping_documents(window), window)


def test_multiple_shuffles_waves_and_hot_anchors_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(repeats, "_HOT_IN_SAMPLE", 3)
    monkeypatch.setattr(repeats, "_CUT_BYTES", 2000)
    monkeypatch.setattr(repeats, "_SLICES_PER_FLUSH", 100)
    assert removed(
        spark, make_overlapping_documents(0), bucket_bytes=2500, fan_out=4
    ) == brute_force_repeats(make_overlapping_documents(0), 50)


def test_length_threshold_duplicate_ids_null_ids_and_long_texts(spark):
    rng = random.Random(5)
    first = generate_text(rng, 30)
    second = generate_text(rng, 30)
    third = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    rows = [
        (1, first + first),
        (2, f"<{first[:49]}>"),
        (3, f"[{first[:50]}]"),
        (None, second),
        (4, second),
        (4, second),
    ]
    rows += [
        (5, third),
        (5, third + first),
        (6, first[:30]),
        (7, first[30:60]),
        (8, long_text),
        (9, f"{long_text[9:]}!{'a' * 90_000}"),
    ]
    actual = removed(spark, rows)
    assert actual == brute_force_repeats(rows, 50)
    assert (3, 52, 50, ((1, 51),), b"[]") in actual
    assert {doc_id for doc_id, _, n_removed, _, _ in actual if n_removed} == {3, 5, 9}


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    shared = "x" * 60
    rows = [(1, f"é{shared}é"), (2, f"ũ{shared}è")]
    assert (2, 64, 62, ((1, 63),), b"\xc5\xa8") in removed(spark, rows)
    assert (2, 64, 60, ((2, 62),), "ũè".encode()) in removed(
        spark, rows, whole_characters=True
    )


def test_empty_input_and_texts_shorter_than_window(spark):
    assert removed(spark, []) == {}
    assert removed(spark, [(1, None), (2, "ab")]) == {
        (1, 0, 0, (), b""): 1,
        (2, 2, 0, (), b"ab"): 1,
    }


def test_common_phrase_does_not_cause_bucket_skew():
    rng = random.Random(6)
    texts = pa.array(
        [
            f"{rng.randbytes(15).hex()} a phrase of some forty bytes, no more {rng.randbytes(15).hex()}"
            for _ in range(2000)
        ]
    )
    anchors, counts = np.unique(Slicer(50).runs(texts)[0], return_counts=True)

    def compute_max_bucket_fraction(hot_anchors):
        slicer = Slicer(50, 64, hot_anchors.view(np.int64))
        slices = slicer.settle_copies(
            slicer.cut(texts, np.arange(2000), np.zeros(2000, int))
        )
        metadata = Slices.joined(slicer.split_hot(slices)).facts
        bucket_sizes = np.bincount(metadata[metadata[:, COUNT] != 0, KEY] >> KEY_BITS)
        return bucket_sizes.max() / bucket_sizes.sum()

    assert compute_max_bucket_fraction(anchors[:0]) > 0.1
    assert compute_max_bucket_fraction(anchors[counts > 20]) < 0.025
