"""Tests for benchmark decontamination against a brute-force scan. All benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kumopost.llm.decontamination import find_contamination
from kumopost.llm.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(text, items):
    word_matches = list(WORD_PATTERN.finditer((text or "").encode().lower()))
    doc_words = [match[0] for match in word_matches]
    hit_mask = bytearray(len(word_matches))
    item_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall((item_text or "").encode().lower())
        n = min(10, len(item_words))
        item_ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(doc_words) - n + 1) if n else ():
            if tuple(doc_words[start : start + n]) in item_ngrams:
                hit_mask[start : start + n] = b"\1" * n
                item_ids.add(item_id)
    spans = [
        (
            *run.span(),
            word_matches[run.start()].start(),
            word_matches[run.end() - 1].end(),
        )
        for run in re.finditer(b"\1+", hit_mask)
    ]
    return len(doc_words), sum(hit_mask), spans, sorted(map(str, item_ids - {None}))


def collect_contamination(spark, rows, items, **options):
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string").coalesce(
        1
    )
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows), "n_hit", "item_id", "digest"),
        benchmark_df,
        **options,
    )
    rows = collect_sorted(
        result_df, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    )
    return [
        (n_words, n_hit, list(map(tuple, spans)), item_ids)
        for _, n_words, n_hit, spans, item_ids in rows
    ]


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 1500])
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, bytes_per_pass
):
    rng = random.Random(10)
    sources = [
        words(rng, n, "cc") for n in (1, 2, 3, 9, 10, 11, 30, 30, 40, 60, 25, 12)
    ]
    items = [(item_id, " ".join(source)) for item_id, source in enumerate(sources)]
    items += [
        (100, items[6][1]),
        items[7],
        (None, "nameless item"),
        (20, None),
        (21, " ?! "),
        (22, " ".join(sources[8][5:20])),
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.choice([0, rng.randrange(len(source))])
        return rng.choice([" ", ", ", "_\n"]).join(
            source[start : start + rng.randint(8, 25)] + words(rng, rng.randrange(2))
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    texts += [
        " ".join(sources[4][:5]),
        " ".join(sources[4][5:]),
        "NAMELESS-item",
        f"{generate_text(rng, 60_000)} {items[5][1]}",
    ]
    assert collect_contamination(
        spark, texts, items, bytes_per_pass=bytes_per_pass
    ) == [brute_force_contamination(text, items) for text in texts]


def test_sorts_item_ids_as_strings_and_preserves_all_rows(spark):
    expected = (3, 2, [(1, 3, 3, 7)], ["10", "9"])
    assert (
        collect_contamination(
            spark,
            [(None, "é A, b"), (1, "é A, b"), (1, "é A, b")],
            [(9, "a b"), (10, "b")],
        )
        == [expected] * 3
    )


def test_empty_tables(spark):
    assert collect_contamination(spark, ["a b"], []) == [(2, 0, [], [])]
    assert collect_contamination(spark, [], [(1, "a b")]) == []


@given(st.lists(st.integers(0, 2), max_size=400), st.integers(1, 7), st.integers(0, 99))
def test_wu_manber_finds_all_occurrences_with_small_alphabet(symbols, length, seed):
    patterns = np.unique(
        np.random.default_rng(seed).integers(0, 3, (6, length)), axis=0
    )
    expected = [
        (start, pattern_id)
        for start in range(len(symbols))
        for pattern_id, pattern in enumerate(patterns.tolist())
        if symbols[start : start + length] == pattern
    ]
    assert sorted(zip(*WuManber(patterns).search(np.array(symbols, int)))) == expected
