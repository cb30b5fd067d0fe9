"""Tests for collocation mining against brute-force counts, and for prefix-free parsing invariants."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kumopost.llm import tallies
from kumopost.llm.collocations import PhraseRules, exact_score, mine_collocations
from kumopost.llm.prefix_free import (
    build_chunk_dictionary,
    split_chunks,
    split_chunks_incrementally,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TEXT_SCHEMA = "lang string, text string"


def brute_force_collocations(rows, rules):
    counts = defaultdict(Counter)
    for language, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            spans = (
                (start, n)
                for n in range(1, rules.max_words + 1)
                for start in range(len(words) - n + 1)
            )
            counts["und" if language is None else language].update(
                words[start : start + n] for start, n in spans
            )
    for language, freq in counts.items():
        candidates = [
            words for words in freq if len(words) > 1 and freq[words] >= rules.min_count
        ]
        nested = set()
        for words in candidates:
            subphrases = (
                words[start : start + n]
                for n in range(2, len(words))
                for start in range(len(words) - n + 1)
            )
            nested.update(
                part
                for part in subphrases
                if 100 * freq[words] >= rules.nested_percent * freq[part]
            )
        scored = []
        for words in set(candidates) - nested:
            phrase_count, splits = freq[words], [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * phrase_count * phrase_count // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((-score, -phrase_count, b" ".join(words), left, right))
        n_words = sum(count for words, count in freq.items() if len(words) == 1)
        for rank, (score, phrase_count, phrase, left, right) in enumerate(
            sorted(scored)[: rules.per_language], 1
        ):
            yield language, rank, phrase.decode(), -phrase_count, left, right, n_words, -score


def corpus():
    rng = random.Random(5)
    tokens = [
        "a",
        "B",
        "é",
        "É",
        "한",
        "😀",
        "￿",
        "x\x00",
        "\xa0",
        "new York",
        "New york city",
        "ad hoc",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\v", "?!"]
    texts = [
        "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randrange(200))
        )
        for _ in range(90)
    ]
    rows = [(rng.choice(["aa", "b\nb c", "", "und", None]), text) for text in texts]
    edge_case_rows = [
        ("aa", text)
        for text in [
            *EDGE_CASE_TEXTS,
            "la " * 30_000,
            generate_text(rng, 50_000),
            "..",
            "one",
        ]
    ]
    return (
        rows
        + rows[:9] * 3
        + edge_case_rows
        + [("quiet", None), ("brief", "too few words")]
    )


def collect_collocations(spark, rows, rules):
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA),
        "chunk",
        "phrase",
        "count",
        "a",
        "rank",
        "doc_id",
    )
    return sorted(map(tuple, mine_collocations(documents, rules).collect()))


@pytest.mark.parametrize(
    "rules",
    [
        PhraseRules(),
        PhraseRules(max_words=2, min_count=3, per_language=7, chunk_words=1),
        PhraseRules(
            max_words=5, min_count=2, nested_percent=80, per_language=300, chunk_words=3
        ),
    ],
)
def test_collocations_match_brute_force(spark, rules):
    assert (
        collect_collocations(spark, corpus(), rules)
        == sorted(brute_force_collocations(corpus(), rules))
        != []
    )


def test_counts_match_brute_force_with_multiple_shuffles(spark, monkeypatch):
    monkeypatch.setattr(tallies, "KEYS_PER_BUCKET", 4096)
    monkeypatch.setattr(tallies, "FAN_OUT_BITS", 2)
    assert collect_collocations(spark, corpus(), PhraseRules()) == sorted(
        brute_force_collocations(corpus(), PhraseRules())
    )


def test_collocations_match_worked_example(spark):
    rows = [("en", "Ad hoc, new York City. new york")] * 10 + [
        ("en", "ad lib"),
        ("en", "city"),
    ] * 9
    assert collect_collocations(spark, rows, PhraseRules()) == [
        ("en", 1, "ad hoc", 10, 19, 10, 97, 526_315),
        ("en", 2, "new york city", 10, 20, 19, 97, 263_157),
    ]


def test_empty_input_returns_no_phrases(spark):
    assert (
        collect_collocations(spark, [], PhraseRules())
        == collect_collocations(spark, [(None, None), ("aa", " .")], PhraseRules())
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15
    left = 10**15
    right = 10**15 + 1
    assert (
        spark.range(1)
        .selectExpr(exact_score(f"{phrase_count}L", f"{left}L", f"{right}L"))
        .first()[0]
        == 999_999
    )


def test_chunks_overlap_by_trigger_length_and_count_each_word_once():
    text = f"{generate_text(random.Random(1), 2000)} {'la ' * 999}end".encode()
    _, chunks, word_counts = split_chunks(pa.array([text]), 2, 8)
    chunks = [chunk.split() for chunk in chunks.to_pylist()]
    assert [
        word for chunk, n in zip(chunks, word_counts) for word in chunk[:n]
    ] == text.split()
    assert all(
        chunk[n:] == next_chunk[:2]
        for chunk, n, next_chunk in zip(chunks, word_counts, chunks[1:])
    )
    assert len(chunks) > 200 and max(word_counts) <= 128


@given(
    st.lists(
        st.sampled_from(
            ["a ", "B ", "한 ", "la " * 40, "x" * 90, " " * 70, ". ", "\n"]
        ),
        max_size=120,
    ).map("".join),
    st.integers(1, 4),
    st.integers(1, 5),
    st.integers(1, 200),
)
@settings(deadline=None)
def test_incremental_parse_matches_full_parse_for_any_slice_size(
    text, trigger_words, chunk_words, slice_bytes
):
    texts = pa.array([text.encode()])
    _, chunks, word_counts = split_chunks(texts, trigger_words, chunk_words)
    batches = split_chunks_incrementally(texts, trigger_words, chunk_words, slice_bytes)
    assert [entry for _, *batch in batches for entry in zip(*batch)] == list(
        zip(chunks, word_counts)
    )


def test_incremental_parse_peak_memory_is_below_input_size():
    texts = pa.array([f"{generate_text(random.Random(3), 5000)} ".encode() * 100])
    tracemalloc.start()
    try:
        n_words = sum(
            word_counts.sum()
            for *_, word_counts in split_chunks_incrementally(texts, 2, 48, 1 << 15)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_words == 500_000 and peak_bytes < texts.nbytes


def test_chunk_dictionary_deduplicates_repeated_passage_at_any_offset(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 3000)
    rows = [
        (
            b"aa",
            f"{generate_text(rng, offset)} {passage} {generate_text(rng, 5)}".encode(),
        )
        for offset in range(20)
    ]
    dictionary = build_chunk_dictionary(
        spark.createDataFrame(rows, "lang binary, text binary"), 3, 16
    )
    n_stored, n_words = dictionary.selectExpr(
        "sum(n_own)", "sum(n_own * frequency)"
    ).first()
    assert n_words == 20 * 3005 + 190 and n_stored < 5000
