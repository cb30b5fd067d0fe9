"""Tests for piecewise hash fingerprints: format, sensitivity to edits, and edit-distance similarity."""

import random
import re
import string
from statistics import mean

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from kumopost.llm.arrays import mix64
from kumopost.llm.fingerprints import (
    compare_hashes,
    edit_distance,
    fingerprint_texts,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)


def alike(first, second):
    return compare_hashes(
        piecewise_hash(first.encode()), piecewise_hash(second.encode())
    )


BYTE_HASHES = [value % 2**32 for value in mix64(np.arange(256)).tolist()]


def reference_signature(text, block_size):
    """Compute a signature byte by byte, ending a chunk on a low 8-byte rolling hash or at the maximum chunk size."""
    base = 0x9E3779B1
    rolling_hash = 0
    chunks = [bytearray()]
    for position, byte in enumerate(text):
        outgoing_term = (
            BYTE_HASHES[text[position - 8]] * base**8 if position >= 8 else 0
        )
        rolling_hash = (rolling_hash * base + BYTE_HASHES[byte] - outgoing_term) % 2**32
        chunks[-1].append(byte)
        if len(chunks[-1]) == 3 * block_size or (
            rolling_hash < 2**32 // block_size and len(chunks[-1]) >= block_size // 3
        ):
            chunks.append(bytearray())
    alphabet = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    return "".join(
        alphabet[xxhash.xxh32_intdigest(chunk) % 64] for chunk in chunks if chunk
    )


def reference_fingerprint(text):
    """Compute a fingerprint by doubling the block size until both signatures fit in 64 characters each."""
    block_size = 3
    fine_signature = reference_signature(text, 3)
    while (
        max(
            len(fine_signature),
            len(coarse_signature := reference_signature(text, 2 * block_size)),
        )
        > 64
    ):
        block_size = 2 * block_size
        fine_signature = coarse_signature
    return f"{block_size}:{fine_signature}:{coarse_signature}"


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, int(1.2**power), "cc") for power in range(48)),
        f"{generate_text(rng, 5)}\n" * 300,
    ]
    expected = [
        (doc_id, reference_fingerprint((text or "").encode()))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            fingerprint_texts(documents(spark, texts)), "doc_id", "fingerprint"
        )
        == expected
    )


@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second, 1):
            row.append(
                prev_row[j - 1]
                if first_char == second_char
                else 1 + min(prev_row[j], row[-1])
            )
    assert edit_distance(first, second) == row[-1]


def test_similarity_decreases_with_edit_size():
    rng = random.Random(9)
    texts = [generate_text(rng, rng.randint(60, 3000)) for _ in range(60)]
    assert min(alike(text, "New start. " + text) for text in texts) > 0.8
    mean_scores = [
        mean(
            alike(
                text,
                generate_text(rng, 3000)[: len(text) // n] + text[len(text) // n :],
            )
            for text in texts
        )
        for n in (10, 4, 2)
    ]
    assert 0.95 > mean_scores[0] > 0.8 > mean_scores[1] > 0.65 > mean_scores[2] > 0.4
    assert max(alike(first, second) for first, second in zip(texts, texts[1:])) == 0


def test_prefix_and_suffix_edits_affect_similarity_equally():
    rng = random.Random(4)
    pairs = [
        (generate_text(rng, n), generate_text(rng, n)) for n in range(200, 2000, 10)
    ]
    suffix_edit_scores = [
        alike(text, text[: -len(text) // 4] + other[: len(text) // 4])
        for text, other in pairs
    ]
    prefix_edit_scores = [
        alike(text, other[: len(text) // 4] + text[len(text) // 4 :])
        for text, other in pairs
    ]
    assert max(suffix_edit_scores) < 0.95
    assert abs(mean(suffix_edit_scores) - mean(prefix_edit_scores)) < 0.02


def test_repeated_header_line_does_not_dominate_similarity():
    rng = random.Random(5)
    headers = [f"{generate_text(rng, 4)}\n" * 70 for _ in range(100)]
    assert (
        max(
            alike(header + generate_text(rng, 1500), header + generate_text(rng, 1500))
            for header in headers
        )
        < 0.7
    )


def test_compares_only_equal_or_adjacent_block_sizes():
    assert (
        compare_hashes("6:xxxx:ABCDEFGHIJ", "12:ABCDEFGHIK:yy")
        == compare_hashes("12:ABCDEFGHIK:yy", "6:xxxx:ABCDEFGHIJ")
        == 0.9
    )
    assert compare_hashes("6:ABCDEFGHIJ:ABCDEFGHIJ", "24:ABCDEFGHIJ:ABCDEFGHIJ") == 0


def test_edge_case_fingerprints_have_bounded_length_and_depend_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 300_000), "ab" * 500_000]
    rows = [(doc_id, text) for doc_id, text in enumerate(texts)] * 2 + [(None, "x")]
    actual = collect_sorted(
        fingerprint_texts(
            with_conflicting_columns(documents(spark, rows), "fingerprint")
        ),
        "doc_id",
        "text",
        "fingerprint",
    )
    assert len(actual) == len(rows) and actual[1][2] == "3::"
    for _, text, fingerprint in actual:
        assert fingerprint == piecewise_hash((text or "").encode())
        assert re.fullmatch(r"\d+(:[\w+/]{0,64}){2}", fingerprint)
    assert fingerprint_texts(documents(spark, [])).collect() == []


def test_texts_and_stored_fingerprints_give_same_similarity(spark):
    text = generate_text(random.Random(1), 200)
    input_df = spark.createDataFrame(
        [(0, text, text[:-200]), (1, None, ""), (2, text, None)],
        "n int, text string, draft string",
    )
    result_df = fingerprint_texts(input_df, against={"draft": "draft"})
    result_df = result_df.select(
        "n", "near_draft", fingerprint_similarity("fingerprint", "draft_fingerprint")
    )
    assert collect_sorted(result_df, "*") == [
        (0, *[alike(text, text[:-200])] * 2),
        (1, 1, 1),
        (2, 0, 0),
    ]
    assert (
        spark.sql("SELECT '3::' AS a, string(NULL) AS b")
        .select(fingerprint_similarity("a", "b"))
        .first()[0]
        is None
    )
