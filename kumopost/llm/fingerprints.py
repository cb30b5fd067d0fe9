"""Compute and compare context-triggered piecewise hashes (fuzzy hashes) of texts. See Kornblum (2006).

A rolling hash of the last eight bytes triggers a piece boundary about once per block size, and each piece
contributes one character to the signature. An edit therefore changes only the characters of the affected pieces.
The fingerprint format is `block size:signature:signature at twice the block size`.
"""

import string
from bisect import bisect_left
from collections.abc import Mapping
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import mix64
from kumopost.llm.batches import utf8, expand_struct
from kumopost.session import limit_arrow_batch_size
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

SIGNATURE_LENGTH = 64
MIN_BLOCK_SIZE = 3
# Signatures score above 0 only if they share a substring of this length, or half the length of the shorter one.
COMMON_RUN = 7

_PIECE_SPREAD = 3
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_BYTE_VALUES = mix64(np.arange(256)).astype(np.uint32)
# The rolling hash is a polynomial in this base, built up over windows of 2, 4 and 8 bytes.
_BASE = 0x9E3779B1
_DOUBLINGS = [(width, np.uint32(pow(_BASE, width, 1 << 32))) for width in (1, 2, 4)]


def fingerprint_texts(
    documents: DataFrame,
    *,
    text_col: str = "text",
    against: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a `fingerprint` of each text, and optionally compare it with other text columns in the same row.

    `against` maps a name to another text column. Each entry adds `<name>_fingerprint` and `near_<name>`, its
    `fingerprint_similarity` to `fingerprint`. Identical texts have identical fingerprints, and null or empty
    texts hash to `3::`. Every row is hashed in full and preserved, including duplicate rows and rows with
    duplicate or null ids. Empty input gives empty output. Existing columns with the output names are overwritten.
    """
    against = against or {}
    names = [
        "fingerprint",
        *(f"{name}_fingerprint" for name in against),
        *(f"near_{name}" for name in against),
    ]
    types = ["string"] * (1 + len(against)) + ["double"] * len(against)

    def compute(*columns: pa.Array) -> pa.Array:
        fingerprint_cache = {}

        def get_fingerprint(text: bytes) -> str:
            digest = xxhash.xxh3_128_digest(text)
            return fingerprint_cache.get(digest) or fingerprint_cache.setdefault(
                digest, piecewise_hash(text)
            )

        primary, *others = (
            [get_fingerprint(text.as_py()) for text in column] for column in columns
        )
        scores = [
            pa.array(map(compare_hashes, primary, other), pa.float64())
            for other in others
        ]
        return pa.StructArray.from_arrays(
            [pa.array(hashes, pa.string()) for hashes in (primary, *others)] + scores,
            names,
        )

    limit_arrow_batch_size(documents.sparkSession)
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in zip(names, types))
    computed = F.arrow_udf(compute, schema).asNondeterministic()(
        *map(utf8, (text_col, *against.values()))
    )
    return expand_struct(documents, computed, names)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprint columns, from 0 to 1, or null if either is null."""

    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [None if None in pair else compare_hashes(*pair) for pair in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compute, "double")(first, second)


def piecewise_hash(text: bytes) -> str:
    """Compute a text's fingerprint, using the smallest block size at which all its pieces fit in a signature.

    Signatures are never truncated, so the end of a text has the same weight as its beginning.
    """
    rolling = _BYTE_VALUES.take(np.frombuffer(text, np.uint8))
    for width, power in _DOUBLINGS:
        rolling[width:] += rolling[:-width] * power
    get_starts = cache(partial(_find_piece_starts, rolling))
    block = MIN_BLOCK_SIZE
    while 2 * block * SIGNATURE_LENGTH < len(text) or None in (
        get_starts(block),
        get_starts(2 * block),
    ):
        block *= 2
    while block > MIN_BLOCK_SIZE and get_starts(block // 2) is not None:
        block //= 2
    return f"{block}:{_build_signature(text, get_starts(block))}:{_build_signature(text, get_starts(2 * block))}"


def _find_piece_starts(rolling: np.ndarray, block: int) -> list[int] | None:
    """Return the piece start offsets for a block size, or None if there are too many pieces for a signature.

    Piece length is clamped to between a third of a block and three blocks. A repeated line triggers a boundary
    either always or never, so it would otherwise fill the whole signature or be underrepresented in it.
    """
    triggers = memoryview(
        np.append(np.flatnonzero(rolling < (1 << 32) // block) + 1, len(rolling))
    )
    starts, start = [], 0
    while start < len(rolling):
        if len(starts) == SIGNATURE_LENGTH:
            return None
        starts.append(start)
        trigger = triggers[
            bisect_left(triggers, start + block // _PIECE_SPREAD, 0, len(triggers) - 1)
        ]
        start = min(trigger, start + block * _PIECE_SPREAD)
    return starts


def _build_signature(text: bytes, starts: list[int]) -> str:
    pieces = [text[start:end] for start, end in pairwise([*starts, len(text)])]
    return "".join(
        [_ALPHABET[digest & 63] for digest in map(xxhash.xxh32_intdigest, pieces)]
    )


def compare_hashes(first: str, second: str) -> float:
    """Return the highest signature similarity over the block sizes two fingerprints share, or 0 if they share none."""
    if first == second:
        return 1.0
    left = _parse_fingerprint(first)
    right = _parse_fingerprint(second)
    return max(
        (
            _compare_signatures(left[block], right[block])
            for block in left.keys() & right.keys()
        ),
        default=0.0,
    )


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block, fine_signature, coarse_signature = fingerprint.split(":")
    return {int(block): fine_signature, 2 * int(block): coarse_signature}


def _compare_signatures(first: str, second: str) -> float:
    min_overlap = max(1, min(COMMON_RUN, (min(len(first), len(second)) + 1) // 2))
    if not any(
        first[start : start + min_overlap] in second
        for start in range(len(first) - min_overlap + 1)
    ):
        return 0.0
    return 1 - edit_distance(first, second) / (len(first) + len(second))


def edit_distance(first: str, second: str) -> int:
    """Compute the insertion/deletion edit distance using a bit-parallel longest common subsequence algorithm."""
    char_masks, full_mask = {}, (1 << len(first)) - 1
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask
    for character in second:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return 2 * unmatched.bit_count() + len(second) - len(first)
