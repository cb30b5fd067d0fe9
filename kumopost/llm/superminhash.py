"""Word shingle sets, their SuperMinHash signatures (Ertl, 2017), and their exact intersection sizes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kumopost.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    row_ids_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    sorted_distinct,
)
from kumopost.llm.words import WHITESPACE_TRANSLATION, tokenize_words
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

_FRACTION_BITS = 48
_PERMUTATION_LAYERS = 5
_DRAWS_PER_STEP = 1 << 16
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of several texts, concatenated.

    `numbers` holds shingle ids, which index into `hashes`. Equal shingles have the same id.
    """

    numbers: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def overlaps(self, n_first: int) -> np.ndarray:
        """Return every set's intersection size with each of the first `n_first` sets, via indicator matrix products."""
        is_shared = np.bincount(self.numbers, minlength=1) > 1
        entry_mask = is_shared[self.numbers]
        row_ids = offsets_to_row_ids(self.offsets)[entry_mask]
        column_ids = (is_shared.cumsum() - 1)[self.numbers[entry_mask]]
        n_shared = is_shared.sum()
        block_ids = column_ids // _COLUMNS_PER_PRODUCT
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(n_shared // _COLUMNS_PER_PRODUCT)),
            kind="stable",
        )
        entries_by_block = np.split(order, np.bincount(block_ids).cumsum())
        sizes = np.zeros((len(self.offsets) - 1, n_first), np.int64)
        for start, entries in zip(
            range(0, n_shared, _COLUMNS_PER_PRODUCT), entries_by_block
        ):
            indicator = np.zeros(
                (len(sizes), min(_COLUMNS_PER_PRODUCT, n_shared - start)), np.float32
            )
            indicator[row_ids[entries], column_ids[entries] - start] = 1
            sizes += (indicator @ indicator[:n_first].T).astype(np.int64)
        sizes[np.diag_indices(n_first)] = np.diff(self.offsets)[:n_first]
        return sizes


def shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Build each text's set of `n_words`-word shingles. A shorter text has one shingle, or none if it has no words."""
    words = tokenize_words(texts, WHITESPACE_TRANSLATION)
    lengths = np.diff(words.offsets)
    shingle_counts = np.maximum(lengths - n_words + 1, lengths > 0)
    # Pad after each text so that texts shorter than a shingle need no special handling.
    padded_offsets = words.offsets[:-1] + n_words * np.arange(len(texts))
    positions = concat_ranges(padded_offsets, lengths)
    starts = concat_ranges(padded_offsets, shingle_counts)
    word_ids, word_hashes = np.zeros(
        (2, len(positions) + n_words * len(texts)), np.uint64
    )
    word_ids[positions], word_hashes[positions] = words.numbers + 1, words.hashes()

    (codes, hashes), base, bound = (
        np.zeros((2, len(starts)), np.uint64),
        len(words.spellings) + 1,
        1,
    )
    for step in range(n_words):
        codes = codes * base + word_ids[starts + step]
        bound = bound * base
        hashes = (hashes + word_hashes[starts + step]) * GOLDEN_GAMMA
        if bound * base >= 1 << 64 or step == n_words - 1:
            encoded = pa.array(codes).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.uint64)
            bound = len(encoded.dictionary)
    hashes_by_id = np.zeros(bound, np.uint64)
    hashes_by_id[codes] = hashes
    members = sorted_distinct(
        np.repeat(np.arange(len(texts)), shingle_counts) << 32 | codes.view(np.int64)
    )
    return ShingleSets(
        members & 0xFFFFFFFF,
        row_ids_to_offsets(members >> 32, len(texts)),
        mix64(hashes_by_id),
    )


def _permute_ranks(ranks: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Map ranks to slots with a per-element permutation, built from layers of an affine map and an xorshift.

    Unlike a Fisher-Yates shuffle, this needs no per-element state. With fewer layers, the slots that an
    element fills are correlated, which raises the false negative rate for small sets.
    """
    slots, keys = ranks, hashes
    for _ in range(_PERMUTATION_LAYERS):
        keys = (keys ^ (keys >> 29)) * GOLDEN_GAMMA
        slots = (
            slots * ((keys >> 48).astype(np.uint16) | 1)
            + (keys >> 32).astype(np.uint16)
        ) & (size - 1)
        slots ^= slots >> size.bit_length() // 2
    return slots


def compute_signatures(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of `size` values for each set. `size` must be a power of two.

    The fraction of matching values in two signatures estimates the Jaccard similarity of their sets.

    Each element has its own random permutation of the slots and assigns its j-th slot the value j plus a
    random fraction. Each slot keeps the minimum. No element takes many slots by chance, so the variance is
    lower than with MinHash. A set stops early once all its slots are filled, as later ranks cannot lower them.
    """
    if size & (size - 1) or not 2 <= size <= 1 << 15:
        raise ValueError(
            "the signature's size must be a power of two, from 2 to 32,768"
        )
    signatures = np.full((len(sets.offsets) - 1) * size, np.iinfo(np.uint64).max)
    is_empty = np.ones(len(signatures), bool)
    hashes = sets.hashes[sets.numbers]
    row_ids = offsets_to_row_ids(sets.offsets)
    rank = 0
    while len(hashes):
        end_rank = min(size, rank + max(1, rank // 2, _DRAWS_PER_STEP // len(hashes)))
        slots = (
            _permute_ranks(
                np.arange(rank, end_rank, dtype=np.uint16)[:, None], hashes, size
            )
            + row_ids * size
        ).ravel()
        draws = np.flatnonzero(is_empty.take(slots))
        ranks = (draws // len(hashes) + rank).astype(np.uint64)
        fractions = mix64(hashes.take(draws % len(hashes)) + ranks) >> (
            64 - _FRACTION_BITS
        )
        np.minimum.at(signatures, slots[draws], ranks << _FRACTION_BITS | fractions)
        is_empty[slots[draws]] = False
        is_active = is_empty.reshape(-1, size).any(axis=1).take(row_ids)
        hashes = hashes[is_active]
        row_ids = row_ids[is_active]
        rank = end_rank
    return signatures.reshape(-1, size)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and return a hash of each band."""
    weighted = signatures * (mix64(np.arange(signatures.shape[1])) | 1)
    return mix64(weighted.reshape(len(signatures), n_bands, -1).sum(axis=2)).view(
        np.int64
    )
