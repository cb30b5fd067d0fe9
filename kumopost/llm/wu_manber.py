"""Wu-Manber multi-pattern search (1994) over integer symbols, vectorized across multiple cursors."""

from collections.abc import Iterator

import numpy as np

from kumopost.llm.arrays import GOLDEN_GAMMA, concat_ranges
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

_BLOCK = 3
_SYMBOLS_PER_CURSOR = 128


def _hash_at(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset].astype(np.uint64)) * GOLDEN_GAMMA
    return hashes


class WuManber:
    """Find all occurrences of distinct, equal-length patterns, given as the rows of a matrix.

    The shift table maps a window's last block of symbols to how far the window can advance without missing
    a match. When the shift is zero, the block's hash bucket holds the candidate patterns ending in that block.
    Buckets are sorted by prefix hash, so a suffix shared by many patterns does not slow the search.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns, (n_patterns, self.length) = patterns, patterns.shape
        self._block = min(_BLOCK, (self.length + 1) // 2)
        self._lead = self.length - self._block
        self._bits = min(24, (n_patterns * (self._lead + 1)).bit_length() + 3)
        self._shifts = np.full(
            1 << self._bits, self._lead + 1, np.min_scalar_type(self.length)
        )
        symbols = patterns.ravel()
        starts = np.arange(n_patterns) * self.length
        for offset in range(self._lead + 1):
            self._shifts[self._slots(symbols, starts + offset)] = self._lead - offset
        keys = self._bucket_keys(symbols, starts)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def _slots(self, symbols: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _hash_at(symbols, block_starts, self._block) >> (64 - self._bits)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            self._slots(symbols, starts + self._lead) << 32
            | _hash_at(symbols, starts, self._lead) >> 32
        )

    def _stops(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the start offsets of windows with a zero shift. Each cursor scans its own range of the input."""
        n_windows = len(symbols) - self.length + 1
        cursors = np.arange(0, n_windows, _SYMBOLS_PER_CURSOR)
        ends = np.minimum(cursors + _SYMBOLS_PER_CURSOR, n_windows)
        yield cursors[:0]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors + self._lead)]
            yield cursors[shifts == 0]
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, verified symbol by symbol."""
        starts = np.concatenate(list(self._stops(symbols)))
        keys = self._bucket_keys(symbols, starts)
        lower = np.searchsorted(self._keys, keys)
        upper = np.searchsorted(self._keys, keys, "right")
        starts = np.repeat(starts, upper - lower)
        pattern_ids = self._bucketed[concat_ranges(lower, upper - lower)]
        for offset in range(self.length):
            is_match = symbols[starts + offset] == self._patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids
