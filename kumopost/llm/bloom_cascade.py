"""A Bloom filter cascade that gives exact set membership for every key in a known universe.

Level 0 contains the member keys. Level 1 contains the non-members that are false positives of level 0,
level 2 the members that are false positives of level 1, and so on until a level has no false positives.
A key is a member if it passes an odd number of levels. See Larisch et al., "CRLite" (2017).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import mix64
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

# Each additional hash function halves a level's false positive rate and costs 1.44 bits per key.
_MIN_HASHES = 7


@dataclass(frozen=True)
class _Level:
    seed: int
    n_hashes: int
    n_words: int
    words: np.ndarray | None = None

    def _bits(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every key's word index and bit mask, once per hash function."""
        encoded = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded, repeat(self.seed)),
            np.uint64,
            len(keys),
        )
        for _ in range(self.n_hashes):
            hashes = mix64(hashes)
            yield (hashes >> 6) % self.n_words, np.uint64(1) << (hashes & 63)

    def passes(self, keys: pa.Array) -> np.ndarray:
        return np.logical_and.reduce(
            [
                self.words[word_idx] & bit_mask != 0
                for word_idx, bit_mask in self._bits(keys)
            ]
        )

    def passing(self) -> Column:
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.passes(keys), pa.bool_())

        return F.arrow_udf(might_contain, "boolean")("key")

    def _set_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(self.n_words, np.uint64)
        for batch in batches:
            for word_idx, bit_mask in self._bits(batch["key"]):
                np.bitwise_or.at(words, word_idx, bit_mask)
        nonzero_idx = np.flatnonzero(words)
        yield pa.record_batch(
            {"word": nonzero_idx, "bits": words[nonzero_idx].view(np.int64)}
        )

    def holding(self, keys: DataFrame) -> "_Level":
        partial_filters = keys.mapInArrow(self._set_words, "word bigint, bits bigint")
        merged = (
            partial_filters.groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        words = np.zeros(self.n_words, np.uint64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
        return _Level(self.seed, self.n_hashes, self.n_words, words)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact within its universe. Results for other keys may be wrong."""

    levels: tuple[_Level, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is a member of the set."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
    max_bytes: int,
) -> BloomCascade:
    """Build a cascade for the distinct `members` of `universe`, which may have duplicates. Both need a `key` column.

    Level 0 is sized to produce about as many false positives as there are members. Only keys that pass it are
    shuffled, and the size grows with the member count and the logarithm of the universe size. Raises ValueError
    before building a level that would take the total over `max_bytes`. `checkpoint` materializes keys between levels.
    """
    included = members
    excluded = universe
    n_included = members.count()
    levels = []
    n_hashes = max(_MIN_HASHES, (universe.count() // max(n_included, 1)).bit_length())
    while n_included:
        level = _Level(
            len(levels), n_hashes, math.ceil(n_included * n_hashes / math.log(2) / 64)
        )
        if (
            8 * sum(bloom_filter.n_words for bloom_filter in (*levels, level))
            > max_bytes
        ):
            raise ValueError(f"the list needs a cascade of more than {max_bytes} bytes")
        levels.append(level.holding(included))
        false_positives = excluded.filter(levels[-1].passing())
        if len(levels) == 1:
            false_positives = false_positives.distinct().subtract(members)
        included, excluded, n_hashes = (
            checkpoint(false_positives),
            included,
            _MIN_HASHES,
        )
        n_included = included.count()
    return BloomCascade(tuple(levels))
