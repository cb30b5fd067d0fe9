"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.session import get_broadcast_threshold

# About 50 MB as a hash table with two numeric columns.
_MAX_BROADCAST_ROWS = 1_000_000
# Bloom filter size in 64-bit words. The false positive rate is 1% at 10 million keys and 30% at 50 million.
_BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 3
# Each word is broadcast as a row with two numeric columns.
_BYTES_PER_WORD = 24


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. That fails in the common case of a
    table just aggregated on the join key. Adding the key's hash to the join restores both conditions, and
    the hash also sorts faster than long URLs. A lookup table that turns out to be small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    _require_same_key_types(df, lookup_df, join_keys)
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")


def broadcast_or_skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str, n_lookup_rows: int
) -> DataFrame:
    """Join to a lookup table with a few numeric columns and a known row count.

    A small table is broadcast up front, which also avoids shuffling `df`. Larger ones use `skew_join`.
    """
    return (
        df.join(F.broadcast(lookup_df), on)
        if n_lookup_rows <= _MAX_BROADCAST_ROWS
        else skew_join(df, lookup_df, on)
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within the limit. Assumes `df` has only a few numeric columns."""
    return F.broadcast(df) if n_rows <= _MAX_BROADCAST_ROWS else df


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    n_words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Use this before an exact join to avoid shuffling wide rows that have no match. The keys are
    aggregated into a Bloom filter, and only its non-zero words (at most `n_words`) are broadcast.
    """
    _require_same_key_types(df, keys_df, on)
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"shiftrightunsigned({key_hash}, 32) % {n_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS filter_word")).agg(
        F.expr(f"bit_or({bitmask}) AS filter_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"filter_word = {word_index} AND (({bitmask}) & ~filter_bits) = 0"),
        "left_semi",
    )


def bloom_prefilter_within_limit(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply `bloom_prefilter` within the session's broadcast threshold. Return `df` unchanged if no filter fits."""
    n_words = min(
        get_broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD, _BLOOM_FILTER_WORDS
    )
    return bloom_prefilter(df, keys_df, on, n_words) if n_words > 0 else df


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or their hashes differ"
        )
