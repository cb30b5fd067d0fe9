"""Deterministic, weighted range partitioning on an integer key.

Spark's built-in range partitioning resamples on every run and balances row counts rather than bytes.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kumopost.session import get_shuffle_partitions

MAX_RANGES = 200_000
_SAMPLES_PER_RANGE = 16


def compute_range_boundaries(
    df: DataFrame,
    key: str,
    weight_col: str,
    target_weight: int,
    *,
    fill_cluster: bool = False,
) -> list[int]:
    """Return the lower bound of every range except the first, for ranges of about `target_weight` each.

    Keys are sampled by hash with probability proportional to their weight, and every 16th sample becomes a
    boundary, so the boundaries depend only on the data. `fill_cluster` targets at least one range per shuffle
    partition. `MAX_RANGES` bounds the sample collected to the driver; beyond it, ranges grow in weight
    rather than in number.
    """
    total_weight = df.agg(F.sum(weight_col)).first()[0] or 0
    n_ranges = max(
        -(-total_weight // target_weight),
        get_shuffle_partitions(df.sparkSession) if fill_cluster else 1,
    )
    sample_interval = max(
        1, total_weight // (min(n_ranges, MAX_RANGES) * _SAMPLES_PER_RANGE)
    )
    sample_df = df.filter(
        F.col(key).isNotNull()
        & (F.pmod(F.xxhash64(key), F.lit(sample_interval)) < F.col(weight_col))
    )
    sampled_keys = sample_df.select(key).distinct().toArrow()[key].sort().to_numpy()
    return sampled_keys[
        _SAMPLES_PER_RANGE : -_SAMPLES_PER_RANGE // 2 : _SAMPLES_PER_RANGE
    ].tolist()


def find_range_index(key: Column, boundaries: list[int]) -> Column:
    """Return the number of boundaries at or below `key`, using binary search. Null keys map to range 0."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<bigint>")
    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(boundary_array, low + step - 1) <= key, low + step
        ).otherwise(low),
    )
