"""Order-dependent operators for event logs with skewed keys.

A window partitioned only by key would send a hot key to a single task. These operators split time into
quantile-based slices with roughly equal row counts, even for bursty logs. They process each key and slice
independently, then combine the results through a summary with one row per key and slice.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.operators.joins import skew_join
from kumopost.session import get_shuffle_partitions

# With few tasks, each needs many slices to balance a hot key. With many tasks, a few slices each are enough.
_MOST_SLICES_PER_TASK = 32
_FEWEST_SLICES_PER_TASK = 4
_ENOUGH_SLICES = 1024


def with_time_slices(df: DataFrame, time_col: str) -> DataFrame:
    """Add `slice`, a bucket index that increases with time. Finding boundaries takes an extra pass over `time_col`."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_slices = max(
        _FEWEST_SLICES_PER_TASK * n_partitions,
        min(_MOST_SLICES_PER_TASK * n_partitions, _ENOUGH_SLICES),
    )
    with_micros = df.selectExpr("*", f"double(unix_micros({time_col})) AS micros")
    boundaries = with_micros.approxQuantile(
        "micros", [n / n_slices for n in range(1, n_slices)], 0.5 / n_slices
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return (
        Bucketizer(splits=splits, inputCol="micros", outputCol="slice")
        .transform(with_micros)
        .drop("micros")
    )


def find_value_runs(
    events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Find each key's maximal runs of consecutive events with the same non-null value (gaps and islands).

    Duplicate events count once. Each run has a one-based `spell_no`, the value column, `first_at`,
    `last_at`, `n_events` and `next_at` (the start of the next run).
    """
    slice_window = f"OVER (PARTITION BY {key}, slice ORDER BY {time_col})"
    partial_runs = (
        with_time_slices(events.select(key, time_col, value_col), time_col)
        .distinct()
        .selectExpr(
            "*",
            f"{value_col} <=> lag({value_col}) {slice_window} AS same",
            f"lead({time_col}) {slice_window} AS next_at",
        )
        .selectExpr("*", f"count_if(NOT same) {slice_window} AS piece_no")
        .groupBy(key, "slice", "piece_no", value_col)
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.count("*").alias("n_events"),
            F.max_by("next_at", time_col).alias("next_at"),
        )
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY slice)"
    slice_summaries = (
        partial_runs.groupBy(key, "slice")
        .agg(
            F.min_by(value_col, "piece_no").alias("opening"),
            F.max_by(value_col, "piece_no").alias("closing"),
            F.count("*").alias("n_pieces"),
            F.min("first_at").alias("opens_at"),
        )
        .selectExpr(
            "*", f"n_pieces - int(opening <=> lag(closing) {key_window}) AS n_started"
        )
        .selectExpr(
            key,
            "slice",
            f"sum(n_started) {key_window} - n_pieces AS offset",
            f"lead(opens_at) {key_window} AS next_opens_at",
        )
    )
    return (
        partial_runs.join(slice_summaries, [key, "slice"])
        .groupBy(key, F.expr("offset + piece_no AS spell_no"), value_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_events").alias("n_events"),
            F.expr("max_by(nvl(next_at, next_opens_at), last_at) AS next_at"),
        )
    )


def with_latest_event_time(
    df: DataFrame, key: str, time_col: str, events: DataFrame, event_time_col: str
) -> DataFrame:
    """Add `event_time_col`, the time of the key's latest event at or before `time_col` (an as-of join).

    Rows with no such event are dropped. Only keys and timestamps go through the sort; callers can join
    other event columns on the matched timestamp. Both inputs are read more than once.
    """
    lookups = df.selectExpr(
        key, f"{time_col} AS at", "true AS asked", "false AS happened"
    )
    timeline = (
        with_time_slices(
            lookups.union(events.selectExpr(key, event_time_col, "false", "true")), "at"
        )
        .groupBy(key, "slice", "at")
        .agg(
            F.expr("bool_or(asked) AS asked"),
            F.expr("max(IF(happened, at, NULL)) AS event_at"),
        )
    )
    prior_slices_window = f"OVER (PARTITION BY {key} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_events = (
        timeline.groupBy(key, "slice")
        .agg(F.max("event_at").alias("event_at"), F.bool_or("asked").alias("asked"))
        .selectExpr(
            key, "slice", "asked", f"max(event_at) {prior_slices_window} AS carried_at"
        )
        .filter("asked")
        .drop("asked")
    )
    matches = (
        timeline.selectExpr(
            "*",
            f"max(event_at) OVER (PARTITION BY {key}, slice ORDER BY at) AS latest_at",
        )
        .filter("asked")
        .join(prior_events, [key, "slice"])
        .selectExpr(
            key, f"at AS {time_col}", f"nvl(latest_at, carried_at) AS {event_time_col}"
        )
        .filter(f"{event_time_col} IS NOT NULL")
    )
    return skew_join(df, matches, [key, time_col])
