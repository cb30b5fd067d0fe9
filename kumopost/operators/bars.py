"""Deduplicate the raw feed of fetched bar versions to one bar per symbol and day.

A symbol that is polled all day can heavily skew the feed. `current_bars` pre-aggregates it before the
shuffle; after that a symbol has at most one row per calendar day, so windows by symbol are bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kumopost.functions.dates import (
    LOCAL_UTC_OFFSET_HOURS,
    date_literals,
    to_local_date,
)
from kumopost.operators.joins import skew_join
from kumopost.operators.rows import latest_per_key, build_day_index
from kumopost.session import get_shuffle_partitions
from kumopost.sources.workspace import materialize

BAR_KEY = ("code", "trade_date")
PRICES = ("high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

_SAME_VALUES = " AND ".join(f"old.{name} <=> new.{name}" for name in BAR_VALUES)
_MERGE_ACTION = f"""CASE WHEN old IS NULL THEN 'inserted'
                         WHEN new.fetched_at >= old.fetched_at AND NOT ({_SAME_VALUES}) THEN 'updated'
                         ELSE 'kept' END"""

# Split-adjusted prices are rounded to whole won, so their ratios to the old prices vary slightly.
_SPLIT_TOLERANCE = 0.05
# Minimum number of days matching a split's factor, and their minimum share of all days up to the last match.
_SPLIT_DAYS, _SPLIT_SHARE = 3, 0.8
# Codes are hashed into this many date ranges, capping the broadcast at a few megabytes for any number of codes.
_SPAN_BUCKETS = 1 << 16


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null. Spark would otherwise sort NaN above every number."""
    return bars.withColumns(
        {
            name: F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")
            for name in PRICES
        }
    )


def current_bars(feed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the most recently fetched version of each bar, plus any `extra_aggs` over all its versions."""
    return nullify_non_finite_prices(
        latest_per_key(feed, BAR_KEY, ["fetched_at"], *extra_aggs)
    )


def latest_of_both(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the current bars from the union of two feeds. Input order and duplicates don't affect the result."""
    return current_bars(stored.unionByName(incoming))


def filter_newer_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars that are not yet stored or were fetched later than the stored version."""
    stored_versions = stored.selectExpr(*BAR_KEY, "fetched_at AS held_at")
    return (
        incoming.join(stored_versions, list(BAR_KEY), "left")
        .filter("held_at IS NULL OR fetched_at > held_at")
        .drop("held_at")
    )


def get_visible_bar_versions(
    feed: DataFrame, runs: DataFrame, partition_keys: Sequence[str] = ("code",)
) -> DataFrame:
    """Return the bar versions that runs can distinguish, each valid from `fetched_at` until `superseded_at`.

    If a bar is polled repeatedly between two runs on one day, only the last version is ever visible, so the others
    are dropped before the shuffle. The result is partitioned by `partition_keys`, ready for a join on them. The
    partitions are not coalesced by size, because that join multiplies their rows.
    """
    run_days = runs.selectExpr(f"{to_local_date('run_ts')} AS fetch_day", "run_ts")
    run_times = run_days.groupBy("fetch_day").agg(
        F.collect_set("run_ts").alias("run_times")
    )
    with_next_run = (
        skew_join(
            feed.withColumn("fetch_day", F.expr(to_local_date("fetched_at"))),
            run_times,
            "fetch_day",
            "left",
        )
        .withColumn(
            "next_run",
            F.expr("array_min(filter(run_times, run_ts -> run_ts >= fetched_at))"),
        )
        .drop("run_times")
    )
    bar_keys = [*partition_keys, "trade_date"]
    versions = nullify_non_finite_prices(
        latest_per_key(
            with_next_run, [*bar_keys, "fetch_day", "next_run"], ["fetched_at"]
        )
    )
    return versions.repartition(
        get_shuffle_partitions(feed.sparkSession), *partition_keys
    ).selectExpr(
        *feed.columns,
        f"lead(fetched_at) OVER (PARTITION BY {', '.join(bar_keys)} ORDER BY fetched_at) AS superseded_at",
    )


def _join_old_and_new(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer join the stored and incoming bars on code and day, as `old` and `new` structs."""
    bar_struct = f"struct({', '.join(BAR_VALUES)}, fetched_at)"
    old = stored.selectExpr(*BAR_KEY, f"{bar_struct} AS old")
    new = incoming.selectExpr(*BAR_KEY, f"{bar_struct} AS new")
    return old.join(new, list(BAR_KEY), "full")


def merge_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming bars into the stored bars, and record the `action` taken on each.

    An incoming bar replaces a stored one only if it changes a value and wasn't fetched earlier.
    """
    return (
        _join_old_and_new(stored, incoming)
        .withColumn("action", F.expr(_MERGE_ACTION))
        .withColumn("bar", F.expr("IF(action = 'kept', old, new)"))
        .select(*BAR_KEY, "bar.*", "action")
    )


def detect_restatements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the changed closes and volumes for each restated code, and classify the `kind` of change.

    `factor` is the median ratio of old to new close on the days where they clearly differ, and `split_through`
    is the last day matching it. The change is a `split` if most days up to then also match, so isolated bad
    closes and unchanged days after the split have no effect. Both columns are null for a `correction`.
    """
    new_values = incoming.selectExpr(
        *BAR_KEY, "close AS new_close", "volume AS new_volume"
    )
    code_window = "OVER (PARTITION BY code)"
    summary_aggs = (
        "count(*) AS n_common",
        "count_if(NOT new_close <=> close) AS n_closes",
        "count_if(NOT new_volume <=> volume) AS n_volumes",
        f"""count_if(agrees) >= greatest({_SPLIT_DAYS}, {_SPLIT_SHARE} * count(IF(trade_date <= through, ratio, NULL)))
            AS is_split""",
    )
    return (
        stored.join(new_values, list(BAR_KEY))
        .selectExpr(
            "*", "IF(close > 0 AND new_close > 0, close / new_close, NULL) AS ratio"
        )
        .selectExpr(
            "*",
            f"median(IF(abs(ratio - 1) > {2 * _SPLIT_TOLERANCE}, ratio, NULL)) {code_window} AS factor",
        )
        .selectExpr(
            "*", f"abs(ratio - factor) <= {_SPLIT_TOLERANCE} * factor AS agrees"
        )
        .selectExpr("*", f"max(IF(agrees, trade_date, NULL)) {code_window} AS through")
        .groupBy("code", "factor", "through")
        .agg(*map(F.expr, summary_aggs))
        .filter("n_closes + n_volumes > 0")
        .selectExpr(
            "* EXCEPT (factor, through, is_split)",
            "IF(is_split, 'split', 'correction') AS kind",
            "IF(is_split, factor, NULL) AS factor",
            "IF(is_split, through, NULL) AS split_through",
        )
    )


def _split_by_overlap(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored bars into those within their code's incoming date range and the rest, which have no incoming bar.

    Codes in the same hash bucket share a range, which can only widen it. Spark applies `exists` at scan time,
    whereas a semi-join would not be pushed below the shuffle in `current_bars`.
    """

    def hash_bucket(code: Column) -> Column:
        return F.pmod(F.xxhash64(code), _SPAN_BUCKETS)

    code, day = map(F.col, BAR_KEY)
    date_ranges = incoming.groupBy(hash_bucket(code).alias("bucket")).agg(
        F.min(day).alias("since"), F.max(day).alias("until")
    )
    in_range = (F.col("bucket") == hash_bucket(code.outer())) & day.outer().between(
        F.col("since"), F.col("until")
    )
    overlaps = F.broadcast(materialize(date_ranges)).filter(in_range).exists()
    return stored.filter(overlaps), stored.filter(~overlaps)


def merge_split_adjusted_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Like `merge_bars`, but back-adjust the history of codes with a stock split. Reads both inputs three times.

    For those codes, incoming bars always take precedence. Their other days through the split are `rescaled`:
    prices are divided by the factor and volumes multiplied by it.
    """
    overlapping, non_overlapping = _split_by_overlap(stored, incoming)
    splits = (
        detect_restatements(overlapping, incoming)
        .filter("kind = 'split'")
        .select("code", "factor", "split_through")
    )
    joined = _join_old_and_new(overlapping, incoming).unionByName(
        _join_old_and_new(non_overlapping, incoming.limit(0))
    )
    merged_bar = f"IF(factor IS NULL AND {_MERGE_ACTION} = 'kept', old, nvl(new, old))"
    return (
        skew_join(joined, splits, "code", "left")
        .selectExpr(
            "*",
            f"{merged_bar} AS bar",
            "(new IS NULL AND trade_date <= split_through) IS TRUE AS rescaled",
        )
        .selectExpr(
            *BAR_KEY,
            *(f"bar.{name} / IF(rescaled, factor, 1) AS {name}" for name in PRICES),
            "bar.volume * IF(rescaled, factor, 1) AS volume",
            "rescaled",
        )
    )


def find_missing_bar_ranges(
    codes: DataFrame, window_bars: DataFrame, bar_dates: DataFrame
) -> DataFrame:
    """Return the codes with missing or incomplete bars in a date window, with `start_date`, `end_date` and day counts.

    `window_bars` holds all current bars in the window; any day with a bar is a trading day. `bar_dates` has the code and
    day of every bar in the full history. A day counts as missing only after a code's first bar, or if the code has none.
    It is incomplete if its bar has a null value. The calendar and each code's lists have at most one entry per day.
    """
    trading_days = [
        day for (day,) in window_bars.select("trade_date").distinct().collect()
    ]
    calendar = f"CAST(array({date_literals(trading_days)}) AS array<date>)"
    has_null = " OR ".join(f"{name} IS NULL" for name in BAR_VALUES)
    date_aggs = (
        "collect_list(trade_date) AS present",
        f"collect_list(trade_date) FILTER (WHERE {has_null}) AS incomplete",
    )
    first_dates = bar_dates.groupBy("code").agg(F.min("trade_date").alias("first_date"))
    absent_days = f"array_except({calendar}, nvl(present, array()))"
    return (
        codes.join(first_dates, "code", "left")
        .join(window_bars.groupBy("code").agg(*map(F.expr, date_aggs)), "code", "left")
        .selectExpr(
            "code",
            f"filter({absent_days}, day -> first_date IS NULL OR day > first_date) AS missing",
            "nvl(incomplete, array()) AS incomplete",
        )
        .selectExpr(
            "code",
            "array_min(concat(missing, incomplete)) AS start_date",
            "array_max(concat(missing, incomplete)) AS end_date",
            "bigint(size(missing)) AS n_missing",
            "bigint(size(incomplete)) AS n_incomplete",
        )
        .filter("n_missing + n_incomplete > 0")
    )


def find_history_gaps(feed: DataFrame) -> DataFrame:
    """Return the ranges of consecutive trading days missing between each symbol's first and last bar."""
    days = (
        feed.select(*BAR_KEY)
        .distinct()
        .join(build_day_index(feed, "trade_date"), "trade_date")
    )
    date_window = "OVER (PARTITION BY code ORDER BY day_no)"
    return days.selectExpr(
        "code",
        "next_day AS first_missing",
        f"lead(previous_day) {date_window} AS last_missing",
        f"bigint(lead(day_no) {date_window} - day_no - 1) AS n_missing",
    ).filter("n_missing > 0")


def compute_feed_quality(feed: DataFrame) -> DataFrame:
    """Compute data quality metrics per trading day: duplicate, revised, late, incomplete and inconsistent bars."""
    bars = current_bars(
        feed,
        F.count("*").alias("n_rows"),
        F.count_distinct("fetched_at").alias("n_versions"),
        F.expr(to_local_date("min(fetched_at)", LOCAL_UTC_OFFSET_HOURS)).alias(
            "first_seen_on"
        ),
    )
    count_aggs = (
        "sum(n_rows) AS n_rows",
        "sum(n_versions) AS n_versions",
        "count(*) AS n_bars",
        "count_if(n_versions > 1) AS n_revised",
        "count_if(first_seen_on > trade_date) AS n_late",
        "count(*) - count(high + low + close + volume) AS n_incomplete",
        "count_if(volume = 0) AS n_halted",
        """count_if(high + low + close IS NOT NULL AND NOT volume <=> 0 AND close NOT BETWEEN low AND high)
           AS n_inconsistent""",
    )
    return bars.groupBy("trade_date").agg(*map(F.expr, count_aggs))
