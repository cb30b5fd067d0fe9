"""Backtest the screen across dates or parameter settings, and evaluate how its matches performed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.dates import date_literals
from kumopost.operators.bars import current_bars, get_visible_bar_versions
from kumopost.operators.indicators import DATE_WINDOW, CUMULATIVE_WINDOW
from kumopost.operators.joins import skew_join, bloom_prefilter_within_limit
from kumopost.operators.measures import (
    aggregate_lookback,
    bar_measures,
    cloud_measures,
    cross_measure,
    measure_days,
    measure_lookback,
)
from kumopost.operators.rows import exact_median, build_day_index
from kumopost.operators.screen import (
    filter_listed,
    passing,
    build_screen_conditions,
    conditions_from_rules,
    with_screen_flags,
)
from kumopost.rules import SCREEN_RULES, ScreenRules
from kumopost.session import get_shuffle_partitions
from kumopost.sources.workspace import materialize

_FUNNEL_COUNTS = (
    "n_history",
    "n_quiet",
    "n_spiked",
    "n_cross",
    "n_bearish",
    "n_matched",
)
# Longer periods duplicate fewer bars into the next period, but each run has more bars to scan.
_LOOKBACKS_PER_PERIOD = 4


@dataclass(frozen=True)
class SweepGrid:
    """Parameter grid for a sweep. Every combination is screened."""

    thresholds: tuple[int, ...] = (250_000, 500_000, 1_000_000, 2_000_000)
    averages: tuple[tuple[int, int], ...] = ((3, 10), (5, 20), (10, 40))
    cross_windows: tuple[int, ...] = (3, 6, 10)
    displacements: tuple[int, ...] = (25, 26)


SWEEP_GRID = SweepGrid()


def find_matches_on_days(
    bars: DataFrame,
    listings: DataFrame,
    days: Sequence[date],
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return one row per day and matching listed code, with its measures."""
    return filter_listed(passing(measure_days(bars, rules, days), rules), listings)


def compute_funnel_counts(
    bars: DataFrame,
    listings: DataFrame,
    days: Sequence[date],
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Count the listed codes, and those remaining after each screen condition, per day and market."""
    listed_codes = listings.select("market", "code").distinct()
    conditions = list(conditions_from_rules(rules).values())
    count_aggs = (
        f"count_if({' AND '.join(conditions[: step + 1])}) AS {name}"
        for step, name in enumerate(_FUNNEL_COUNTS)
    )
    measures = measure_days(bars, rules, days).join(listed_codes, "code")
    funnel_counts = measures.groupBy("as_of", "market").agg(*map(F.expr, count_aggs))
    return (
        listed_codes.groupBy("market")
        .agg(F.count("*").alias("n_listed"))
        .selectExpr(
            "*", f"explode(CAST(array({date_literals(days)}) AS array<date>)) AS as_of"
        )
        .join(funnel_counts, ["as_of", "market"], "left")
        .fillna(0, _FUNNEL_COUNTS)
    )


def find_match_streaks(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each code's streaks of consecutive matching run dates, and the date on which it stopped matching."""
    return (
        matches.join(build_day_index(runs, "as_of"), "as_of")
        .selectExpr(
            "*",
            "day_no - row_number() OVER (PARTITION BY code ORDER BY as_of) AS streak",
        )
        .groupBy("code", "streak")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            F.count("*").alias("n_dates"),
            F.min_by("close", "as_of").alias("entry_close"),
            F.max_by("next_day", "as_of").alias("left_on"),
        )
        .drop("streak")
    )


def compute_forward_returns(
    bars: DataFrame,
    listings: DataFrame,
    days: Sequence[date],
    horizons: Sequence[int],
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Summarize the close-to-close forward returns of each day's matches at each horizon, given in bars."""
    with_future_closes = bars.selectExpr(
        "*",
        *(
            f"lead(close, {horizon}) {DATE_WINDOW} AS close_{horizon}"
            for horizon in horizons
        ),
    )
    horizon_structs = ", ".join(
        f"struct({horizon} AS horizon, close_{horizon} AS later)"
        for horizon in horizons
    )
    ratios = materialize(
        find_matches_on_days(with_future_closes, listings, days, rules)
        .selectExpr("as_of", "close", f"inline(array({horizon_structs}))")
        .selectExpr(
            "as_of",
            "horizon",
            "IF(close > 0 AND later > 0, later / close, NULL) AS ratio",
            "close > 0 AND later > close AS gained",
        )
    )
    group_keys = ["as_of", "horizon"]
    summary_aggs = (
        "count(*) AS n_matches",
        "count(ratio) AS n_measured",
        "count_if(gained) AS n_gains",
        "avg(ratio) AS mean_ratio",
    )
    medians = exact_median(ratios, group_keys, "ratio").withColumnRenamed(
        "median", "median_ratio"
    )
    return (
        ratios.groupBy(*group_keys)
        .agg(*map(F.expr, summary_aggs))
        .join(medians, group_keys, "left")
    )


def run_parameter_sweep(
    bars: DataFrame,
    listings: DataFrame,
    grid: SweepGrid,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Count the matching listed codes per parameter combination, and how many of them also match under `rules`.

    All variants are computed in one pass over the lookback bars; only the per-symbol rows are exploded.
    """
    crosses = ", ".join(
        f"struct({fast} AS fast_bars, {slow} AS slow_bars, "
        f"{cross_measure(replace(rules, fast_bars=fast, slow_bars=slow, cross_bars=max(grid.cross_windows)))})"
        for fast, slow in grid.averages
    )
    clouds = ", ".join(
        f"struct({shift} AS displacement, {', '.join(cloud_measures(replace(rules, displacement=shift)))})"
        for shift in grid.displacements
    )
    threshold_expr = f"explode(array({', '.join(f'{threshold}L' for threshold in grid.thresholds)})) AS threshold"
    cross_bars_expr = (
        f"explode(array({', '.join(map(str, grid.cross_windows))})) AS cross_bars"
    )
    measure_exprs = [*bar_measures(rules), cross_measure(rules), *cloud_measures(rules)]
    measures = aggregate_lookback(
        bars,
        [*measure_exprs, f"array({crosses}) AS crosses", f"array({clouds}) AS clouds"],
    )
    param_cols = ["threshold", "fast_bars", "slow_bars", "cross_bars", "displacement"]
    match_counts = (
        filter_listed(with_screen_flags(measures, rules), listings)
        .selectExpr(
            "n_bars",
            "avg_volume",
            "max_volume",
            "close",
            "matched",
            "crosses",
            "inline(clouds)",
        )
        .selectExpr("*", threshold_expr)
        .selectExpr("*", "max_volume >= threshold AS spiked", "inline(crosses)")
        .selectExpr("*", cross_bars_expr)
        .filter(
            " AND ".join(
                build_screen_conditions(
                    rules.min_bars, "threshold", "cross_bars"
                ).values()
            )
        )
        .groupBy(*param_cols)
        .agg(
            F.count("*").alias("n_codes"), F.count_if("matched").alias("n_also_default")
        )
    )
    moving_averages = ", ".join(
        f"struct({fast} AS fast_bars, {slow} AS slow_bars)"
        for fast, slow in grid.averages
    )
    combinations = (
        bars.sparkSession.sql(f"SELECT {threshold_expr}")
        .selectExpr("*", f"inline(array({moving_averages}))")
        .selectExpr("*", cross_bars_expr)
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, grid.displacements))})) AS displacement",
        )
    )
    return combinations.join(match_counts, param_cols, "left").fillna(
        0, ["n_codes", "n_also_default"]
    )


def replay_runs(
    feed: DataFrame,
    listings: DataFrame,
    runs: DataFrame,
    days: Sequence[date],
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return each run's matches on the feed as of `run_ts` (then) and on the current feed (now).

    The two views differ only where a bar was fetched after the run. Only those (run, code) pairs are
    screened again, and only if some version of their bars could pass. Each view filters out the bars
    of irrelevant codes at scan time.
    """
    high_volume_codes = filter_listed(
        feed.filter(f"volume >= {rules.volume_threshold}").select("code").distinct(),
        listings,
    )
    current = current_bars(
        bloom_prefilter_within_limit(feed, high_volume_codes, ["code"]),
        F.max("volume").alias("top_volume"),
    )
    # Adding measures makes the rows much wider, so the partitions must not be coalesced by size.
    bars = current.repartition(
        get_shuffle_partitions(feed.sparkSession), "code"
    ).selectExpr(
        "*",
        f"max(fetched_at) {CUMULATIVE_WINDOW} AS settled_at",
        f"max(IF(top_volume >= {rules.volume_threshold}, trade_date, NULL)) {CUMULATIVE_WINDOW} AS last_heavy_day",
    )
    candidates = with_screen_flags(measure_days(bars, rules, days), rules).filter(
        f"enough_history AND last_heavy_day >= as_of - {rules.lookback_days}"
    )
    current_results = materialize(
        skew_join(filter_listed(candidates, listings), runs, "as_of")
        .selectExpr(
            "screen_run_id",
            "code",
            "as_of",
            "run_ts",
            "matched",
            "close",
            "settled_at <= run_ts AS settled",
        )
        .filter("matched OR NOT settled")
    )
    as_of_bars = _get_point_in_time_bars(
        current_results.filter("NOT settled"),
        feed,
        runs,
        min(days, default=date.min),
        rules,
    )
    as_of_matches = passing(
        measure_lookback(as_of_bars, rules, ["code", "period", "screen_run_id"]), rules
    )
    return (
        current_results.join(
            as_of_matches.selectExpr("screen_run_id", "code", "close AS close_seen"),
            ["screen_run_id", "code"],
            "left",
        )
        .selectExpr("*", "IF(matched, close, NULL) AS close_now")
        .selectExpr("*", "IF(settled, close_now, close_seen) AS close_then")
        .selectExpr(
            "screen_run_id",
            "code",
            "close_then IS NOT NULL AS matched_then",
            "matched AS matched_now",
            "close_then",
            "close_now",
        )
        .filter("matched_then OR matched_now")
    )


def _get_point_in_time_bars(
    run_codes: DataFrame,
    feed: DataFrame,
    runs: DataFrame,
    start: date,
    rules: ScreenRules,
) -> DataFrame:
    """Return the lookback bars for each run and code as of the run's timestamp.

    The range join is binned into periods of a few lookbacks, so each version joins only the runs of one or two periods.
    Days just before `start` fall into the first period.
    """

    def period_expr(day: str) -> str:
        return f"datediff({day}, {date_literals([start])}) DIV {_LOOKBACKS_PER_PERIOD * (rules.lookback_days + 1)}"

    join_keys = ["code", "period"]
    binned_runs = run_codes.selectExpr(
        "screen_run_id", "code", "as_of", "run_ts", f"{period_expr('as_of')} AS period"
    )
    periods = f"sequence({period_expr('trade_date')}, {period_expr(f'trade_date + {rules.lookback_days}')})"
    binned_feed = feed.selectExpr("*", f"explode({periods}) AS period")
    return (
        get_visible_bar_versions(
            bloom_prefilter_within_limit(binned_feed, binned_runs, join_keys),
            runs,
            join_keys,
        )
        .join(binned_runs, join_keys)
        .filter(f"trade_date BETWEEN as_of - {rules.lookback_days} AND as_of")
        .filter(
            "fetched_at <= run_ts AND (superseded_at IS NULL OR superseded_at > run_ts)"
        )
    )
