"""Backtest the screen over historical runs and alternative parameters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.operators import backtest
from kumopost.operators.backtest import SWEEP_GRID, SweepGrid
from kumopost.operators.bars import current_bars
from kumopost.operators.digests import (
    build_paged_screen_digests,
    build_screen_digests,
    build_screen_messages,
)
from kumopost.operators.measures import measure_days
from kumopost.operators.screen import passing, join_listings
from kumopost.plans.feed import bars_lookback_scan
from kumopost.rules import DEFAULT_AS_OF, SCREEN_RULES, ScreenRules
from kumopost.sources.outputs import output_table
from kumopost.sources.tables import read_table, read_universe
from kumopost.sources.workspace import materialize, resolve_output_dir


def screen_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] | None = None,
    rules: ScreenRules = SCREEN_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Screen the corrected history for the given days (default: all past run dates) in a single pass.

    Overwrites exactly those partitions of the `backfill` table, including any that no longer have matches.
    """
    days = _read_run_dates(spark, data_dir) if days is None else days
    matches = _matches(spark, data_dir, days, rules).select(
        "as_of", "code", "last_date", "close", "cloud1", "cloud2"
    )
    return output_table(spark, resolve_output_dir(spark, out_dir), "backfill").replace(
        matches, [str(day) for day in days]
    )


def screen_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ids: Sequence[int] | None = None,
    rules: ScreenRules = SCREEN_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Build alert digests for the given runs (default: all) and overwrite their payloads in `screen_run_outbox`."""
    runs = read_table(spark, data_dir, "screen_runs")
    if run_ids is not None:
        runs = runs.filter(F.col("screen_run_id").isin(*run_ids))
    matches = materialize(
        _get_named_matches(spark, data_dir, _collect_run_dates(runs), rules)
    )
    digests = materialize(build_screen_digests(runs, matches).drop("run_ts"))
    messages = build_screen_messages(digests, "screen_run_id")
    outbox = output_table(
        spark, resolve_output_dir(spark, out_dir), "screen_run_outbox"
    )
    outbox.replace(messages)
    return digests


def screen_digest_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    lines_per_page: int = 30,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Paginate each run's digest into numbered messages, since webhooks limit message length."""
    runs = read_table(spark, data_dir, "screen_runs")
    matches = _get_named_matches(spark, data_dir, _collect_run_dates(runs), rules)
    return build_paged_screen_digests(runs, matches, lines_per_page).drop("run_ts")


def screen_point_in_time(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Replay each run on point-in-time data to show which matches late bars and corrections added or removed."""
    runs = read_table(spark, data_dir, "screen_runs")
    days = _collect_run_dates(runs)
    return backtest.replay_runs(
        _read_feed(spark, data_dir, days, rules),
        read_universe(spark, data_dir),
        runs,
        days,
        rules,
    )


def screen_funnel(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Count the codes remaining after each filter, per run date and market, to explain days without matches."""
    days = _read_run_dates(spark, data_dir)
    bars = current_bars(_read_feed(spark, data_dir, days, rules))
    return backtest.compute_funnel_counts(
        bars, read_universe(spark, data_dir), days, rules
    )


def screen_forward_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = (5, 20, 60),
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Compute the forward returns of each run date's matches at each horizon, measured in bars."""
    days = _read_run_dates(spark, data_dir)
    bars = current_bars(_read_feed(spark, data_dir, days, rules, with_later_bars=True))
    return backtest.compute_forward_returns(
        bars, read_universe(spark, data_dir), days, horizons, rules
    )


def screen_match_streaks(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Find when each stock entered and left the match list, to distinguish new matches from repeats."""
    runs = read_table(spark, data_dir, "screen_runs")
    return backtest.find_match_streaks(
        _matches(spark, data_dir, _collect_run_dates(runs), rules), runs
    )


def screen_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: SweepGrid = SWEEP_GRID,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Compare matches across a grid of thresholds, moving average periods, cross windows and displacements."""
    bars = bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules)
    return backtest.run_parameter_sweep(
        bars, read_universe(spark, data_dir), grid, rules
    )


def _collect_run_dates(runs: DataFrame) -> list[date]:
    """Collect the distinct run dates (at most one per calendar day). As literals they enable predicate pushdown."""
    return sorted(day for (day,) in runs.select("as_of").distinct().collect())


def _read_run_dates(spark: SparkSession, data_dir: str) -> list[date]:
    return _collect_run_dates(read_table(spark, data_dir, "screen_runs"))


def _read_feed(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date],
    rules: ScreenRules,
    with_later_bars: bool = False,
) -> DataFrame:
    feed = read_table(spark, data_dir, "bars")
    if not days:
        return feed.limit(0)
    feed = feed.filter(F.col("trade_date") >= rules.lookback_start(min(days)))
    return feed if with_later_bars else feed.filter(F.col("trade_date") <= max(days))


def _matches(
    spark: SparkSession, data_dir: str, days: Sequence[date], rules: ScreenRules
) -> DataFrame:
    bars = current_bars(_read_feed(spark, data_dir, days, rules))
    return backtest.find_matches_on_days(
        bars, read_universe(spark, data_dir), days, rules
    )


def _get_named_matches(
    spark: SparkSession, data_dir: str, days: Sequence[date], rules: ScreenRules
) -> DataFrame:
    measures = measure_days(
        current_bars(_read_feed(spark, data_dir, days, rules)), rules, days
    )
    return join_listings(
        passing(measures, rules).select("as_of", "code", "close"),
        read_universe(spark, data_dir),
    )
