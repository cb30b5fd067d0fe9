"""Measures used by the stock screen, per symbol and date.

`measure_lookback` and `measure_days` both compute `n_bars`, `avg_volume`, `spiked`, `bars_since_cross`,
`last_date`, `close`, `cloud1` and `cloud2`, using only bars in the lookback window. Use `measure_lookback`
for a single date; `measure_days` computes any number of dates in one pass over the history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.dates import date_literals
from kumopost.operators.indicators import (
    DATE_WINDOW,
    CUMULATIVE_WINDOW,
    with_indicators,
)
from kumopost.rules import SCREEN_RULES, ScreenRules


def with_bars_back(bars: DataFrame, series_key: Sequence[str] = ("code",)) -> DataFrame:
    """Add `bars_back`: 0 for the latest bar of a series, 1 for the previous bar, and so on."""
    desc_window = (
        f"OVER (PARTITION BY {', '.join(series_key)} ORDER BY trade_date DESC)"
    )
    return bars.selectExpr("*", f"row_number() {desc_window} - 1 AS bars_back")


def get_last_n_bars(bars: DataFrame, n_bars: int) -> DataFrame:
    """Return up to `n_bars` of the latest bars for each symbol, with `bars_back` added."""
    return with_bars_back(bars).filter(f"bars_back < {n_bars}")


def _full_window_agg(
    agg_func: str, value_expr: str, period: int, bars_back: int
) -> str:
    """Build SQL for the `sum` or `max` over `period` bars, ending `bars_back` bars before the latest.

    The result is null if the window is incomplete or contains a null. Both aggregates skip nulls but
    propagate NaN, so replacing nulls with NaN avoids a non-null count for every window.
    """
    window_value = f"IF(bars_back >= {bars_back} AND bars_back < {bars_back + period}, nvl({value_expr}, double('nan')), NULL)"
    return f"IF(count(*) >= {bars_back + period}, nanvl({agg_func}({window_value}), NULL), NULL)"


def cross_measure(rules: ScreenRules) -> str:
    """Build the SQL aggregate for `bars_since_cross`, which is null with no crossover in the last `cross_bars` bars."""

    def fast_above_slow(bars_back: int) -> str:
        fast_sma, slow_sma = (
            f"{_full_window_agg('sum', 'close', period, bars_back)} / {period}"
            for period in (rules.fast_bars, rules.slow_bars)
        )
        return f"({fast_sma} > {slow_sma})"

    cases = (
        f"WHEN {fast_above_slow(lag)} AND NOT {fast_above_slow(lag + 1)} THEN {lag}"
        for lag in range(rules.cross_bars)
    )
    return f"CASE {' '.join(cases)} END AS bars_since_cross"


def cloud_measures(rules: ScreenRules) -> list[str]:
    """Build the SQL aggregates for the Ichimoku spans `cloud1` and `cloud2` at the latest bar."""

    def midpoint(period: int) -> str:
        highest = _full_window_agg("max", "high", period, rules.displacement)
        negated_lowest = _full_window_agg("max", "-low", period, rules.displacement)
        return f"({highest} - {negated_lowest}) / 2"

    return [
        f"({midpoint(rules.conversion_bars)} + {midpoint(rules.base_bars)}) / 2 AS cloud1",
        f"{midpoint(rules.span2_bars)} AS cloud2",
    ]


def bar_measures(rules: ScreenRules) -> list[str]:
    """Build the SQL aggregates for bar count, trailing volume and the latest date and close."""
    trailing_volume = f"IF(bars_back < {rules.volume_bars}, volume, NULL)"
    return [
        "count(*) AS n_bars",
        f"avg({trailing_volume}) AS avg_volume",
        f"max({trailing_volume}) AS max_volume",
        f"max({trailing_volume}) >= {rules.volume_threshold} AS spiked",
        "max(trade_date) AS last_date",
        "max_by(close, trade_date) AS close",
    ]


def aggregate_lookback(
    bars: DataFrame, agg_exprs: Sequence[str], series_key: Sequence[str] = ("code",)
) -> DataFrame:
    """Aggregate bars to one row per series. `agg_exprs` may reference `bars_back`."""
    return (
        with_bars_back(bars, series_key)
        .groupBy(*series_key)
        .agg(*map(F.expr, agg_exprs))
    )


def measure_lookback(
    bars: DataFrame,
    rules: ScreenRules = SCREEN_RULES,
    series_key: Sequence[str] = ("code",),
) -> DataFrame:
    """Compute all measures per series. `bars` must already be filtered to one lookback window."""
    return aggregate_lookback(
        bars,
        [*bar_measures(rules), cross_measure(rules), *cloud_measures(rules)],
        series_key,
    )


def measure_days(
    bars: DataFrame,
    rules: ScreenRules = SCREEN_RULES,
    as_of_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Compute all measures per `code` and `as_of`, for `as_of_dates` or by default for each bar's trade date.

    To avoid duplicating bars across overlapping lookback windows, indicators and running totals are
    computed once. A window's volume is the difference of two totals, and an indicator is set to null
    if it depends on bars outside the lookback. Other columns of the latest bar pass through.
    """
    history = (
        with_indicators(bars, rules)
        .selectExpr(
            "*",
            f"""struct(row_number() {DATE_WINDOW} AS bar_no, count(volume) {CUMULATIVE_WINDOW} AS n_volumes,
                       sum(CAST(nvl(volume, 0) AS decimal(20))) {CUMULATIVE_WINDOW} AS volume) AS totals""",
        )
        .selectExpr(
            "*",
            f"lag(totals, {rules.volume_bars}) {DATE_WINDOW} AS before_tail",
            f"max(IF(is_cross, totals.bar_no, NULL)) {CUMULATIVE_WINDOW} AS cross_no",
            f"max(IF(volume >= {rules.volume_threshold}, totals.bar_no, NULL)) {CUMULATIVE_WINDOW} AS spike_no",
            f"least(lead(trade_date) {DATE_WINDOW} - 1, trade_date + {rules.lookback_days}) AS newest_until",
        )
    )
    if as_of_dates is None:
        date_filter = "true"
        as_of_bars = history.selectExpr("*", "trade_date AS as_of")
    else:
        date_filter = (
            f"as_of IN ({date_literals(as_of_dates)})" if as_of_dates else "false"
        )
        as_of_bars = history.selectExpr(
            "*", "explode(sequence(trade_date, newest_until)) AS as_of"
        )
    pre_lookback_window = f"""OVER (PARTITION BY code ORDER BY as_of
                        RANGE BETWEEN UNBOUNDED PRECEDING AND {rules.lookback_days + 1} PRECEDING)"""
    return (
        as_of_bars.filter(f"as_of = trade_date OR {date_filter}")
        .selectExpr("*", f"last(totals) {pre_lookback_window} AS before_lookback")
        .filter(date_filter)
        .selectExpr(
            "*",
            "bigint(totals.bar_no - nvl(before_lookback.bar_no, 0)) AS n_bars",
            "greatest(before_tail, before_lookback) AS cut",
        )
        .selectExpr(
            *(name for name in bars.columns if name != "trade_date"),
            "as_of",
            "trade_date AS last_date",
            "n_bars",
            """try_divide(double(totals.volume - nvl(cut.volume, 0)), totals.n_volumes - nvl(cut.n_volumes, 0))
               AS avg_volume""",
            "spike_no > nvl(cut.bar_no, 0) AS spiked",
            f"""IF(cross_no - {max(rules.fast_bars, rules.slow_bars)} > totals.bar_no - n_bars,
                   totals.bar_no - cross_no, NULL) AS bars_since_cross""",
            f"IF(n_bars >= {rules.displacement + max(rules.conversion_bars, rules.base_bars)}, cloud1, NULL) AS cloud1",
            f"IF(n_bars >= {rules.displacement + rules.span2_bars}, cloud2, NULL) AS cloud2",
        )
    )
