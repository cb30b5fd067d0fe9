"""Technical indicators for every bar of every symbol.

All indicators expect one bar per code and day and share the same window partitioning and ordering, so
chaining them costs a single shuffle and sort. Periods are measured in bars, not days. A value is null
until its window is full and free of nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.rules import SCREEN_RULES, ScreenRules

DATE_WINDOW = "OVER (PARTITION BY code ORDER BY trade_date)"
CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY code ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
)

BEARISH = "cloud1 < cloud2"
BELOW_CLOUD = "close < cloud1 AND close < cloud2"

_IS_CROSS_EXPR = (
    f"(ma_fast > ma_slow AND lag(ma_fast <= ma_slow) {DATE_WINDOW}) IS TRUE AS is_cross"
)


def trailing_window(period: int) -> str:
    """Return the window clause covering the current bar and the `period - 1` preceding bars."""
    return f"OVER (PARTITION BY code ORDER BY trade_date ROWS {period - 1} PRECEDING)"


def _moving_average_exprs(rules: ScreenRules) -> list[str]:
    """Build each moving average as one sum and one division, so equal averages of integer prices tie exactly."""
    return [
        f"IF(count(close) {trailing_window(period)} = {period}, sum(close) {trailing_window(period)} / {period}, NULL) AS {name}"
        for name, period in (("ma_fast", rules.fast_bars), ("ma_slow", rules.slow_bars))
    ]


def _ichimoku_exprs(rules: ScreenRules) -> tuple[list[str], list[str]]:
    """Return expressions for the rolling `peak` and `trough`, and for the four Ichimoku lines derived in a second step.

    Spark rescans a sliding frame for each row, so only the shortest period uses one, and longer periods
    combine its lagged values. NaN marks an incomplete frame because `greatest` skips nulls.
    """
    min_period = min(rules.conversion_bars, rules.base_bars, rules.span2_bars)

    def midpoint_expr(period: int) -> str:
        offsets = [
            *range(min_period, period - min_period, min_period),
            period - min_period,
        ]
        peaks = ", ".join(
            f"lag(peak, {offset}, double('nan')) {DATE_WINDOW}" for offset in offsets
        )
        troughs = ", ".join(
            f"lag(trough, {offset}) {DATE_WINDOW}" for offset in offsets
        )
        return f"nanvl((greatest(peak, {peaks}) + least(trough, {troughs})) / 2, NULL)"

    extrema_exprs = [
        f"IF(count(high + low) {trailing_window(min_period)} = {min_period}, max(high) {trailing_window(min_period)}, double('nan')) AS peak",
        f"min(low) {trailing_window(min_period)} AS trough",
    ]
    line_exprs = [
        f"{midpoint_expr(rules.conversion_bars)} AS conversion_line",
        f"{midpoint_expr(rules.base_bars)} AS base_line",
        f"({midpoint_expr(rules.conversion_bars)} + {midpoint_expr(rules.base_bars)}) / 2 AS span1",
        f"{midpoint_expr(rules.span2_bars)} AS span2",
    ]
    return extrema_exprs, line_exprs


def with_moving_averages(
    bars: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Add `ma_fast` and `ma_slow`, the simple moving averages of `close`."""
    return bars.selectExpr("*", *_moving_average_exprs(rules))


def golden_crosses(bars: DataFrame, rules: ScreenRules = SCREEN_RULES) -> DataFrame:
    """Return bars where the fast moving average is above the slow one and was at or below it on the previous bar."""
    return (
        with_moving_averages(bars, rules)
        .selectExpr("*", _IS_CROSS_EXPR)
        .filter("is_cross")
        .drop("is_cross")
    )


def with_ichimoku_lines(
    bars: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Add `conversion_line`, `base_line`, `span1` and `span2`, without displacement."""
    extrema_exprs, line_exprs = _ichimoku_exprs(rules)
    return bars.selectExpr("*", *extrema_exprs).selectExpr(*bars.columns, *line_exprs)


def with_displaced_cloud(
    lines: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Add `cloud1` and `cloud2`: the two spans lagged by `displacement` bars."""
    return lines.selectExpr(
        "*",
        *(
            f"lag(span{n}, {rules.displacement}) {DATE_WINDOW} AS cloud{n}"
            for n in (1, 2)
        ),
    )


def with_indicators(bars: DataFrame, rules: ScreenRules = SCREEN_RULES) -> DataFrame:
    """Add all indicators and `is_cross` in fewer passes than chaining them. Spark prunes any unused columns."""
    extrema_exprs, line_exprs = _ichimoku_exprs(rules)
    rolling_stats = bars.selectExpr("*", *_moving_average_exprs(rules), *extrema_exprs)
    return with_displaced_cloud(
        rolling_stats.selectExpr(
            "* EXCEPT (peak, trough)", _IS_CROSS_EXPR, *line_exprs
        ),
        rules,
    )


def find_cloud_regimes(clouds: DataFrame) -> DataFrame:
    """Find each symbol's contiguous bearish, bullish or flat cloud periods, and count the bars below the cloud."""
    regime_expr = f"""CASE WHEN {BEARISH} THEN 'bearish'
                      WHEN cloud1 > cloud2 THEN 'bullish'
                      WHEN cloud1 = cloud2 THEN 'flat' END"""
    return (
        clouds.selectExpr("*", f"{regime_expr} AS regime")
        .selectExpr("*", f"regime <=> lag(regime) {DATE_WINDOW} AS continues")
        .selectExpr(
            "*",
            f"max(IF(continues, NULL, trade_date)) {CUMULATIVE_WINDOW} AS start_date",
        )
        .filter("regime IS NOT NULL")
        .groupBy("code", "start_date", "regime")
        .agg(
            *map(
                F.expr,
                (
                    "max(trade_date) AS end_date",
                    "count(*) AS n_bars",
                    f"count_if({BELOW_CLOUD}) AS n_below",
                ),
            )
        )
        .select("code", "start_date", "end_date", "regime", "n_bars", "n_below")
    )
