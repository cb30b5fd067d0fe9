"""Compute technical indicators and events over each symbol's full history."""

from pyspark.sql import DataFrame, SparkSession

from kumopost.operators import indicators, market
from kumopost.operators.bars import BAR_KEY
from kumopost.plans.inputs import read_current_bars
from kumopost.rules import SCREEN_RULES, ScreenRules
from kumopost.sources.tables import read_universe

_LINES = ("conversion_line", "base_line", "span1", "span2")


def moving_averages(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Compute the fast and slow simple moving averages of the close for each bar."""
    averages = indicators.with_moving_averages(
        read_current_bars(spark, data_dir), rules
    )
    return averages.select(*BAR_KEY, "close", "ma_fast", "ma_slow")


def golden_cross_events(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Return the bars on which a symbol's fast moving average crossed above its slow one."""
    return indicators.golden_crosses(read_current_bars(spark, data_dir), rules).select(
        *BAR_KEY, "close", "ma_fast", "ma_slow"
    )


def ichimoku_lines(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Compute the four Ichimoku lines for each bar, without displacement."""
    return indicators.with_ichimoku_lines(
        read_current_bars(spark, data_dir), rules
    ).select(*BAR_KEY, *_LINES)


def ichimoku_cloud(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Compute the four Ichimoku lines and the displaced cloud for each bar."""
    return _compute_clouds(spark, data_dir, rules).select(
        *BAR_KEY, *_LINES, "cloud1", "cloud2"
    )


def displaced_cloud(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Return each bar's close and displaced cloud, aligned as they are plotted on a chart."""
    return _compute_clouds(spark, data_dir, rules).select(
        *BAR_KEY, "close", "cloud1", "cloud2"
    )


def cloud_regimes(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Find each symbol's bearish, bullish and flat cloud regimes, with the number of closes below the cloud."""
    return indicators.find_cloud_regimes(_compute_clouds(spark, data_dir, rules))


def volume_spike_events(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Find the days on which a stock with low average volume reached the volume threshold."""
    return market.find_volume_spikes(read_current_bars(spark, data_dir), rules)


def market_breadth(
    spark: SparkSession, data_dir: str, *, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Count the stocks with each signal per market and day, to distinguish market-wide moves from isolated ones."""
    return market.compute_market_breadth(
        read_current_bars(spark, data_dir), read_universe(spark, data_dir), rules
    )


def volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume quantiles per market and month, to calibrate the screen's fixed threshold."""
    return market.compute_monthly_volume_quantiles(
        read_current_bars(spark, data_dir), read_universe(spark, data_dir)
    )


def _compute_clouds(
    spark: SparkSession, data_dir: str, rules: ScreenRules
) -> DataFrame:
    return indicators.with_displaced_cloud(
        indicators.with_ichimoku_lines(read_current_bars(spark, data_dir), rules), rules
    )
