"""Compare symbols by their price movements within the screen's lookback window."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kumopost.models.clusters import chart_clusters
from kumopost.operators.charts import find_nearest_charts, build_standardized_charts
from kumopost.operators.comovement import find_correlation_groups, compute_return_series
from kumopost.operators.screen import matching_symbols, filter_listed
from kumopost.plans.feed import bars_lookback_scan
from kumopost.rules import DEFAULT_AS_OF, SCREEN_RULES, ScreenRules
from kumopost.sources.tables import read_universe


def similar_charts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    count: int = 5,
    reach: float = 0.5,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Find each match's nearest neighbours by recent chart shape, to surface candidates the strict filters missed.

    A `reach` of 1 makes the search exact. The default gives well over 90% recall.
    """
    bars = bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules)
    return find_nearest_charts(
        _get_matching_codes(spark, data_dir, bars, rules),
        build_standardized_charts(bars),
        count,
        reach,
    )


def comoving_match_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    min_correlation: float = 0.7,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Group matches with correlated returns, so that one market theme isn't mistaken for many independent signals."""
    bars = bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules)
    matched_bars = bars.join(
        _get_matching_codes(spark, data_dir, bars, rules), "code", "left_semi"
    )
    return find_correlation_groups(compute_return_series(matched_bars), min_correlation)


def symbol_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    n_clusters: int = 8,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Cluster all symbols by chart shape to discover patterns beyond the one the screen targets.

    K-means stops when no centroid moves by more than `tolerance`, or after `max_iterations` iterations.
    """
    charts = build_standardized_charts(
        bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules)
    )
    return chart_clusters(charts, n_clusters, tolerance, max_iterations)


def _get_matching_codes(
    spark: SparkSession, data_dir: str, bars: DataFrame, rules: ScreenRules
) -> DataFrame:
    return filter_listed(
        matching_symbols(bars, rules), read_universe(spark, data_dir)
    ).select("code")
