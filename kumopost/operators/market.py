"""Market-level aggregations of the indicators used by the stock screen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.operators.indicators import BEARISH, BELOW_CLOUD, with_indicators
from kumopost.operators.joins import skew_join
from kumopost.operators.measures import measure_days
from kumopost.operators.screen import passing
from kumopost.rules import SCREEN_RULES, ScreenRules

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_market_breadth(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Count symbols per market and day by signal: high volume, crossover, bearish cloud and below a bearish cloud."""
    agg_exprs = (
        "count(*) AS n_codes",
        f"count_if(volume >= {rules.volume_threshold}) AS n_heavy",
        "count_if(is_cross) AS n_crosses",
        f"count_if({BEARISH}) AS n_bearish",
        f"count_if({BEARISH} AND {BELOW_CLOUD}) AS n_below_bearish",
    )
    members = listings.select("market", "code").distinct()
    return (
        with_indicators(bars, rules)
        .join(members, "code")
        .groupBy("market", "trade_date")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_monthly_volume_quantiles(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Approximate the p50, p90 and p99 of daily volume per market and month using mergeable sketches."""
    return (
        skew_join(
            bars.filter("volume IS NOT NULL"),
            listings.select("market", "code").distinct(),
            "code",
        )
        .groupBy("market", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_bars"),
            F.expr(
                f"percentile_approx(volume, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS p"
            ),
        )
        .selectExpr(
            "market",
            "month_start",
            "n_bars",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def find_volume_spikes(bars: DataFrame, rules: ScreenRules = SCREEN_RULES) -> DataFrame:
    """Return bars that reached the volume threshold while the symbol's trailing average stayed below it."""
    spikes = passing(measure_days(bars, rules), rules, "quiet").filter(
        f"volume >= {rules.volume_threshold}"
    )
    return spikes.selectExpr(
        "code",
        "as_of AS trade_date",
        "volume",
        f"least(n_bars, {rules.volume_bars}) AS n_bars",
        "avg_volume",
        "lag(as_of) OVER (PARTITION BY code ORDER BY as_of) AS previous_spike",
    )
