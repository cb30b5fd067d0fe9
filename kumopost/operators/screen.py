"""Stock screen operators: evaluate conditions on the measures and join matching symbols to their listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.operators.indicators import BEARISH, BELOW_CLOUD
from kumopost.operators.joins import skew_join
from kumopost.operators.measures import measure_lookback, with_bars_back
from kumopost.rules import SCREEN_RULES, ScreenRules


def build_screen_conditions(
    min_bars: int | str, volume_threshold: int | str, cross_bars: int | str
) -> dict[str, str]:
    """Build the six SQL conditions, keyed by name in funnel order. Each argument is a number or a column name."""
    return {
        "enough_history": f"n_bars >= {min_bars}",
        "quiet": f"avg_volume < {volume_threshold}",
        "spiked": "spiked",
        "recent_cross": f"bars_since_cross < {cross_bars}",
        "bearish": BEARISH,
        "below_cloud": BELOW_CLOUD,
    }


def conditions_from_rules(rules: ScreenRules) -> dict[str, str]:
    """Build the six screen conditions from the thresholds in `rules`."""
    return build_screen_conditions(
        rules.min_bars, rules.volume_threshold, rules.cross_bars
    )


def passing(
    measures: DataFrame, rules: ScreenRules = SCREEN_RULES, *condition_names: str
) -> DataFrame:
    """Keep rows that satisfy the named conditions, or all six if none are named."""
    conditions = conditions_from_rules(rules)
    return measures.filter(
        " AND ".join(conditions[name] for name in condition_names or conditions)
    )


def with_screen_flags(
    measures: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Add a boolean column per condition, and `matched` for all six combined. Null results become false."""
    conditions = conditions_from_rules(rules)
    conditions["matched"] = " AND ".join(conditions.values())
    return measures.withColumns(
        {
            name: F.expr(f"({condition}) IS TRUE")
            for name, condition in conditions.items()
        }
    )


def filter_listed(per_symbol: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep rows whose code is in `listings`, without duplicating rows for codes with multiple listings."""
    return per_symbol.join(listings.select("code").distinct(), "code")


def join_listings(per_symbol: DataFrame, listings: DataFrame) -> DataFrame:
    """Join on `code`, giving one row per listing. Apply last, as repeated listings would duplicate a symbol's bars."""
    return skew_join(listings, per_symbol, "code")


def with_listing_counts(listings: DataFrame) -> DataFrame:
    """Add `n_listings`, the number of rows that have the same code."""
    return skew_join(
        listings, listings.groupBy("code").agg(F.count("*").alias("n_listings")), "code"
    )


def matching_symbols(bars: DataFrame, rules: ScreenRules = SCREEN_RULES) -> DataFrame:
    """Return the measures of symbols that satisfy every condition. `bars` must be filtered to one lookback window."""
    return passing(measure_lookback(bars, rules), rules)


def find_screen_matches(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Return the name, code and latest close of every listing whose symbol matches the screen."""
    return join_listings(matching_symbols(bars, rules), listings).select(
        "name", "code", "close"
    )


def filter_bars_by_conditions(
    bars: DataFrame, rules: ScreenRules, *condition_names: str
) -> DataFrame:
    """Keep the lookback bars of symbols that satisfy the named history or volume conditions, and add `bars_back`.

    The statistics are window aggregates, which avoids the second pass that a semi-join would need.
    """
    trailing_volume = f"IF(bars_back < {rules.volume_bars}, volume, NULL)"
    bars_with_stats = with_bars_back(bars).selectExpr(
        "*",
        "count(*) OVER (PARTITION BY code) AS n_bars",
        f"avg({trailing_volume}) OVER (PARTITION BY code) AS avg_volume",
        f"max({trailing_volume}) OVER (PARTITION BY code) >= {rules.volume_threshold} AS spiked",
    )
    return passing(bars_with_stats, rules, *condition_names).select(
        *bars.columns, "bars_back"
    )
