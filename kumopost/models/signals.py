"""Logistic regression models that rank the screen's signals: gains after a cross, and volume spikes in quiet stocks.

Each example has `features` computed only from the current and earlier bars, an `outcome` computed from later
bars, and a `known_on` date when that outcome became known.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.operators.indicators import (
    DATE_WINDOW,
    CUMULATIVE_WINDOW,
    trailing_window,
    with_indicators,
)
from kumopost.rules import SCREEN_RULES, ScreenRules

GAIN_HORIZON = 20
SPIKE_HORIZON = 5
LEVEL_BARS = 20

_REG_PARAM = 1e-3


def _clip_feature(expr: str, limit: float) -> str:
    """Replace null with 0 and clip to [-limit, limit], so one bad bar can't produce an extreme feature value."""
    return f"greatest(least(nvl({expr}, 0), {limit}), -{limit})"


def _momentum(bars_back: int) -> str:
    return _clip_feature(f"ln(close) - ln(lag(close, {bars_back}) {DATE_WINDOW})", 0.5)


def _relative_log_volume(count: int) -> str:
    """Compare recent volume with the symbol's historical average, on a log scale so that spikes don't dominate."""
    return _clip_feature(
        f"avg(log_volume) {trailing_window(count)} - avg(log_volume) {CUMULATIVE_WINDOW}",
        2,
    )


def _with_log_volume(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("*", "ln(volume) AS log_volume")


def build_cross_examples(
    bars: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Build one example per golden cross, labeled by whether the close is higher `GAIN_HORIZON` bars later."""
    features = (*map(_momentum, (5, 30, 60)), *map(_relative_log_volume, (1, 5, 20)))
    return (
        with_indicators(_with_log_volume(bars), rules)
        .selectExpr(
            "code",
            "trade_date",
            "is_cross",
            f"array({', '.join(features)}) AS features",
            f"lead(close, {GAIN_HORIZON}) {DATE_WINDOW} > close AS outcome",
            f"lead(trade_date, {GAIN_HORIZON}) {DATE_WINDOW} AS known_on",
        )
        .filter("is_cross")
        .drop("is_cross")
    )


def build_spike_examples(
    bars: DataFrame, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Build one example per quiet bar, labeled by whether volume reaches the threshold within `SPIKE_HORIZON` bars."""
    threshold = rules.volume_threshold
    avg_volume = f"avg(volume) {trailing_window(LEVEL_BARS)}"
    lookahead = f"OVER (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND {SPIKE_HORIZON} FOLLOWING)"
    features = (
        _clip_feature(f"ln(({avg_volume} + 1) / {threshold})", 6),
        f"{avg_volume} / {threshold}",
        f"volume / {threshold}",
        f"sqrt(avg(int(volume >= {threshold})) {CUMULATIVE_WINDOW})",
        *map(_relative_log_volume, (1, 5, 20)),
        _clip_feature(f"avg(log_volume) {CUMULATIVE_WINDOW} - ln({threshold})", 6),
    )
    return (
        _with_log_volume(bars)
        .selectExpr(
            "code",
            "trade_date",
            f"volume < {threshold} AND {avg_volume} < {threshold} AS is_quiet",
            f"array({', '.join(features)}) AS features",
            f"IF(count(volume) {lookahead} = {SPIKE_HORIZON}, max(volume) {lookahead} >= {threshold}, NULL) AS outcome",
            f"lead(trade_date, {SPIKE_HORIZON}) {DATE_WINDOW} AS known_on",
        )
        .filter("is_quiet")
        .drop("is_quiet")
    )


def fit_outcome_model(examples: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Fit a model on the examples whose outcome was known before the cutoff.

    One all-zero example per class serves as a prior, so an empty training set predicts a probability of 0.5.
    """
    labeled = examples.filter(
        F.col("outcome").isNotNull() & (F.col("known_on") < cutoff)
    ).select("features", "outcome")
    (n_features,) = examples.select(F.size("features")).first() or (1,)
    prior = examples.sparkSession.sql(
        f"SELECT array_repeat(0d, {n_features}), explode(array(false, true))"
    )
    training_data = labeled.union(prior).select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("double(outcome) AS label"),
    )
    return LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4).fit(
        training_data
    )


def predict_outcome_probabilities(
    model: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    """Return each example's `code`, `trade_date`, `outcome` (if known) and predicted `probability`."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    return scored.select(
        "code",
        "trade_date",
        "outcome",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
