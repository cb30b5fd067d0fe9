"""Model training and scoring jobs.

Jobs with a `cutoff` train on the data before it, save the model, and score the data at or after it.
With `refit=False` they score with the model that an earlier run saved in the same `out_dir`.
"""

from datetime import date, datetime, timezone

from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.models import segments, selectors, signals
from kumopost.models.registry import load_model, save_model
from kumopost.operators.articles import parse_selected_pairs
from kumopost.operators.pages import get_pages_for_fetches, with_outline
from kumopost.plans.inputs import read_current_bars
from kumopost.plans.pages import current_pages
from kumopost.rules import QUIZ_RULES, SCREEN_RULES, QuizRules, ScreenRules
from kumopost.sources.tables import read_table
from kumopost.sources.workspace import materialize, resolve_output_dir

DEFAULT_BAR_CUTOFF = date(2024, 10, 1)
DEFAULT_LABEL_CUTOFF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def cross_outcome_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_BAR_CUTOFF,
    refit: bool = True,
    rules: ScreenRules = SCREEN_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each golden cross is followed by a gain, to rank new signals."""
    examples = signals.build_cross_examples(read_current_bars(spark, data_dir), rules)
    return _score_examples(examples, cutoff, refit, out_dir, "cross_outcome").toDF(
        "code", "trade_date", "gained", "p_gain"
    )


def volume_spike_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_BAR_CUTOFF,
    refit: bool = True,
    rules: ScreenRules = SCREEN_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a low-volume stock will soon have a volume spike and become a screen candidate."""
    examples = signals.build_spike_examples(read_current_bars(spark, data_dir), rules)
    return _score_examples(examples, cutoff, refit, out_dir, "volume_spike").toDF(
        "code", "trade_date", "spiked", "p_spike"
    )


def segment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_LABEL_CUTOFF,
    refit: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Classify segments as title, answer or noise, including marker variants and ads that the fixed rule misses."""
    output_dir = resolve_output_dir(spark, out_dir)
    labels = read_table(spark, data_dir, "segment_labels").filter("text IS NOT NULL")
    if refit:
        model = segments.fit_segment_classifier(
            labels.filter(F.col("labeled_at") < cutoff)
        )
        save_model(spark, model, output_dir, "segment_kind")
    else:
        model = load_model(spark, NaiveBayesModel, output_dir, "segment_kind")
    predictions = segments.with_predicted_kind(
        model, labels.filter(F.col("labeled_at") >= cutoff)
    )
    return predictions.select("label_id", "label", "predicted")


def learned_site_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the title, body and answer selectors per site and layout, so that a redesign needs no code change."""
    return selectors.learn_selectors(_load_labelled_elements(spark, data_dir))


def learned_selector_answers(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Extract each page's headline and quiz pairs using its site's learned selectors instead of the fixed ones."""
    elements = _load_labelled_elements(spark, data_dir)
    page_selectors = selectors.apply_selectors(
        elements, materialize(selectors.learn_selectors(elements))
    )
    pages = get_pages_for_fetches(
        read_table(spark, data_dir, "snapshots"), page_selectors
    )
    return parse_selected_pairs(pages.drop("fetched_at"), rules)


def _load_labelled_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements of all current pages, labelled with their predicted roles."""
    model = segments.fit_segment_classifier(
        read_table(spark, data_dir, "segment_labels")
    )
    outlines = materialize(
        with_outline(current_pages(spark, data_dir).select("url", "fetched_at", "html"))
    )
    return materialize(selectors.label_element_roles(outlines, model))


def _score_examples(
    examples: DataFrame, cutoff: date, refit: bool, out_dir: str | None, name: str
) -> DataFrame:
    spark = examples.sparkSession
    output_dir = resolve_output_dir(spark, out_dir)
    if refit:
        examples = materialize(examples)
        model = signals.fit_outcome_model(examples, cutoff)
        save_model(spark, model, output_dir, name)
    else:
        model = load_model(spark, LogisticRegressionModel, output_dir, name)
    return signals.predict_outcome_probabilities(
        model, examples.filter(F.col("trade_date") >= cutoff)
    )
