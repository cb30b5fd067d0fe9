"""Classify segments as title, answer or noise with a model trained on manual labels instead of a fixed rule."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.text import WHITE_SPACE, literal, literal_array, trim_whitespace

SEGMENT_KINDS = ("noise", "title", "answer")

_N_FEATURES = 1 << 16


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed `features` built from the words, prefixes, suffixes, punctuation and length of `text`."""
    normalized_expr = f"regexp_replace({trim_whitespace('text')}, {literal(f'[{WHITE_SPACE}]+')}, ' ')"
    affix_exprs = (
        f"concat('{side}:', {side}(plain, {size}))"
        for side in ("left", "right")
        for size in (1, 2, 3, 4)
    )
    tokens_expr = rf"""concat(split(plain, r'[ \p{{P}}\p{{S}}]+'),
                         regexp_extract_all(plain, r'(.?[\p{{P}}\p{{S}}])', 1),
                         array({", ".join(affix_exprs)}, concat('length:', floor(log2(length(plain) + 1) * 2))))"""
    tokenized_df = df.selectExpr(
        "*", f"regexp_replace({normalized_expr}, '[0-9]+', '0') AS plain"
    ).selectExpr("* EXCEPT (plain)", f"{tokens_expr} AS tokens")
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(tokenized_df).drop("tokens")


def fit_segment_classifier(labels: DataFrame) -> NaiveBayesModel:
    """Train a Naive Bayes classifier in a single pass on rows with non-null `text` and a `label` in `SEGMENT_KINDS`.

    One empty example per class acts as a prior, so the model includes classes missing from the labels.
    """
    kinds_expr = literal_array(SEGMENT_KINDS)
    valid_df = labels.filter(
        F.col("text").isNotNull() & F.col("label").isin(*SEGMENT_KINDS)
    ).select("text", "label")
    training_df = valid_df.union(
        labels.sparkSession.sql(f"SELECT '', explode({kinds_expr})")
    )
    indexed_df = training_df.selectExpr(
        "text", f"array_position({kinds_expr}, label) - 1 AS label"
    )
    return NaiveBayes(smoothing=0.5).fit(_with_features(indexed_df))


def with_predicted_kind(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    """Add a `predicted` column with each row's segment kind. `text` must be non-null."""
    predictions_df = model.transform(_with_features(df))
    return predictions_df.selectExpr(
        *df.columns, f"{literal_array(SEGMENT_KINDS)}[int(prediction)] AS predicted"
    )
