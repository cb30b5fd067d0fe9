"""Prune candidate matches between groups of documents without pairwise comparisons.

Pages generated from one template share many shingles, so they land in the same LSH buckets even though their
bodies differ. A shingle is private if it occurs in only one group. For two texts from different groups,
private shingles never count towards the intersection but always count towards the union, so

    similarity(a, b) <= (size(a) - private(a)) / (size(a) + private(b)).

Counting private shingles is linear in the size of the texts, and the bound never prunes a true match.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import to_list_array
from kumopost.llm.batches import with_computed_columns
from kumopost.llm.superminhash import shingle_sets
from kumopost.operators.joins import skew_join
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)


def overlap_bounds(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each node's `n_private` and `tolerance` from rows of `node`, `group` and `text`.

    A node can match a node from another group only if the other node's `n_private` is at most its own
    `tolerance`. A node with several texts gets their minimum `n_private` and maximum `tolerance`.
    """
    shingled = with_computed_columns(
        texts,
        F.col("text"),
        partial(_hash_shingles, shingle_words),
        "shingles array<bigint>",
    )
    shingled = checkpoint(
        shingled.selectExpr(
            "node",
            "xxhash64(text) AS variant",
            "group",
            "shingles",
            "size(shingles) AS n",
        )
    )
    occurrences = shingled.selectExpr(
        "node", "variant", "group", "explode(shingles) AS shingle"
    )
    private_shingles = (
        occurrences.groupBy("shingle")
        .agg(F.expr("min(group) = max(group) AS private"))
        .filter("private")
    )
    private_counts = (
        skew_join(occurrences, private_shingles, "shingle")
        .groupBy("node", "variant")
        .count()
    )
    text_stats = shingled.join(private_counts, ["node", "variant"], "left").selectExpr(
        "node", "n", "nvl(count, 0) AS n_private"
    )
    tolerance = F.expr(
        f"max((n - n_private) * {threshold.denominator} DIV {threshold.numerator} - n) AS tolerance"
    )
    return text_stats.groupBy("node").agg(
        F.min("n_private").alias("n_private"), tolerance
    )


def _hash_shingles(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    """Hash each text's shingles. A collision can make a private shingle look shared, which only loosens the bound."""
    shingles = shingle_sets(texts, shingle_words)
    return [
        to_list_array(
            shingles.hashes[shingles.numbers].view(np.int64), shingles.offsets
        )
    ]
