"""Group symbols by the correlation of their daily returns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions import vectors
from kumopost.functions.vectors import find_correlated_components
from kumopost.operators.graph import connected_components
from kumopost.operators.indicators import DATE_WINDOW
from kumopost.operators.joins import skew_join
from kumopost.session import get_shuffle_partitions
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import materialize

register_modules_by_value(vectors.__name__)

# Codes per block. Larger blocks mean less replication in the shuffle; two maximum-size blocks take about 64 MB.
_MIN_BLOCK_CODES = 256
_MAX_BLOCK_CODES = 32_768


def compute_return_series(bars: DataFrame) -> DataFrame:
    """Collect each code's close-to-close returns into `days` and `values`. Expects bars for one lookback window.

    A return requires two consecutive positive closes, so the arrays may be empty.
    """
    return (
        bars.selectExpr(
            "code",
            "unix_date(trade_date) AS day",
            "close",
            f"lag(close) {DATE_WINDOW} AS previous",
        )
        .selectExpr(
            "*", "IF(close > 0 AND previous > 0, close / previous - 1, NULL) AS value"
        )
        .groupBy("code")
        .agg(
            F.expr(
                "collect_list(IF(value IS NULL, NULL, struct(day, value))) AS returns"
            )
        )
        .selectExpr("code", "returns.day AS days", "returns.value AS values")
    )


def find_correlation_groups(
    series: DataFrame,
    threshold: float = 0.7,
    min_common_days: int = 60,
    codes_per_block: int = _MAX_BLOCK_CODES,
) -> DataFrame:
    """Return each code's `group_code` and `group_size`. A group is a connected component of correlated codes.

    No index can prune pairs exactly at such a low threshold, and one missed edge changes a group, so
    blocks of codes are compared by matrix multiplication, one pair of blocks per task. Pairs are never
    materialized as rows: each task emits only a spanning forest, with at most one edge per code.
    """
    series = materialize(series)
    eligible_series = series.filter(f"size(days) >= {min_common_days}")
    n_codes = eligible_series.count()
    n_blocks_for_parallelism = min(
        math.isqrt(8 * get_shuffle_partitions(series.sparkSession)),
        n_codes // _MIN_BLOCK_CODES,
    )
    n_blocks = max(1, n_blocks_for_parallelism, math.ceil(n_codes / codes_per_block))

    def build_spanning_forest(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("code")
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block.as_py()) for block in key
        )
        roots = find_correlated_components(
            tile, left, right, threshold, min_common_days
        )
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "node": tile["code"].take(non_roots),
                "other": tile["code"].take(roots[non_roots]),
            }
        )

    edges = (
        eligible_series.selectExpr("*", f"pmod(xxhash64(code), {n_blocks}) AS block")
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS partner")
        .selectExpr(
            "*",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
        )
        .groupBy("first_block", "second_block")
        .applyInArrow(build_spanning_forest, "node string, other string")
    )
    groups = connected_components(series.selectExpr("code AS node"), edges).toDF(
        "code", "group_code"
    )
    group_sizes = groups.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return skew_join(groups, group_sizes, "group_code").select(
        "code", "group_code", "group_size"
    )
