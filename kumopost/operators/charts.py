"""Vectorize recent price charts and run nearest-neighbour search over them."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from kumopost.functions import vectors
from kumopost.functions.vectors import (
    CHARTS_PER_CELL,
    as_matrix,
    top_k_in_cells,
    top_k_dot_products,
    find_candidate_cells,
)
from kumopost.operators.joins import broadcast_if_small
from kumopost.operators.measures import get_last_n_bars
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import materialize

register_modules_by_value(vectors.__name__)

CHART_BARS = 60

# Number of charts per side (queries and candidates) in one task: about 30 MB.
_TILE_CHARTS = 65_536
_CHARTS_PER_STEP = 64


def build_standardized_charts(bars: DataFrame, length: int = CHART_BARS) -> DataFrame:
    """Build each code's `chart`: its last `length` closes standardized to mean 0 and standard deviation 1.

    Codes with too few bars, a null close or a constant price are dropped.
    """
    agg_exprs = (
        "sort_array(collect_list(struct(trade_date, close))).close AS closes",
        "avg(close) AS mean",
        "stddev_pop(close) AS deviation",
        f"count(close) = {length} AND min(close) < max(close) AS usable",
    )
    return (
        get_last_n_bars(bars, length)
        .groupBy("code")
        .agg(*map(F.expr, agg_exprs))
        .filter("usable")
        .selectExpr(
            "code", "transform(closes, close -> (close - mean) / deviation) AS chart"
        )
    )


def find_nearest_charts(
    codes: DataFrame,
    charts: DataFrame,
    count: int = 5,
    reach: float = 0.5,
    tile_charts: int = _TILE_CHARTS,
) -> DataFrame:
    """Return the `count` most similar `other_code`s and their correlation for each given code that has a chart.

    Charts are partitioned into regions by nearest pivot, and each task splits its region into fixed-size
    cells. The first pass searches a code's own region to get an upper bound on the search radius. The
    second pass searches the regions, and their cells, whose boundary lies within `reach` times that
    radius. A `reach` of 1 is exact; lower values prune regions and cells that rarely contain a neighbour.
    """
    charts = materialize(charts)
    pivots = _sample_pivots(charts)
    if not len(pivots):
        return charts.selectExpr(
            "code", "code AS other_code", "double(NULL) AS similarity"
        )
    chart_length = pivots.shape[1]

    @F.arrow_udf(LongType())
    def assign_region(chart: pa.Array) -> pa.Array:
        return pa.array(top_k_dot_products(as_matrix(chart), pivots, 1)[0][:, 0])

    @F.arrow_udf(ArrayType(LongType()))
    def find_candidate_regions(chart: pa.Array, min_similarity: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + _CHARTS_PER_STEP)
            for start in range(0, len(chart), _CHARTS_PER_STEP)
        )
        matrix = as_matrix(chart)
        lower_bounds = chart_length * min_similarity.to_numpy()
        masks = (
            find_candidate_cells(matrix[batch], pivots, lower_bounds[batch], reach)
            for batch in batches
        )
        return pa.array(
            [np.flatnonzero(row) for mask in masks for row in mask],
            pa.list_(pa.int64()),
        )

    # Identical charts are interchangeable, so keep `count` of them, plus one in case the query code is among them.
    # Partition by two hashes (96 bits in total) instead of the chart because arrays are slow to sort.
    capped_charts = _top_n_per_key(
        charts, "xxhash64(chart), hash(chart)", "code", count + 1
    )
    candidates = materialize(capped_charts.withColumn("region", assign_region("chart")))
    queries = materialize(
        charts.join(codes, "code", "left_semi").withColumn(
            "region", assign_region("chart")
        )
    )
    search = partial(
        _search_regions, candidates, len(pivots), count, reach, tile_charts
    )
    similarity_bounds = (
        search(queries.withColumn("floor", F.lit(-math.inf)))
        .groupBy("code")
        .agg(F.expr(f"IF(count(*) = {count}, min(similarity), NULL) AS floor"))
    )
    bounded = queries.join(similarity_bounds, "code", "left").fillna(
        {"floor": -math.inf}
    )
    return search(
        materialize(
            bounded.withColumn(
                "region", F.explode_outer(find_candidate_regions("chart", "floor"))
            )
        )
    )


def _sample_pivots(charts: DataFrame) -> np.ndarray:
    """Sample pivots deterministically from the distinct charts, so regions are smallest where charts are densest.

    The pivot count grows with the square root of the chart count: about 15 MB for a billion charts.
    """
    n_charts = charts.count()
    n_regions = math.ceil(min(math.sqrt(n_charts), n_charts / CHARTS_PER_CELL))
    sample = (
        charts.select("chart").distinct().orderBy(F.xxhash64("chart")).limit(n_regions)
    )
    return np.array([chart for (chart,) in sample.collect()])


def _top_n_per_key(df: DataFrame, key: str, order_by: str, count: int) -> DataFrame:
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS rank"
    )
    return ranked.filter(f"rank <= {count}").drop("rank")


def _search_regions(
    candidates: DataFrame,
    n_regions: int,
    count: int,
    reach: float,
    tile_charts: int,
    queries: DataFrame,
) -> DataFrame:
    """Return each query's top candidates across its assigned regions. Large regions are split into tiles."""
    region_members = queries.selectExpr("region", "true AS is_query").union(
        candidates.selectExpr("region", "false")
    )
    tile_counts = (
        region_members.groupBy("region")
        .agg(
            F.expr(f"ceil(count_if(is_query) / {tile_charts}) AS n_rows"),
            F.expr(f"ceil(count_if(NOT is_query) / {tile_charts}) AS n_columns"),
        )
        .filter("n_rows > 0 AND n_columns > 0")
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str, *extra_cols: str
    ) -> GroupedData:
        tiled = df.join(
            broadcast_if_small(tile_counts, n_regions), "region"
        ).selectExpr(
            "region AS tile_region",
            f"pmod(xxhash64(code), n_{hash_axis}s) AS tile_{hash_axis}",
            f"explode(sequence(0, n_{replicate_axis}s - 1)) AS tile_{replicate_axis}",
            "code AS member",
            "chart AS vector",
            *extra_cols,
        )
        return tiled.groupBy("tile_region", "tile_row", "tile_column")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return pa.table({})
        matrix = as_matrix(query_table["vector"])
        lower_bounds = query_table["floor"].to_numpy()
        candidate_table = candidate_table.sort_by("member")
        top_indices, products = top_k_in_cells(
            matrix,
            as_matrix(candidate_table["vector"]),
            count + 1,
            lower_bounds * matrix.shape[1],
            reach,
        )
        return pa.table(
            {
                "code": query_table["member"].take(
                    np.arange(len(query_table)).repeat(top_indices.shape[1])
                ),
                "other_code": candidate_table["member"].take(top_indices.ravel()),
                "similarity": np.clip(products.ravel() / matrix.shape[1], -1, 1),
            }
        ).filter(np.isfinite(products.ravel()))

    tiles = group_by_tile(queries, "row", "column", "floor").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    neighbours = tiles.applyInArrow(
        search_tile, "code string, other_code string, similarity double"
    )
    return _top_n_per_key(
        neighbours.filter("code != other_code"),
        "code",
        "similarity DESC, other_code",
        count,
    )
