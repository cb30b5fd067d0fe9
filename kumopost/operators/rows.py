"""Group-wise operators that handle skew by pre-aggregating large groups or splitting them across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kumopost.operators.joins import skew_join
from kumopost.sources.workspace import materialize

_MEDIAN_BINS_PER_DOUBLING = 4096


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_cols` (nulls sort lowest), plus any `extra_aggs`.

    Rows that tie on `order_cols` must be exact duplicates. This uses an aggregation instead of a ranking
    window, so each task reduces a hot key to one row before the shuffle.
    """
    sort_key = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    latest_values = [
        F.expr(f"max_by({name}, {sort_key}) AS {name}")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*latest_values, *extra_aggs)


def distinct_union(rows: DataFrame, more: DataFrame) -> DataFrame:
    """Union two DataFrames by column name and remove duplicates."""
    return rows.unionByName(more).distinct()


def replaced_by_key(rows: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Upsert `newer` into `rows`, replacing all existing rows with a matching key."""
    return rows.join(newer, key, "left_anti").unionByName(newer)


def posexplode_array(rows: DataFrame, array_expr: str, *keep_cols: str) -> DataFrame:
    """Explode an array into one row per element, returning `keep_cols`, `pos` and `item`.

    A plain explode makes the optimizer add a filter on the array's size, which evaluates a derived
    array twice. `posexplode_outer` avoids this.
    """
    return rows.selectExpr(
        *keep_cols, f"posexplode_outer({array_expr}) AS (pos, item)"
    ).filter("pos IS NOT NULL")


def concat_in_order(
    rows: DataFrame, key: str, order_cols: Sequence[str], separator: str
) -> DataFrame:
    """Concatenate `text` per key, sorted by `order_cols`, and count the rows as `n_rows`. Reads the input twice.

    A large key is range-partitioned into chunks that are sorted and concatenated in parallel, so the
    final task only combines the chunks. The result must still fit in one row.
    """

    def concat_sorted(*sort_key: str) -> Column:
        parts = F.expr(
            f"sort_array(collect_list(struct({', '.join(sort_key)}, text))).text"
        )
        return F.array_join(parts, separator).alias("text")

    partitioned = rows.repartitionByRange(key, *order_cols).withColumn(
        "chunk", F.spark_partition_id()
    )
    chunks = partitioned.groupBy(key, "chunk").agg(
        F.count("*").alias("n_rows"), concat_sorted(*order_cols)
    )
    return chunks.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"), concat_sorted("chunk")
    )


def with_row_numbers(rows: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based `row_no` within each key, ordered by `order_cols`, and the key's row count as `n_rows`.

    A global sort with a unique tiebreaker spreads a large key across partitions, even if its rows are
    duplicates. Rows are numbered within each partition, and only the partition counts are summed by key.
    """
    with_tiebreaker = materialize(
        rows.withColumn("copy", F.monotonically_increasing_id())
    )
    sorted_rows = materialize(
        with_tiebreaker.orderBy(key, *order_cols, "copy").selectExpr(
            *rows.columns,
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS place",
        )
    )
    offsets = (
        sorted_rows.groupBy(key, "task")
        .agg(F.count("*").alias("n"), F.min("place").alias("first_place"))
        .selectExpr(
            key,
            "task",
            f"sum(n) OVER (PARTITION BY {key} ORDER BY task) - n - first_place AS offset",
            f"sum(n) OVER (PARTITION BY {key}) AS n_rows",
        )
    )
    return skew_join(sorted_rows, offsets, [key, "task"]).selectExpr(
        *rows.columns, "place + offset AS row_no", "n_rows"
    )


def exact_median(rows: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a non-negative column per key, omitting keys with only null values.

    Spark's built-in `median` collects a group's values in one task. This uses a fine-grained histogram to
    find the one or two bins containing the middle ranks, and sorts only their distinct values.
    """
    value_counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*key, value_col)
        .agg(F.count("*").alias("n"))
        .withColumn(
            "bin",
            F.expr(
                f"floor(nvl(log2(least({value_col}, 1e300)), -2000) * {_MEDIAN_BINS_PER_DOUBLING})"
            ),
        )
    )
    key_window = Window.partitionBy(*key)
    total = F.sum("n").over(key_window)
    median_bins = (
        value_counts.groupBy(*key, "bin")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "below": F.sum("n").over(key_window.orderBy("bin")) - F.col("n"),
                "half": total / 2,
            }
        )
        .filter("half BETWEEN below AND below + n")
        .drop("n")
    )
    bin_window = Window.partitionBy(*key, "bin").orderBy(value_col)
    return (
        skew_join(value_counts, median_bins, [*key, "bin"])
        .withColumn("rank", F.col("below") + F.sum("n").over(bin_window))
        .filter("half BETWEEN rank - n AND rank")
        .groupBy(*key)
        .agg(F.avg(value_col).alias("median"))
    )


def build_day_index(rows: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct values of `date_col` with `day_no`, `previous_day` and `next_day`.

    There is at most one row per calendar day, which bounds both the single-partition sort and the broadcast.
    """
    calendar = (
        rows.select(date_col)
        .distinct()
        .selectExpr(
            date_col,
            f"row_number() OVER (ORDER BY {date_col}) AS day_no",
            f"lag({date_col}) OVER (ORDER BY {date_col}) AS previous_day",
            f"lead({date_col}) OVER (ORDER BY {date_col}) AS next_day",
        )
    )
    return F.broadcast(calendar)
