"""Tests for the physical plan properties that keep the jobs efficient at scale."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from kumopost.operators.backtest import replay_runs
from kumopost.operators.bars import current_bars, merge_split_adjusted_bars
from kumopost.operators.graph import compute_hop_distances
from kumopost.operators.joins import (
    skew_join,
    bloom_prefilter,
    bloom_prefilter_within_limit,
)
from kumopost.operators.pages import find_faulty_pages, filter_served_urls
from kumopost.operators.timeline import with_time_slices
from kumopost.plans import backtest, feed, indicators, pages, quiz, screen
from kumopost.sources.tables import SCHEMAS, read_table
from tests.support.tables import assert_same_rows, at


def get_query_plan(df):
    """Return the final physical plan if the DataFrame has been collected, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def settings(spark):
    changed_keys = []

    def set_sql_conf(**overrides):
        for name, value in overrides.items():
            changed_keys.append(f"spark.sql.{name.replace('_', '.')}")
            spark.conf.set(changed_keys[-1], value)

    yield set_sql_conf
    for name in changed_keys:
        spark.conf.unset(name)


def test_scan_pushes_down_lookback_filter_and_prunes_columns(
    spark, sample_dir, settings
):
    settings(maxMetadataStringLength=1000)
    plan = get_query_plan(screen.trailing_volume_stats(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(trade_date,2024-10-23), LessThanOrEqual(trade_date,2025-02-21)"
        in plan
    )
    assert (
        "ReadSchema: struct<code:string,trade_date:date,volume:bigint,fetched_at:timestamp>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [screen.screen_verdicts, indicators.cloud_regimes, indicators.volume_spike_events],
)
def test_bars_are_partially_aggregated_then_shuffled_twice(spark, sample_dir, job):
    plan = get_query_plan(job(spark, sample_dir))
    assert plan.count("Exchange") == 2
    assert "partial_max_by" in plan.split("Exchange")[-1]
    assert "Python" not in plan and "SortAggregate" not in plan


def test_downloads_are_shuffled_and_validated_once(spark, sample_dir):
    plan = get_query_plan(feed.symbol_quarantine(spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("regexp_extract_all")) == (1, 1)


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.fixture
def all_rows_shuffled(spark, monkeypatch):
    """Return a function that collects a DataFrame and counts the rows shuffled for it and its upstream checkpoints."""
    captured_dfs = []
    checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: captured_dfs.append(df) or checkpoint(df),
    )

    def collect_and_count(result_df):
        result_df.collect()
        return sum(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            for df in (*captured_dfs, result_df)
        )

    return collect_and_count


def make_daily_bars(spark, n_codes, n_days, close=100, volume="1"):
    """Build one bar per code per day, starting on 2024-01-01. Codes are numbered from 0."""
    code_dates_df = spark.range(n_codes * n_days).selectExpr(
        f"string(id % {n_codes}) AS code",
        f"DATE '2024-01-01' + int(id DIV {n_codes}) AS trade_date",
    )
    price_exprs = (f"double({close}) AS {name}" for name in ("high", "low", "close"))
    return code_dates_df.selectExpr(
        "*",
        *price_exprs,
        f"bigint({volume}) AS volume",
        "timestamp(trade_date) AS fetched_at",
    )


def make_split_adjusted_bars(spark):
    """Split-adjust 7,320 stored bars using half-price downloads of the last week (the full year for one code)."""
    incoming_df = make_daily_bars(spark, 20, 366, close=50).filter(
        "trade_date >= DATE '2024-12-25' OR code = '0'"
    )
    return merge_split_adjusted_bars(
        current_bars(make_daily_bars(spark, 20, 366)), incoming_df
    )


def test_split_detection_shuffles_only_downloaded_days(
    spark, settings, all_rows_shuffled
):
    settings(autoBroadcastJoinThreshold=-1)
    assert all_rows_shuffled(make_split_adjusted_bars(spark)) < 2.5 * 7320


def test_split_adjustment_respects_broadcast_threshold_with_same_result(
    spark, settings
):
    expected = make_split_adjusted_bars(spark).collect()
    settings(autoBroadcastJoinThreshold=-1)
    sort_merge_df = make_split_adjusted_bars(spark)
    assert "SortMergeJoin [key_hash" in get_query_plan(sort_merge_df)
    assert sorted(sort_merge_df.collect()) == sorted(expected)


def replay_early_run(spark, volume):
    """Replay a run that predates the last day's bars, using 2,400 bars across 20 listed codes."""
    as_of = date(2024, 4, 29)
    runs_df = spark.createDataFrame([(1, as_of, at(as_of, -1))], SCHEMAS["screen_runs"])
    listings_df = spark.range(20).selectExpr("string(id) AS code")
    return replay_runs(
        make_daily_bars(spark, 20, 120, volume=volume),
        listings_df,
        runs_df.limit(1),
        [as_of],
    )


def test_replay_shuffles_each_bar_twice_per_view(spark, all_rows_shuffled):
    assert all_rows_shuffled(replay_early_run(spark, volume="1e6")) < 4.5 * 2400


def test_replay_does_not_shuffle_low_volume_codes(spark, all_rows_shuffled):
    assert (
        all_rows_shuffled(replay_early_run(spark, volume="IF(code = '0', 1e6, 1)"))
        < 5 * 120
    )


def test_replay_is_unchanged_with_broadcast_disabled(spark, odd_dir, settings):
    expected = backtest.screen_point_in_time(spark, odd_dir).toArrow()
    settings(autoBroadcastJoinThreshold=-1)
    assert_same_rows(backtest.screen_point_in_time(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "job", [pages.extract_anchors, pages.extract_answers, pages.pair_titles_answers]
)
def test_pages_are_shuffled_and_parsed_once(spark, sample_dir, job):
    plan = get_query_plan(job(spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("MapInArrow")) == (1, 1)


def check_filters_before_shuffles(node, column="html:string"):
    """For each shuffle above a scan of the wide column, yield whether the Bloom prefilter runs before it."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    if (
        node.nodeName() == "Exchange"
        and column in (subplan := node.toString())
        and "MapInArrow" not in subplan
    ):
        yield "LeftSemi" in subplan and "filter_bits" in subplan
    for child in children:
        yield from check_filters_before_shuffles(child, column)


@pytest.mark.parametrize(
    "job",
    [
        quiz.first_matching_link,
        quiz.quiz_digest,
        partial(quiz.quiz_daily_run, run_date=date(2025, 2, 5)),
        quiz.answer_digest,
        quiz.answer_consensus,
        quiz.extraction_drift,
        quiz.request_outcomes,
        quiz.answers_changed_after_send,
        quiz.quiz_point_in_time,
    ],
)
def test_pages_are_filtered_before_html_is_shuffled(
    spark, odd_dir, settings, monkeypatch, job
):
    settings(
        autoBroadcastJoinThreshold=-1,
        adaptive_enabled="false",
        codegen_wholeStage="false",
    )
    settings(maxMetadataStringLength=1000)
    captured_dfs = []
    checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: captured_dfs.append(df) or checkpoint(df),
    )
    captured_dfs.append(job(spark, odd_dir))
    checks = [
        is_filtered
        for df in captured_dfs
        for is_filtered in check_filters_before_shuffles(
            df._jdf.queryExecution().executedPlan()
        )
    ]
    assert checks and all(checks)


def test_url_filter_is_pushed_below_latest_fetch_aggregate(spark, sample_dir):
    urls_df = read_table(spark, sample_dir, "ledger").select("url")
    plan = get_query_plan(
        filter_served_urls(read_table(spark, sample_dir, "snapshots"), urls_df)
    )
    above_agg, _, below_agg = plan.partition("partial_max_by")
    assert (
        "LeftSemi" in below_agg and "LeftSemi" not in above_agg and "html" not in plan
    )


def test_pages_are_validated_before_shuffle(spark, sample_dir):
    above_agg, _, below_agg = get_query_plan(
        find_faulty_pages(read_table(spark, sample_dir, "snapshots"))
    ).partition("partial_max_by")
    assert (
        above_agg.count("Exchange") == 1
        and "html#" not in above_agg
        and "Exchange" not in below_agg
    )


def test_bfs_level_shuffles_only_frontier_edges(spark, settings, monkeypatch):
    settings(
        autoBroadcastJoinThreshold=-1,
        adaptive_enabled="false",
        codegen_wholeStage="false",
    )
    captured_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: captured_dfs.append(writer._df)
        or write_parquet(writer, path),
    )
    compute_hop_distances(
        spark.range(1).toDF("node"),
        spark.range(3).selectExpr("id AS node", "array(id + 1) AS targets"),
    )
    plans = (df._jdf.queryExecution().executedPlan() for df in captured_dfs)
    checks = [
        is_filtered
        for plan in plans
        for is_filtered in check_filters_before_shuffles(plan, "targets:array")
    ]
    assert checks and all(checks)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("string(id) AS k")
    filtered_df = bloom_prefilter(df, df.filter("int(k) % 10 = 0"), ["k"])
    n_matches, n_total = filtered_df.selectExpr(
        "count_if(int(k) % 10 = 0)", "count(*)"
    ).first()
    assert n_matches == 20_000 <= n_total < 20_100


def test_bloom_prefilter_respects_broadcast_threshold_without_false_negatives(
    spark, settings, all_rows_shuffled
):
    settings(autoBroadcastJoinThreshold=2400)
    df = spark.range(0, 10_000, 1, 2).selectExpr("string(id) AS k")
    filtered_df = bloom_prefilter_within_limit(df, df, ["k"])
    # Each of the two tasks sets bits in all 100 words of the Bloom filter.
    assert all_rows_shuffled(filtered_df) == 2 * 100 and filtered_df.count() == 10_000


@pytest.mark.parametrize(
    "job",
    [
        backtest.screen_funnel,
        backtest.screen_parameter_sweep,
        backtest.screen_point_in_time,
    ],
)
def test_all_joins_are_equi_joins_and_need_no_broadcast(
    spark, sample_dir, settings, job
):
    settings(autoBroadcastJoinThreshold=-1)
    plan = get_query_plan(job(spark, sample_dir))
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_link_matching_broadcasts_only_bounded_bloom_filter(
    spark, sample_dir, settings
):
    settings(autoBroadcastJoinThreshold=-1)
    plan = get_query_plan(quiz.first_matching_link(spark, sample_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert plan.count("BroadcastExchange") == plan.count("functions=[bit_or") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_unlike_regular_join(spark, settings, how):
    settings(
        autoBroadcastJoinThreshold=-1,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 4 > 0, 0, id % 1000) AS k", "id"
    )
    lookup_df = spark.range(500).selectExpr("id DIV 2 AS k").groupBy("k").count()

    def uses_skew_optimization(joined_df):
        totals_df = joined_df.groupBy("k").sum()
        totals_df.collect()
        return "skew=true" in get_query_plan(totals_df)

    assert uses_skew_optimization(skew_join(skewed_df, lookup_df, "k", how))
    assert not uses_skew_optimization(skewed_df.join(lookup_df, "k", how))


def test_single_key_burst_is_split_across_time_slices(spark):
    burst_df = spark.range(30_000).selectExpr(
        "timestamp_micros(IF(id % 3 = 0, id, id * 1000000000)) AS t"
    )
    (max_slice_rows,) = (
        with_time_slices(burst_df, "t")
        .groupBy("slice")
        .count()
        .groupBy()
        .max("count")
        .first()
    )
    assert max_slice_rows < 1500
