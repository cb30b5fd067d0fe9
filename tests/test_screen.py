"""Tests for screen boundary conditions on synthetic series with known results, and for the steps of both screen jobs."""

import json
import math
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kumopost.operators.digests import build_screen_digests
from kumopost.operators.measures import measure_days, measure_lookback
from kumopost.operators.screen import with_screen_flags
from kumopost.plans import backtest, feed, indicators, screen
from kumopost.plans.inputs import read_current_bars
from kumopost.rules import DEFAULT_AS_OF, SCREEN_RULES, ScreenRules
from kumopost.sources.outputs import output_table
from tests.support.series import AS_OF, WEEKDAYS, make_bar_series
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    collect_tuples,
    write_tables,
)

CASES = {
    "oldest cross that counts": ({}, True),
    "cross one bar too old": ({"step_at": 71}, False),
    "cross on the last bar after a tie": ({"step_at": 77}, True),
    "cross that no longer holds": ({"last_close": 500.0}, True),
    "just below the cloud": ({"last_close": 1124.0}, True),
    "touching the cloud": ({"last_close": 1125.0}, False),
    "below only a cloud displaced by 26": ({"last_close": 1130.0}, False),
    "77 bars": ({"first": 1}, False),
    "peak one share short": ({"spike": 999_999}, False),
    "mean at the threshold": ({"usual_volume": 1_000_000}, False),
    "high missing inside the cloud's window": ({"missing_high": 30}, False),
    "last close not a number": ({"last_close": math.nan}, False),
    "no volume at all": ({"spike": None, "usual_volume": None}, False),
    "volumes whose sum overflows": ({"usual_volume": 2**63 - 1}, False),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        listings=[("KOSPI", case, None) for case in CASES],
        bars=[
            bar
            for case, (overrides, _) in CASES.items()
            for bar in make_bar_series(case, **overrides)
        ],
    )


def test_single_day_screen_boundary_conditions(spark, cases_dir):
    matches_df = screen.stock_screen(spark, cases_dir, as_of=AS_OF)
    assert {row.code for row in matches_df.collect()} == {
        case for case, (_, should_match) in CASES.items() if should_match
    }


def test_backfill_boundary_conditions(spark, cases_dir):
    matches_df = backtest.screen_backfill(spark, cases_dir, days=[AS_OF]).select(
        "code", "cloud1", "cloud2"
    )
    assert_same_rows(
        matches_df,
        [
            (case, 1125.0, 1470.0)
            for case, (_, should_match) in CASES.items()
            if should_match
        ],
    )


def test_lookback_spans_121_days_and_allows_stale_last_bar(spark, cases_dir):
    last_day_with_all_bars = WEEKDAYS[0] + timedelta(121)
    days = [last_day_with_all_bars, last_day_with_all_bars + timedelta(1)]
    assert [
        screen.stock_screen(spark, cases_dir, as_of=day).count() for day in days
    ] == [4, 0]
    assert {
        row.as_of
        for row in backtest.screen_backfill(spark, cases_dir, days=days).collect()
    } == {days[0]}


def test_constant_price_produces_no_golden_cross(spark, tmp_path):
    flat_bars = [("A", day, 7777.0, 7777.0, 7777.0, 1, at(day)) for day in WEEKDAYS]
    assert indicators.golden_cross_events(
        spark, write_tables(tmp_path, bars=flat_bars)
    ).isEmpty()


SHORT_RULES = ScreenRules(
    lookback_days=30,
    min_bars=5,
    volume_bars=7,
    conversion_bars=4,
    base_bars=3,
    span2_bars=17,
    displacement=6,
)


@pytest.mark.parametrize("rules", [SCREEN_RULES, SHORT_RULES])
def test_multi_day_measures_match_single_day_measures(spark, odd_dir, rules):
    days = [DEFAULT_AS_OF + timedelta(offset) for offset in (-110, 1, 18)]
    columns = [
        "code",
        "n_bars",
        "avg_volume",
        "spiked",
        "recent_cross",
        "last_date",
        "close",
        "cloud1",
        "cloud2",
    ]
    multi_day_df = with_screen_flags(
        measure_days(read_current_bars(spark, odd_dir), rules, days), rules
    ).select("as_of", *columns)
    single_day_rows = []
    for day in days:
        measures_df = measure_lookback(
            feed.bars_lookback_scan(spark, odd_dir, as_of=day, rules=rules), rules
        )
        single_day_rows += [
            (day, *row)
            for row in collect_tuples(
                with_screen_flags(measures_df, rules).select(*columns)
            )
        ]
    assert_same_rows(multi_day_df, single_day_rows)


def test_stored_bars_and_feed_produce_same_matches(spark, odd_dir, tmp_path):
    feed.current_bars(spark, odd_dir, out_dir=tmp_path)
    matches_df = screen.stock_screen(spark, odd_dir, stored_bars=True, out_dir=tmp_path)
    assert_same_rows(matches_df, screen.stock_screen(spark, odd_dir))


def test_rules_are_validated():
    with pytest.raises(ValueError, match="slow_bars"):
        ScreenRules(slow_bars=0)


def test_rerun_overwrites_only_matches_for_its_date(spark, cases_dir, tmp_path):
    next_day = AS_OF + timedelta(1)
    for day in (AS_OF, next_day, next_day):
        screen.stock_screen(spark, cases_dir, as_of=day, out_dir=tmp_path)
    screen.stock_screen(
        spark,
        cases_dir,
        as_of=AS_OF,
        rules=replace(SCREEN_RULES, min_bars=99),
        out_dir=tmp_path,
    )
    assert_same_rows(
        output_table(spark, tmp_path, "matches").read().groupBy("as_of").count(),
        [(next_day, 4)],
    )


def test_backfill_rerun_overwrites_only_requested_dates(spark, cases_dir, tmp_path):
    next_day = AS_OF + timedelta(1)
    backtest.screen_backfill(spark, cases_dir, days=[AS_OF, next_day], out_dir=tmp_path)
    backtest.screen_backfill(
        spark,
        cases_dir,
        days=[AS_OF],
        rules=replace(SCREEN_RULES, min_bars=99),
        out_dir=tmp_path,
    )
    assert_same_rows(
        output_table(spark, tmp_path, "backfill").read().groupBy("as_of").count(),
        [(next_day, 4)],
    )


def test_screen_fails_on_missing_or_invalid_listings(spark, tmp_path):
    add_file(tmp_path, "bars", make_bar_series("A"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        screen.stock_screen(spark, tmp_path)
    pq.write_table(pa.table({"symbol": ["A"]}), tmp_path / "listings.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        screen.stock_screen(spark, tmp_path)


def test_digest_content_format(spark):
    runs_df = spark.range(1).select(
        F.lit(AS_OF).alias("as_of"), F.lit(at(AS_OF, 15.9999)).alias("run_ts")
    )
    rows = [
        (AS_OF, "나", "000020", 1234.5),
        (AS_OF, None, "000020", 1235.5),
        (AS_OF, "가", "000010", 1e6),
    ]
    (digest,) = build_screen_digests(
        runs_df, spark.createDataFrame(rows, ["as_of", "name", "code", "close"])
    ).collect()
    assert digest.content.split("\n\n")[1:] == [
        "✅ **조건 만족 종목 (3개)**",
        "• 가 (000010) - 1,000,000원\n•  (000020) - 1,236원\n• 나 (000020) - 1,234원",
        "⏰ **실행 시간**: 2025-04-24 00:59:59 (KST)",
    ]


def test_alert_rerun_overwrites_only_its_own_output(spark, tmp_path):
    csv_lines = (
        f"{day},{high},{low},{close},{volume}"
        for _, day, high, low, close, volume, _ in make_bar_series("A")
    )
    bar_files = [
        (1, "A", at(AS_OF), "\n".join(["Date,High,Low,Close,Volume", *csv_lines])),
        (2, "B", at(AS_OF), None),
    ]
    data_dir = write_tables(
        tmp_path / "in", listings=[("KOSPI", "A", "가")], bar_files=bar_files
    )
    for run_id in (1, 2):
        (original,) = screen.stock_screen_alert(
            spark, data_dir, as_of=AS_OF, run_id=run_id, out_dir=tmp_path
        ).collect()
    add_file(data_dir, "bar_files", [(3, "A", at(AS_OF, 1), "busy")])
    (rerun,) = screen.stock_screen_alert(
        spark, data_dir, as_of=AS_OF, run_id=2, out_dir=tmp_path
    ).collect()

    def read_output(table_name, *columns):
        return (
            output_table(spark, tmp_path, table_name).read().select("run_id", *columns)
        )

    assert (
        original.n_matches,
        original.n_rejected,
        rerun.n_matches,
        rerun.n_rejected,
    ) == (1, 1, 0, 2)
    assert original.message_id == rerun.message_id
    assert_same_rows(read_output("run_matches", "code"), [(1, "A")])
    assert_same_rows(
        read_output("run_quarantine", "reason"),
        [(1, "empty"), (2, "empty"), (2, "missing_column")],
    )
    payloads = {
        run_id: json.loads(payload)
        for run_id, payload in read_output("screen_outbox", "payload").collect()
    }
    assert payloads == {1: {"content": original.content}, 2: {"content": rerun.content}}


def test_digest_rewrite_preserves_other_runs(spark, tmp_path):
    runs = [(1, AS_OF, at(AS_OF, 9)), (2, AS_OF, at(AS_OF, 10))]
    data_dir = write_tables(
        tmp_path / "in", bars=make_bar_series("A"), screen_runs=runs
    )
    backtest.screen_digest(spark, data_dir, out_dir=tmp_path)
    add_file(data_dir, "listings", [("KOSDAQ", "A", "가")])
    backtest.screen_digest(spark, data_dir, run_ids=[2], out_dir=tmp_path)
    outbox_df = output_table(spark, tmp_path, "screen_run_outbox").read()
    assert_same_rows(
        outbox_df.select("run_id", "msg_key", F.col("payload").contains("(A)")),
        [(1, str(AS_OF), False), (2, str(AS_OF), True)],
    )


def test_digest_pagination_preserves_lines_and_order(spark, odd_dir):
    pages_df = backtest.screen_digest_pages(spark, odd_dir, lines_per_page=4)
    expected = []
    for run_id, as_of, n_matches, content in backtest.screen_digest(
        spark, odd_dir
    ).collect():
        lines = [line for line in content.split("\n") if line.startswith("•")]
        for page, offset in enumerate(range(0, max(n_matches, 1), 4), 1):
            page_content = content.replace(
                "\n".join(lines), "\n".join(lines[offset : offset + 4])
            )
            expected.append((run_id, as_of, page, n_matches, page_content))
    assert max(page for _, _, page, *_ in expected) > 2
    assert_same_rows(pages_df, expected)
