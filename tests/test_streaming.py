"""Tests that streaming results are unaffected by batching, input order, duplicates and restarts."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from kumopost.plans import feed
from kumopost.rules import ScreenRules
from kumopost.sources.store import StoredTable
from kumopost.streaming import delivery, market, runner, web
from tests.support.series import AS_OF, make_bar_series
from tests.support.tables import add_file, assert_same_rows, at, records, write_tables

STATIC_TABLES = ("listings", "snapshots", "ledger", "outbox_log", "receipts")
STREAMED_TABLES_BY_JOB = {
    market.stream_current_bars: ["bars"],
    market.stream_golden_crosses: ["bars"],
    market.stream_stock_screen: ["bars"],
    web.stream_page_store: ["snapshots"],
    web.stream_new_articles: ["requests"],
    web.stream_new_answers: ["snapshots"],
    web.stream_fetch_health: ["snapshots"],
    delivery.stream_delivery_status: ["outbox_log", "receipts"],
}


def stop_after_second_batch(stream, process, out_dir, job):
    """Fail after the second micro-batch is written but before its checkpoint commit, so a restart replays it."""

    def process_then_fail(batch_df, batch_id):
        process(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped for the test")

    runner.catch_up(stream, process_then_fail, out_dir, job)


@pytest.mark.parametrize("job", STREAMED_TABLES_BY_JOB)
def test_out_of_order_batches_and_restart_produce_same_result(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    data_dir, rng = tmp_path / "in", Random(3)
    rows = {
        table: [tuple(row.values()) for row in records(odd_dir, table)]
        for table in {*STATIC_TABLES, *STREAMED_TABLES_BY_JOB[job]}
    }
    for table in sorted(rows):
        rng.shuffle(rows[table])
        for file_rows in (
            (rows[table][0::3], rows[table][1::3])
            if table in STREAMED_TABLES_BY_JOB[job]
            else (rows[table],)
        ):
            add_file(data_dir, table, file_rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(f"{job.__module__}.catch_up", stop_after_second_batch)
        job(spark, data_dir, files_per_batch=1, out_dir=tmp_path)

    for table in STREAMED_TABLES_BY_JOB[job]:
        # Request IDs are unique; the other logs may contain duplicate rows.
        add_file(
            data_dir,
            table,
            rows[table][2::3] + ([] if table == "requests" else rows[table][::7]),
        )
    assert_same_rows(
        job(spark, data_dir, files_per_batch=1, out_dir=tmp_path), job(spark, odd_dir)
    )


def test_bar_correction_retracts_signal_and_emits_new_one(spark, tmp_path):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(32)]
    step_up_bars = [
        ("A", day, 1.0, 1.0, 200.0 if day >= days[30] else 100.0, 1, at(day))
        for day in days
    ]
    data_dir = write_tables(tmp_path / "in", bars=step_up_bars)
    assert_same_rows(
        market.stream_golden_crosses(spark, data_dir, out_dir=tmp_path),
        [("A", days[30], 120.0, 105.0)],
    )
    add_file(data_dir, "bars", [("A", days[30], 1.0, 1.0, 100.0, 1, at(days[31], 5))])
    assert_same_rows(
        market.stream_golden_crosses(spark, data_dir, out_dir=tmp_path),
        [("A", days[31], 120.0, 105.0)],
    )


def test_golden_cross_after_long_gap_uses_earlier_bars(spark, tmp_path):
    flat_bars = [
        ("A", date(2023, 1, day), 1.0, 1.0, 100.0, 1, at(AS_OF)) for day in range(1, 21)
    ]
    other_symbol_bars = [
        ("B", date(2024, month, 1), 1.0, 1.0, 100.0, 1, at(AS_OF))
        for month in range(1, 13)
    ]
    data_dir = write_tables(tmp_path / "in", bars=flat_bars + other_symbol_bars)
    assert market.stream_golden_crosses(spark, data_dir, out_dir=tmp_path).isEmpty()
    add_file(data_dir, "bars", [("A", AS_OF, 1.0, 1.0, 200.0, 1, at(AS_OF))])
    assert_same_rows(
        market.stream_golden_crosses(spark, data_dir, out_dir=tmp_path),
        [("A", AS_OF, 120.0, 105.0)],
    )


def make_history_row(table, day_offset):
    """Build a synthetic row for the given streamed table and day offset."""
    day = date(2023, 1, 2) + timedelta(day_offset)
    return {
        "bars": ("A", day, 1.0, 1.0, 100.0 + day_offset % 30, 1, at(day)),
        "snapshots": ("u", "<strong>AAA<br>정답: x</strong>", 200, at(day)),
        "receipts": (day_offset * 5000, "m", 500, at(day)),
    }[table]


@pytest.mark.parametrize(
    "job",
    [
        market.stream_golden_crosses,
        web.stream_new_answers,
        delivery.stream_delivery_status,
    ],
)
def test_incremental_batch_reads_and_writes_few_partitions(
    spark, tmp_path, monkeypatch, job
):
    table = STREAMED_TABLES_BY_JOB[job][-1]
    data_dir = write_tables(
        tmp_path / "in",
        **{table: [make_history_row(table, day_offset) for day_offset in range(400)]},
    )
    job(spark, data_dir, out_dir=tmp_path)
    new_row = make_history_row(table, 400)
    add_file(
        data_dir,
        table,
        [new_row, ("newly listed", *new_row[1:])] if table == "bars" else [new_row],
    )
    partitions_read = set()
    original_read = StoredTable._read

    def catch_up_with_read_spy(*args):
        with monkeypatch.context() as patch:
            patch.setattr(
                StoredTable,
                "_read",
                lambda *read_args: partitions_read.update(read_args[2])
                or original_read(*read_args),
            )
            runner.catch_up(*args)

    monkeypatch.setattr(f"{job.__module__}.catch_up", catch_up_with_read_spy)
    partition_dirs_before = set(tmp_path.glob("*/data-*/part=*"))
    job(spark, data_dir, out_dir=tmp_path)
    assert 1 <= len(partitions_read) <= 4
    assert 1 <= len(set(tmp_path.glob("*/data-*/part=*")) - partition_dirs_before) <= 3


def test_match_expires_when_another_symbol_advances_lookback_window(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        bars=make_bar_series("A"),
        listings=[("KOSPI", "A", "가"), ("KOSDAQ", "A", "가")],
    )
    assert_same_rows(
        market.stream_stock_screen(spark, data_dir, out_dir=tmp_path),
        [("A", AS_OF, AS_OF, 950.0)],
    )
    add_file(
        data_dir, "bars", [("B", AS_OF + timedelta(30), 1.0, 1.0, 1.0, 1, at(AS_OF))]
    )
    assert market.stream_stock_screen(spark, data_dir, out_dir=tmp_path).isEmpty()


def test_correction_rescreens_only_affected_symbol_unless_other_inputs_changed(
    spark, tmp_path, monkeypatch
):
    history = [bar for code in "ABCD" for bar in make_bar_series(code)]
    listings = [("KOSPI", code, "가") for code in "ABC"]
    data_dir = write_tables(tmp_path / "in", bars=history, listings=listings)
    market.stream_stock_screen(spark, data_dir, out_dir=tmp_path)
    screened_dfs = []
    original_matching_symbols = market.matching_symbols
    monkeypatch.setattr(
        market,
        "matching_symbols",
        lambda bars, rules: screened_dfs.append(bars)
        or original_matching_symbols(bars, rules),
    )

    def run_with_correction(close, hour, **options):
        add_file(
            data_dir, "bars", [("A", AS_OF, close, close, close, 1, at(AS_OF, hour))]
        )
        matches_df = market.stream_stock_screen(
            spark, data_dir, out_dir=tmp_path, **options
        )
        return [
            "".join(sorted({row.code for row in df.collect()}))
            for df in (screened_dfs.pop(), matches_df)
        ]

    assert run_with_correction(5000.0, 8) == ["A", "BC"]
    assert run_with_correction(950.0, 9) == ["A", "ABC"]
    add_file(data_dir, "listings", [("KOSDAQ", "D", "나")])
    assert run_with_correction(950.0, 10) == ["ABCD", "ABCD"]
    add_file(
        data_dir,
        "bar_files",
        [
            (
                1,
                "B",
                at(AS_OF, 11),
                f"Date,High,Low,Close,Volume\n{AS_OF},5000,5000,5000,1",
            )
        ],
    )
    feed.bars_upsert(spark, data_dir, out_dir=tmp_path)
    assert run_with_correction(950.0, 12) == ["ABCD", "ACD"]
    assert run_with_correction(950.0, 13, rules=ScreenRules(min_bars=79)) == [
        "ABCD",
        "",
    ]


def test_delivered_article_is_not_resent_after_receipts_are_deleted(spark, tmp_path):
    # Fictional site used only by this test.
    site, day = "https://s.example", date(2025, 1, 5)
    pages = {
        f"{site}/find": '<a href="/1">1월 5일 별콩 행운퀴즈 정답</a>',
        f"{site}/1": "x",
    }
    snapshots = [(url, html, 200, at(day)) for url, html in pages.items()]
    data_dir = write_tables(tmp_path / "in", snapshots=snapshots)

    def run_with_request(hour):
        add_file(
            data_dir,
            "requests",
            [(hour, site, f"{site}/find", None, day, at(day, hour))],
        )
        messages_df = web.stream_new_articles(spark, data_dir, out_dir=tmp_path)
        return dict(messages_df.select("request_id", "message_id").collect())

    add_file(data_dir, "receipts", [(1, run_with_request(1)[1], 500, at(day, 1))])
    add_file(data_dir, "receipts", [(2, run_with_request(2)[2], 200, at(day, 2))])
    assert sorted(run_with_request(3)) == [1, 2]

    (tmp_path / "in" / "receipts.parquet" / "0002.parquet").unlink()
    assert sorted(run_with_request(4)) == [1, 2]
