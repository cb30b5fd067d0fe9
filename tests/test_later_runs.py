"""Tests for incremental runs that share an output directory, with synthetic input that changes between runs."""

import json
from datetime import date

import pytest

from kumopost.plans import backtest, feed, ledger, quiz, screen
from kumopost.sources.outputs import output_table
from tests.support.tables import add_file, assert_same_rows, at, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 5) for month in (1, 2, 3))
SITE = "https://s.example"


def make_download_row(file_id, code, hour, *lines):
    return (
        file_id,
        code,
        at(MARCH, hour),
        "\n".join(["Date,High,Low,Close,Volume", *lines]),
    )


def make_state_file_row(file_id, entries):
    state = {
        url: {"date": label, "timestamp": f"{day}T00:00:00.000Z"}
        for url, label, day in entries
    }
    return file_id, SITE, at(MARCH, file_id), json.dumps(state)


def deliveries(*entries):
    return {
        "outbox_log": [
            (run_id, "m", "quiz", url, label, at(day))
            for run_id, (url, label, day) in enumerate(entries)
        ],
        "receipts": [
            (run_id, "m", 200, at(day)) for run_id, (_, _, day) in enumerate(entries)
        ],
    }


def test_ledger_upsert_merges_new_entries_and_receipts(spark, tmp_path):
    ledger_rows = [("gone", "a", at(JANUARY)), ("moved", "a", at(JANUARY))]
    ledger.ledger_upsert(
        spark,
        write_tables(
            tmp_path / "1", ledger=ledger_rows, **deliveries(("sent", "b", FEBRUARY))
        ),
        out_dir=tmp_path,
    )
    ledger_rows = [
        ("moved", "c", at(MARCH)),
        ("new", "c", None),
        ("sent", "old", at(JANUARY)),
        ("tie", "c", at(MARCH)),
        ("both", "c", None),
    ]
    new_deliveries = deliveries(
        ("tie", "d", MARCH), ("both", "d", MARCH), ("fresh", "d", MARCH)
    )
    expected = [
        ("gone", "a", at(JANUARY), "kept"),
        ("moved", "c", at(MARCH), "kept"),
        ("new", "c", None, "kept"),
        ("sent", "b", at(FEBRUARY), "kept"),
        ("tie", "c", at(MARCH), "kept"),
        ("both", "d", at(MARCH), "updated"),
        ("fresh", "d", at(MARCH), "inserted"),
    ]
    assert_same_rows(
        ledger.ledger_upsert(
            spark,
            write_tables(tmp_path / "2", ledger=ledger_rows, **new_deliveries),
            out_dir=tmp_path,
        ),
        expected,
    )
    assert_same_rows(
        output_table(spark, tmp_path, "ledger").read(),
        [entry[:3] for entry in expected],
    )


def test_ledger_consolidate_merges_new_entries_and_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        ledger=[("u1", "a", None)],
        ledger_files=[make_state_file_row(1, [("tie", "b", JANUARY)])],
    )
    ledger.ledger_consolidate(spark, data_dir, out_dir=tmp_path)
    add_file(data_dir, "ledger", [("u2", "c", at(MARCH)), ("tie", "c", at(JANUARY))])
    add_file(
        data_dir, "ledger_files", [make_state_file_row(2, [("u1", "d", FEBRUARY)])]
    )
    assert_same_rows(
        ledger.ledger_consolidate(spark, data_dir, out_dir=tmp_path),
        [
            ("u1", "d", at(FEBRUARY), 2, 1),
            ("u2", "c", at(MARCH), None, 0),
            ("tie", "c", at(JANUARY), None, 1),
        ],
    )


def test_bars_upsert_merges_feed_and_rewrites_only_affected_partitions(spark, tmp_path):
    feed_rows = [
        ("A", day, 1.0, 1.0, 1.0, 1, at(MARCH)) for day in (JANUARY, FEBRUARY, MARCH)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        bars=feed_rows,
        bar_files=[make_download_row(1, "A", 1, f"{MARCH},2,2,2,2")],
    )
    feed.bars_upsert(spark, data_dir, out_dir=tmp_path)
    versions = output_table(spark, tmp_path, "bars").versions
    previous_paths = versions.current()
    add_file(
        data_dir,
        "bars",
        [(code, FEBRUARY, 3.0, 3.0, 3.0, 3, at(MARCH, 2)) for code in "ABC"],
    )
    add_file(
        data_dir,
        "bar_files",
        [
            make_download_row(2, "A", 3),
            make_download_row(3, "C", 3, f"{FEBRUARY},4,4,4,4"),
        ],
    )
    assert_same_rows(
        feed.bars_upsert(spark, data_dir, out_dir=tmp_path).select(
            "code", "trade_date", "close", "action"
        ),
        [
            ("A", JANUARY, 1.0, "kept"),
            ("A", FEBRUARY, 3.0, "kept"),
            ("A", MARCH, 2.0, "kept"),
            ("B", FEBRUARY, 3.0, "kept"),
            ("C", FEBRUARY, 4.0, "updated"),
        ],
    )
    assert [
        month
        for month, path in versions.current().items()
        if previous_paths[month] != path
    ] == ["2025-02"]


@pytest.mark.parametrize("order", [1, -1])
def test_compaction_and_upsert_preserve_all_bars_in_either_order(
    spark, tmp_path, order
):
    feed_rows = [("A", day, 1.0, 1.0, 1.0, 1, at(MARCH)) for day in (JANUARY, FEBRUARY)]
    files = [make_download_row(1, "A", 1, f"{FEBRUARY},2,2,2,2", f"{MARCH},2,2,2,2")]
    data_dir = write_tables(tmp_path / "in", bars=feed_rows, bar_files=files)
    for job in [feed.bars_upsert, feed.current_bars][::order]:
        job(spark, data_dir, out_dir=tmp_path)
    bars_table = output_table(spark, tmp_path, "bars")
    assert_same_rows(
        bars_table.read()["trade_date", "close"],
        [(JANUARY, 1.0), (FEBRUARY, 2.0), (MARCH, 2.0)],
    )
    add_file(data_dir, "bars", [("A", JANUARY, 3.0, 3.0, 3.0, 3, at(MARCH, 2))])
    compacted_df = feed.current_bars(spark, data_dir, out_dir=tmp_path)
    assert_same_rows(
        compacted_df["trade_date", "close", "n_versions"],
        [(JANUARY, 3.0, 2), (FEBRUARY, 1.0, 1)],
    )
    assert_same_rows(
        bars_table.read()["trade_date", "close"],
        [(JANUARY, 3.0), (FEBRUARY, 2.0), (MARCH, 2.0)],
    )


def test_latest_file_determines_symbol_quarantine_status(spark, tmp_path):
    valid_line = f"{MARCH},2,2,2,2"
    files = [
        make_download_row(1, "turns bad", 1, valid_line),
        make_download_row(2, "turns good", 1, "x"),
        make_download_row(3, "absent", 1, "x"),
    ]
    feed.bar_file_ingest(
        spark, write_tables(tmp_path / "1", bar_files=files), out_dir=tmp_path
    )
    files = [
        *files[:2],
        make_download_row(4, "turns bad", 2, valid_line, valid_line),
        make_download_row(5, "turns good", 2, valid_line),
    ]
    ingested_df = feed.bar_file_ingest(
        spark, write_tables(tmp_path / "2", bar_files=files), out_dir=tmp_path
    )
    assert_same_rows(
        ingested_df, [("turns good", MARCH, 2.0, 2.0, 2.0, 2, at(MARCH, 2))]
    )
    assert_same_rows(
        output_table(spark, tmp_path, "quarantine").read(),
        [("turns bad", 4, "repeated_date"), ("absent", 3, "bad_row")],
    )


def test_state_sync_keeps_one_file_per_site_at_a_stable_path(spark, tmp_path):
    unchanged_url, changed_url, older_url, sent_url = (f"{SITE}/{i}" for i in range(4))
    files = [
        make_state_file_row(1, [(older_url, "a", JANUARY)]),
        make_state_file_row(
            2, [(unchanged_url, "a", JANUARY), (changed_url, "a", JANUARY)]
        ),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        ledger_files=files,
        ledger=[(unchanged_url, "a", at(JANUARY, 1e-7))],
    )
    (path,) = {
        row.path
        for row in ledger.sender_state_sync(spark, data_dir, out_dir=tmp_path).collect()
    }
    for table, rows in deliveries(
        (changed_url, "b", MARCH), (sent_url, "b", MARCH)
    ).items():
        add_file(data_dir, table, rows)
    expected = [
        (unchanged_url, "a", JANUARY, "same"),
        (changed_url, "b", MARCH, "changed"),
        (older_url, "a", JANUARY, "added"),
        (sent_url, "b", MARCH, "added"),
    ]
    assert_same_rows(
        ledger.sender_state_sync(spark, data_dir, out_dir=tmp_path),
        [
            (url, SITE, label, at(day), change, path)
            for url, label, day, change in expected
        ],
    )
    assert list((tmp_path / "ledger_documents").iterdir()) == [tmp_path / path]
    assert json.loads((tmp_path / path).read_bytes()) == json.loads(
        make_state_file_row(0, [entry[:3] for entry in expected])[3]
    )


def test_alert_matches_receipt_and_is_not_overwritten_by_digest_with_same_run_id(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", screen_runs=[(7, JANUARY, at(JANUARY))])
    alert = screen.stock_screen_alert(
        spark, data_dir, as_of=MARCH, run_id=7, out_dir=tmp_path
    ).first()
    backtest.screen_digest(spark, data_dir, out_dir=tmp_path)
    add_file(data_dir, "receipts", [(7, alert.message_id, 204, at(MARCH))])
    acks_df = ledger.delivery_acks(spark, data_dir, outbox_dir=tmp_path)
    assert_same_rows(
        acks_df, [(7, alert.message_id, "screen", str(MARCH), None, at(MARCH), 1)]
    )


def quiz_site(tmp_path):
    """Write a site whose search page links to a January article (fetched at local midnight) and a February article."""
    search_html = "".join(
        f'<a href="/{month}">{month}월 5일 별콩 행운퀴즈 정답</a>' for month in (1, 2)
    )
    pages = [
        ("find", search_html, 0),
        ("1", "x", 15),
        ("2", "<h1>T</h1>", 14.99),
        ("2", "<h1>later</h1>", 15),
    ]
    request_dates = [
        (JANUARY, None),
        (JANUARY, str(FEBRUARY)),
        (JANUARY, str(FEBRUARY)),
        (JANUARY, str(MARCH)),
        (FEBRUARY, None),
    ]
    return write_tables(
        tmp_path / "in",
        snapshots=[
            (f"{SITE}/{path}", html, 200, at(JANUARY, hour))
            for path, html, hour in pages
        ],
        requests=[
            (request_id, SITE, f"{SITE}/find", date_text, day, at(day))
            for request_id, (day, date_text) in enumerate(request_dates)
        ],
    )


def test_daily_run_is_scoped_to_run_date_and_reads_new_receipts(spark, tmp_path):
    data_dir = quiz_site(tmp_path)
    outbox = output_table(spark, tmp_path, "quiz_outbox")

    def run_daily_job(run_date, run_id):
        return quiz.quiz_daily_run(
            spark, data_dir, run_date=run_date, run_id=run_id, out_dir=tmp_path
        )["request_id", "outcome", "n_pairs"]

    assert_same_rows(
        run_daily_job(JANUARY, 1),
        [
            (0, "no_article", None),
            (1, "offered", 0),
            (2, "duplicate", None),
            (3, "no_link", None),
        ],
    )
    (message,) = outbox.read().collect()
    assert json.loads(message.payload)["content"].startswith("🎯 **T**")
    add_file(data_dir, "receipts", [(1, message.message_id, 200, at(JANUARY))])
    assert_same_rows(run_daily_job(FEBRUARY, 2), [(4, "already_processed", None)])
    assert outbox.partitions() == ["1"]


def test_quiz_digest_filters_by_run_date(spark, tmp_path):
    assert_same_rows(
        quiz.quiz_digest(spark, quiz_site(tmp_path), run_date=FEBRUARY)[
            "url", "request_id"
        ],
        [(f"{SITE}/2", 4)],
    )


def test_resume_rerun_excludes_own_messages_from_earlier_offer_count(spark, tmp_path):
    data_dir = quiz_site(tmp_path)
    for _ in range(2):
        resumed_df = quiz.quiz_digest_resume(
            spark, data_dir, run_id=5, out_dir=tmp_path
        )
        assert_same_rows(resumed_df["request_id", "n_earlier_offers"], [(0, 0), (1, 0)])
