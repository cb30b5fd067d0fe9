"""Tests for download planning, using synthetic market data with hand-computed gaps."""

from datetime import date, timedelta

from kumopost.plans import feed
from kumopost.sources.outputs import output_table
from tests.support.tables import add_file, assert_same_rows, at, write_tables

AS_OF = date(2025, 3, 5)
BEFORE, FIRST, MIDDLE, AFTER = (AS_OF + timedelta(days) for days in (-122, -121, -5, 1))
TRADING_DAYS = (FIRST, MIDDLE, AS_OF)


def bars(code, *days, close=1.0, volume=1, hour=0):
    return [(code, day, 1.0, 1.0, close, volume, at(AFTER, hour)) for day in days]


def make_download_row(file_id, code, *lines):
    return (
        file_id,
        code,
        at(AFTER, file_id),
        "\n".join(["Date,High,Low,Close,Volume", *lines]),
    )


def test_lists_codes_with_missing_or_incomplete_days(spark, tmp_path):
    bar_rows = [
        *bars("sound", *TRADING_DAYS, close=0.0, volume=0),
        *bars("newly listed", AS_OF),
        *bars("listed later", AFTER),
        *bars("stopped", BEFORE),
        *bars("both", FIRST, close=float("nan")),
        *bars("both", AS_OF),
        *bars("corrected", AS_OF, volume=None),
        *bars("corrected", AS_OF, hour=1),
        *bars("filled", FIRST, MIDDLE),
        *bars("spoiled", *TRADING_DAYS),
    ]
    listings = [("KOSPI", code, None) for code, *_ in [*bar_rows, ("unknown",)]] + [
        ("KONEX", "elsewhere", None)
    ]
    files = [
        make_download_row(1, "filled", f"{AS_OF},1,1,1,1"),
        make_download_row(2, "spoiled", f"{MIDDLE},1,1,1,"),
        make_download_row(3, "stopped", f"{AS_OF},1,1,1,1"),
        make_download_row(4, "stopped", "cut off"),
    ]
    data_dir = write_tables(
        tmp_path,
        bars=bar_rows + bars("unlisted", BEFORE),
        listings=listings,
        bar_files=files,
    )
    assert_same_rows(
        feed.bar_fetch_list(spark, data_dir, as_of=AS_OF),
        [
            ("stopped", FIRST, AS_OF, 3, 0, "bad_row"),
            ("both", FIRST, MIDDLE, 1, 1, "none"),
            ("spoiled", MIDDLE, MIDDLE, 0, 1, "ok"),
            ("unknown", FIRST, AS_OF, 3, 0, "none"),
        ],
    )


def test_removes_code_after_download_is_upserted(spark, tmp_path):
    bar_rows = bars("A", FIRST) + bars("B", AS_OF)
    data_dir = write_tables(
        tmp_path / "in", bars=bar_rows, listings=[("KOSDAQ", "A", None)]
    )

    def refresh_fetch_list():
        feed.bar_fetch_list(spark, data_dir, as_of=AS_OF, out_dir=tmp_path)
        return output_table(spark, tmp_path, "bar_fetch_list").read()

    assert_same_rows(refresh_fetch_list(), [("A", AS_OF, AS_OF, 1, 0, "none")])
    add_file(data_dir, "bar_files", [make_download_row(1, "A", f"{AS_OF},1,1,1,1")])
    feed.bars_upsert(spark, data_dir, out_dir=tmp_path)
    add_file(data_dir, "bar_files", [make_download_row(2, "A")])
    assert refresh_fetch_list().isEmpty()
