"""Boundary tests for the reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from math import nan

import pytest

from kumopost.operators.bars import current_bars, merge_split_adjusted_bars
from kumopost.plans import backtest, feed, indicators, ledger, screen
from kumopost.sources.tables import SCHEMAS
from tests.support.series import AS_OF, WEEKDAYS, make_bar_series
from tests.support.tables import assert_same_rows, at, write_tables

DAY = date(2025, 2, 3)


def day(offset):
    return DAY + timedelta(offset)


def bar(code, trade_date, close=100.0, volume=1, hour=7):
    return (
        code,
        trade_date,
        close and close + 10,
        close and close - 10,
        close,
        volume,
        at(trade_date, hour),
    )


def listed(*codes):
    return [("KOSPI", code, None) for code in codes]


def make_screen_runs(*offsets):
    return [
        (run_id, AS_OF + timedelta(offset), at(AS_OF, 9))
        for run_id, offset in enumerate(offsets)
    ]


def test_point_in_time_includes_correction_at_exact_run_timestamp(spark, tmp_path):
    bars = [
        *make_bar_series("A"),
        *make_bar_series("B", last_close=1125.0),
        bar("A", AS_OF, 1125.0, hour=10),
        bar("B", AS_OF, 1000.0, hour=10),
    ]
    runs = [(1, AS_OF, at(AS_OF, 9)), (2, AS_OF, at(AS_OF, 10))]
    assert_same_rows(
        backtest.screen_point_in_time(
            spark,
            write_tables(
                tmp_path, bars=bars, listings=listed(*"ABB"), screen_runs=runs
            ),
        ),
        [
            (1, "A", True, False, 950.0, None),
            (1, "B", False, True, None, 1000.0),
            (2, "B", True, True, 1000.0, 1000.0),
        ],
    )


@pytest.mark.parametrize("first_offset", [-200, -487, -488, -540, -2000])
def test_point_in_time_handles_earlier_runs_nulls_and_duplicates(
    spark, tmp_path, first_offset
):
    # Corrections after run 1 remove B's only volume spike and add one for C.
    corrections = [
        (code, WEEKDAYS[10], 1810.0, 1790.0, 1800.0, volume, at(AS_OF, 10))
        for code, volume in (("B", 1), ("C", 10**6))
    ]
    bars_with_nulls = [
        ("A", None, 1.0, 1.0, 1.0, 10**9, at(DAY)),
        ("A", AS_OF, 1.0, 1.0, 1.0, 10**9, None),
        *make_bar_series(None),
    ]
    bars = [
        *make_bar_series("A"),
        *make_bar_series("B"),
        *make_bar_series("C", spike=None),
        bar("A", AS_OF, 960.0, hour=10),
        *corrections,
        *bars_with_nulls,
    ]
    runs = [
        *make_screen_runs(first_offset),
        (1, AS_OF, at(AS_OF, 9)),
        *[(2, AS_OF, at(AS_OF, 10))] * 2,
        (3, AS_OF, None),
    ]
    data_dir = write_tables(
        tmp_path, bars=bars * 2, listings=listed(*"AABC", None), screen_runs=runs
    )
    assert_same_rows(
        backtest.screen_point_in_time(spark, data_dir),
        [
            (1, "A", True, True, 950.0, 960.0),
            (1, "B", True, False, 950.0, None),
            (1, "C", False, True, None, 950.0),
            *[(2, "A", True, True, 960.0, 960.0), (2, "C", True, True, 950.0, 950.0)]
            * 2,
            (3, "A", False, True, None, 960.0),
            (3, "C", False, True, None, 950.0),
        ],
    )


def test_funnel_drops_one_code_per_filter(spark, tmp_path):
    overrides = [
        {"first": 1},
        {"usual_volume": 10**6},
        {"spike": 999_999},
        {"step_at": 71},
        {"missing_high": 30},
    ]
    overrides += [{"last_close": 1125.0}, {}]
    bars = [
        row
        for code, kwargs in zip("ABCDEFG", overrides)
        for row in make_bar_series(code, **kwargs)
    ]
    listings = [*listed(*"ABCDEFGGH"), ("KOSDAQ", "H", None), ("KONEX", "G", None)]
    assert_same_rows(
        backtest.screen_funnel(
            spark,
            write_tables(
                tmp_path,
                bars=bars,
                listings=listings,
                screen_runs=make_screen_runs(0, 0),
            ),
        ),
        [(AS_OF, "KOSPI", 8, 6, 5, 4, 3, 2, 1), (AS_OF, "KOSDAQ", 1, 0, 0, 0, 0, 0, 0)],
    )


def test_forward_returns_treat_unchanged_close_as_no_gain_and_skip_zero_close(
    spark, tmp_path
):
    future_bars = [bar("A", AS_OF + timedelta(2 * n), 380.0 * n) for n in range(1, 6)]
    future_bars += [
        bar("B", AS_OF + timedelta(n), 950.0 if n < 20 else 0.0) for n in range(1, 22)
    ]
    tables = {
        "bars": [*make_bar_series("A"), *make_bar_series("B"), *future_bars],
        "listings": listed(*"AB"),
        "screen_runs": make_screen_runs(0),
    }
    assert_same_rows(
        backtest.screen_forward_returns(spark, write_tables(tmp_path, **tables)),
        [
            (AS_OF, 5, 2, 2, 1, 1.5, 1.5),
            (AS_OF, 20, 2, 0, 0, None, None),
            (AS_OF, 60, 2, 0, 0, None, None),
        ],
    )


def test_streak_ends_when_first_bar_leaves_lookback_window(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bars=make_bar_series("A"),
        listings=listed("A"),
        screen_runs=make_screen_runs(-1, 0, 3, 3, 14, 15),
    )
    expected = [("A", AS_OF, AS_OF + timedelta(14), 3, 950.0, AS_OF + timedelta(15))]
    assert_same_rows(backtest.screen_match_streaks(spark, data_dir), expected)


def test_parameter_sweep_varies_cross_window_and_cloud_displacement(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bars=[*make_bar_series("A"), *make_bar_series("B", last_close=1130.0)],
        listings=listed(*"AAB"),
    )
    result_df = backtest.screen_parameter_sweep(spark, data_dir, as_of=AS_OF).filter(
        "fast_bars = 5 AND n_codes > 0"
    )
    expected = [
        (threshold, 5, 20, window, displacement, n_codes, 1)
        for threshold in (250_000, 500_000, 1_000_000)
        for window in (6, 10)
        for displacement, n_codes in ((25, 1), (26, 2))
    ]
    assert_same_rows(result_df, expected)


def test_regime_starts_at_77th_bar_and_close_on_cloud_edge_is_not_below(
    spark, tmp_path
):
    rising_bars = [
        bar("up", trade_date, 100.0 + index)
        for index, trade_date in enumerate(WEEKDAYS)
    ]
    bars = [
        *make_bar_series("down", last_close=1125.0),
        *rising_bars,
        *(bar("flat", trade_date) for trade_date in WEEKDAYS),
    ]
    regimes = {
        "down": ("bearish", 2, 1),
        "up": ("bullish", 2, 0),
        "flat": ("flat", 2, 0),
    }
    expected = [
        (code, WEEKDAYS[76], AS_OF, *regime) for code, regime in regimes.items()
    ]
    assert_same_rows(
        indicators.cloud_regimes(spark, write_tables(tmp_path, bars=bars)), expected
    )


def test_volume_spike_average_includes_preceding_121_days(spark, tmp_path):
    volumes = {
        ("A", 0): 0,
        ("A", 1): None,
        ("A", 2): 999_999,
        ("A", 3): 10**6,
        ("A", 121): 10**6 + 1,
    }
    volumes |= {("B", 0): 0, ("B", 122): 10**6}
    bars = [
        bar(code, day(offset), volume=volume)
        for (code, offset), volume in volumes.items()
    ]
    assert_same_rows(
        indicators.volume_spike_events(spark, write_tables(tmp_path, bars=bars)),
        [
            ("A", day(3), 10**6, 4, 1_999_999 / 3, None),
            ("A", day(121), 10**6 + 1, 5, 750_000.0, day(3)),
        ],
    )


def test_breadth_counts_each_code_once_per_market(spark, tmp_path):
    bars = [*make_bar_series("A"), *make_bar_series("B", last_close=1125.0)]
    listings = [*listed(*"AAB"), ("KOSDAQ", "B", None)]
    result_df = indicators.market_breadth(
        spark, write_tables(tmp_path, bars=bars, listings=listings)
    )
    kospi = {
        10: (2, 2, 0, 0, 0),
        72: (2, 0, 2, 0, 0),
        76: (2, 0, 0, 2, 2),
        77: (2, 0, 0, 2, 1),
    }
    kosdaq = {
        10: (1, 1, 0, 0, 0),
        72: (1, 0, 1, 0, 0),
        76: (1, 0, 0, 1, 1),
        77: (1, 0, 0, 1, 0),
    }
    expected = [
        (market, WEEKDAYS[n], *counts)
        for market, counts_by_day in (("KOSPI", kospi), ("KOSDAQ", kosdaq))
        for n, counts in counts_by_day.items()
    ]
    assert_same_rows(result_df.filter("n_heavy + n_crosses + n_bearish > 0"), expected)


def test_bar_gaps_count_only_trading_days(spark, tmp_path):
    offsets_by_code = {"all": (0, 1, 2, 7, 8, 9), "gappy": (1, 8, 8), "late": (8, 9)}
    bars = [
        bar(code, day(offset), None, None)
        for code, offsets in offsets_by_code.items()
        for offset in offsets
    ]
    assert_same_rows(
        feed.bar_gaps(spark, write_tables(tmp_path, bars=bars)),
        [("gappy", day(2), day(7), 2)],
    )


def test_feed_audit_separates_duplicates_from_revisions_and_uses_local_midnight_as_late_cutoff(
    spark, tmp_path
):
    bars = [
        bar("repeat", DAY),
        bar("repeat", DAY),
        bar("revised", DAY, nan, hour=14.99),
        bar("revised", DAY, hour=40),
    ]
    bars += [bar("late", DAY, hour=15), bar("nan", DAY, nan)]
    bars += [
        ("halted", DAY, 0.0, 0.0, 5.0, 0, at(DAY)),
        ("crossed", DAY, 4.0, 1.0, 5.0, None, at(DAY)),
    ]
    assert_same_rows(
        feed.bar_feed_audit(spark, write_tables(tmp_path, bars=bars)),
        [(DAY, 8, 7, 6, 1, 1, 2, 1, 1)],
    )


def test_latest_close_can_be_null_or_121_days_old(spark, tmp_path):
    bars = [
        bar("A", day(-121), 5.0),
        bar("A", day(1)),
        bar("B", day(-122)),
        bar("C", day(-1)),
        bar("C", DAY, nan),
    ]
    assert_same_rows(
        screen.latest_close(
            spark,
            write_tables(tmp_path, bars=bars, listings=listed(*"AABC")),
            as_of=DAY,
        ),
        [
            *[("KOSPI", "A", None, day(-121), 5.0, 121)] * 2,
            ("KOSPI", "C", None, DAY, None, 0),
        ],
    )


def test_detects_split_mid_window_and_despite_outlier(spark, tmp_path):
    stored_closes = {
        "mid": [500.0] * 30 + [100.0] * 40 + [150.0] + [100.0] * 9,
        "outlier": [500.0] * 40 + [550.0] + [500.0] * 39,
        "fixed": [100.0] * 20 + [500.0] * 3 + [100.0] * 57,
        "same": [100.0] * 80,
    }
    bars = [
        bar(code, day(n), close)
        for code, closes in stored_closes.items()
        for n, close in enumerate(closes)
    ]
    bars += [
        bar(code, day(offset), 1000.0, 7)
        for code in ("mid", "fixed")
        for offset in (-400, 90)
    ]
    body = "Date,High,Low,Close,Volume\n" + "\n".join(
        f"{day(n)},110,90,100,1" for n in range(80)
    )
    # The download for `mid` is applied even though it is older than the stored bars.
    files = [
        (n, code, at(day(-1 if code == "mid" else 99)), body)
        for n, code in enumerate(stored_closes)
    ]
    data_dir = write_tables(tmp_path / "in", bars=bars, bar_files=files)
    assert_same_rows(
        feed.download_restatements(spark, data_dir),
        [
            ("mid", 80, 31, 0, "split", 5.0, day(29)),
            ("outlier", 80, 80, 0, "split", 5.0, day(79)),
            ("fixed", 80, 3, 0, "correction", None, None),
        ],
    )
    unchanged_rows = [
        (code, day(n), 1010.0, 990.0, 1000.0, 7.0, False)
        for code, n in (("mid", 90), ("fixed", -400), ("fixed", 90))
    ]
    for _ in range(2):
        adjusted_df = feed.split_adjusted_bars(
            spark, data_dir, out_dir=tmp_path
        ).filter("close != 100 OR rescaled")
        assert_same_rows(
            adjusted_df,
            [("mid", day(-400), 202.0, 198.0, 200.0, 35.0, True), *unchanged_rows],
        )


def test_split_adjustment_preserves_null_keys_duplicates_and_unmatched_dates(spark):
    null_date_bar = ("A", None, None, None, 7.0, None, at(DAY))
    feed_bars = [
        *(bar("A", day(n), 200.0) for n in (-9, 0, 1, 2, 3, 9)),
        bar("B", DAY),
        bar(None, DAY),
        null_date_bar,
    ]
    downloaded_bars = [
        *(bar("A", day(n)) for n in (0, 2, 3, 3, 4)),
        bar("C", DAY, None),
        bar(None, DAY, 5.0),
        null_date_bar,
    ]
    stored_df = current_bars(spark.createDataFrame(feed_bars * 2, SCHEMAS["bars"]))

    def merge_bars(incoming_bars):
        merged_df = merge_split_adjusted_bars(
            stored_df, spark.createDataFrame(incoming_bars, SCHEMAS["bars"])
        )
        return merged_df.select("code", "trade_date", "close", "rescaled")

    def make_unchanged_rows(bars):
        return [
            (code, trade_date, close, False)
            for code, trade_date, _, _, close, _, _ in bars
        ]

    rescaled_rows = [("A", day(n), 100.0, True) for n in (-9, 1)]
    assert_same_rows(
        merge_bars(downloaded_bars),
        [
            *rescaled_rows,
            *make_unchanged_rows(feed_bars[5:]),
            *make_unchanged_rows(downloaded_bars),
        ],
    )
    assert_same_rows(merge_bars([]), make_unchanged_rows(feed_bars))


def write_delivery_tables(tmp_path, offers, **tables):
    """Write the outbox log and receipts from (job, key, attempt statuses) tuples, with attempts an hour apart."""
    outbox_log = [
        (run_id, "m", job, key, None, at(DAY, run_id))
        for run_id, (job, key, _) in enumerate(offers)
    ]
    receipts = [
        (run_id, "m", status, at(DAY, hour))
        for run_id, offer in enumerate(offers)
        for hour, status in enumerate(offer[2])
    ]
    return write_tables(
        tmp_path,
        outbox_log=outbox_log * 2,
        receipts=[*receipts * 2, (0, "other", 204, at(DAY))],
        **tables,
    )


def test_delivery_ack_requires_204_for_screen_and_any_2xx_for_quiz(spark, tmp_path):
    offers = [
        ("screen", "a", [200]),
        ("screen", "b", [200, 204, 204, 500]),
        ("quiz", "c", [None, 199, 299]),
    ]
    offers += [("quiz", "d", [300]), ("other", "e", [204])]
    assert_same_rows(
        ledger.delivery_acks(spark, write_delivery_tables(tmp_path, offers)),
        [
            (1, "m", "screen", "b", None, at(DAY, 1), 4),
            (2, "m", "quiz", "c", None, at(DAY, 2), 3),
        ],
    )


def test_undelivered_messages_report_latest_status_with_highest_as_tiebreaker(
    spark, tmp_path
):
    offers = [
        ("quiz", "tie", [503, 429]),
        ("quiz", "tie", [500, None]),
        ("quiz", "untried", []),
        ("quiz", "recorded", [500]),
    ]
    offers += [("quiz", "got", [500]), ("quiz", "got", [200]), ("screen", "day", [500])]
    assert_same_rows(
        ledger.undelivered_messages(
            spark,
            write_delivery_tables(tmp_path, offers, ledger=[("recorded", None, None)]),
        ),
        [
            ("tie", 2, 4, at(DAY), at(DAY, 1), 429),
            ("untried", 1, 0, at(DAY, 2), at(DAY, 2), None),
        ],
    )


def test_reconciliation_counts_deliveries_per_offer_not_per_receipt(spark, tmp_path):
    offers = [
        ("quiz", "once", [200, 204]),
        ("quiz", "twice", [200]),
        ("quiz", "twice", [200]),
        ("quiz", "failed", [500]),
    ]
    offers += [("quiz", "lost", [200])] * 2
    data_dir = write_delivery_tables(
        tmp_path,
        offers,
        ledger=[(url, None, None) for url in ("once", "twice", "failed")],
    )
    assert_same_rows(
        ledger.ledger_reconciliation(spark, data_dir),
        [
            ("twice", True, 2, "resent"),
            ("failed", True, 0, "unconfirmed"),
            ("lost", False, 2, "unrecorded"),
        ],
    )


def test_missed_alerts_report_first_incomplete_stage(spark, tmp_path):
    offers = [
        ("screen", str(day(0)), [204]),
        ("screen", str(day(1)), [200]),
        ("quiz", str(day(2)), [204]),
    ]
    tables = {
        "bars": [bar("A", day(n)) for n in range(-1, 4)],
        "screen_runs": [(n, day(n), at(DAY)) for n in (0, 1, 2, 5)],
    }
    assert_same_rows(
        ledger.missed_screen_alerts(
            spark, write_delivery_tables(tmp_path, offers, **tables)
        ),
        [
            (day(1), 1, 1, "not_delivered"),
            (day(2), 1, 0, "not_offered"),
            (day(3), 0, 0, "not_run"),
        ],
    )


def test_alert_delivery_attributes_offer_to_latest_preceding_run(spark, tmp_path):
    offers = [
        ("screen", str(DAY), statuses)
        for statuses in ([204], [200], [500, 204, None], [])
    ]
    runs = [
        (10, DAY, at(DAY, 1)),
        (11, DAY, at(DAY, 1)),
        (12, DAY, at(DAY, 1.5)),
        (13, DAY, at(DAY, 3)),
    ]
    assert_same_rows(
        ledger.screen_alert_delivery(
            spark, write_delivery_tables(tmp_path, offers, screen_runs=runs)
        ).drop("as_of", "n_matches"),
        [
            (10, "not_offered", 0, 0, None, None),
            (11, "failed", 1, 1, None, 200),
            (12, "delivered", 1, 3, at(DAY, 1), None),
            (13, "waiting", 1, 0, None, None),
        ],
    )
