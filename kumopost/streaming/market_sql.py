"""DuckDB reference SQL for the output of the `market` streams after all input is processed."""

from kumopost.plans.backtest_sql import IS_LISTED, screen_flags_sql
from kumopost.plans.feed_sql import ALL_BARS
from kumopost.plans.indicators_sql import GOLDEN_CROSS_EVENTS

STREAM_CURRENT_BARS = ALL_BARS

STREAM_GOLDEN_CROSSES = (
    f"SELECT code, trade_date, ma_fast, ma_slow FROM ({GOLDEN_CROSS_EVENTS})"
)

STREAM_STOCK_SCREEN = f"""
SELECT code, as_of, last_date, close
FROM ({screen_flags_sql("SELECT max(trade_date) AS as_of FROM bars")}) WHERE matched AND {IS_LISTED}
"""
