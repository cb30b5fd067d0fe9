"""DuckDB reference queries for `indicators`, over views named after the input tables."""

from kumopost.plans.feed_sql import ALL_BARS, MEMBERS


def with_indicators(
    bars_sql: str,
    partition_by: str = "code",
    fast: int = 5,
    slow: int = 20,
    displacement: int = 25,
) -> str:
    """Build SQL that adds all indicator columns to `bars_sql`. Each is null unless its window is complete."""

    def rolling_agg(function: str, column: str, window_size: int) -> str:
        frame = f"OVER (by_date ROWS {window_size - 1} PRECEDING)"
        return f"if(count({column}) {frame} = {window_size}, {function}({column}) {frame}, NULL)"

    def midpoint(window_size: int) -> str:
        return f"({rolling_agg('max', 'high', window_size)} + {rolling_agg('min', 'low', window_size)}) / 2"

    return f"""
    SELECT *, ma_fast > ma_slow AND lag(ma_fast) OVER in_order <= lag(ma_slow) OVER in_order AS is_cross,
           lag(span1, {displacement}) OVER in_order AS cloud1, lag(span2, {displacement}) OVER in_order AS cloud2
    FROM (
        SELECT *, {rolling_agg("sum", "close", fast)} / {fast} AS ma_fast, {rolling_agg("sum", "close", slow)} / {slow} AS ma_slow,
               {midpoint(9)} AS conversion_line, {midpoint(26)} AS base_line,
               (conversion_line + base_line) / 2 AS span1, {midpoint(52)} AS span2
        FROM ({bars_sql})
        WINDOW by_date AS (PARTITION BY {partition_by} ORDER BY trade_date)
    )
    WINDOW in_order AS (PARTITION BY {partition_by} ORDER BY trade_date)
    """


_INDICATORS = with_indicators(ALL_BARS)

MOVING_AVERAGES = (
    f"SELECT code, trade_date, close, ma_fast, ma_slow FROM ({_INDICATORS})"
)

GOLDEN_CROSS_EVENTS = f"{MOVING_AVERAGES} WHERE is_cross"

ICHIMOKU_LINES = f"SELECT code, trade_date, conversion_line, base_line, span1, span2 FROM ({_INDICATORS})"

ICHIMOKU_CLOUD = f"""
SELECT code, trade_date, conversion_line, base_line, span1, span2, cloud1, cloud2 FROM ({_INDICATORS})
"""

DISPLACED_CLOUD = f"SELECT code, trade_date, close, cloud1, cloud2 FROM ({_INDICATORS})"

CLOUD_REGIMES = f"""
WITH regimes AS (
    SELECT *, CASE sign(cloud1 - cloud2) WHEN -1 THEN 'bearish' WHEN 0 THEN 'flat' WHEN 1 THEN 'bullish' END AS regime
    FROM ({DISPLACED_CLOUD})
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date)
              - row_number() OVER (PARTITION BY code, regime ORDER BY trade_date) AS island
    FROM regimes
)
SELECT code, min(trade_date) AS start_date, max(trade_date) AS end_date, regime, count(*) AS n_bars,
       count(*) FILTER (close < least(cloud1, cloud2)) AS n_below
FROM islands WHERE regime IS NOT NULL
GROUP BY code, regime, island
"""

VOLUME_SPIKE_EVENTS = f"""
WITH history AS ({ALL_BARS}), tails AS (
    SELECT spike.code, spike.trade_date, spike.volume, earlier.volume AS earlier_volume
    FROM history spike JOIN history earlier
      ON earlier.code = spike.code AND earlier.trade_date BETWEEN spike.trade_date - 121 AND spike.trade_date
    WHERE spike.volume >= 1000000
    QUALIFY row_number() OVER (PARTITION BY spike.code, spike.trade_date ORDER BY earlier.trade_date DESC) <= 90
)
SELECT code, trade_date, volume, count(*) AS n_bars, avg(earlier_volume) AS avg_volume,
       lag(trade_date) OVER (PARTITION BY code ORDER BY trade_date) AS previous_spike
FROM tails
GROUP BY code, trade_date, volume HAVING avg_volume < 1000000
"""

MARKET_BREADTH = f"""
SELECT market, trade_date, count(*) AS n_codes, count(*) FILTER (volume >= 1000000) AS n_heavy,
       count(*) FILTER (is_cross) AS n_crosses, count(*) FILTER (cloud1 < cloud2) AS n_bearish,
       count(*) FILTER (close < cloud1 AND cloud1 < cloud2) AS n_below_bearish
FROM ({_INDICATORS}) JOIN ({MEMBERS}) USING (code)
GROUP BY market, trade_date
"""
