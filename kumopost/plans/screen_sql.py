"""DuckDB reference queries for the `screen` plans, run against views named after the input tables."""

from kumopost.plans.feed_sql import (
    BAR_FILE_INGEST,
    BARS_LOOKBACK_SCAN,
    SYMBOL_QUARANTINE,
    UNIVERSE,
)
from kumopost.plans.indicators_sql import with_indicators
from kumopost.rules import DEFAULT_ALERT_AS_OF, DEFAULT_ALERT_RUN_TS, DEFAULT_AS_OF


def build_screen_results_sql(
    indicators_sql: str,
    group_keys: str = "code",
    volume_threshold: int | str = 1_000_000,
    cross_bars: int | str = 6,
) -> str:
    """Build SQL for per-series metrics and condition flags, given indicators computed on lookback bars only."""
    return f"""
    SELECT {group_keys}, count(*) AS n_bars, max(trade_date) AS last_date,
           avg(volume) FILTER (age < 90) AS avg_volume, max(volume) FILTER (age < 90) AS max_volume,
           (min(age) FILTER (is_cross AND age < {cross_bars}))::INT AS bars_since_cross,
           max(close) FILTER (age = 0) AS close,
           max(cloud1) FILTER (age = 0) AS cloud1, max(cloud2) FILTER (age = 0) AS cloud2,
           n_bars >= 78 AS enough_history,
           coalesce(avg_volume < {volume_threshold}, false) AS quiet,
           coalesce(max_volume >= {volume_threshold}, false) AS spiked,
           bars_since_cross IS NOT NULL AS recent_cross,
           count(*) FILTER (age = 0 AND cloud1 < cloud2) = 1 AS bearish,
           count(*) FILTER (age = 0 AND close < cloud1 AND close < cloud2) = 1 AS below_cloud,
           enough_history AND quiet AND spiked AND recent_cross AND bearish AND below_cloud AS matched
    FROM (SELECT *, row_number() OVER (PARTITION BY {group_keys} ORDER BY trade_date DESC) - 1 AS age FROM ({indicators_sql}))
    GROUP BY {group_keys}
    """


def build_digests_sql(runs_sql: str, matches_sql: str) -> str:
    """Build SQL that adds `n_matches` and `content` to each run. `matches_sql` supplies `as_of`, `code` and `close`."""
    return rf"""
    SELECT runs.*, coalesce(n, 0) AS n_matches,
           E'📊 [필터링 조건]\n- 3개월 평균 거래량 < 100만, 3개월 내 100만 이상 1회\n'
           || E'- 최근 7일 내 5일선이 20일선 돌파\n- 현재 주가가 일목균형표 음구름(파랑) 아래\n\n'
           || coalesce('✅ **조건 만족 종목 (' || n || E'개)**\n\n' || lines, '❌ 조건에 맞는 종목이 없습니다.')
           || E'\n\n⏰ **실행 시간**: ' || strftime(timezone('UTC', run_ts) + INTERVAL 9 HOURS, '%Y-%m-%d %H:%M:%S')
           || ' (KST)' AS content
    FROM ({runs_sql}) runs LEFT JOIN (
        SELECT as_of, count(*) AS n,
               string_agg(format('• {{}} ({{}}) - {{:,}}원', coalesce(name, ''), code, round_even(close, 0)::BIGINT),
                          E'\n' ORDER BY code, coalesce(name, '')) AS lines
        FROM ({matches_sql}) JOIN ({UNIVERSE}) USING (code) GROUP BY as_of
    ) USING (as_of)
    """


_SCREEN_RESULTS = build_screen_results_sql(with_indicators(BARS_LOOKBACK_SCAN))

_NUMBERED_BARS = f"""
SELECT *, (row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) - 1)::INT AS bars_back
FROM ({BARS_LOOKBACK_SCAN})
"""

STOCK_SCREEN = f"SELECT name, code, close FROM ({_SCREEN_RESULTS}) JOIN ({UNIVERSE}) USING (code) WHERE matched"

_DOWNLOADED_LOOKBACK = f"""
SELECT *, DATE '{DEFAULT_ALERT_AS_OF}' AS as_of FROM ({BAR_FILE_INGEST}) WHERE trade_date BETWEEN as_of - 121 AND as_of
"""

_ALERT = build_digests_sql(
    f"SELECT DATE '{DEFAULT_ALERT_AS_OF}' AS as_of, TIMESTAMPTZ '{DEFAULT_ALERT_RUN_TS}' AS run_ts",
    f"SELECT * FROM ({build_screen_results_sql(with_indicators(_DOWNLOADED_LOOKBACK), 'as_of, code')}) WHERE matched",
)

STOCK_SCREEN_ALERT = f"""
SELECT as_of, n_matches, (SELECT count(*) FROM ({SYMBOL_QUARANTINE})) AS n_rejected, content,
       json_object('content', content)::VARCHAR AS payload, sha256('screen:' || as_of) AS message_id
FROM ({_ALERT})
"""

SCREEN_VERDICTS = f"""
SELECT code, enough_history, quiet, spiked, recent_cross, bearish, below_cloud, matched FROM ({_SCREEN_RESULTS})
"""

TRAILING_VOLUME_STATS = f"""
SELECT code, least(n_bars, 90) AS n_bars, avg_volume, max_volume, quiet AND spiked AS is_candidate FROM ({_SCREEN_RESULTS})
"""

TAIL_BARS = f"SELECT * FROM ({_NUMBERED_BARS}) WHERE bars_back < 90"

VOLUME_CANDIDATE_HISTORY = f"""
SELECT * EXCLUDE (fetched_at) FROM ({TAIL_BARS})
WHERE code IN (SELECT code FROM ({_SCREEN_RESULTS}) WHERE enough_history AND quiet AND spiked)
"""

LATEST_CLOSE = f"""
SELECT market, code, name, trade_date, close, (DATE '{DEFAULT_AS_OF}' - trade_date)::INT AS days_stale
FROM ({UNIVERSE}) JOIN ({_NUMBERED_BARS}) USING (code) WHERE bars_back = 0
"""

MIN_HISTORY_FILTER = (
    f"SELECT * FROM ({_NUMBERED_BARS}) QUALIFY count(*) OVER (PARTITION BY code) >= 78"
)

VOLUME_SPIKE_FILTER = f"SELECT code, avg_volume, max_volume FROM ({_SCREEN_RESULTS}) WHERE quiet AND spiked"

RECENT_GOLDEN_CROSS = (
    f"SELECT code, recent_cross AS found, bars_since_cross FROM ({_SCREEN_RESULTS})"
)

BEARISH_CLOUD_FILTER = (
    f"SELECT code, cloud1, cloud2 FROM ({_SCREEN_RESULTS}) WHERE bearish"
)

BELOW_CLOUD_FILTER = (
    f"SELECT code, close, cloud1, cloud2 FROM ({_SCREEN_RESULTS}) WHERE below_cloud"
)
