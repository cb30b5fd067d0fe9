"""DuckDB reference queries for `backtest`. Each date and parameter combination is screened independently."""

from kumopost.plans.feed_sql import (
    ALL_BARS,
    BARS_LOOKBACK_SCAN,
    FINITE_VALUES,
    MEMBERS,
    UNIVERSE,
)
from kumopost.plans.indicators_sql import with_indicators
from kumopost.plans.screen_sql import build_digests_sql, build_screen_results_sql

IS_LISTED = f"code IN (SELECT code FROM ({UNIVERSE}))"

_RUN_DAYS = "SELECT DISTINCT as_of FROM screen_runs"


def screen_flags_sql(days_sql: str) -> str:
    """Build SQL for the screen's pass/fail flags per code and `as_of` date returned by `days_sql`."""
    lookback_sql = f"SELECT * FROM ({days_sql}) JOIN ({ALL_BARS}) ON trade_date BETWEEN as_of - 121 AND as_of"
    return build_screen_results_sql(
        with_indicators(lookback_sql, "as_of, code"), "as_of, code"
    )


SCREEN_BACKFILL = f"""
SELECT as_of, code, last_date, close, cloud1, cloud2 FROM ({screen_flags_sql(_RUN_DAYS)}) WHERE matched AND {IS_LISTED}
"""

SCREEN_DIGEST = f"SELECT * EXCLUDE (run_ts) FROM ({build_digests_sql('SELECT * FROM screen_runs', SCREEN_BACKFILL)})"

_POINT_IN_TIME_BARS = f"""
SELECT screen_run_id, code, trade_date, {FINITE_VALUES}
FROM screen_runs JOIN bars ON trade_date BETWEEN as_of - 121 AND as_of AND fetched_at <= run_ts
QUALIFY row_number() OVER (PARTITION BY screen_run_id, code, trade_date ORDER BY fetched_at DESC) = 1
"""

SCREEN_POINT_IN_TIME = f"""
WITH past AS (
    SELECT screen_run_id, code, matched, close
    FROM ({build_screen_results_sql(with_indicators(_POINT_IN_TIME_BARS, "screen_run_id, code"), "screen_run_id, code")})
    WHERE matched AND {IS_LISTED}
), present AS (
    SELECT screen_run_id, code, true AS matched, close FROM screen_runs JOIN ({SCREEN_BACKFILL}) USING (as_of)
)
SELECT screen_run_id, code, past.matched IS NOT NULL AS matched_then, present.matched IS NOT NULL AS matched_now,
       past.close AS close_then, present.close AS close_now
FROM past FULL JOIN present USING (screen_run_id, code)
"""

SCREEN_FUNNEL = f"""
WITH steps AS (
    SELECT as_of, code,
           [enough_history, quiet, spiked, recent_cross, bearish, below_cloud, false].list_position(false) - 1 AS passed
    FROM ({screen_flags_sql(_RUN_DAYS)})
)
SELECT as_of, market, count(*) AS n_listed, count(*) FILTER (passed >= 1) AS n_history,
       count(*) FILTER (passed >= 2) AS n_quiet, count(*) FILTER (passed >= 3) AS n_spiked,
       count(*) FILTER (passed >= 4) AS n_cross, count(*) FILTER (passed >= 5) AS n_bearish,
       count(*) FILTER (passed = 6) AS n_matched
FROM (SELECT *, unnest((SELECT list(as_of) FROM ({_RUN_DAYS}))) AS as_of FROM ({MEMBERS}))
LEFT JOIN steps USING (as_of, code)
GROUP BY as_of, market
"""

SCREEN_FORWARD_RETURNS = f"""
WITH numbered AS (
    SELECT code, trade_date, close, row_number() OVER (PARTITION BY code ORDER BY trade_date) AS bar_no
    FROM ({ALL_BARS})
), entries AS (
    SELECT as_of, m.code, m.close, bar_no, unnest([5, 20, 60]) AS horizon
    FROM ({SCREEN_BACKFILL}) m JOIN numbered n ON n.code = m.code AND n.trade_date = m.last_date
)
SELECT as_of, horizon, count(*) AS n_matches, count(later.close) AS n_measured,
       count(*) FILTER (later.close > e.close) AS n_gains,
       avg(later.close / e.close) AS mean_ratio, median(later.close / e.close) AS median_ratio
FROM entries e LEFT JOIN (SELECT * FROM numbered WHERE close > 0) later
  ON later.code = e.code AND later.bar_no = if(e.close > 0, e.bar_no + horizon, NULL)
GROUP BY as_of, horizon
"""

SCREEN_MATCH_STREAKS = f"""
WITH days AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS day_before, lead(as_of) OVER (ORDER BY as_of) AS day_after
    FROM ({_RUN_DAYS})
), starts AS (
    SELECT *, (lag(as_of) OVER (PARTITION BY code ORDER BY as_of) = day_before) IS NOT TRUE AS entered
    FROM ({SCREEN_BACKFILL}) JOIN days USING (as_of)
), streaks AS (
    SELECT *, max(as_of) FILTER (entered) OVER (PARTITION BY code ORDER BY as_of) AS first_as_of FROM starts
)
SELECT code, first_as_of, max(as_of) AS last_as_of, count(*) AS n_dates, first(close ORDER BY as_of) AS entry_close,
       last(day_after ORDER BY as_of) AS left_on
FROM streaks GROUP BY code, first_as_of
"""

_SWEEP_COLUMNS = "threshold, fast_bars, slow_bars, cross_bars, displacement"
_VARIANTS = [
    (fast, slow, shift)
    for fast, slow in ((3, 10), (5, 20), (10, 40))
    for shift in (25, 26)
]
_VARIANT_INDICATORS = " UNION ALL ".join(
    f"""SELECT *, {fast} AS fast_bars, {slow} AS slow_bars, {shift} AS displacement
        FROM ({with_indicators("FROM lookback", "code", fast, slow, shift)})"""
    for fast, slow, shift in _VARIANTS
)

SCREEN_PARAMETER_SWEEP = f"""
WITH lookback AS (SELECT * FROM ({BARS_LOOKBACK_SCAN}) WHERE {IS_LISTED}), grid AS (
    SELECT *, unnest([3, 6, 10]) AS cross_bars
    FROM (SELECT *, unnest([250000, 500000, 1000000, 2000000])::BIGINT AS threshold
          FROM (VALUES {", ".join(map(str, _VARIANTS))}) variants(fast_bars, slow_bars, displacement))
), trials AS (
    SELECT * FROM ({_VARIANT_INDICATORS}) JOIN grid USING (fast_bars, slow_bars, displacement)
), matches AS (
    SELECT * FROM ({build_screen_results_sql("FROM trials", f"code, {_SWEEP_COLUMNS}", "threshold", "cross_bars")}) WHERE matched
)
SELECT {_SWEEP_COLUMNS}, count(code) AS n_codes,
       count(*) FILTER (code IN (SELECT code FROM matches WHERE [{_SWEEP_COLUMNS}] = [1000000, 5, 20, 6, 25]))
           AS n_also_default
FROM grid LEFT JOIN matches USING ({_SWEEP_COLUMNS})
GROUP BY {_SWEEP_COLUMNS}
"""
