"""DuckDB reference query for the one `charts` job with an exact result, over views named after the input tables."""

from kumopost.plans.feed_sql import BARS_LOOKBACK_SCAN
from kumopost.plans.screen_sql import STOCK_SCREEN

COMOVING_MATCH_GROUPS = f"""
WITH RECURSIVE codes AS (SELECT DISTINCT code FROM ({STOCK_SCREEN})), moves AS (
    SELECT code, trade_date, close / previous - 1 AS move
    FROM (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY trade_date) AS previous
          FROM ({BARS_LOOKBACK_SCAN}) JOIN codes USING (code))
    WHERE close > 0 AND previous > 0
), links AS (
    SELECT a.code, b.code AS other
    FROM moves a JOIN moves b USING (trade_date)
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move) AND corr(a.move, b.move) >= 0.7
), reach AS (
    SELECT code, code AS other FROM codes
    UNION
    SELECT reach.code, links.other FROM reach JOIN links ON links.code = reach.other
)
SELECT code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY code
"""
