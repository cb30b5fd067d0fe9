"""DuckDB reference queries for `feed`, over views named after the input tables."""

from kumopost.rules import DEFAULT_ALERT_AS_OF, DEFAULT_AS_OF

FINITE_VALUES = """
    if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close, volume
"""

ALL_BARS = f"""
SELECT code, trade_date, {FINITE_VALUES}, fetched_at
FROM bars
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at DESC) = 1
"""

BARS_LOOKBACK_SCAN = f"""
SELECT * FROM ({ALL_BARS}) WHERE trade_date BETWEEN DATE '{DEFAULT_AS_OF}' - 121 AND DATE '{DEFAULT_AS_OF}'
"""

UNIVERSE = "SELECT market, code, name FROM listings WHERE market IN ('KOSPI', 'KOSDAQ')"

MEMBERS = f"SELECT DISTINCT market, code FROM ({UNIVERSE})"

LISTING_SCAN = "SELECT code, name FROM listings WHERE market = 'KOSPI'"

MARKET_UNIVERSE = (
    f"SELECT *, count(*) OVER (PARTITION BY code) AS n_listings FROM ({UNIVERSE})"
)

CURRENT_BARS = f"""
SELECT *
FROM ({ALL_BARS})
JOIN (SELECT code, trade_date, count(DISTINCT fetched_at) AS n_versions FROM bars GROUP BY ALL) USING (code, trade_date)
"""

_DOWNLOADS = r"""
WITH files AS (
    SELECT code, file_id, fetched_at,
           regexp_replace(body, '^\x{FEFF}', '') AS text,
           [line FOR line IN regexp_split_to_array(text, '\r?\n') IF line != ''] AS lines,
           string_split(lines[1], ',') AS header
    FROM bar_files
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, file_id DESC) = 1
), data_lines AS (
    SELECT code, fetched_at, len(fields) = len(header) AS complete,
           fields[list_position(header, 'Date')] AS day, fields[list_position(header, 'High')] AS high,
           fields[list_position(header, 'Low')] AS low, fields[list_position(header, 'Close')] AS close,
           fields[list_position(header, 'Volume')] AS volume
    FROM (SELECT code, fetched_at, header, string_split(unnest(lines[2:]), ',') AS fields FROM files)
), faults AS (
    SELECT code,
           NOT bool_and(complete AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
                        AND try_cast(day AS DATE) IS NOT NULL
                        AND regexp_full_match(high || ',' || low || ',' || close || ',', '((\d+(\.\d+)?|NaN)?,){3}')
                        AND regexp_full_match(volume, '\d{0,18}|NaN')) AS bad_row,
           count(DISTINCT day) < count(*) AS repeated_date
    FROM data_lines GROUP BY code
), verdicts AS (
    SELECT code, file_id,
           CASE WHEN header IS NULL THEN 'empty'
                WHEN list_sort([name FOR name IN header IF name IN ('Date', 'High', 'Low', 'Close', 'Volume')])
                     != ['Close', 'Date', 'High', 'Low', 'Volume'] THEN 'missing_column'
                WHEN bad_row THEN 'bad_row'
                WHEN repeated_date THEN 'repeated_date' END AS reason
    FROM files LEFT JOIN faults USING (code)
)
"""

SYMBOL_QUARANTINE = f"{_DOWNLOADS} SELECT * FROM verdicts WHERE reason IS NOT NULL"

BAR_FILE_INGEST = f"""
{_DOWNLOADS}
SELECT code, trade_date, {FINITE_VALUES}, fetched_at
FROM (
    SELECT code, try_cast(day AS DATE) AS trade_date, try_cast(high AS DOUBLE) AS high, try_cast(low AS DOUBLE) AS low,
           try_cast(close AS DOUBLE) AS close, try_cast(volume AS BIGINT) AS volume, fetched_at
    FROM data_lines JOIN verdicts USING (code) WHERE reason IS NULL
)
"""

BARS_UPSERT = f"""
WITH stored AS ({ALL_BARS}), taken AS (
    SELECT i.*, if(s.code IS NULL, 'inserted', 'updated') AS action
    FROM ({BAR_FILE_INGEST}) i LEFT JOIN stored s ON s.code = i.code AND s.trade_date = i.trade_date
    WHERE s.code IS NULL OR i.fetched_at >= s.fetched_at
          AND (i.high IS DISTINCT FROM s.high OR i.low IS DISTINCT FROM s.low
               OR i.close IS DISTINCT FROM s.close OR i.volume IS DISTINCT FROM s.volume)
)
SELECT * FROM taken
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN taken USING (code, trade_date)
"""

BAR_FETCH_LIST = f"""
WITH history AS MATERIALIZED ({BARS_UPSERT}), calendar AS (
    SELECT DISTINCT trade_date FROM history
    WHERE trade_date BETWEEN DATE '{DEFAULT_ALERT_AS_OF}' - 121 AND DATE '{DEFAULT_ALERT_AS_OF}'
), lacking AS (
    SELECT code, min(trade_date) AS start_date, max(trade_date) AS end_date,
           count(*) - count(action) AS n_missing, count(action) AS n_incomplete
    FROM (SELECT DISTINCT code, trade_date FROM ({UNIVERSE}), calendar)
    LEFT JOIN history USING (code, trade_date)
    LEFT JOIN (SELECT code, min(trade_date) AS first_date FROM history GROUP BY code) USING (code)
    WHERE if(action IS NULL, coalesce(trade_date > first_date, true),
             high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL)
    GROUP BY code
)
SELECT lacking.*, coalesce(reason, if(code IN (SELECT code FROM bar_files), 'ok', 'none')) AS last_download
FROM lacking LEFT JOIN ({SYMBOL_QUARANTINE}) USING (code)
"""

DOWNLOAD_RESTATEMENTS = f"""
WITH compared AS (
    SELECT code, count(*) AS n_common, count(*) FILTER (i.close IS DISTINCT FROM s.close) AS n_closes,
           count(*) FILTER (i.volume IS DISTINCT FROM s.volume) AS n_volumes,
           list({{'day': trade_date, 'ratio': s.close / i.close}}) FILTER (s.close > 0 AND i.close > 0) AS days
    FROM ({ALL_BARS}) s JOIN ({BAR_FILE_INGEST}) i USING (code, trade_date) GROUP BY code
), typical AS (
    SELECT *, list_median([d.ratio FOR d IN days IF abs(d.ratio - 1) > 0.1]) AS middle FROM compared
), agreeing AS (
    SELECT *, [d.day FOR d IN days IF abs(d.ratio - middle) <= 0.05 * middle] AS shown FROM typical
)
SELECT code, n_common, n_closes, n_volumes,
       if(len(shown) >= 3 AND 5 * len(shown) >= 4 * len([d FOR d IN days IF d.day <= list_max(shown)]),
          'split', 'correction') AS kind,
       if(kind = 'split', middle, NULL) AS factor, if(kind = 'split', list_max(shown), NULL) AS split_through
FROM agreeing WHERE n_closes > 0 OR n_volumes > 0
"""

SPLIT_ADJUSTED_BARS = f"""
WITH splits AS (SELECT * FROM ({DOWNLOAD_RESTATEMENTS}) WHERE kind = 'split'), incoming AS ({BAR_FILE_INGEST}),
restated AS (
    SELECT code, trade_date, high, low, close, volume::DOUBLE AS volume, false AS rescaled
    FROM incoming SEMI JOIN splits USING (code)
    UNION ALL
    SELECT code, trade_date, high / factor, low / factor, close / factor, volume * factor, true
    FROM ({ALL_BARS}) ANTI JOIN incoming USING (code, trade_date) JOIN splits USING (code)
    WHERE trade_date <= split_through
)
SELECT * FROM restated
UNION ALL
SELECT code, trade_date, high, low, close, volume, false
FROM ({BARS_UPSERT}) ANTI JOIN restated USING (code, trade_date)
"""

BAR_GAPS = """
WITH steps AS (
    SELECT code, trade_date AS since, lead(trade_date) OVER (PARTITION BY code ORDER BY trade_date) AS until
    FROM (SELECT DISTINCT code, trade_date FROM bars)
)
SELECT code, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS n_missing
FROM steps JOIN (SELECT DISTINCT trade_date FROM bars) ON trade_date > since AND trade_date < until
GROUP BY code, since
"""

BAR_FEED_AUDIT = f"""
WITH raw AS (
    SELECT code, trade_date, count(*) AS n, count(DISTINCT fetched_at) AS versions,
           (timezone('UTC', min(fetched_at)) + INTERVAL 9 HOURS)::DATE AS first_seen_on
    FROM bars GROUP BY ALL
)
SELECT trade_date, sum(n)::BIGINT AS n_rows, sum(versions)::BIGINT AS n_versions, count(*) AS n_bars,
       count(*) FILTER (versions > 1) AS n_revised,
       count(*) FILTER (first_seen_on > trade_date) AS n_late,
       count(*) FILTER (high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS n_incomplete,
       count(*) FILTER (volume = 0) AS n_halted,
       count(*) FILTER (high IS NOT NULL AND low IS NOT NULL AND volume IS DISTINCT FROM 0
                        AND (close < low OR close > high)) AS n_inconsistent
FROM ({ALL_BARS}) JOIN raw USING (code, trade_date)
GROUP BY trade_date
"""
