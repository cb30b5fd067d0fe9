"""DuckDB SQL reference queries for the `ledger` jobs that do not require a strict JSON parser."""

from kumopost.plans.backtest_sql import SCREEN_DIGEST

ATTEMPTS = """
SELECT *, job = 'screen' AND status = 204 OR job = 'quiz' AND status BETWEEN 200 AND 299 AS accepted
FROM (SELECT DISTINCT * FROM outbox_log) LEFT JOIN (SELECT DISTINCT * FROM receipts) USING (run_id, message_id)
"""

SITE = "array_to_string(string_split(url, '/')[:3], '/')"

DELIVERY_ACKS = f"""
SELECT run_id, message_id, job, msg_key, date_label, min(attempted_at) FILTER (accepted) AS delivered_at,
       count(*) AS n_attempts
FROM ({ATTEMPTS}) GROUP BY ALL HAVING bool_or(accepted)
"""

_DELIVERIES = f"SELECT *, msg_key AS url FROM ({DELIVERY_ACKS}) WHERE job = 'quiz'"

LEDGER_UPSERT = f"""
SELECT url, date_label, processed_at,
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY url) THEN 'updated' ELSE 'inserted' END
           AS action
FROM (
    SELECT *, true AS stored FROM ledger
    UNION ALL BY NAME
    SELECT url, date_label, delivered_at AS processed_at, false AS stored, run_id, message_id FROM ({_DELIVERIES})
)
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY processed_at DESC NULLS LAST, stored DESC, run_id DESC, message_id DESC
) = 1
"""

LEDGER_EXPORT = rf"""
WITH members AS (
    SELECT *, {SITE} AS site,
           '  ' || to_json(url) || E': {{\n    "date": ' || coalesce(to_json(date_label), 'null')
           || E',\n    "timestamp": '
           || coalesce(strftime(timezone('UTC', processed_at), '"%Y-%m-%dT%H:%M:%S.%gZ"'), 'null')
           || E'\n  }}' AS member
    FROM ledger
)
SELECT site, count(*) AS n_entries,
       E'{{\n' || string_agg(member, E',\n' ORDER BY processed_at NULLS FIRST, url) || E'\n}}' AS body
FROM members GROUP BY site
"""

UNDELIVERED_MESSAGES = f"""
SELECT msg_key AS url, count(DISTINCT (run_id, message_id)) AS n_offers, count(attempted_at) AS n_attempts,
       min(offered_at) AS first_offered_at, max(offered_at) AS last_offered_at,
       first(status ORDER BY attempted_at DESC NULLS LAST, status DESC NULLS LAST) AS last_status
FROM ({ATTEMPTS})
WHERE job = 'quiz' AND msg_key NOT IN (SELECT url FROM ledger)
GROUP BY msg_key HAVING count(*) FILTER (accepted) = 0
"""

LEDGER_RECONCILIATION = f"""
SELECT url, bool_or(stored) AS in_ledger, count(*) FILTER (NOT stored) AS n_deliveries,
       CASE WHEN NOT in_ledger THEN 'unrecorded' WHEN n_deliveries = 0 THEN 'unconfirmed' ELSE 'resent' END AS finding
FROM (SELECT url, true AS stored FROM ledger UNION ALL SELECT url, false FROM ({_DELIVERIES}))
GROUP BY url HAVING NOT in_ledger OR n_deliveries != 1
"""

MISSED_SCREEN_ALERTS = f"""
SELECT *, if(n_offers > 0, 'not_delivered', if(n_runs > 0, 'not_offered', 'not_run')) AS finding
FROM (
    SELECT trade_date, (SELECT count(*) FROM screen_runs WHERE as_of = trade_date) AS n_runs,
           (SELECT count(DISTINCT (run_id, message_id)) FROM outbox_log
            WHERE job = 'screen' AND msg_key = trade_date::VARCHAR) AS n_offers
    FROM (SELECT DISTINCT trade_date FROM bars WHERE trade_date >= (SELECT min(as_of) FROM screen_runs))
    WHERE trade_date::VARCHAR NOT IN (SELECT msg_key FROM ({DELIVERY_ACKS}) WHERE job = 'screen')
)
"""

SCREEN_ALERT_DELIVERY = f"""
WITH attempts AS (
    SELECT *, (SELECT first(screen_run_id ORDER BY run_ts DESC, screen_run_id DESC) FROM screen_runs
               WHERE as_of::VARCHAR = msg_key AND run_ts <= offered_at) AS screen_run_id
    FROM ({ATTEMPTS}) WHERE job = 'screen'
)
SELECT screen_run_id, as_of, n_matches,
       CASE WHEN bool_or(accepted) THEN 'delivered' WHEN count(attempted_at) > 0 THEN 'failed'
            WHEN count(run_id) > 0 THEN 'waiting' ELSE 'not_offered' END AS state,
       count(DISTINCT (run_id, message_id)) FILTER (run_id IS NOT NULL) AS n_offers, count(attempted_at) AS n_attempts,
       min(attempted_at) FILTER (accepted) AS delivered_at,
       first(status ORDER BY attempted_at DESC NULLS LAST, status DESC NULLS LAST) AS last_status
FROM ({SCREEN_DIGEST}) LEFT JOIN attempts USING (screen_run_id)
GROUP BY screen_run_id, as_of, n_matches
"""
