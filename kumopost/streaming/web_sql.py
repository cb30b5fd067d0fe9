"""DuckDB reference SQL for the output of the fetch log streams after all input is processed."""

from kumopost.plans.ledger_sql import DELIVERY_ACKS, SITE
from kumopost.plans.markup_sql import page_extraction_ctes

STREAM_PAGE_STORE = """
SELECT url, status, fetched_at, CASE WHEN status BETWEEN 200 AND 299 THEN coalesce(html, '') END AS html
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
"""

STREAM_NEW_ARTICLES = f"""{page_extraction_ctes()}
SELECT request_id, url, date_label, content, message_id
FROM messages JOIN requests USING (request_id) ANTI JOIN ledger USING (url)
WHERE NOT EXISTS (FROM ({DELIVERY_ACKS}) WHERE job = 'quiz' AND msg_key = url AND delivered_at <= requested_at)
"""

STREAM_FETCH_HEALTH = f"""
SELECT {SITE} AS site, timezone('UTC', fetched_at)::DATE AS fetch_day, count(*) AS n_fetches,
       count(*) FILTER (status BETWEEN 200 AND 299) AS n_ok, count(*) FILTER (status IN (403, 429)) AS n_blocked,
       count(*) FILTER (status IS NULL) AS n_unanswered,
       count(*) FILTER (status NOT BETWEEN 200 AND 299 AND status NOT IN (403, 429)) AS n_other
FROM (SELECT DISTINCT url, fetched_at, status FROM snapshots)
GROUP BY ALL
"""
