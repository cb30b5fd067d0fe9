"""DuckDB SQL reference queries for the `pages` jobs."""

from kumopost.plans.ledger_sql import SITE
from kumopost.plans.markup_sql import page_extraction_ctes, current_pages_sql, trimmed

_EXTRACTION_CTES = page_extraction_ctes()

CURRENT_PAGES = current_pages_sql()

PAGE_QUARANTINE = f"""{_EXTRACTION_CTES}
SELECT url, status, fetched_at,
       CASE WHEN {trimmed("html")} = '' THEN 'empty'
            WHEN NOT regexp_matches(html, '<[A-Za-z]') THEN 'not_html'
            WHEN status = 206 OR html ILIKE '%<html%' AND html NOT ILIKE '%</html%' THEN 'cut_off' END AS reason,
       (SELECT count(*) FROM requests LEFT JOIN links USING (request_id)
        WHERE served.url IN (index_url, links.url)) AS n_requests
FROM served WHERE reason IS NOT NULL
"""

EXTRACT_ANCHORS = f"{_EXTRACTION_CTES} SELECT * FROM anchors"

RESOLVE_LINKS = f"""{_EXTRACTION_CTES}
SELECT *, CASE WHEN target IN (SELECT url FROM served) THEN 'ok'
               WHEN target IN (SELECT url FROM snapshots) THEN 'failed' ELSE 'unfetched' END AS target_state
FROM (SELECT url, pos, if(href LIKE 'http%', href, {SITE} || href) AS target FROM anchors WHERE href != '')
"""

EXTRACT_ARTICLES = f"{_EXTRACTION_CTES} SELECT * FROM articles"

EXTRACT_BOLD_BLOCKS = (
    f"{_EXTRACTION_CTES} SELECT url, block_pos, text, inner_html FROM blocks"
)

SPLIT_SEGMENTS = (
    f"{_EXTRACTION_CTES} SELECT url, block_pos, seg_pos, text FROM segments"
)

CLASSIFY_SEGMENTS = f"{_EXTRACTION_CTES} SELECT * FROM segments"

EXTRACT_ANSWERS = f"{_EXTRACTION_CTES} SELECT url, block_pos, seg_pos, answer FROM segments WHERE answer != ''"

PAIR_TITLES_ANSWERS = f"{_EXTRACTION_CTES} SELECT * FROM pairs"

PAGE_VERSIONS = """
WITH changes AS (
    SELECT url, fetched_at, html IS DISTINCT FROM lag(html) OVER (PARTITION BY url ORDER BY fetched_at) AS changed
    FROM (SELECT DISTINCT url, fetched_at, coalesce(html, '') AS html FROM snapshots WHERE status BETWEEN 200 AND 299)
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY fetched_at))::INT AS version_no FROM changes
)
SELECT url, version_no, min(fetched_at) AS valid_from, max(fetched_at) AS last_seen_at,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to, count(*) AS n_fetches
FROM numbered GROUP BY url, version_no
"""

FETCH_OUTAGES = """
WITH fetches AS (
    SELECT *, min(fetched_at) FILTER (ok) OVER (PARTITION BY url ORDER BY fetched_at DESC) AS recovered_at
    FROM (SELECT DISTINCT url, fetched_at, coalesce(status BETWEEN 200 AND 299, false) AS ok FROM snapshots)
), outages AS (
    SELECT url, min(fetched_at) AS started_at, recovered_at, count(*) AS n_failures
    FROM fetches WHERE NOT ok GROUP BY url, recovered_at
)
SELECT *, (SELECT count(*) FROM requests
           WHERE index_url = url AND requested_at >= started_at
                 AND (recovered_at IS NULL OR requested_at < recovered_at)) AS n_requests
FROM outages
"""
