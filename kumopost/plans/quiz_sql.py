"""DuckDB SQL reference queries for the quiz job and its intermediate stages."""

from kumopost.plans.ledger_sql import LEDGER_UPSERT
from kumopost.plans.markup_sql import DATED_REQUESTS, page_extraction_ctes
from kumopost.rules import DEFAULT_RUN_DATE

_READING = page_extraction_ctes()

RESOLVE_REQUEST_DATES = (
    f"SELECT request_id, target_date, date_label, date_invalid FROM ({DATED_REQUESTS})"
)

ANCHOR_KEYWORD_FILTER = (
    f"{_READING} SELECT DISTINCT index_url, date_label, pos, text, href FROM candidates"
)

FIRST_MATCHING_LINK = f"{_READING} SELECT * FROM links"

UNPROCESSED_ANTI_JOIN = f"{_READING} SELECT * FROM links ANTI JOIN ledger USING (url)"

REQUEST_ARTICLES = f"{_READING} SELECT request_id, url, date_label, fetched_at, title, body_text FROM messages"

ANSWER_DIGEST = (
    f"{_READING} SELECT request_id, url, date_label, n_pairs, content FROM messages"
)

QUIZ_DIGEST = f"""{_READING}
SELECT url, request_id, date_label, title, n_pairs, content, message_id
FROM messages ANTI JOIN ledger USING (url)
QUALIFY request_id = min(request_id) OVER (PARTITION BY url)
"""

OUTBOX_SINK = f"""
SELECT 0::BIGINT AS run_id, message_id, 'quiz' AS job, url AS msg_key, date_label,
       json_object('content', content)::VARCHAR AS payload
FROM ({QUIZ_DIGEST})
"""

_BY_THE_DAYS_END = f"fetched_at <= TIMESTAMPTZ '{DEFAULT_RUN_DATE} 23:59:59.999999+09'"

QUIZ_DAILY_RUN = f"""{page_extraction_ctes(_BY_THE_DAYS_END)}, outcomes AS (
    SELECT request_id, date_label, url,
           CASE WHEN index_url NOT IN (SELECT url FROM served) THEN 'no_search_page'
                WHEN url IS NULL THEN 'no_link'
                WHEN url NOT IN (SELECT url FROM served) THEN 'no_article'
                WHEN url IN (SELECT url FROM ({LEDGER_UPSERT})) THEN 'already_processed'
                WHEN request_id > min(request_id) OVER (PARTITION BY url) THEN 'duplicate'
                ELSE 'offered' END AS outcome
    FROM dated LEFT JOIN links USING (request_id, date_label) WHERE run_date = DATE '{DEFAULT_RUN_DATE}'
)
SELECT * FROM outcomes
LEFT JOIN (SELECT request_id, 'offered' AS outcome, n_pairs, content FROM messages) USING (request_id, outcome)
"""
