"""DuckDB common table expressions (CTEs) that parse page HTML and build quiz messages.

Named entity support is limited to HTML 4 entities and `&apos;`. All entities require a trailing semicolon.
"""

from html.entities import name2codepoint

from kumopost.functions.markup import VOID_TAGS
from kumopost.functions.text import WHITE_SPACE

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*"""
_ATTRIBUTE = r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|''([^'']*)''|(\S*)))?"""
_TAG = rf"<(/?[a-zA-Z][^\s/>]*)({_ATTRIBUTES})>"
_RAW_TEXT = "|".join(
    rf"<{tag}(?:[\s/]{_ATTRIBUTES})?>.*?(?:</{tag}(?:[\s/][^>]*)?>|$)"
    for tag in ("script", "style")
)
_HTML_TOKEN = rf"(?is){_RAW_TEXT}|{_TAG}|<!--(?:-?>|.*?(?:--!?>|$))|<[a-z].*|<[!?/][^>]*>?|[^<]+|<"
_ENTITIES = {
    f"&{name};": code for name, code in (name2codepoint | {"apos": 39}).items()
}
# Unicode reserves this code point for internal use, so it can serve as a line break sentinel.
_BREAK_SENTINEL = "chr(1114111)"


def trimmed(text: str) -> str:
    """Return a SQL expression that strips leading and trailing Unicode whitespace."""
    return f"trim({text}, '{WHITE_SPACE}')"


def _decode_entities(text: str) -> str:
    code_point = f"if(part LIKE '&#%;', try_cast('0' || part[3:-2] AS INT), (MAP {_ENTITIES})[part])"
    parts = rf"regexp_extract_all({text}, '&#?\w+;|[^&]+|&')"
    return f"array_to_string([coalesce(try(chr({code_point})), part) FOR part IN {parts}] || [''], '')"


def _extract_attribute(name: str) -> str:
    name_predicate = f"lower(regexp_extract(found, '{_ATTRIBUTE}', 1)) = '{name}'"
    first_match = f"[found FOR found IN regexp_extract_all(attributes, '{_ATTRIBUTE}') IF {name_predicate}][1]"
    return rf"regexp_replace({first_match}, '{_ATTRIBUTE}', '\2\3\4')"


def _contains_answer_marker(text: str) -> str:
    return f"(contains({text}, '정답 -') OR contains({text}, '정답:'))"


# `nesting` scans each page's tokens with a stack of open elements, innermost first. Element 0 is the document root.
_ELEMENTS = rf"""
pieces AS MATERIALIZED (
    SELECT url, pos, source, lower(regexp_extract(source, '^{_TAG}$', 1)) AS tag,
           regexp_extract(source, '^{_TAG}$', 2) AS attributes,
           CASE WHEN source LIKE '<_%' THEN '' WHEN source LIKE '%&%' THEN {_decode_entities("source")} ELSE source END AS text
    FROM (SELECT url, unnest(sources) AS source, generate_subscripts(sources, 1) AS pos
          FROM (SELECT url, regexp_extract_all(html, '{_HTML_TOKEN}') AS sources FROM served))
), nesting(url, pos, ahead, open_tags, open_elements) AS (
    SELECT url, 0::BIGINT, list(tag ORDER BY pos), []::VARCHAR[], [0::BIGINT] FROM pieces GROUP BY url
    UNION ALL
    SELECT url, pos + 1, ahead[2:], if(opens, [tag], []) || open_tags[n_closed + 1:],
           if(opens, [pos + 1], []) || open_elements[n_closed + 1:]
    FROM (SELECT *, ahead[1] AS tag, tag >= 'a' AND tag NOT IN {tuple(sorted(VOID_TAGS))} AS opens,
                 if(tag LIKE '/%', coalesce(list_position(open_tags, tag[2:]), 0), 0) AS n_closed
          FROM nesting WHERE len(ahead) > 0)
), inside AS (
    SELECT * FROM (SELECT url, pos, unnest(open_elements) AS element FROM nesting) WHERE element != pos
), contents AS (
    SELECT url, element AS pos, string_agg(text, '' ORDER BY inside.pos) AS whole_text,
           string_agg(source, '' ORDER BY inside.pos) AS markup, bool_or(tag NOT LIKE '/%') AS filled,
           string_split(string_agg(if(tag = 'br' AND regexp_full_match(attributes, '[\s/=]*'), {_BREAK_SENTINEL}, text), ''
                                   ORDER BY inside.pos), {_BREAK_SENTINEL}) AS lines
    FROM inside JOIN pieces USING (url, pos) GROUP BY url, element
), elements AS MATERIALIZED (
    SELECT url, pos, tag, href, lines, coalesce(filled, false) AS filled, coalesce(markup, '') AS inner_html,
           {trimmed("coalesce(whole_text, '')")} AS text,
           [tag] || ['.' || word FOR word IN regexp_extract_all(coalesce(classes, ''), '\S+')] AS selectors
    FROM (SELECT url, pos, tag, {_extract_attribute("class")} AS classes, {_extract_attribute("href")} AS href
          FROM pieces WHERE tag >= 'a'
          UNION ALL SELECT url, 0, '', NULL, NULL FROM served)
    LEFT JOIN contents USING (url, pos)
), anchors AS (
    SELECT url, (row_number() OVER (PARTITION BY url ORDER BY elements.pos) - 1)::INT AS pos, text,
           if(href LIKE '%&%', {_decode_entities("href")}, href) AS href
    FROM elements WHERE tag = 'a'
)"""

_ESCAPED_LINE = "line.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace(chr(160), '&nbsp;')"

_ARTICLES = rf"""
firsts AS (
    SELECT url, coalesce(min_by(text, pos) FILTER (is_heading), '') AS heading,
           coalesce(min_by(text, pos) FILTER (tag = 'title'), '') AS page_title,
           NOT coalesce(min_by(filled, pos) FILTER (is_container), false) AS body_fallback,
           if(body_fallback, coalesce(min(pos) FILTER (tag = 'body'), 0), min(pos) FILTER (is_container)) AS body
    FROM (SELECT *, selectors && ['h1', '.title', '.article-title', '.headline'] AS is_heading,
                 selectors && ['article', '.article-content', '.content', '.article-body', '.text'] AS is_container
          FROM elements)
    GROUP BY url
), articles AS (
    SELECT url, if(heading = '', page_title, heading) AS title, heading = '' AS title_fallback, body_fallback,
           text AS body_text, inner_html AS body_html
    FROM firsts JOIN elements USING (url) WHERE pos = body
), blocks AS (
    SELECT url, (row_number() OVER (PARTITION BY url ORDER BY pos) - 1)::INT AS block_pos, text, inner_html,
           if({_contains_answer_marker("text")}, [{trimmed(_ESCAPED_LINE)} FOR line IN lines], [text]) AS parts
    FROM elements JOIN inside USING (url, pos) JOIN firsts USING (url) WHERE tag = 'strong' AND element = body
), segments AS (
    SELECT *, CASE WHEN {_contains_answer_marker("text")} THEN 'answer'
                   WHEN length(regexp_replace(text, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) > 2
                        AND NOT regexp_matches(text, '정답|별콩|■|zq뉴스') THEN 'title'
                   ELSE 'noise' END AS kind,
           if(kind = 'answer', {trimmed(f"regexp_replace(text, '정답[{WHITE_SPACE}]*[-:][{WHITE_SPACE}]*', '')")}, NULL)
               AS answer
    FROM (SELECT url, block_pos, (generate_subscripts(parts, 1) - 1)::INT AS seg_pos, unnest(parts) AS text FROM blocks)
), pairs AS (
    SELECT url, (row_number() OVER (PARTITION BY url ORDER BY block_pos, seg_pos))::INT AS ordinal, title, answer
    FROM (SELECT *, lag(if(kind = 'title', text, NULL)) OVER (PARTITION BY url ORDER BY block_pos, seg_pos) AS title
          FROM segments WHERE kind = 'title' OR answer != '')
    WHERE kind = 'answer' AND title IS NOT NULL
)"""

DATED_REQUESTS = r"""
SELECT *, coalesce(asked, run_date) AS target_date,
       month(target_date) || '월 ' || day(target_date) || '일' AS date_label,
       coalesce(date_arg, '') != '' AND asked IS NULL AS date_invalid
FROM (
    SELECT *, regexp_full_match(date_arg, '\d{4}-\d\d-\d\d') AND date_arg >= '0001' AS well_formed,
           if(well_formed, try_cast(date_arg AS DATE), NULL) AS asked
    FROM requests
)
"""

# The message template matches the text sent to subscribers.
_MESSAGES = rf"""
dated AS ({DATED_REQUESTS}), candidates AS (
    SELECT dated.*, pos, text, href FROM dated JOIN anchors ON url = index_url
    WHERE href != '' AND contains(text, '별콩 행운퀴즈 정답') AND contains(text, date_label)
), links AS (
    SELECT request_id, date_label, pos, if(href LIKE 'http%', href, base_url || href) AS url
    FROM candidates QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pos) = 1
), answer_lists AS (
    SELECT url, count(*) AS n_listed,
           string_agg('**' || ordinal || '. ' || title || E'**\n└ ' || answer || E'\n\n', '' ORDER BY ordinal) AS answers
    FROM pairs GROUP BY url
), messages AS (
    SELECT request_id, url, date_label, fetched_at, title, body_text, coalesce(n_listed, 0) AS n_pairs,
           '🎯 **' || title || E'**\n🔗 ' || url || E'\n\n📅 **' || date_label || E' 별콩 행운퀴즈 정답**\n\n'
           || coalesce(answers, E'❌ 정답을 찾을 수 없습니다.\n') AS content, sha256('quiz:' || url) AS message_id
    FROM links JOIN served USING (url) JOIN articles USING (url) LEFT JOIN answer_lists USING (url)
)"""


def current_pages_sql(condition: str = "true") -> str:
    """Build a query for each URL's latest fetch matching `condition`, omitting URLs where that fetch failed."""
    return f"""
SELECT url, coalesce(html, '') AS html, status, fetched_at
FROM snapshots WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1 AND status BETWEEN 200 AND 299
"""


def page_extraction_ctes(condition: str = "true") -> str:
    """Build a `WITH` clause defining the `served` pages and all derived CTEs, from `anchors` to `messages`."""
    return f"WITH RECURSIVE served AS ({current_pages_sql(condition)}), {_ELEMENTS}, {_ARTICLES}, {_MESSAGES}"
