"""Learn each site's title, body and answer selectors from its own pages.

Labels are derived from each page. Answers are the lines that the segment classifier predicts as an
answer directly after a quiz title. The title is the element that repeats most of the page's `title`.
The body is the smallest element containing both an answer and most of the non-link text. Pages with
the same body and answer markup share a layout, and selectors are scored by their precision within
each layout. This handles site redesigns, even those that reuse an old tag for a different role.
"""

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.markup import LINE_BREAK
from kumopost.functions.text import literal
from kumopost.functions.web import extract_origin
from kumopost.models.segments import with_predicted_kind
from kumopost.operators.joins import skew_join
from kumopost.operators.rows import posexplode_array

_PAGE_WINDOW = "OVER (PARTITION BY url)"
_DEFAULT_TAGS = {"title": "title", "body": "body", "answer": "strong"}


def _text(element: str) -> str:
    """Build a SQL expression that extracts an element's text from the page text."""
    return f"replace(string(substring(text, {element}.start + 1, {element}.size)), {literal(LINE_BREAK)}, '')"


def _explode_page_elements(outlines: DataFrame) -> DataFrame:
    """Return one row per page element, with an `is_title` flag and without its text."""
    is_title = f"""e.size BETWEEN title.size DIV 2 + 1 AND title.size AND (e.pos > title.end OR e.end < title.pos)
                   AND e.selectors[0] != 'a' AND contains({_text("title")}, {_text("e")})"""
    flagged_expr = f"transform(elements, e -> struct(e AS element, ({is_title}) IS TRUE AS is_title))"
    with_title = outlines.selectExpr(
        "*", "get(filter(elements, e -> e.selectors[0] = 'title'), 0) AS title"
    )
    flagged_pages = with_title.selectExpr(
        "url", "fetched_at", f"{flagged_expr} AS marked"
    )
    return posexplode_array(flagged_pages, "marked", "url", "fetched_at").selectExpr(
        "url",
        f"{extract_origin('url')} AS site",
        "fetched_at",
        "item.element.*",
        "item.is_title",
    )


def _find_answer_elements(
    outlines: DataFrame, elements: DataFrame, model: NaiveBayesModel
) -> DataFrame:
    """Return the `url` and `pos` of the innermost element containing each answer line that follows a quiz title.

    The page headline is excluded: it resembles a quiz title, but is followed by a byline or a counter.
    """
    lines = posexplode_array(outlines, "lines", "url").selectExpr(
        "url", "pos AS line_no", "item.holder", "item.text"
    )
    headlines = elements.filter("is_title").selectExpr(
        "url", "pos AS holder", "'headline' AS kind"
    )
    return (
        with_predicted_kind(model, lines)
        .join(headlines, ["url", "holder"], "left")
        .selectExpr(
            "*",
            "lag(nvl(kind, predicted)) OVER (PARTITION BY url ORDER BY line_no) AS previous",
        )
        .filter("previous = 'title' AND predicted = 'answer'")
        .selectExpr("url", "holder AS pos", "true AS holds_answer")
        .distinct()
    )


def label_element_roles(outlines: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Label every element with `is_title`, `is_body`, `is_answer` and its page's `layout`.

    A layout is formatted like a CSS rule: the body's selector followed by that of its first answer. It is null
    if the page has no answer.
    """
    contains_article = (
        "pos < first_answer AND first_answer < end AND 2 * size > n_prose"
    )
    elements = _explode_page_elements(outlines)
    return (
        elements.join(
            _find_answer_elements(outlines, elements, model), ["url", "pos"], "left"
        )
        .selectExpr(
            "*", "selectors[0] AS tag", "nvl(get(selectors, 2), selectors[0]) AS name"
        )
        .selectExpr(
            "*",
            f"min(IF(holds_answer, pos, NULL)) {_PAGE_WINDOW} AS first_answer",
            f"min_by(name, IF(holds_answer, pos, NULL)) {_PAGE_WINDOW} AS answer_name",
            f"max(IF(tag = 'body', size, 0)) {_PAGE_WINDOW} - sum(IF(tag = 'a', size, 0)) {_PAGE_WINDOW} AS n_prose",
        )
        .selectExpr(
            "*",
            f"max(IF({contains_article}, struct(pos, end, name), NULL)) {_PAGE_WINDOW} AS body",
        )
        .selectExpr(
            "* EXCEPT (holds_answer, name, first_answer, answer_name, n_prose, body)",
            "pos <=> body.pos AS is_body",
            "(holds_answer AND pos < body.end) IS TRUE AS is_answer",
            "concat(body.name, ' ', answer_name) AS layout",
        )
    )


def learn_selectors(
    elements: DataFrame, min_precision: float = 0.5, min_pages: int = 2
) -> DataFrame:
    """Return the selectors per `site`, `layout` and `role` whose precision on matched pages exceeds `min_precision`.

    Each must be correct on at least `min_pages` pages. A title or body selector is correct if its first match is that
    element; an answer selector if any match contains an answer. Only an element's most specific selectors count as hits.
    """
    hit_aggs = (
        "min_by(is_title AND specific, pos) AS title",
        "min_by(is_body AND specific, pos) AS body",
        "bool_or(is_answer AND specific) AS answer",
    )
    metric_aggs = (
        "count_if(hit) AS n_pages",
        "count_if(hit) / count(*) AS precision",
        "max(IF(hit, fetched_at, NULL)) AS last_seen_at",
    )
    return (
        elements.filter("layout IS NOT NULL")
        .selectExpr("*", "explode(selectors) AS selector")
        .filter("NOT startswith(selector, '.')")
        .selectExpr("*", "size(selectors) = 1 OR selector != tag AS specific")
        .groupBy("url", "site", "layout", "fetched_at", "selector")
        .agg(*map(F.expr, hit_aggs))
        .unpivot(
            ["site", "layout", "fetched_at", "selector"],
            ["title", "body", "answer"],
            "role",
            "hit",
        )
        .groupBy("site", "layout", "role", "selector")
        .agg(*map(F.expr, metric_aggs))
        .filter((F.col("precision") > min_precision) & (F.col("n_pages") >= min_pages))
    )


def apply_selectors(elements: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return the `pos` of each page's `heading` and `bold` body blocks, using its layout's best matching selectors.

    Pages without a learned layout use all selectors for their site. The default `title`, `body` and
    `strong` tags rank last, so they act as fallbacks when no learned selector matches.
    """
    layouts = (
        selectors.select("site", "layout")
        .distinct()
        .withColumn("scope", F.col("layout"))
    )
    scored = selectors.selectExpr(
        "*", "explode(array(layout, '')) AS scope", "precision * n_pages AS rank"
    )
    ranks = (
        scored.groupBy("site", "scope", "selector")
        .pivot("role", list(_DEFAULT_TAGS))
        .max("rank")
    )
    scoped = skew_join(elements, layouts, ["site", "layout"], "left").fillna(
        {"scope": ""}
    )
    fallback_ranks = {
        role: F.expr(f"nvl({role}, IF(selector = '{tag}', 0, NULL))")
        for role, tag in _DEFAULT_TAGS.items()
    }

    def best_match_expr(role: str) -> str:
        return f"max_by(struct(pos, end), IF({role} IS NULL, NULL, struct({role}, -pos))) {_PAGE_WINDOW}"

    return (
        skew_join(
            scoped.selectExpr("*", "explode(selectors) AS selector"),
            ranks,
            ["site", "scope", "selector"],
            "left",
        )
        .withColumns(fallback_ranks)
        .dropna(how="all", subset=list(_DEFAULT_TAGS))
        .selectExpr(
            "*",
            f"{best_match_expr('title')} AS heading",
            f"{best_match_expr('body')} AS container",
        )
        .filter(
            "answer IS NOT NULL AND pos > container.pos AND pos < container.end AND (answer > 0 OR scope = '')"
        )
        .groupBy("url", "fetched_at", F.col("heading.pos").alias("heading"))
        .agg(F.expr("sort_array(collect_set(pos)) AS bold"))
    )
