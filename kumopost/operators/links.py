"""Extract anchors, resolve their targets and select the link for each quiz request."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.dates import (
    date_label,
    extract_date_labels,
    to_local_date,
    parse_date,
)
from kumopost.functions.page_parts import ANCHOR_FIELDS, anchor_parts, link_hrefs
from kumopost.functions.web import SUCCEEDED, absolute_url, extract_origin
from kumopost.operators.joins import skew_join
from kumopost.operators.pages import (
    Fetches,
    get_latest_fetches,
    get_pages_for_urls,
    parse_html_to_rows,
    filter_successful_fetches,
    with_parsed_html,
)
from kumopost.operators.rows import posexplode_array
from kumopost.rules import QUIZ_RULES, QuizRules

# 2**14 registers keep the standard error of the HyperLogLog sketches below 1%.
_SKETCH_BITS = 14


def with_target_dates(requests: DataFrame) -> DataFrame:
    """Add `target_date`, `date_label` and `date_invalid`. Missing or invalid dates default to the run date."""
    return requests.selectExpr(
        "*", f"{parse_date('date_arg')} AS asked_date"
    ).selectExpr(
        "* EXCEPT (asked_date)",
        "nvl(asked_date, run_date) AS target_date",
        f"{date_label('nvl(asked_date, run_date)')} AS date_label",
        "(date_arg != '' AND asked_date IS NULL) IS TRUE AS date_invalid",
    )


def anchors(
    pages: DataFrame, keyword: str | None = None, outermost: bool = False
) -> DataFrame:
    """Return one row per anchor, replacing the page's `html` with `pos`, trimmed `text` and `href`.

    With `keyword`, keep only anchors that contain it and have a target; text is never built for the rest.
    `outermost` also skips nested anchors that can't be the first match for a date, as their enclosing anchor matches it.
    """
    return parse_html_to_rows(
        pages,
        ANCHOR_FIELDS,
        partial(anchor_parts, keyword=keyword, outermost=outermost),
    )


def extract_dated_quiz_anchors(
    pages: DataFrame, rules: QuizRules = QUIZ_RULES, outermost: bool = False
) -> DataFrame:
    """Return one row per quiz anchor and `date_label` in its text. `at_boundary` flags labels at a digit boundary.

    Extracting the labels turns the substring match between requests and anchors into an equi-join,
    which avoids a cross join of a popular search page's requests with all of its anchors.
    """
    return (
        anchors(pages, rules.keyword, outermost)
        .selectExpr(
            "*",
            f"array_distinct({extract_date_labels('text', strict=True)}) AS strict_labels",
        )
        .selectExpr(
            "*",
            f"explode(array_distinct({extract_date_labels('text', rules.strict_date)})) AS date_label",
        )
        .selectExpr(
            "* EXCEPT (strict_labels)",
            "array_contains(strict_labels, date_label) AS at_boundary",
        )
    )


def get_search_pages(requests: DataFrame, snapshots: Fetches) -> DataFrame:
    """Return the current `html` for each requested `index_url` that has a page."""
    index_urls = requests.selectExpr("index_url AS url").distinct()
    return get_pages_for_urls(snapshots, index_urls).selectExpr(
        "url AS index_url", "html"
    )


def find_first_links_on_pages(
    requests: DataFrame, index_pages: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return requests that match a link on their search page, with the first match's `pos` and absolute `url`.

    `strict_url` is the first match whose date is at a digit boundary. Requests are joined to their
    page on every column of `index_pages` except `html`.
    """
    join_keys = [
        *(name for name in index_pages.columns if name != "html"),
        "date_label",
    ]
    agg_exprs = (
        "min(pos) AS pos",
        "min_by(href, pos) AS href",
        "min_by(href, IF(at_boundary, pos, NULL)) AS strict_href",
    )
    first_links = (
        extract_dated_quiz_anchors(index_pages, rules, outermost=True)
        .groupBy(*join_keys)
        .agg(*map(F.expr, agg_exprs))
    )
    return skew_join(with_target_dates(requests), first_links, join_keys).selectExpr(
        "* EXCEPT (href, strict_href)",
        f"{absolute_url('base_url', 'href')} AS url",
        f"{absolute_url('base_url', 'strict_href')} AS strict_url",
    )


def find_first_links(
    requests: DataFrame, snapshots: Fetches, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Apply `find_first_links_on_pages` to the current search pages. No other page is shuffled or parsed."""
    return find_first_links_on_pages(
        requests, get_search_pages(requests, snapshots), rules
    )


def count_requests_per_page(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Count the requests that use each `url` as their search page or link, as `n_requests`. Each counts once per URL."""
    required_urls = requests.selectExpr("index_url AS url").union(
        links.filter("url != index_url").select("url")
    )
    return required_urls.groupBy("url").agg(F.count("*").alias("n_requests"))


def _with_hrefs(pages: DataFrame, keyword: str | None = None) -> DataFrame:
    return with_parsed_html(
        pages, "hrefs array<string>", partial(link_hrefs, keyword=keyword)
    )


def resolve_link_targets(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each link's absolute `target` and its latest fetch state: `ok`, `failed` or `unfetched`."""
    hrefs = posexplode_array(_with_hrefs(pages), "hrefs", "url").filter("item != ''")
    links = hrefs.selectExpr(
        "url", "pos", f"{absolute_url(extract_origin('url'), 'item')} AS target"
    )
    fetch_states = get_latest_fetches(snapshots).selectExpr(
        "url AS target", f"IF({SUCCEEDED}, 'ok', 'failed') AS target_state"
    )
    return skew_join(links, fetch_states, "target", "left").selectExpr(
        *links.columns, "nvl(target_state, 'unfetched') AS target_state"
    )


def collect_page_targets(pages: DataFrame) -> DataFrame:
    """Return each page's `url` with the distinct absolute `targets` of its links."""
    targets_expr = f"transform(filter(hrefs, href -> href != ''), href -> {absolute_url(extract_origin('url'), 'href')})"
    return _with_hrefs(pages).selectExpr(
        "url", f"array_distinct({targets_expr}) AS targets"
    )


def find_missing_articles(
    links: DataFrame, snapshots: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return selected URLs that are unsent and have no current page, with request counts and fetch history."""
    fetches = get_latest_fetches(
        snapshots, F.count_distinct("fetched_at").alias("n_fetches")
    )
    return (
        links.groupBy("url")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
        .join(ledger, "url", "left_anti")
        .join(fetches, "url", "left")
        .filter(f"NOT {SUCCEEDED}")
        .selectExpr(
            "url",
            "n_requests",
            "first_requested_at",
            "n_fetches",
            "status AS last_status",
        )
        .fillna({"n_fetches": 0})
    )


def estimate_daily_quiz_links(
    snapshots: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Estimate the number of distinct quiz link targets per UTC day and cumulatively.

    Fetches with identical HTML are deduplicated before parsing. The running total merges one sketch per calendar day.
    """
    pages = filter_successful_fetches(snapshots).selectExpr(
        f"{extract_origin('url')} AS site",
        f"{to_local_date('fetched_at')} AS fetch_day",
        "html",
    )
    return (
        posexplode_array(
            _with_hrefs(pages.distinct(), rules.keyword), "hrefs", "site", "fetch_day"
        )
        .groupBy("fetch_day")
        .agg(
            F.expr(
                f"hll_sketch_agg({absolute_url('site', 'item')}, {_SKETCH_BITS}) AS sketch"
            )
        )
        .selectExpr(
            "fetch_day",
            "hll_sketch_estimate(sketch) AS n_targets",
            "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY fetch_day)) AS n_targets_to_date",
        )
    )
