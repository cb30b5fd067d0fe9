"""Operators for the quiz job and its reports: resolve requests to links, parse articles and build messages.

Requests far outnumber articles, so links are deduplicated by URL before any page is parsed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kumopost.functions.dates import to_local_date
from kumopost.functions.web import extract_origin
from kumopost.operators.articles import (
    count_pairs,
    parse_pairs_with_counts,
    parse_quizzes,
)
from kumopost.operators.digests import with_answer_list, with_quiz_message
from kumopost.operators.joins import skew_join, bloom_prefilter
from kumopost.operators.links import (
    find_first_links,
    find_first_links_on_pages,
    with_target_dates,
)
from kumopost.operators.pages import (
    FETCH_KEY,
    Fetches,
    get_pages_for_fetches,
    get_pages_for_urls,
    filter_served_urls,
    filter_successful_fetches,
    with_html,
)
from kumopost.operators.rows import exact_median
from kumopost.operators.timeline import with_latest_event_time
from kumopost.rules import QUIZ_RULES, QuizRules
from kumopost.sources.workspace import materialize

ANSWER_KEY = ["url", "title", "answer"]
_LINK_COLUMNS = ["request_id", "date_label", "url"]


def filter_unsent_links(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep links whose URL has no exact match in the ledger."""
    return skew_join(links, ledger.select("url"), "url", "left_anti").select(
        *links.columns
    )


def get_linked_pages(links: DataFrame, snapshots: Fetches) -> DataFrame:
    """Return the current page for each distinct URL in `links`, which should already be materialized."""
    return get_pages_for_urls(snapshots, links.select("url").distinct())


def follow_links(
    links: DataFrame, snapshots: Fetches, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Join each link to its parsed article and add the message. Links with no current page are dropped."""
    links = materialize(links.select(*_LINK_COLUMNS))
    articles = with_answer_list(
        parse_quizzes(get_linked_pages(links, snapshots), rules)
    )
    return with_quiz_message(skew_join(links, articles, "url"), rules)


def build_unsent_messages(
    links: DataFrame,
    snapshots: Fetches,
    ledger: DataFrame,
    rules: QuizRules = QUIZ_RULES,
) -> DataFrame:
    """Build one message per unsent linked article, using the date label of the lowest `request_id`."""
    unsent_links = materialize(
        _first_request_per_url(links).join(ledger, "url", "left_anti")
    )
    return _with_messages(get_pages_for_urls(snapshots, unsent_links), rules)


def _first_request_per_url(links: DataFrame) -> DataFrame:
    agg_exprs = F.min("request_id").alias("request_id"), F.min_by(
        "date_label", "request_id"
    ).alias("date_label")
    return links.groupBy("url").agg(*agg_exprs)


def _with_messages(pages: DataFrame, rules: QuizRules) -> DataFrame:
    return with_quiz_message(with_answer_list(parse_quizzes(pages, rules)), rules)


def with_outcomes(
    requests: DataFrame,
    snapshots: Fetches,
    ledger: DataFrame,
    rules: QuizRules = QUIZ_RULES,
) -> DataFrame:
    """Add each request's `date_label`, selected `url` and `outcome` (its final status in the quiz job).

    Requests with outcome `offered` also get the `n_pairs` and `content` of their message. Those whose article
    is `too_long` for a message get only `n_pairs`.
    """
    index_fetches = materialize(
        filter_served_urls(
            snapshots, requests.selectExpr("index_url AS url").distinct()
        )
    )
    index_pages = with_html(snapshots, index_fetches).selectExpr(
        "url AS index_url", "html"
    )
    links = materialize(
        find_first_links_on_pages(requests, index_pages, rules).select(*_LINK_COLUMNS)
    )
    sent_urls = (
        bloom_prefilter(ledger, links, ["url"])
        .select("url")
        .distinct()
        .withColumn("sent", F.lit(True))
    )
    article_fetches = filter_served_urls(snapshots, _first_request_per_url(links)).join(
        sent_urls, "url", "left"
    )
    article_fetches = materialize(article_fetches.fillna({"sent": False}))
    messages = _with_messages(
        with_html(snapshots, article_fetches.filter("NOT sent")), rules
    )
    link_status = skew_join(
        links.drop("date_label"), article_fetches.select("url", "sent"), "url", "left"
    )
    link_status = link_status.join(
        messages.select("request_id", "too_long", "n_pairs", "content"),
        "request_id",
        "left",
    )
    outcome = """CASE WHEN searchable IS NULL THEN 'no_search_page'
                      WHEN url IS NULL THEN 'no_link'
                      WHEN sent IS NULL THEN 'no_article'
                      WHEN sent THEN 'already_processed'
                      WHEN too_long IS NULL THEN 'duplicate'
                      WHEN too_long THEN 'too_long'
                      ELSE 'offered' END"""
    searchable = index_fetches.selectExpr("url AS index_url", "true AS searchable")
    joined = skew_join(
        with_target_dates(requests), searchable, "index_url", "left"
    ).join(link_status, "request_id", "left")
    return joined.selectExpr(
        *requests.columns,
        "date_label",
        "url",
        f"{outcome} AS outcome",
        "n_pairs",
        "content",
    )


def replay_requests(
    requests: DataFrame, snapshots: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Resolve each request's article as of `requested_at`, and flag whether that run would have sent it."""

    def join_fetch_as_of(df: DataFrame) -> DataFrame:
        """Add the URL's latest `fetched_at` as of `requested_at`, keeping only rows where that fetch succeeded."""
        matched = with_latest_event_time(
            df, "url", "requested_at", snapshots, "fetched_at"
        )
        return materialize(
            skew_join(
                matched,
                filter_successful_fetches(snapshots).select(*FETCH_KEY).distinct(),
                FETCH_KEY,
            )
        )

    index_renames = {"url": "index_url", "fetched_at": "index_fetched_at"}
    index_lookups = join_fetch_as_of(requests.withColumnRenamed("index_url", "url"))
    index_pages = get_pages_for_fetches(
        snapshots, index_lookups.select(*FETCH_KEY).distinct()
    ).withColumnsRenamed(index_renames)
    links = find_first_links_on_pages(
        index_lookups.withColumnsRenamed(index_renames), index_pages, rules
    )
    article_lookups = join_fetch_as_of(
        materialize(
            links.select("request_id", "requested_at", "index_fetched_at", "url")
        )
    )
    articles = count_pairs(
        get_pages_for_fetches(snapshots, article_lookups.select(*FETCH_KEY).distinct()),
        rules,
    )
    first_requests = article_lookups.groupBy("url").agg(
        F.expr("min(struct(requested_at, request_id)).request_id AS sender_id")
    )
    return skew_join(
        skew_join(article_lookups, articles, FETCH_KEY), first_requests, "url"
    ).selectExpr(
        "request_id",
        "url",
        "index_fetched_at",
        "fetched_at AS article_fetched_at",
        "n_pairs",
        "request_id = sender_id AS sent",
    )


def find_changes_after_send(
    ledger: DataFrame, snapshots: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return the title/answer pairs `added` or `removed` between an article's sent and latest versions."""
    versions = (
        skew_join(
            filter_successful_fetches(snapshots).select(*FETCH_KEY), ledger, "url"
        )
        .groupBy("url")
        .agg(
            F.expr("max(IF(fetched_at <= processed_at, fetched_at, NULL)) AS sent_at"),
            F.max("fetched_at").alias("final_at"),
        )
        .filter("sent_at < final_at")
        .selectExpr(
            "url", "stack(2, sent_at, false, final_at, true) AS (fetched_at, is_final)"
        )
    )
    return (
        parse_pairs_with_counts(get_pages_for_fetches(snapshots, versions), rules)
        .groupBy(*ANSWER_KEY)
        .agg(
            F.expr("bool_or(NOT is_final) AS in_sent"),
            F.expr("bool_or(is_final) AS in_final"),
        )
        .filter("in_sent != in_final")
        .selectExpr(*ANSWER_KEY, "IF(in_final, 'added', 'removed') AS change")
    )


def aggregate_first_last_seen(observations: DataFrame, key: list[str]) -> DataFrame:
    """Return the earliest `first_seen_at` and latest `last_seen_at` per key."""
    return observations.groupBy(*key).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def get_answer_history(
    snapshots: DataFrame, key: list[str], rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return when title/answer pairs were first and last seen per key. Refetches of identical HTML are parsed once.

    `key` may contain columns of `snapshots` and the parsed `title` and `answer`.
    """
    return aggregate_first_last_seen(
        _get_pairs_per_version(
            snapshots, [name for name in key if name in snapshots.columns], rules
        ),
        key,
    )


def _get_pairs_per_version(
    snapshots: DataFrame, page_key: list[str], rules: QuizRules
) -> DataFrame:
    """Parse and count the pairs in each distinct page version, with the version's first and last seen times."""
    fetches = filter_successful_fetches(snapshots).selectExpr(
        "*", "fetched_at AS first_seen_at", "fetched_at AS last_seen_at"
    )
    return parse_pairs_with_counts(
        aggregate_first_last_seen(fetches, [*page_key, "html"]), rules
    )


def _count_added_answers(version_pairs: DataFrame) -> DataFrame:
    """Count the answers added (`n_added`) at each `first_seen_at`, with one row per URL and distinct pair count."""
    versions = version_pairs.groupBy("url", "first_seen_at").agg(
        F.sum("n_copies").alias("n_pairs")
    )
    pair_counts = versions.groupBy("url", "n_pairs").agg(
        F.min("first_seen_at").alias("first_seen_at")
    )
    desc_window = Window.partitionBy("url").orderBy(F.desc("n_pairs"))
    n_added = F.col("n_pairs") - F.lead("n_pairs", 1, 0).over(desc_window)
    return pair_counts.select(
        "url",
        F.min("first_seen_at").over(desc_window).alias("first_seen_at"),
        n_added.alias("n_added"),
    )


def compute_answer_delays(
    snapshots: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Compute per-site counts and delays of answers added after an article's first fetch, plus correction counts.

    An article's n-th answer is dated to its first version with at least n pairs, so editing a title or answer is
    not an addition. A correction is an answer first seen after another answer with the same title was last seen.
    """
    version_pairs = materialize(_get_pairs_per_version(snapshots, ["url"], rules))
    first_fetches = (
        filter_successful_fetches(snapshots)
        .groupBy("url")
        .agg(F.min("fetched_at").alias("published_at"))
    )
    delay_hours = (
        "nullif(unix_micros(first_seen_at) - unix_micros(published_at), 0) / 3.6e9"
    )
    additions = skew_join(_count_added_answers(version_pairs), first_fetches, "url")
    answers = aggregate_first_last_seen(version_pairs, ANSWER_KEY)
    removals = answers.groupBy("url", "title").agg(
        F.min("last_seen_at").alias("withdrawn_at")
    )
    corrections = skew_join(answers, removals, ["url", "title"]).filter(
        "first_seen_at > withdrawn_at"
    )
    n_late = "sum(IF(hours IS NULL, 0, n_added))"
    agg_exprs = (
        "sum(n_added) AS n_answers",
        f"{n_late} AS n_late",
        f"try_divide(sum(hours * n_added), {n_late}) AS mean_hours_late",
        "max(hours) AS max_hours_late",
        "count_if(n_added = 0) AS n_corrected",
    )
    return (
        additions.selectExpr("url", "n_added", f"{delay_hours} AS hours")
        .union(corrections.selectExpr("url", "0", "NULL"))
        .groupBy(F.expr(f"{extract_origin('url')} AS site"))
        .agg(*map(F.expr, agg_exprs))
    )


def compute_alert_latency(
    snapshots: DataFrame, offers: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Compute article counts and the latency in seconds from an article's first observed pair to its first delivery.

    Results are grouped by site and the month of that first pair. Deliveries with negative latency are counted
    as early and excluded from the median and maximum.
    """
    deliveries = offers.groupBy("url").agg(
        F.min("delivered_at").alias("delivered_at"), F.lit(True).alias("offered")
    )
    articles = materialize(
        get_answer_history(snapshots, ["url"], rules)
        .join(deliveries, "url", "left")
        .selectExpr(
            f"{extract_origin('url')} AS site",
            f"trunc({to_local_date('first_seen_at')}, 'month') AS month_start",
            "offered",
            "(unix_micros(delivered_at) - unix_micros(first_seen_at)) / 1e6 AS delay",
        )
        .withColumn("wait", F.expr("IF(delay >= 0, delay, NULL)"))
    )
    key = ["site", "month_start"]
    agg_exprs = (
        "count(*) AS n_articles",
        "count(offered) AS n_offered",
        "count(delay) AS n_delivered",
        "count_if(delay < 0) AS n_early",
        "max(wait) AS max_delay",
    )
    report = (
        articles.groupBy(*key)
        .agg(*map(F.expr, agg_exprs))
        .join(exact_median(articles, key, "wait"), key, "left")
    )
    return report.selectExpr(
        "* EXCEPT (median, max_delay)", "median AS median_delay", "max_delay"
    )


def compute_extraction_yield(
    requests: DataFrame, snapshots: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Count parser fallbacks, pairs and lost answers in requested articles, per site and month of first fetch."""
    first_fetch_months = snapshots.groupBy("url").agg(
        F.expr(f"trunc({to_local_date('min(fetched_at)')}, 'month') AS month_start")
    )
    agg_exprs = (
        "count(*) AS n_articles",
        "count_if(title_fallback) AS n_title_fallback",
        "count_if(body_fallback) AS n_body_fallback",
        "count_if(n_pairs = 0) AS n_without_pairs",
        "sum(n_pairs) AS n_pairs",
        "sum(n_lost_answers) AS n_lost_answers",
    )
    links = materialize(
        find_first_links(requests, snapshots, rules).select("url").distinct()
    )
    articles = count_pairs(get_linked_pages(links, snapshots), rules).join(
        first_fetch_months, "url"
    )
    return articles.groupBy(
        F.expr(f"{extract_origin('url')} AS site"), "month_start"
    ).agg(*map(F.expr, agg_exprs))
