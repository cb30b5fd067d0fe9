"""Jobs that extract pages, links and articles from the fetch log and parse bold text into quiz answers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kumopost.operators import articles, links, pages
from kumopost.operators.consensus import find_frequent_titles
from kumopost.operators.graph import compute_hop_distances
from kumopost.rules import QUIZ_RULES, QuizRules
from kumopost.sources.outputs import output_table
from kumopost.sources.tables import read_table
from kumopost.sources.workspace import resolve_output_dir


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest page for each URL, excluding URLs whose latest fetch failed."""
    return pages.get_current_pages(read_table(spark, data_dir, "snapshots"))


def page_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None
) -> DataFrame:
    """Return current pages that are empty, not HTML or truncated, with the number of requests that need each.

    The fetcher treats these fetches as successful, so they are written to `page_quarantine` for refetching.
    A page is removed from that table after its first valid fetch.
    """
    requests = read_table(spark, data_dir, "requests")
    snapshots = read_table(spark, data_dir, "snapshots")
    request_counts = links.count_requests_per_page(
        requests, links.find_first_links(requests, snapshots, rules)
    )
    faulty_pages = (
        pages.find_faulty_pages(snapshots)
        .join(request_counts, "url", "left")
        .fillna({"n_requests": 0})
    )
    return output_table(
        spark, resolve_output_dir(spark, out_dir), "page_quarantine"
    ).replace_all(faulty_pages)


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the position, text and href of every anchor in the current pages."""
    return links.anchors(_read_current_html(spark, data_dir))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link to an absolute URL and mark its target as `ok`, `failed` or `unfetched`."""
    return links.resolve_link_targets(
        _read_current_html(spark, data_dir), read_table(spark, data_dir, "snapshots")
    )


def extract_articles(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Extract the title and body of every current page, flagging whether each used a fallback."""
    rules_without_bold = replace(rules, bold_selectors=())
    return articles.parse_articles(
        _read_current_html(spark, data_dir), rules_without_bold, with_html=True
    ).drop("blocks")


def extract_bold_blocks(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Extract the bold blocks, which contain quiz titles and answers, from each page body."""
    blocks = articles.parse_blocks(
        _read_current_html(spark, data_dir), rules, with_html=True
    )
    return blocks.select("url", "block_pos", "text", "inner_html")


def split_segments(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Split each bold block into unlabelled segments, suitable for manual labelling."""
    return classify_segments(spark, data_dir, rules=rules).drop("kind", "answer")


def classify_segments(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Classify each segment as `answer`, `title` or `noise`, and strip the marker from answers."""
    return articles.parse_segments(_read_current_html(spark, data_dir), rules)


def extract_answers(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Extract all non-empty answers, including those without a preceding title."""
    return articles.parse_answers(_read_current_html(spark, data_dir), rules)


def pair_titles_answers(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return the numbered quiz title-answer pairs for each current page."""
    return articles.parse_pairs(_read_current_html(spark, data_dir), rules)


def browser_repaired_answers(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Extract title-answer pairs after repairing unclosed and misnested bold tags as a browser would.

    `repaired` flags the current pages that needed repair. Pairs from other pages are unchanged.
    """
    pairs = articles.parse_pairs(
        pages.with_repaired_markup(_read_current_html(spark, data_dir)), rules
    )
    return pairs.select("url", "ordinal", "title", "answer", "repaired")


def frequent_quiz_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Find frequent quiz titles, which indicate large campaigns or boilerplate to add to the stop words."""
    return find_frequent_titles(
        articles.parse_pairs_with_counts(_read_current_html(spark, data_dir), rules),
        min_share,
    )


def page_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each page's versions and validity intervals to `page_history`, and return them without `html`."""
    history = pages.page_history(read_table(spark, data_dir, "snapshots"))
    return (
        output_table(spark, resolve_output_dir(spark, out_dir), "page_history")
        .replace_all(history)
        .drop("html")
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's fetch outage intervals and the number of quiz runs affected."""
    return pages.find_outages(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "requests"),
    )


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum hop count from any search page. The quiz job follows only one hop."""
    start_nodes = read_table(spark, data_dir, "requests").selectExpr(
        "index_url AS node"
    )
    graph = links.collect_page_targets(
        _read_current_html(spark, data_dir)
    ).withColumnRenamed("url", "node")
    return compute_hop_distances(start_nodes, graph).withColumnRenamed("node", "url")


def distinct_quiz_links(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Estimate daily and cumulative distinct counts of quiz articles linked from fetched pages."""
    return links.estimate_daily_quiz_links(
        read_table(spark, data_dir, "snapshots"), rules
    )


def _read_current_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_pages(spark, data_dir).select("url", "html")
