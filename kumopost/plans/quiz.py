"""The quiz pipeline, views of its intermediate stages, and monitoring reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.operators import consensus, links, quiz
from kumopost.operators.delivery import count_offers_per_article
from kumopost.operators.digests import message_id, build_quiz_messages
from kumopost.operators.joins import skew_join
from kumopost.operators.pages import Fetches
from kumopost.plans.inputs import (
    read_offer_log,
    read_offered_articles,
    read_sent_articles,
    refresh_stored_pages,
)
from kumopost.plans.ledger import ledger_upsert
from kumopost.rules import DEFAULT_RUN_DATE, QUIZ_RULES, QuizRules
from kumopost.sources.outputs import output_table
from kumopost.sources.tables import read_ledger, read_table
from kumopost.sources.workspace import materialize, resolve_output_dir


def quiz_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | None = None,
    run_date: date | None = None,
    run_id: int = 0,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full quiz job, building one message per unsent article matched by `requests` (default: all).

    `run_date` limits the requests to that day. Messages overwrite the `run_id` partition of `quiz_outbox`.
    The ledger is only read, since an offer does not confirm delivery. Pages come from the `pages` table in
    `out_dir`. Without `out_dir`, later runs could not reuse that table, so the fetch log is queried directly.

    Articles exceeding `rules.max_list_length` are returned with null `content` and excluded from the outbox.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    requests = _filter_by_run_date(
        _read_requests(spark, data_dir) if requests is None else requests, run_date
    )
    snapshots = _load_pages(spark, data_dir, out_dir)
    sent_articles = read_sent_articles(spark, data_dir, output_dir)
    messages = quiz.build_unsent_messages(
        links.find_first_links(requests, snapshots, rules),
        snapshots,
        sent_articles,
        rules,
    )
    digests = materialize(
        messages.select(
            "url", "request_id", "date_label", "title", "n_pairs", "content"
        )
    )
    offers = build_quiz_messages(digests.filter("content IS NOT NULL"), run_id)
    output_table(spark, output_dir, "quiz_outbox").replace(offers, [str(run_id)])
    return digests.selectExpr("*", message_id("quiz", "url"))


def quiz_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    run_id: int = 0,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run one daily batch: record earlier deliveries, offer unsent articles and return each request's outcome.

    The `pages` table is read as of the end of that local day, so the batch can be rerun at any time. Only files
    containing that day's URLs are scanned. Messages overwrite the `run_id` partition of `quiz_outbox`.
    An article exceeding `rules.max_list_length` stays unsent, and its request has the outcome `too_long`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    ledger = ledger_upsert(spark, data_dir, out_dir=output_dir)
    requests = _filter_by_run_date(_read_requests(spark, data_dir), run_date)
    outcomes = quiz.with_outcomes(
        requests,
        refresh_stored_pages(spark, data_dir, output_dir, run_date),
        ledger,
        rules,
    )
    outcomes = materialize(
        outcomes.select(
            "request_id", "date_label", "url", "outcome", "n_pairs", "content"
        )
    )
    messages = build_quiz_messages(outcomes.filter("outcome = 'offered'"), run_id)
    output_table(spark, output_dir, "quiz_outbox").replace(messages, [str(run_id)])
    return outcomes


def quiz_digest_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int = 0,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Resume the quiz job: upsert accepted deliveries into the output ledger, then offer any unsent articles."""
    output_dir = resolve_output_dir(spark, out_dir)
    ledger_upsert(spark, data_dir, out_dir=output_dir)
    earlier_offer_counts = count_offers_per_article(
        read_offer_log(spark, data_dir, out_dir, except_quiz_run=run_id)
    )
    digests = quiz_digest(
        spark, data_dir, run_id=run_id, rules=rules, out_dir=output_dir
    )
    return digests.join(earlier_offer_counts, "url", "left").selectExpr(
        "url",
        "request_id",
        "date_label",
        "content",
        "nvl(n_offers, 0) AS n_earlier_offers",
    )


def outbox_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int = 0,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the quiz job and return the outbox records that senders consume: IDs, message key and JSON payload."""
    output_dir = resolve_output_dir(spark, out_dir)
    quiz_digest(spark, data_dir, run_id=run_id, rules=rules, out_dir=output_dir)
    return output_table(spark, output_dir, "quiz_outbox").read([str(run_id)])


def resolve_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's target date, the date label used to match headlines, and an invalid-date flag."""
    dated_requests = links.with_target_dates(_read_requests(spark, data_dir))
    return dated_requests.select(
        "request_id", "target_date", "date_label", "date_invalid"
    )


def anchor_keyword_filter(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return all anchors matching the quiz keyword and a requested date, per search page and date."""
    requests = links.with_target_dates(_read_requests(spark, data_dir))
    dated_anchors = links.extract_dated_quiz_anchors(
        links.get_search_pages(requests, _read_snapshots(spark, data_dir)), rules
    )
    join_keys = ["index_url", "date_label"]
    return skew_join(
        dated_anchors, requests.select(*join_keys).distinct(), join_keys
    ).select(*join_keys, "pos", "text", "href")


def first_matching_link(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return the first link on each request's search page that matches the quiz keyword and requested date."""
    return _load_first_links(spark, data_dir, rules).select(
        "request_id", "date_label", "pos", "url"
    )


def unprocessed_anti_join(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return each request's first matching link, excluding links already in the ledger."""
    return quiz.filter_unsent_links(
        first_matching_link(spark, data_dir, rules=rules), read_ledger(spark, data_dir)
    )


def request_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the article for each request's first matching link, including articles already sent.

    `run_date` limits the requests to that day. With `out_dir`, only the relevant files of its `pages` table are read.
    """
    articles = _load_articles(
        spark, data_dir, run_date, replace(rules, bold_selectors=()), out_dir
    )
    return articles.select(
        "request_id", "url", "date_label", "fetched_at", "title", "body_text"
    )


def answer_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the answer message for each request that resolves to an article, including articles already sent.

    This previews a run without writing to the outbox. `run_date` and `out_dir` work as in `request_articles`.
    `content` is null for articles exceeding `rules.max_list_length`.
    """
    articles = _load_articles(spark, data_dir, run_date, rules, out_dir)
    return articles.select("request_id", "url", "date_label", "n_pairs", "content")


def article_fetch_list(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: QuizRules = QUIZ_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Find requested, unsent articles with no current page and write them to `fetch_list` for the fetcher."""
    output_dir = resolve_output_dir(spark, out_dir)
    snapshots = _read_snapshots(spark, data_dir)
    missing_articles = links.find_missing_articles(
        _load_first_links(spark, data_dir, rules),
        snapshots,
        read_sent_articles(spark, data_dir, output_dir),
    )
    return output_table(spark, output_dir, "fetch_list").replace_all(missing_articles)


def request_outcomes(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Count requests by site and outcome, such as no page, no link, already sent or message built."""
    snapshots = _read_snapshots(spark, data_dir)
    ledger = read_ledger(spark, data_dir)
    outcomes = quiz.with_outcomes(
        _read_requests(spark, data_dir), snapshots, ledger, rules
    )
    detailed_outcome = F.expr(
        "CASE WHEN n_pairs = 0 THEN 'no_pairs' WHEN n_pairs > 0 THEN 'answers' ELSE outcome END AS outcome"
    )
    return outcomes.groupBy("base_url", detailed_outcome).agg(
        F.count("*").alias("n_requests")
    )


def date_match_audit(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Find requests whose link would change under `strict_date`, such as January runs matching November articles."""
    mismatches = _load_first_links(spark, data_dir, rules).filter(
        "NOT url <=> strict_url"
    )
    return mismatches.selectExpr(
        "request_id", "date_label", "url AS loose_url", "strict_url"
    )


def quiz_point_in_time(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Replay all runs on point-in-time snapshots to find which would have sent each article, and its answer count."""
    return quiz.replay_requests(
        _read_requests(spark, data_dir), _read_snapshots(spark, data_dir), rules
    )


def answers_changed_after_send(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Find answers that were added, corrected or removed after their article was sent."""
    return quiz.find_changes_after_send(
        read_ledger(spark, data_dir), _read_snapshots(spark, data_dir), rules
    )


def late_answers(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Measure how long each site keeps adding answers. Articles are sent only once, so this guides the send delay."""
    return quiz.compute_answer_delays(_read_snapshots(spark, data_dir), rules)


def quiz_alert_latency(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Report delivery counts and latency from first appearance for articles with answers, per site and month."""
    return quiz.compute_alert_latency(
        _read_snapshots(spark, data_dir), read_offered_articles(spark, data_dir), rules
    )


def extraction_drift(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Compute extraction yield per site and month to detect redesigns that break the selectors or bold markup."""
    return quiz.compute_extraction_yield(
        _read_requests(spark, data_dir), _read_snapshots(spark, data_dir), rules
    )


def answer_consensus(
    spark: SparkSession, data_dir: str, *, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Return the majority answer and the level of disagreement across sites for each date and quiz."""
    return consensus.get_majority_answers(_load_claims(spark, data_dir, rules))


def site_reliability(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 10,
    rules: QuizRules = QUIZ_RULES,
) -> DataFrame:
    """Score sites by answer agreement with other trusted sites, to help select a source."""
    return consensus.compute_site_trust(
        _load_claims(spark, data_dir, rules), iterations
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def _filter_by_run_date(requests: DataFrame, run_date: date | None) -> DataFrame:
    return requests.filter(F.col("run_date") == run_date) if run_date else requests


def _load_pages(spark: SparkSession, data_dir: str, out_dir: str | None) -> Fetches:
    return (
        refresh_stored_pages(spark, data_dir, out_dir)
        if out_dir
        else _read_snapshots(spark, data_dir)
    )


def _load_first_links(
    spark: SparkSession, data_dir: str, rules: QuizRules
) -> DataFrame:
    return links.find_first_links(
        _read_requests(spark, data_dir), _read_snapshots(spark, data_dir), rules
    )


def _load_articles(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None,
    rules: QuizRules,
    out_dir: str | None,
) -> DataFrame:
    requests = _filter_by_run_date(_read_requests(spark, data_dir), run_date)
    snapshots = _load_pages(spark, data_dir, out_dir)
    return quiz.follow_links(
        links.find_first_links(requests, snapshots, rules), snapshots, rules
    )


def _load_claims(spark: SparkSession, data_dir: str, rules: QuizRules) -> DataFrame:
    return consensus.claims(
        _read_requests(spark, data_dir), _read_snapshots(spark, data_dir), rules
    )
