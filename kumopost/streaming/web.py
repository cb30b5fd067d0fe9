"""Streaming jobs over the fetch log and quiz requests: page store, new answers, fetch health and article offers."""

from pyspark.sql import DataFrame, SparkSession

from kumopost.operators.delivery import get_closing_times
from kumopost.operators.digests import build_quiz_messages
from kumopost.operators.joins import skew_join
from kumopost.operators.links import find_first_links
from kumopost.operators.pages import count_daily_fetches
from kumopost.operators.quiz import (
    ANSWER_KEY,
    get_answer_history,
    follow_links,
    aggregate_first_last_seen,
)
from kumopost.operators.rows import distinct_union
from kumopost.plans.inputs import read_offered_articles, refresh_stored_pages
from kumopost.plans.ledger import ledger_upsert
from kumopost.rules import QUIZ_RULES, QuizRules
from kumopost.sources.outputs import output_table
from kumopost.sources.page_table import PageTable
from kumopost.sources.tables import (
    read_ledger,
    read_table,
    stream_table,
    with_file_identity,
)
from kumopost.sources.workspace import materialize, resolve_output_dir
from kumopost.streaming.runner import catch_up


def stream_page_store(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the `pages` table from new fetches and return the latest fetch for each URL.

    A failed fetch sets the page's `html` to null until a later fetch succeeds. A late-arriving fetch
    never overwrites a newer one. The quiz jobs read their pages from this table when given the same `out_dir`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    pages = PageTable(spark, output_dir)
    stream_df = with_file_identity(
        stream_table(spark, data_dir, "snapshots", files_per_batch)
    )
    catch_up(
        stream_df,
        lambda batch_df, _: pages.take_batch(batch_df),
        output_dir,
        "page_store",
    )
    return pages.current()


def stream_new_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: QuizRules = QUIZ_RULES,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Enqueue an article each time a request finds it, until its first successful delivery.

    Accepted deliveries are first upserted into the `ledger` table. Each request is a separate run whose
    offer is written to `quiz_stream_outbox`, where a replayed batch overwrites its own rows. A batch reads only
    the `pages` files for its own URLs. A single-batch run without `out_dir` scans the fetch log instead.
    Articles that exceed `rules.max_list_length` produce no message; `answer_digest` reports them.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    outbox = output_table(spark, output_dir, "quiz_stream_outbox")
    updated_ledger = ledger_upsert(spark, data_dir, out_dir=output_dir)
    offers = read_offered_articles(spark, data_dir, out_dir)
    closing_times = materialize(
        get_closing_times(read_ledger(spark, data_dir), updated_ledger, offers)
    )
    use_page_store = out_dir or files_per_batch
    snapshots = (
        refresh_stored_pages(spark, data_dir, output_dir)
        if use_page_store
        else read_table(spark, data_dir, "snapshots")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        links = skew_join(
            find_first_links(batch_df, snapshots, rules), closing_times, "url", "left"
        )
        pending_links = links.filter("closed_at IS NULL OR closed_at > requested_at")
        messages = build_quiz_messages(
            follow_links(pending_links, snapshots, rules).filter("NOT too_long"),
            "request_id",
        )
        outbox.replace(
            messages.selectExpr(f"{batch_id}L AS batch_id", "*"), [str(batch_id)]
        )

    catch_up(
        stream_table(spark, data_dir, "requests", files_per_batch),
        process_batch,
        output_dir,
        "new_articles",
    )
    return outbox.read().selectExpr(
        "run_id AS request_id",
        "msg_key AS url",
        "date_label",
        "from_json(payload, 'content string').content AS content",
        "message_id",
    )


def stream_new_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: QuizRules = QUIZ_RULES,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return every question-answer pair found in any fetch, with its first-seen and last-seen timestamps.

    The `answers` table stores these per week, so a batch reads and rewrites only the weeks of its fetches.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    answers = output_table(spark, output_dir, "answers")
    merge_key = [*ANSWER_KEY, "week"]

    def merge_answers(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return aggregate_first_last_seen(
            existing.withColumn("week", answers.partition).unionByName(changes),
            merge_key,
        ).drop("week")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fetches = batch_df.selectExpr("*", "fetched_at AS first_seen_at").withColumn(
            "week", answers.partition
        )
        answers.update(
            get_answer_history(fetches.drop("first_seen_at"), merge_key, rules),
            merge_answers,
        )

    catch_up(
        stream_table(spark, data_dir, "snapshots", files_per_batch),
        process_batch,
        output_dir,
        "new_answers",
    )
    return aggregate_first_last_seen(answers.read(), ANSWER_KEY)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the `fetch_health` table of successful, blocked and unanswered fetch counts per site and day.

    Duplicates can arrive in any later batch, so the deduplicated fetches are also stored, without their HTML,
    and used to recompute the counts for the weeks that a batch affects.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    fetches = output_table(spark, output_dir, "fetches")
    health = output_table(spark, output_dir, "fetch_health")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fetches.update(batch_df, distinct_union)
        health.replace(
            count_daily_fetches(fetches.read(fetches.partitions_of(batch_df)))
        )

    stream_df = stream_table(spark, data_dir, "snapshots", files_per_batch).drop("html")
    catch_up(stream_df, process_batch, output_dir, "fetch_health")
    return health.read()
