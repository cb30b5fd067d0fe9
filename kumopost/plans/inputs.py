"""Input readers shared by jobs in several modules."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.functions.dates import LOCAL_UTC_OFFSET_HOURS
from kumopost.operators.bars import current_bars
from kumopost.operators.delivery import merge_entries, get_quiz_offer_outcomes
from kumopost.operators.pages import Fetches
from kumopost.sources.outputs import output_table
from kumopost.sources.page_table import PageTable
from kumopost.sources.tables import read_ledger, read_table

OUTBOXES = ("quiz_outbox", "quiz_stream_outbox", "screen_outbox", "screen_run_outbox")


def read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of the bar for each code and day."""
    return current_bars(read_table(spark, data_dir, "bars"))


def refresh_stored_pages(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date | None = None
) -> Fetches:
    """Load new fetches into `pages` in `out_dir` and return a reader, optionally through the local day `as_of`."""
    table = PageTable(spark, out_dir)
    table.catch_up(data_dir)
    if as_of is None:
        return table.rows_around
    day_end = datetime.combine(
        as_of, time.max, timezone(timedelta(hours=LOCAL_UTC_OFFSET_HOURS))
    )
    return lambda requested: table.rows_around(requested).filter(
        F.col("fetched_at") <= day_end
    )


def read_offer_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    except_quiz_run: int | None = None,
) -> DataFrame:
    """Union the input offer log with the outbox messages in `out_dir`, which have a null `offered_at`.

    A sender that consumes those outboxes therefore only needs to report its receipts. Use `except_quiz_run`
    to exclude a quiz run that is about to be overwritten.
    """
    offer_log = read_table(spark, data_dir, "outbox_log")
    for name in OUTBOXES if out_dir else ():
        outbox = output_table(spark, out_dir, name)
        if partitions := set(outbox.partitions()) - {
            str(except_quiz_run) if name == "quiz_outbox" else None
        }:
            offer_log = offer_log.unionByName(
                outbox.read(partitions).drop("batch_id", "payload"),
                allowMissingColumns=True,
            )
    return offer_log


def read_offered_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the quiz job's past offers with their delivery outcomes."""
    return get_quiz_offer_outcomes(
        read_offer_log(spark, data_dir, out_dir),
        read_table(spark, data_dir, "receipts"),
    )


def read_sent_articles(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the URLs from both the input ledger and the ledger stored in `out_dir`."""
    return (
        read_ledger(spark, data_dir)
        .union(output_table(spark, out_dir, "ledger").read())
        .select("url")
    )


def read_merged_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Return the latest entry per URL across the input and `out_dir` ledgers, preferring the input on ties."""
    stored_ledger = output_table(spark, out_dir, "ledger")
    input_ledger = read_ledger(spark, data_dir)
    return (
        merge_entries(input_ledger, stored_ledger.read()).drop("action")
        if stored_ledger.partitions()
        else input_ledger
    )
