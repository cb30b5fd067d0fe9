"""Derive delivery status from offers and receipts, and reconcile it with the ledger of sent articles.

An offer is one outbox message in one run. Both logs are reduced to one row per offer before joining,
so neither a retry storm nor duplicate rows can cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.dates import parse_date
from kumopost.functions.web import SUCCEEDED
from kumopost.operators.rows import latest_per_key
from kumopost.operators.timeline import with_latest_event_time

OFFER_KEY = ["run_id", "message_id"]

# Per-job condition for a receipt to count as accepted. Messages from any other job are never accepted.
ACCEPTANCE_CONDITIONS = {"quiz": SUCCEEDED, "screen": "status = 204"}

# Receipts have no job column, so an acceptance time is computed for every possible job.
ACCEPTANCE_TIMES = {
    f"{job}_accepted_at": f"IF({condition}, attempted_at, NULL)"
    for job, condition in ACCEPTANCE_CONDITIONS.items()
}
DELIVERED_AT = (
    "CASE job "
    + " ".join(f"WHEN '{job}' THEN {job}_accepted_at" for job in ACCEPTANCE_CONDITIONS)
    + " END"
)


def get_offer_outcomes(outbox_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return every offer with `delivered_at` (null unless accepted), `n_attempts` and `last_attempt`."""
    attempt_expr = "struct(attempted_at, status)"
    acceptance_exprs = [
        f"min({time_expr}) AS {name}" for name, time_expr in ACCEPTANCE_TIMES.items()
    ]
    agg_exprs = [
        *acceptance_exprs,
        f"count(DISTINCT {attempt_expr}) AS n_attempts",
        f"max({attempt_expr}) AS last_attempt",
    ]
    attempt_stats = receipts.groupBy(*OFFER_KEY).agg(*map(F.expr, agg_exprs))
    return (
        outbox_log.dropDuplicates(OFFER_KEY)
        .join(attempt_stats, OFFER_KEY, "left")
        .selectExpr(
            *outbox_log.columns,
            f"{DELIVERED_AT} AS delivered_at",
            "n_attempts",
            "last_attempt",
        )
        .fillna({"n_attempts": 0})
    )


def get_quiz_offer_outcomes(outbox_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the quiz job's offer outcomes, with `msg_key` renamed to the article `url`."""
    return get_offer_outcomes(
        outbox_log.filter("job = 'quiz'"), receipts
    ).withColumnRenamed("msg_key", "url")


def count_offers_per_article(outbox_log: DataFrame) -> DataFrame:
    """Count the quiz job's distinct offers per `url`, as `n_offers`."""
    offers = (
        outbox_log.filter("job = 'quiz'")
        .select(*OFFER_KEY, F.col("msg_key").alias("url"))
        .distinct()
    )
    return offers.groupBy("url").agg(F.count("*").alias("n_offers"))


def delivered(offers: DataFrame) -> DataFrame:
    """Filter to successfully delivered offers."""
    return offers.filter("delivered_at IS NOT NULL")


def build_ledger_entries(offers: DataFrame) -> DataFrame:
    """Build one ledger entry per delivered article from its latest delivery."""
    latest_deliveries = latest_per_key(
        delivered(offers), ["url"], ["delivered_at", *OFFER_KEY]
    )
    return latest_deliveries.selectExpr(
        "url", "date_label", "delivered_at AS processed_at"
    )


def get_closing_times(
    settled_ledger: DataFrame, recorded_ledger: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return each `url`'s `closed_at`, the time from which it must not be offered again.

    This is its earliest delivery in `offers` or in `recorded_ledger`, which is retained longer than receipts.
    URLs in `settled_ledger`, and recorded URLs with a null timestamp, are treated as always closed.
    """
    delivery_times = (
        settled_ledger.selectExpr("url", "NULL AS time")
        .union(recorded_ledger.select("url", "processed_at"))
        .union(delivered(offers).select("url", "delivered_at"))
    )
    return delivery_times.groupBy("url").agg(
        F.expr("min(nvl(time, TIMESTAMP '0001-01-01T00:00:00Z')) AS closed_at")
    )


def find_undelivered_articles(offers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return offered articles that are neither delivered nor in the ledger, with their retry history."""
    agg_exprs = (
        "count(*) AS n_offers",
        "sum(n_attempts) AS n_attempts",
        "min(offered_at) AS first_offered_at",
        "max(offered_at) AS last_offered_at",
        "max(last_attempt).status AS last_status",
        "count(delivered_at) AS n_deliveries",
    )
    articles = offers.groupBy("url").agg(*map(F.expr, agg_exprs))
    return (
        articles.filter("n_deliveries = 0")
        .drop("n_deliveries")
        .join(ledger, "url", "left_anti")
    )


def reconcile_ledger(ledger: DataFrame, offers: DataFrame) -> DataFrame:
    """Return URLs where the ledger and deliveries disagree, labelled `unrecorded`, `unconfirmed` or `resent`."""
    return (
        ledger.selectExpr("url", "true AS in_ledger")
        .join(
            delivered(offers).groupBy("url").agg(F.count("*").alias("n_deliveries")),
            "url",
            "full",
        )
        .fillna({"in_ledger": False, "n_deliveries": 0})
        .selectExpr(
            "*",
            """CASE WHEN NOT in_ledger THEN 'unrecorded'
                    WHEN n_deliveries = 0 THEN 'unconfirmed'
                    WHEN n_deliveries > 1 THEN 'resent' END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )


def find_missed_alert_days(
    bars: DataFrame, runs: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return trading days on or after the first run date with no delivered screen digest, and the reason."""
    digest_events = offers.filter("job = 'screen'").selectExpr(
        f"{parse_date('msg_key')} AS day",
        "IF(delivered_at IS NULL, 'offer', 'delivery') AS event",
    )
    count_exprs = (
        f"count_if(event = '{event}') AS n_{event}s"
        for event in ("bar", "run", "offer")
    )
    finding_expr = "CASE WHEN n_offers > 0 THEN 'not_delivered' WHEN n_runs > 0 THEN 'not_offered' ELSE 'not_run' END"
    return (
        digest_events.union(bars.selectExpr("trade_date", "'bar'"))
        .union(runs.selectExpr("as_of", "'run'"))
        .groupBy("day")
        .agg(
            *map(F.expr, count_exprs),
            F.expr("bool_or(event = 'delivery') AS delivered"),
        )
        .filter("n_bars > 0 AND NOT delivered")
        .filter(F.col("day") >= runs.select(F.min("as_of")).scalar())
        .selectExpr(
            "day AS trade_date", "n_runs", "n_offers", f"{finding_expr} AS finding"
        )
    )


def get_alert_states(alerts: DataFrame, offers: DataFrame) -> DataFrame:
    """Add a delivery `state` to each screen run's alert, based on the outcomes of its offers.

    Each offer is attributed to the latest run for its `msg_key` as of `offered_at`.
    """
    attributed_offers = with_latest_event_time(
        offers, "msg_key", "offered_at", alerts, "run_ts"
    )
    run_ids = alerts.groupBy("msg_key", "run_ts").agg(
        F.max("screen_run_id").alias("screen_run_id")
    )
    agg_exprs = (
        "count(*) AS n_offers",
        "sum(n_attempts) AS n_attempts",
        "min(delivered_at) AS delivered_at",
        "max(last_attempt).status AS last_status",
    )
    delivery_stats = (
        attributed_offers.groupBy("msg_key", "run_ts")
        .agg(*map(F.expr, agg_exprs))
        .join(run_ids, ["msg_key", "run_ts"])
    )
    state_expr = """CASE WHEN delivered_at IS NOT NULL THEN 'delivered'
                    WHEN n_attempts > 0 THEN 'failed'
                    WHEN n_offers > 0 THEN 'waiting'
                    ELSE 'not_offered' END"""
    joined = alerts.join(
        delivery_stats.drop("msg_key", "run_ts"), "screen_run_id", "left"
    )
    return joined.fillna({"n_offers": 0, "n_attempts": 0}).withColumn(
        "state", F.expr(state_expr)
    )


def filter_newer_entries(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ledger entries that are new, or that differ from the existing entry and are no older."""
    existing = ledger.selectExpr("url", "struct(date_label, processed_at) AS held")
    is_not_older = "held.processed_at IS NULL OR processed_at >= held.processed_at"
    changed = incoming.join(existing, "url", "left").filter(
        "NOT held <=> struct(date_label, processed_at)"
    )
    return changed.filter(is_not_older).drop("held")


def merge_entries(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` (one entry per URL) into the ledger and add the `action` taken for each row.

    The entry with the later `processed_at` is kept. Nulls count as oldest, and ties keep the existing entry.
    Extra columns in `incoming` are passed through.
    """
    entry_cols = ["date_label", "processed_at"]
    extra_cols = [name for name in incoming.columns if name not in ("url", *entry_cols)]
    entry_struct = f"struct({', '.join(entry_cols)})"
    action_expr = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN nvl(new.processed_at > old.processed_at, new.processed_at IS NOT NULL) THEN 'updated'
                     ELSE 'kept' END"""
    return (
        ledger.selectExpr("url", f"{entry_struct} AS old")
        .join(
            incoming.selectExpr("url", f"{entry_struct} AS new", *extra_cols),
            "url",
            "full",
        )
        .withColumn("action", F.expr(action_expr))
        .withColumn("entry", F.expr("IF(action = 'kept', old, new)"))
        .select("url", "entry.*", "action", *extra_cols)
    )
