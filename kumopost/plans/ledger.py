"""Delivery tracking and the ledger used to avoid resending delivered articles.

Jobs that take `files` can read standalone JSON state files instead of the `ledger_files` table. Jobs that
take `outbox_dir` also count the messages written to that output directory as offers.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.functions.web import extract_origin
from kumopost.operators import delivery
from kumopost.operators.joins import skew_join
from kumopost.operators.rows import latest_per_key, replaced_by_key
from kumopost.plans.backtest import screen_digest
from kumopost.plans.inputs import (
    read_offer_log,
    read_offered_articles,
    read_merged_ledger,
)
from kumopost.rules import SCREEN_RULES, ScreenRules
from kumopost.sources.ledger_files import (
    document_path,
    ledger_documents,
    ledger_entries,
    write_documents,
)
from kumopost.sources.outputs import output_table
from kumopost.sources.tables import read_ledger, read_sender_files, read_table
from kumopost.sources.workspace import materialize, resolve_output_dir


def ledger_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered quiz articles into the `ledger` output table, using last-write-wins semantics.

    Returns the resulting ledger, with each entry marked as `inserted`, `updated` or `kept`.
    """
    return _upsert_into_ledger(
        spark,
        data_dir,
        out_dir,
        delivery.build_ledger_entries(read_offered_articles(spark, data_dir, out_dir)),
    )


def ledger_import(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Import the senders' JSON state files into `ledger_entries`. Unreadable files are treated as empty."""
    entries = ledger_entries(read_sender_files(spark, data_dir, files))
    return output_table(
        spark, resolve_output_dir(spark, out_dir), "ledger_entries"
    ).replace_all(entries)


def ledger_consolidate(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge all JSON state files into the `ledger` output table to prevent duplicate sends across senders.

    `file_id` is the source file of the upserted entry, if any. `n_files` counts the files that contain the URL.
    """
    return _consolidate_ledger(
        spark,
        data_dir,
        out_dir,
        ledger_entries(read_sender_files(spark, data_dir, files)),
    ).selectExpr(
        "url",
        "date_label",
        "processed_at",
        "IF(action = 'kept', NULL, file_id) AS file_id",
        "nvl(n_files, 0) AS n_files",
    )


def ledger_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the ledger to `ledger_documents` as one JSON file per site, in the senders' state file format.

    Each site's file has a stable path, which is recorded in the `exported_sites` output table.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    return _export_site_documents(
        read_merged_ledger(spark, data_dir, output_dir), output_dir
    )


def sender_state_sync(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge sender state files and accepted deliveries into the `ledger` output table, then re-export it per site.

    Returns every exported entry with its file `path`, marked as `added`, `changed` or `same`
    relative to the latest file saved by that site's sender.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "ledger_files")
    imported = materialize(ledger_entries(files))
    _consolidate_ledger(spark, data_dir, output_dir, imported)
    entries = ledger_upsert(spark, data_dir, out_dir=output_dir)
    _export_site_documents(entries, output_dir)

    file_versions = files.selectExpr("base_url AS site", "saved_at", "file_id")
    latest_file_entries = skew_join(
        imported,
        latest_per_key(file_versions, ["site"], ["saved_at", "file_id"]),
        "file_id",
    )
    previous = latest_file_entries.selectExpr(
        "url", "site", "struct(date_label, processed_at) AS old"
    )
    exported = entries.selectExpr(
        "url",
        f"{extract_origin('url')} AS site",
        "date_label",
        "timestamp_millis(unix_millis(processed_at)) AS processed_at",
    )
    change_expr = "IF(old IS NULL, 'added', IF(old = struct(date_label, processed_at), 'same', 'changed'))"
    joined = exported.join(previous, ["url", "site"], "left")
    return joined.selectExpr(
        *exported.columns,
        f"{change_expr} AS change",
        f"{document_path('site')} AS path",
    )


def delivery_acks(
    spark: SparkSession, data_dir: str, *, outbox_dir: str | None = None
) -> DataFrame:
    """Return the offers accepted by the webhook, with their delivery time and attempt count."""
    return delivery.delivered(_read_offer_outcomes(spark, data_dir, outbox_dir)).drop(
        "offered_at", "last_attempt"
    )


def undelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quiz articles that were offered but never delivered, with their retry history."""
    return delivery.find_undelivered_articles(
        read_offered_articles(spark, data_dir), read_ledger(spark, data_dir)
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with delivery records to find lost writes, unconfirmed entries and duplicate sends."""
    return delivery.reconcile_ledger(
        read_ledger(spark, data_dir), read_offered_articles(spark, data_dir)
    )


def missed_screen_alerts(
    spark: SparkSession, data_dir: str, *, outbox_dir: str | None = None
) -> DataFrame:
    """Return trading days with a missed screen alert and the reason: not run, not offered or not delivered."""
    bars = read_table(spark, data_dir, "bars")
    runs = read_table(spark, data_dir, "screen_runs")
    return delivery.find_missed_alert_days(
        bars, runs, _read_offer_outcomes(spark, data_dir, outbox_dir)
    )


def screen_alert_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScreenRules = SCREEN_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the delivery state of each screen run's alert and write it to `alert_delivery`.

    The state is `delivered` on HTTP 204, `failed` on other responses, and otherwise `waiting` or `not_offered`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    match_counts = screen_digest(
        spark, data_dir, rules=rules, out_dir=output_dir
    ).select("screen_run_id", "n_matches")
    outbox = (
        output_table(spark, output_dir, "screen_run_outbox")
        .read()
        .selectExpr("run_id AS screen_run_id", "msg_key")
    )
    alerts = (
        read_table(spark, data_dir, "screen_runs")
        .join(outbox, "screen_run_id")
        .join(match_counts, "screen_run_id")
    )
    offers = _read_offer_outcomes(spark, data_dir, None).filter("job = 'screen'")
    states = delivery.get_alert_states(materialize(alerts), materialize(offers))
    table = output_table(spark, output_dir, "alert_delivery")
    return table.replace_all(states.select(*table.read(()).columns))


def _read_offer_outcomes(
    spark: SparkSession, data_dir: str, outbox_dir: str | None
) -> DataFrame:
    return delivery.get_offer_outcomes(
        read_offer_log(spark, data_dir, outbox_dir),
        read_table(spark, data_dir, "receipts"),
    )


def _export_site_documents(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON document per site. Previously exported sites with no remaining entries get an empty one."""
    documents = materialize(ledger_documents(ledger))
    sites_table = output_table(ledger.sparkSession, output_dir, "exported_sites")
    empty_documents = (
        sites_table.read()
        .join(documents, "site", "left_anti")
        .selectExpr("site", "0L", "'{}'")
    )
    write_documents(documents.union(empty_documents), output_dir)
    sites_table.replace_all(
        documents.union(empty_documents).selectExpr(
            "site", "n_entries", f"{document_path('site')} AS path"
        )
    )
    return documents


def _consolidate_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None, entries: DataFrame
) -> DataFrame:
    latest = latest_per_key(
        entries, ["url"], ["processed_at", "file_id"], F.count("*").alias("n_files")
    )
    return _upsert_into_ledger(spark, data_dir, out_dir, latest)


def _upsert_into_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None, incoming: DataFrame
) -> DataFrame:
    """Merge newer entries from the input ledger into the output ledger, then upsert `incoming`."""
    table = output_table(spark, resolve_output_dir(spark, out_dir), "ledger")
    input_ledger = read_ledger(spark, data_dir)
    if not table.partitions():
        return table.merge(
            incoming, lambda _, entries: delivery.merge_entries(input_ledger, entries)
        )
    table.update(
        delivery.filter_newer_entries(table.read(), input_ledger),
        partial(replaced_by_key, key="url"),
        moving_key=["url"],
    )
    return table.merge(incoming, delivery.merge_entries, moving_key=["url"]).fillna(
        {"action": "kept"}
    )
