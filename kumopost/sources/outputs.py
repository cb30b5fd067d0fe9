"""Schemas, partitioning and readers for the tables in a job's output directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.functions.dates import to_local_date
from kumopost.sources.store import StoredTable
from kumopost.sources.tables import SCHEMAS

_MESSAGE_SCHEMA = "run_id bigint, message_id string, job string, msg_key string, date_label string, payload string"
_SINGLE_PARTITION = "'all'"


def _month_partition_sql(date_expr: str) -> str:
    return f"left(string({date_expr}), 7)"


def _week_partition_sql(date_expr: str) -> str:
    return f"trunc({date_expr}, 'week')"


# Table name: (schema, partition expression). Logs are partitioned by time so upserts rewrite only recent partitions.
OUTPUT_TABLES = {
    "bars": (SCHEMAS["bars"], _month_partition_sql("trade_date")),
    "downloaded_bars": (SCHEMAS["bars"], _month_partition_sql("trade_date")),
    "adjusted_bars": (
        "code string, trade_date date, high double, low double, close double, volume double, rescaled boolean",
        _month_partition_sql("trade_date"),
    ),
    "first_bars": ("code string, first_date date", _SINGLE_PARTITION),
    "bar_fetch_list": (
        "code string, start_date date, end_date date, n_missing bigint, n_incomplete bigint, last_download string",
        _SINGLE_PARTITION,
    ),
    "quarantine": ("code string, file_id bigint, reason string", _SINGLE_PARTITION),
    "matches": ("as_of date, name string, code string, close double", "as_of"),
    "backfill": (
        "as_of date, code string, last_date date, close double, cloud1 double, cloud2 double",
        "as_of",
    ),
    "run_matches": (
        "run_id bigint, as_of date, name string, code string, close double",
        "run_id",
    ),
    "run_quarantine": (
        "run_id bigint, code string, file_id bigint, reason string",
        "run_id",
    ),
    "standing_matches": (
        "code string, as_of date, last_date date, close double",
        _SINGLE_PARTITION,
    ),
    "cross_signals": (
        "code string, trade_date date, ma_fast double, ma_slow double",
        _month_partition_sql("trade_date"),
    ),
    "screen_outbox": (_MESSAGE_SCHEMA, "run_id"),
    "screen_run_outbox": (_MESSAGE_SCHEMA, "run_id"),
    "alert_delivery": (
        "screen_run_id bigint, as_of date, n_matches bigint, state string, n_offers bigint, n_attempts bigint, "
        "delivered_at timestamp, last_status int",
        _SINGLE_PARTITION,
    ),
    "quiz_outbox": (_MESSAGE_SCHEMA, "run_id"),
    "quiz_stream_outbox": (f"batch_id bigint, {_MESSAGE_SCHEMA}", "batch_id"),
    "ledger": (SCHEMAS["ledger"], _month_partition_sql(to_local_date("processed_at"))),
    "ledger_entries": (f"file_id bigint, {SCHEMAS['ledger']}", _SINGLE_PARTITION),
    "exported_sites": ("site string, n_entries bigint, path string", _SINGLE_PARTITION),
    "fetch_list": (
        "url string, n_requests bigint, first_requested_at timestamp, n_fetches bigint, last_status int",
        _SINGLE_PARTITION,
    ),
    "page_quarantine": (
        "url string, status int, fetched_at timestamp, reason string, n_requests bigint",
        _SINGLE_PARTITION,
    ),
    "page_log_files": (
        "file_path string, file_size bigint, file_modification_time timestamp",
        _SINGLE_PARTITION,
    ),
    "page_history": (
        "url string, version_no int, valid_from timestamp, last_seen_at timestamp, valid_to timestamp, "
        "n_fetches bigint, html string",
        _month_partition_sql(to_local_date("valid_from")),
    ),
    # A title/answer pair has one row per week in which it was seen, so rows never move between partitions.
    "answers": (
        "url string, title string, answer string, first_seen_at timestamp, last_seen_at timestamp",
        _week_partition_sql(to_local_date("first_seen_at")),
    ),
    "fetches": (
        "url string, fetched_at timestamp, status int",
        _week_partition_sql(to_local_date("fetched_at")),
    ),
    "fetch_health": (
        "site string, fetch_day date, n_fetches bigint, n_ok bigint, n_blocked bigint, n_unanswered bigint, "
        "n_other bigint",
        _week_partition_sql("fetch_day"),
    ),
    # Run IDs increase over time, so a batch of receipts touches only a few recent partitions.
    "delivery_status": (
        "run_id bigint, message_id string, job string, attempted boolean, quiz_accepted_at timestamp, "
        "screen_accepted_at timestamp, state string, delivered_at timestamp",
        "run_id DIV 16384",
    ),
}


def output_table(spark: SparkSession, out_dir: str, table_name: str) -> StoredTable:
    """Return the named table from `OUTPUT_TABLES` under `out_dir`. It is empty until the first write."""
    schema, partition_expr = OUTPUT_TABLES[table_name]
    return StoredTable(spark, f"{out_dir}/{table_name}", schema, partition_expr)


def read_bar_range(bars_table: StoredTable, start: date, end: date) -> DataFrame:
    """Read stored bars from `start` to `end` inclusive, pruning month partitions outside the range."""
    if not bars_table.partitions():
        raise FileNotFoundError(
            f"no bars are stored in {bars_table.versions.files.folder}"
        )
    return read_stored_bar_range(bars_table, start, end)


def read_stored_bar_range(bars_table: StoredTable, start: date, end: date) -> DataFrame:
    """Read bars like `read_bar_range`, but without raising if the table is empty."""
    months = [
        month
        for month in bars_table.partitions()
        if start.isoformat()[:7] <= month <= end.isoformat()[:7]
    ]
    return bars_table.read(months).filter(F.col("trade_date").between(start, end))
