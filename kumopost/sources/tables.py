"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet` in a data directory."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.rules import MARKETS, SCREEN_RULES, ScreenRules
from kumopost.sources.files import Files

SCHEMAS = {
    "listings": "market string, code string, name string",
    "bars": "code string, trade_date date, high double, low double, close double, volume bigint, fetched_at timestamp",
    "bar_files": "file_id bigint, code string, fetched_at timestamp, body string",
    "screen_runs": "screen_run_id bigint, as_of date, run_ts timestamp",
    "requests": (
        "request_id bigint, base_url string, index_url string, date_arg string, run_date date, requested_at timestamp"
    ),
    "snapshots": "url string, html string, status int, fetched_at timestamp",
    "segment_labels": "label_id bigint, text string, label string, labeled_at timestamp",
    "ledger": "url string, date_label string, processed_at timestamp",
    "ledger_files": "file_id bigint, base_url string, saved_at timestamp, body string",
    "outbox_log": (
        "run_id bigint, message_id string, job string, msg_key string, date_label string, offered_at timestamp"
    ),
    "receipts": "run_id bigint, message_id string, status int, attempted_at timestamp",
}

# The `_metadata` fields that uniquely identify a file and distinguish it from an earlier one at the same path.
FILE_IDENTITY_COLUMNS = ("file_path", "file_size", "file_modification_time")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. A missing or corrupt file fails the job."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("ignoreCorruptFiles", False)
        .parquet(table_path(data_dir, table))
    )


def with_file_identity(df: DataFrame) -> DataFrame:
    """Add the `FILE_IDENTITY_COLUMNS` of each row's source file to a file scan."""
    return df.select("*", *(f"_metadata.{name}" for name in FILE_IDENTITY_COLUMNS))


def list_table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the `FILE_IDENTITY_COLUMNS` of an input table's files without opening them."""
    return with_file_identity(
        spark.read.load(table_path(data_dir, table), "binaryFile")
    ).select(*FILE_IDENTITY_COLUMNS)


def read_table_files(
    spark: SparkSession, data_dir: str, table: str, paths: Sequence[str]
) -> DataFrame:
    """Read a table like `read_table`, but only the files whose `file_path` is in `paths`."""
    reader = spark.read.schema(SCHEMAS[table]).options(
        ignoreCorruptFiles=False, basePath=str(data_dir)
    )
    return reader.parquet(*map(unquote, paths))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # By default the source skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Braces make the name a glob, so a single file works too.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def require_columns(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise if a table is missing a declared column, which would otherwise be read as all null."""
    expected_columns = [field.split()[0] for field in SCHEMAS[table].split(",")]
    missing_columns = set(expected_columns) - set(
        spark.read.parquet(table_path(data_dir, table)).columns
    )
    if missing_columns:
        raise ValueError(
            f"{table_path(data_dir, table)} lacks the columns {sorted(missing_columns)}"
        )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file in a directory or glob as one row of `file_id`, `stem`, `modified_at` and `body`.

    The ID is a hash of the file path, so it is stable across runs.
    """
    return spark.read.text(str(path), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "substring_index(_metadata.file_name, '.', 1) AS stem",
        "_metadata.file_modification_time AS modified_at",
        "value AS body",
    )


def read_downloads(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the provider's downloads from the `bar_files` table, or from raw `<code>.csv` files at `path` if given."""
    if path is None:
        return read_table(spark, data_dir, "bar_files")
    return read_whole_files(spark, path).toDF("file_id", "code", "fetched_at", "body")


def read_sender_files(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read `file_id` and `body` of the senders' JSON state from `ledger_files`, or from files at `path` if given."""
    files_df = (
        read_table(spark, data_dir, "ledger_files")
        if path is None
        else read_whole_files(spark, path)
    )
    return files_df.select("file_id", "body")


def read_universe(
    spark: SparkSession, data_dir: str, markets: tuple[str, ...] = MARKETS
) -> DataFrame:
    """Read the listings of the given markets. Duplicate rows are preserved, and codes remain strings."""
    return read_table(spark, data_dir, "listings").filter(
        F.col("market").isin(*markets)
    )


def read_lookback(
    spark: SparkSession, data_dir: str, as_of: date, rules: ScreenRules = SCREEN_RULES
) -> DataFrame:
    """Read the raw bars in the screen's lookback window ending on `as_of`."""
    return read_table(spark, data_dir, "bars").filter(
        F.col("trade_date").between(rules.lookback_start(as_of), as_of)
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of sent articles. A missing ledger is treated as empty; an unreadable one fails the job."""
    if not Files(spark, data_dir).exists("ledger.parquet"):
        return create_empty_df(spark, SCHEMAS["ledger"])
    return read_table(spark, data_dir, "ledger")
