"""Ingest and maintain market data: listings, the raw bar feed and the provider's downloads.

Jobs that accept `files` can read individual `<code>.csv` downloads instead of the `bar_files` table.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.operators import bars
from kumopost.operators.rows import replaced_by_key
from kumopost.operators.screen import with_listing_counts
from kumopost.plans.inputs import read_current_bars
from kumopost.rules import (
    DEFAULT_ALERT_AS_OF,
    DEFAULT_AS_OF,
    MARKETS,
    SCREEN_RULES,
    ScreenRules,
)
from kumopost.sources.bar_files import (
    parse_valid_bars,
    validate_bar_files,
    get_rejected_symbols,
)
from kumopost.sources.outputs import output_table, read_stored_bar_range
from kumopost.sources.tables import (
    read_downloads,
    read_lookback,
    read_table,
    read_universe,
)
from kumopost.sources.workspace import cached, materialize, resolve_output_dir


def bars_lookback_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return the current bars in the `as_of` lookback window. The date filter is pushed down to the Parquet scan."""
    return bars.current_bars(read_lookback(spark, data_dir, as_of, rules))


def listing_scan(
    spark: SparkSession, data_dir: str, *, market: str = MARKETS[0]
) -> DataFrame:
    """Return the code and name of each symbol listed on `market`."""
    return read_universe(spark, data_dir, (market,)).select("code", "name")


def market_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings to screen, with the number of times each code would be reported."""
    return with_listing_counts(read_universe(spark, data_dir)).select(
        "market", "code", "name", "n_listings"
    )


def current_bars(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed's polls, corrections and repeated rows, returning the latest bar per code and day.

    New bars and newer versions are upserted into the stored `bars` table. Bars loaded from
    downloads or earlier feeds are never deleted.
    """
    feed = read_table(spark, data_dir, "bars")
    table = output_table(spark, resolve_output_dir(spark, out_dir), "bars")
    latest_bars = bars.current_bars(
        feed, F.count_distinct("fetched_at").alias("n_versions")
    )
    if not table.partitions():
        return table.replace(latest_bars)
    latest_bars = materialize(latest_bars)
    table.update(
        bars.filter_newer_bars(table.read(), latest_bars.drop("n_versions")),
        bars.latest_of_both,
    )
    return latest_bars


def symbol_quarantine(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Return the symbols whose latest download failed validation, with the file ID and rejection reason."""
    return get_rejected_symbols(
        validate_bar_files(read_downloads(spark, data_dir, files))
    )


def bar_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest downloads into `downloaded_bars` and record invalid files in `quarantine`.

    Returns the bars from this load; the table also retains those from earlier loads. A symbol is removed
    from quarantine as soon as it has a valid file. The load is idempotent.
    """
    output_dir = resolve_output_dir(spark, out_dir)

    def merge_quarantine(
        quarantine: DataFrame, validation_results: DataFrame
    ) -> DataFrame:
        return replaced_by_key(quarantine, validation_results, "code").filter(
            "reason IS NOT NULL"
        )

    with cached(
        validate_bar_files(read_downloads(spark, data_dir, files))
    ) as validated_files:
        output_table(spark, output_dir, "quarantine").update(
            validated_files.select("code", "file_id", "reason"), merge_quarantine
        )
        valid_bars = materialize(parse_valid_bars(validated_files))
    table = output_table(spark, output_dir, "downloaded_bars")
    table.update(
        valid_bars,
        lambda stored, incoming: bars.merge_bars(stored, incoming).drop("action"),
    )
    return valid_bars


def bars_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert new bars from the feed, then the latest downloads, into the stored `bars` table.

    Returns the resulting table with each bar's `action` from the download merge: `inserted`, `updated` or `kept`.
    Only the monthly partitions affected by either source are rewritten.
    """
    feed_bars = read_current_bars(spark, data_dir)
    downloaded_bars = _read_downloaded_bars(spark, data_dir, files)
    table = output_table(spark, resolve_output_dir(spark, out_dir), "bars")
    if not table.partitions():
        return table.merge(
            downloaded_bars, lambda _, incoming: bars.merge_bars(feed_bars, incoming)
        )
    table.update(bars.filter_newer_bars(table.read(), feed_bars), bars.latest_of_both)
    return table.merge(downloaded_bars, bars.merge_bars).fillna({"action": "kept"})


def bar_fetch_list(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_ALERT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
    files: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Find listed codes missing bars needed to screen on `as_of`, and write `bar_fetch_list` for the downloader.

    Each row has the date range to request and the `last_download` status: `ok`, `none` or the rejection reason.
    Bars are merged as in `bars_upsert`, but only within the lookback window and without modifying the `bars` table.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    start_date = rules.lookback_start(as_of)
    feed = read_table(spark, data_dir, "bars")
    table = output_table(spark, output_dir, "bars")
    validated_files = validate_bar_files(read_downloads(spark, data_dir, files))
    in_lookback = F.col("trade_date").between(start_date, as_of)
    existing_bars = bars.latest_of_both(
        read_stored_bar_range(table, start_date, as_of), feed.filter(in_lookback)
    )
    with cached(validated_files), cached(
        bars.merge_bars(
            existing_bars, parse_valid_bars(validated_files).filter(in_lookback)
        )
    ) as lookback_bars:
        all_bars = reduce(
            DataFrame.unionByName,
            (feed, table.read(), parse_valid_bars(validated_files)),
        )
        missing_ranges = bars.find_missing_bar_ranges(
            read_universe(spark, data_dir).select("code").distinct(),
            lookback_bars,
            all_bars,
        )
        download_statuses = validated_files.selectExpr(
            "code", "nvl(reason, 'ok') AS last_download"
        )
        fetch_list = missing_ranges.join(download_statuses, "code", "left").fillna(
            {"last_download": "none"}
        )
        return output_table(spark, output_dir, "bar_fetch_list").replace_all(fetch_list)


def download_restatements(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Find symbols whose latest download differs from the feed, and classify each as a stock split or a correction.

    Splits include the `factor` by which the old prices were divided and the last restated date.
    """
    return bars.detect_restatements(
        read_current_bars(spark, data_dir),
        _read_downloaded_bars(spark, data_dir, files),
    )


def split_adjusted_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the feed and downloads into a split-adjusted history and write it to `adjusted_bars`.

    Downloads cover only recent months, so older bars are rescaled when a symbol has split. Every run starts
    from the unadjusted feed, so no bar is adjusted twice.
    """
    adjusted_bars = bars.merge_split_adjusted_bars(
        read_current_bars(spark, data_dir),
        materialize(_read_downloaded_bars(spark, data_dir, files)),
    )
    return output_table(
        spark, resolve_output_dir(spark, out_dir), "adjusted_bars"
    ).replace_all(adjusted_bars)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each symbol's history. Gaps widen rolling windows and need refetching."""
    return bars.find_history_gaps(read_table(spark, data_dir, "bars"))


def bar_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed quality metrics per trading day: duplicate, revised, late, incomplete and inconsistent bars."""
    return bars.compute_feed_quality(read_table(spark, data_dir, "bars"))


def _read_downloaded_bars(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    return parse_valid_bars(validate_bar_files(read_downloads(spark, data_dir, files)))
