"""Streaming jobs over the bar feed: current bars, golden-cross signals and current screen matches."""

import hashlib
from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.operators.bars import BAR_KEY, latest_of_both
from kumopost.operators.indicators import golden_crosses
from kumopost.operators.joins import bloom_prefilter
from kumopost.operators.screen import matching_symbols, filter_listed
from kumopost.rules import SCREEN_RULES, ScreenRules
from kumopost.sources.files import Files
from kumopost.sources.outputs import output_table, read_bar_range
from kumopost.sources.store import StoredTable
from kumopost.sources.tables import read_universe, stream_table
from kumopost.sources.workspace import materialize, resolve_output_dir
from kumopost.streaming.runner import catch_up


def stream_current_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert polled bars, late-arriving bars and corrections into the `bars` table."""
    output_dir = resolve_output_dir(spark, out_dir)
    bars = output_table(spark, output_dir, "bars")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bars.update(batch_df, latest_of_both)

    catch_up(
        stream_table(spark, data_dir, "bars", files_per_batch),
        process_batch,
        output_dir,
        "current_bars",
    )
    return bars.read()


def stream_golden_crosses(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScreenRules = SCREEN_RULES,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the `cross_signals` table, adding and retracting signals as late bars change the moving averages.

    Each batch recomputes only its own codes, starting from each code's earliest changed date. The
    `first_bars` table records where each code's history begins, to avoid scanning for bars that don't exist.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    bars, signals, first_bars = (
        output_table(spark, output_dir, name)
        for name in ("bars", "cross_signals", "first_bars")
    )

    def get_first_dates(*dfs: DataFrame) -> DataFrame:
        return (
            reduce(DataFrame.union, dfs)
            .toDF("code", "day")
            .groupBy("code")
            .agg(F.min("day").alias("first_date"))
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bars.update(batch_df, latest_of_both)
        first_bars.update(
            get_first_dates(
                (batch_df if first_bars.partitions() else bars.read()).select(*BAR_KEY)
            ),
            get_first_dates,
        )
        changed_codes = batch_df.groupBy("code").agg(F.min("trade_date").alias("since"))
        changed_codes = materialize(changed_codes.join(first_bars.read(), "code"))
        start_months = bars.partitions_of(
            changed_codes.withColumnRenamed("since", "trade_date")
        )
        months = [
            month
            for month in bars.partitions()
            if start_months and month >= min(start_months)
        ]
        history = reduce(
            DataFrame.union,
            _read_warmup_bars(bars, months, changed_codes, rules),
            bars.read(months),
        )
        crosses = golden_crosses(
            bloom_prefilter(history, changed_codes, ["code"]).join(
                changed_codes, "code"
            ),
            rules,
        )
        recomputed = crosses.filter("trade_date >= since").select(
            *BAR_KEY, "ma_fast", "ma_slow"
        )
        unchanged = (
            signals.read(months)
            .join(changed_codes, "code", "left")
            .filter("since IS NULL OR trade_date < since")
        )
        signals.replace(unchanged.select(*recomputed.columns).union(recomputed), months)

    catch_up(
        stream_table(spark, data_dir, "bars", files_per_batch),
        process_batch,
        output_dir,
        "golden_crosses",
    )
    return signals.read()


def _read_warmup_bars(
    bars: StoredTable, months: list[str], codes: DataFrame, rules: ScreenRules
) -> Iterator[DataFrame]:
    """Yield enough bars from before `months` to warm up each code's moving averages.

    The two preceding months are usually enough. Older partitions are read in exponentially growing steps, only
    while a code with earlier history still needs more bars, for example after a long trading halt.
    """
    unread_months = [month for month in bars.partitions() if month not in months]
    step = 2
    pending = codes.select(
        "code",
        "first_date",
        F.lit(max(rules.fast_bars, rules.slow_bars)).alias("n_wanted"),
    )
    while unread_months and not pending.isEmpty():
        unread_months, scan_months, step = (
            unread_months[:-step],
            unread_months[-step:],
            4 * step,
        )
        warmup_bars = materialize(
            bloom_prefilter(bars.read(scan_months), pending, ["code"]).join(
                pending, "code", "left_semi"
            )
        )
        yield warmup_bars
        bar_counts = pending.join(warmup_bars.groupBy("code").count(), "code", "left")
        pending = bar_counts.selectExpr(
            "code", "first_date", "n_wanted - nvl(count, 0) AS n_wanted"
        )
        pending = pending.filter(
            f"n_wanted > 0 AND string(first_date) < '{scan_months[0]}'"
        )


def stream_stock_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScreenRules = SCREEN_RULES,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the `standing_matches` table of listed codes that pass the screen on the latest trading day seen.

    Each batch screens only its own codes and reuses the results for the rest. All codes are recomputed when a new
    day shifts the lookback window, when the listings or rules have changed, or when another job has written to `bars`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    bars = output_table(spark, output_dir, "bars")
    matches_table = output_table(spark, output_dir, "standing_matches")
    listings = read_universe(spark, data_dir)
    markers = Files(spark, f"{output_dir}/progress/screened")
    listings_checksum = (
        listings.select("code")
        .distinct()
        .selectExpr("count(*)", "bit_xor(xxhash64(code))")
        .first()
    )

    def compute_fingerprint(bars_version: int, as_of: date) -> str:
        """Hash all the state that the stored matches depend on."""
        dependencies = (
            matches_table.versions.latest(),
            bars_version,
            as_of,
            rules,
            *listings_checksum,
        )
        return hashlib.sha256(repr(dependencies).encode()).hexdigest()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        old_version = bars.versions.latest()[0]
        bars.update(batch_df, latest_of_both)
        new_version = bars.versions.latest()[0]
        (as_of,) = bars.read(bars.partitions()[-1:]).agg(F.max("trade_date")).first()
        if as_of is None:
            return
        lookback = read_bar_range(bars, rules.lookback_start(as_of), as_of)
        unchanged = matches_table.read(())
        if new_version <= old_version + 1 and markers.exists(
            compute_fingerprint(old_version, as_of)
        ):
            codes = materialize(batch_df.select("code").distinct())
            lookback = bloom_prefilter(lookback, codes, ["code"]).join(
                codes, "code", "left_semi"
            )
            unchanged = matches_table.read().join(codes, "code", "left_anti")
        matches = filter_listed(matching_symbols(lookback, rules), listings)
        matches_table.replace_all(
            unchanged.union(matches.select("code", F.lit(as_of), "last_date", "close"))
        )
        markers.create_text(compute_fingerprint(new_version, as_of), "")

    catch_up(
        stream_table(spark, data_dir, "bars", files_per_batch),
        process_batch,
        output_dir,
        "stock_screen",
    )
    return matches_table.read()
