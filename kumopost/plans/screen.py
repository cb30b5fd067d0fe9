"""The daily stock screen, its alert job, and queries that expose each intermediate step."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.operators import measures, screen
from kumopost.operators.digests import (
    PAYLOAD_EXPR,
    message_id,
    build_screen_digests,
    build_screen_messages,
)
from kumopost.operators.rows import latest_per_key
from kumopost.plans.feed import bars_lookback_scan
from kumopost.rules import (
    DEFAULT_ALERT_AS_OF,
    DEFAULT_ALERT_RUN_TS,
    DEFAULT_AS_OF,
    SCREEN_RULES,
    ScreenRules,
)
from kumopost.sources.bar_files import (
    parse_valid_bars,
    validate_bar_files,
    get_rejected_symbols,
)
from kumopost.sources.outputs import output_table, read_bar_range
from kumopost.sources.tables import read_downloads, read_universe, require_columns
from kumopost.sources.workspace import cached, materialize, resolve_output_dir


def stock_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    stored_bars: bool = False,
    rules: ScreenRules = SCREEN_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Find listed, low-volume stocks with a volume spike, a recent golden cross and a close below a bearish cloud.

    Overwrites the `as_of` partition of the `matches` table. With `stored_bars`, reads the
    compacted `bars` table in `out_dir` instead of the raw feed, which saves a shuffle.
    """
    require_columns(spark, data_dir, "listings")
    output_path = resolve_output_dir(spark, out_dir)
    if stored_bars:
        bars = read_bar_range(
            output_table(spark, output_path, "bars"), rules.lookback_start(as_of), as_of
        )
    else:
        bars = bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules)
    matches = screen.find_screen_matches(bars, read_universe(spark, data_dir), rules)
    table = output_table(spark, output_path, "matches")
    return table.replace(
        matches.select(F.lit(as_of).alias("as_of"), "*"), [str(as_of)]
    ).drop("as_of")


def stock_screen_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_ALERT_AS_OF,
    run_ts: datetime = DEFAULT_ALERT_RUN_TS,
    run_id: int = 0,
    files: str | None = None,
    rules: ScreenRules = SCREEN_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: validate the downloads, screen them, and write one digest to the outbox.

    Writes `run_quarantine`, `run_matches` and finally `screen_outbox`, even if there are no matches.
    Only the `run_id` partition of each table is overwritten.
    """
    require_columns(spark, data_dir, "listings")
    output_path = resolve_output_dir(spark, out_dir)
    run_id_col = F.lit(run_id).cast("bigint").alias("run_id")
    as_of_col = F.lit(as_of).alias("as_of")

    def overwrite_run_partition(table_name: str, df: DataFrame) -> DataFrame:
        return output_table(spark, output_path, table_name).replace(df, [str(run_id)])

    with cached(
        validate_bar_files(read_downloads(spark, data_dir, files))
    ) as validated_files:
        rejected = overwrite_run_partition(
            "run_quarantine",
            get_rejected_symbols(validated_files).select(run_id_col, "*"),
        )
        bars = parse_valid_bars(validated_files).filter(
            F.col("trade_date").between(rules.lookback_start(as_of), as_of)
        )
        matches = screen.find_screen_matches(
            bars, read_universe(spark, data_dir), rules
        )
        stored_matches = overwrite_run_partition(
            "run_matches", matches.select(run_id_col, as_of_col, "*")
        )

    run_summary = rejected.agg(
        as_of_col, F.lit(run_ts).alias("run_ts"), F.count("*").alias("n_rejected")
    )
    digest = materialize(build_screen_digests(run_summary, stored_matches))
    overwrite_run_partition("screen_outbox", build_screen_messages(digest, run_id))
    return digest.selectExpr(
        "as_of",
        "n_matches",
        "n_rejected",
        "content",
        PAYLOAD_EXPR,
        message_id("screen", "as_of"),
    )


def screen_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return each symbol's pass/fail flag for every screen condition, to explain matches and find near misses."""
    flagged = screen.with_screen_flags(
        _compute_screen_metrics(spark, data_dir, as_of, rules), rules
    )
    return flagged.select("code", *screen.conditions_from_rules(rules), "matched")


def trailing_volume_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return each symbol's trailing average and maximum volume, flagging low-volume symbols that had a spike."""
    return screen.with_screen_flags(
        _compute_screen_metrics(spark, data_dir, as_of, rules), rules
    ).selectExpr(
        "code",
        f"least(n_bars, {rules.volume_bars}) AS n_bars",
        "avg_volume",
        "max_volume",
        "quiet AND spiked AS is_candidate",
    )


def volume_candidate_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return recent bars of symbols that meet the history and volume conditions, for charts and further screening."""
    bars = bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules).drop(
        "fetched_at"
    )
    candidates = screen.filter_bars_by_conditions(
        bars, rules, "enough_history", "quiet", "spiked"
    )
    return candidates.filter(F.col("bars_back") < rules.volume_bars)


def latest_close(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return each listing's latest close in the lookback window and its age in days."""
    latest_bars = latest_per_key(
        bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules),
        ["code"],
        ["trade_date"],
    )
    return screen.join_listings(latest_bars, read_universe(spark, data_dir)).select(
        "market",
        "code",
        "name",
        "trade_date",
        "close",
        F.datediff(F.lit(as_of), "trade_date").alias("days_stale"),
    )


def tail_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return the trailing bars in the lookback window used to compute each symbol's volume statistics."""
    return measures.get_last_n_bars(
        bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules), rules.volume_bars
    )


def min_history_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return the lookback bars of symbols with enough history to be screened."""
    return screen.filter_bars_by_conditions(
        bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules),
        rules,
        "enough_history",
    )


def volume_spike_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return symbols whose average volume is below the threshold and whose maximum volume is at or above it."""
    passed = screen.passing(
        _compute_screen_metrics(spark, data_dir, as_of, rules), rules, "quiet", "spiked"
    )
    return passed.select("code", "avg_volume", "max_volume")


def recent_golden_cross(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return whether each symbol had a recent golden cross, and how many bars ago."""
    flagged = screen.with_screen_flags(
        _compute_screen_metrics(spark, data_dir, as_of, rules), rules
    )
    return flagged.selectExpr("code", "recent_cross AS found", "bars_since_cross")


def bearish_cloud_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return symbols whose latest bar has a bearish Ichimoku cloud (span 1 strictly below span 2)."""
    return screen.passing(
        _compute_screen_metrics(spark, data_dir, as_of, rules), rules, "bearish"
    ).select("code", "cloud1", "cloud2")


def below_cloud_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: ScreenRules = SCREEN_RULES,
) -> DataFrame:
    """Return symbols whose latest close is strictly below both Ichimoku cloud spans."""
    passed = screen.passing(
        _compute_screen_metrics(spark, data_dir, as_of, rules), rules, "below_cloud"
    )
    return passed.select("code", "close", "cloud1", "cloud2")


def _compute_screen_metrics(
    spark: SparkSession, data_dir: str, as_of: date, rules: ScreenRules
) -> DataFrame:
    return measures.measure_lookback(
        bars_lookback_scan(spark, data_dir, as_of=as_of, rules=rules), rules
    )
