"""Fetch log operators for page lookup, HTML parsing, version history and outage detection."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

from kumopost import rules
from kumopost.functions import markup, markup_repair, nested_blocks, page_parts
from kumopost.functions.dates import to_local_date
from kumopost.functions.markup import OUTLINE_FIELDS, outline
from kumopost.functions.markup_repair import repaired
from kumopost.functions.page_parts import batch_by_size
from kumopost.functions.text import literal_array, trim_whitespace
from kumopost.functions.web import SUCCEEDED, extract_origin
from kumopost.operators.joins import bloom_prefilter
from kumopost.operators.rows import latest_per_key
from kumopost.operators.timeline import find_value_runs, with_latest_event_time
from kumopost.session import limit_arrow_batch_size
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import materialize

register_modules_by_value(
    markup.__name__,
    markup_repair.__name__,
    nested_blocks.__name__,
    page_parts.__name__,
    rules.__name__,
)

FETCH_KEY = ["url", "fetched_at"]

# Source for page lookups: the fetch log itself, or a function like `PageTable.rows_around` that takes the lookup
# keys and reads only the files that may contain them.
Fetches = DataFrame | Callable[[DataFrame], DataFrame]

# Data quality checks for successfully fetched pages. The first matching condition is reported.
_FAULT_CONDITIONS = {
    "empty": f"html IS NULL OR {trim_whitespace('html')} = ''",
    "not_html": "NOT html RLIKE '<[A-Za-z]'",
    "cut_off": "status = 206 OR html RLIKE '(?i)<html' AND NOT html RLIKE '(?i)</html'",
}

# Spark strings can contain invalid UTF-8, which Python would fail to decode.
_VALID_UTF8_HTML = "make_valid_utf8(nvl(html, ''))"


def get_latest_fetches(snapshots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest fetch per URL regardless of status, plus any `extra_aggs` over all its fetches."""
    return latest_per_key(snapshots, ["url"], ["fetched_at"], *extra_aggs)


def filter_successful_fetches(snapshots: DataFrame) -> DataFrame:
    """Keep successful fetches, replacing null `html` with an empty string."""
    return snapshots.where(SUCCEEDED).fillna({"html": ""})


def get_current_pages(snapshots: DataFrame) -> DataFrame:
    """Return the current page for each URL, excluding URLs whose latest fetch failed."""
    return filter_successful_fetches(get_latest_fetches(snapshots))


def _prefilter_fetches(snapshots: Fetches, keys: DataFrame) -> DataFrame:
    """Bloom-filter fetches on the columns of `keys` before any shuffle. A few false positives may remain."""
    return bloom_prefilter(
        snapshots if isinstance(snapshots, DataFrame) else snapshots(keys),
        keys,
        keys.columns,
    )


def filter_served_urls(snapshots: Fetches, urls: DataFrame) -> DataFrame:
    """Keep the rows of `urls` whose latest fetch succeeded, and add its `fetched_at`.

    `urls` must be unique on `url` and is read several times. No HTML is read, and fetches are
    prefiltered to these URLs.
    """
    latest = get_latest_fetches(
        _prefilter_fetches(snapshots, urls.select("url")).drop("html")
    )
    return latest.where(SUCCEEDED).select(*FETCH_KEY).join(urls, "url")


def _deduplicate_pages(snapshots: DataFrame) -> DataFrame:
    return (
        filter_successful_fetches(snapshots)
        .select(*FETCH_KEY, "html")
        .dropDuplicates(FETCH_KEY)
    )


def get_pages_for_fetches(snapshots: Fetches, fetches: DataFrame) -> DataFrame:
    """Keep the successful `fetches` and add their `html`. Rows must be unique on (`url`, `fetched_at`)."""
    return with_html(snapshots, materialize(fetches))


def with_html(snapshots: Fetches, fetches: DataFrame) -> DataFrame:
    """Add `html` as in `get_pages_for_fetches`, for `fetches` that are already materialized."""
    return _deduplicate_pages(
        _prefilter_fetches(snapshots, fetches.select(*FETCH_KEY))
    ).join(fetches, FETCH_KEY)


def get_pages_for_urls(snapshots: Fetches, urls: DataFrame) -> DataFrame:
    """Return the result of `filter_served_urls` with each page's `html` added."""
    return get_pages_for_fetches(snapshots, filter_served_urls(snapshots, urls))


def find_faulty_pages(snapshots: DataFrame) -> DataFrame:
    """Return `url`, `status`, `fetched_at` and `reason` for current pages that are `empty`, `not_html` or `cut_off`.

    Each fetch is validated map-side, so no HTML is shuffled.
    """
    cases = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(_FAULT_CONDITIONS.values())
    )
    classified = snapshots.selectExpr(
        "url",
        "status",
        "fetched_at",
        f"IF({SUCCEEDED}, CASE {cases} END, NULL) AS fault",
    )
    faulty = get_latest_fetches(classified).where("fault IS NOT NULL")
    return faulty.selectExpr(
        "* EXCEPT (fault)", f"{literal_array(_FAULT_CONDITIONS)}[fault] AS reason"
    )


def with_parsed_html(
    pages: DataFrame, column_ddl: str, parse: Callable[[str], object]
) -> DataFrame:
    """Replace `html` with the result of `parse`, using the column name and type in `column_ddl`.

    Parsing is the only extraction step that runs in Python. It blocks predicate pushdown and column
    pruning, so callers should filter and select first. As Python objects, a result can be many times
    the size of its page, so results are emitted in size-bounded batches by `parse_html_to_rows`.
    """
    return parse_html_to_rows(pages, column_ddl, lambda html: [(parse(html),)])


def parse_html_to_rows(
    pages: DataFrame,
    fields_ddl: str,
    parse: Callable[..., Iterable[tuple]],
    *arg_cols: str,
) -> DataFrame:
    """Emit one row per tuple that `parse` yields for `html` and `arg_cols`, replacing those columns with `fields_ddl`.

    Input and output batches are bounded in size. A task holds only one page and a few batches in memory,
    however many pages it reads, even when nested elements expand a single page to gigabytes of output.
    """
    input_cols = ["html", *arg_cols]
    parsed_schema = StructType.fromDDL(fields_ddl)
    arrow_type = to_arrow_type(parsed_schema)
    output_schema = StructType([*pages.drop(*input_cols).schema, *parsed_schema])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = (
                [value.as_py() for value in values]
                for values in zip(*batch.select(input_cols).columns)
            )
            for chunk in batch_by_size(
                (i, record)
                for i, values in enumerate(input_rows)
                for record in parse(*values)
            ):
                row_indices, records = zip(*chunk)
                passthrough = [
                    column.take(pa.array(row_indices))
                    for column in batch.drop_columns(input_cols).columns
                ]
                yield pa.record_batch(
                    [*passthrough, *pa.array(records, arrow_type).flatten()],
                    output_schema.names,
                )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("html", F.expr(_VALID_UTF8_HTML)).mapInArrow(
        parse_batches, output_schema
    )


def with_outline(pages: DataFrame) -> DataFrame:
    """Replace `html` with the page's `text`, `elements` (as spans of that text) and `lines`."""
    parsed = with_parsed_html(pages, f"outline struct<{OUTLINE_FIELDS}>", outline)
    return parsed.selectExpr("* EXCEPT (outline)", "outline.*")


def with_repaired_markup(pages: DataFrame) -> DataFrame:
    """Repair malformed bold tags in `html` as a browser would, and add a `repaired` flag."""

    @F.arrow_udf(StringType())
    def repair_html(html: pa.Array) -> pa.Array:
        return pa.array([repaired(page) for page in html.to_pylist()], pa.string())

    return pages.withColumn("mended", repair_html(F.expr(_VALID_UTF8_HTML))).selectExpr(
        "* EXCEPT (html, mended)",
        "nvl(mended, html) AS html",
        "mended IS NOT NULL AS repaired",
    )


def page_history(snapshots: DataFrame) -> DataFrame:
    """Build each URL's version history with HTML and validity intervals. Failed fetches do not close a version.

    Only content hashes go through the sorts and windows; the HTML is joined back once per version.
    """
    hashes = filter_successful_fetches(snapshots).selectExpr(
        *FETCH_KEY, "unhex(sha2(html, 256)) AS digest"
    )
    versions = find_value_runs(hashes, "url", "fetched_at", "digest").withColumnRenamed(
        "first_at", "fetched_at"
    )
    return (
        _deduplicate_pages(snapshots)
        .join(versions.hint("merge"), FETCH_KEY)
        .selectExpr(
            "url",
            "int(spell_no) AS version_no",
            "fetched_at AS valid_from",
            "last_at AS last_seen_at",
            "next_at AS valid_to",
            "n_events AS n_fetches",
            "html",
        )
    )


def find_outages(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """Find runs of consecutive failed fetches per URL, and count the requests for that search page during each."""
    fetches = snapshots.selectExpr(*FETCH_KEY, f"{SUCCEEDED} AS succeeded")
    outages = materialize(
        find_value_runs(fetches, "url", "fetched_at", "succeeded")
        .where("NOT succeeded")
        .selectExpr(
            "url",
            "first_at AS started_at",
            "next_at AS recovered_at",
            "n_events AS n_failures",
        )
    )
    # A request belongs to an outage if the latest status change as of the request is that outage's start.
    status_changes = outages.selectExpr(
        "url", "explode(array_compact(array(started_at, recovered_at))) AS changed_at"
    )
    request_counts = requests.groupBy(
        F.col("index_url").alias("url"), "requested_at"
    ).count()
    requests_per_change = (
        with_latest_event_time(
            request_counts, "url", "requested_at", status_changes, "changed_at"
        )
        .groupBy("url", F.col("changed_at").alias("started_at"))
        .agg(F.sum("count").alias("n_requests"))
    )
    return outages.join(requests_per_change, ["url", "started_at"], "left").fillna(
        {"n_requests": 0}
    )


def count_daily_fetches(fetches: DataFrame) -> DataFrame:
    """Count fetches by outcome per site and UTC day. `fetches` must already be deduplicated."""
    agg_exprs = (
        "count(*) AS n_fetches",
        f"count_if({SUCCEEDED}) AS n_ok",
        "count_if(status IN (403, 429)) AS n_blocked",
        "count_if(status IS NULL) AS n_unanswered",
    )
    return (
        fetches.groupBy(
            F.expr(f"{extract_origin('url')} AS site"),
            F.expr(f"{to_local_date('fetched_at')} AS fetch_day"),
        )
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", "n_fetches - n_ok - n_blocked - n_unanswered AS n_other")
    )
