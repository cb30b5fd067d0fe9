"""Tests for PageTable and how the quiz jobs read from it. All sites and pages are synthetic."""

import shutil
from datetime import date, timedelta
from random import Random

import pytest

from kumopost.plans import quiz, quiz_sql
from kumopost.sources import page_table
from kumopost.sources.page_table import PageTable
from kumopost.sources.store import Versions
from kumopost.sources.tables import SCHEMAS, read_table
from kumopost.streaming import web, web_sql
from tests.support.plain_jobs import get_reference_jobs
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    run_sql,
    collect_tuples,
    write_tables,
)

DAY = date(2025, 2, 10)
SITE = "https://s.example"
SEARCH, ARTICLE = f"{SITE}/find", f"{SITE}/1"
LINK = '<a href="/1">2월 10일 별콩 행운퀴즈 정답</a>'


def fetches(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["snapshots"]).coalesce(1)


def write_long_fetch_log(data_dir, n_days):
    """Write daily fetches of a search page, an article and filler pages, with random padding to limit compression."""
    rng, rows = Random(n_days), []
    for days_ago in range(n_days):
        html_by_url = {SEARCH: LINK, ARTICLE: "<strong>AAA<br>정답: x</strong>"} | {
            f"{SITE}/{days_ago}/{n}": "" for n in range(8)
        }
        fetched_at = at(DAY - timedelta(days_ago))
        rows += [
            (url, html + rng.randbytes(1000).hex(), 200, fetched_at)
            for url, html in html_by_url.items()
        ]
    return write_tables(
        data_dir, snapshots=rows, requests=[(1, SITE, SEARCH, None, DAY, at(DAY))]
    )


def bytes_read(spark):
    """Return the total bytes this session has read from local files."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@pytest.fixture
def counted_reads(spark):
    """Disable Parquet vectored I/O, which Hadoop's bytesRead counter does not track."""
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_bytes_read_per_request_do_not_scale_with_log_size(
    spark, tmp_path, counted_reads
):
    def measure_bytes_read(n_days):
        data_dir = write_long_fetch_log(tmp_path / f"in{n_days}", n_days)
        out_dir = tmp_path / f"out{n_days}"
        for job, n_rows in (
            {web.stream_page_store: 2 + 8 * n_days} | dict.fromkeys(jobs, 1)
        ).items():
            bytes_before = bytes_read(spark)
            assert job(spark, data_dir, out_dir=out_dir).count() == n_rows
            yield bytes_read(spark) - bytes_before

    jobs = web.stream_new_articles, quiz.quiz_daily_run, quiz.request_articles
    ingest_ratio, *request_ratios = (
        large / small
        for small, large in zip(measure_bytes_read(200), measure_bytes_read(2000))
    )
    assert ingest_ratio > 8 and max(request_ratios) < 1.5


def test_lookup_reads_one_file_per_layer_and_prunes_old_layers(spark, tmp_path):
    table = PageTable(spark, tmp_path)
    table.catch_up(write_long_fetch_log(tmp_path / "in", 200))
    latest_df = fetches(spark, (ARTICLE, "new", 200, at(DAY, 24)))
    table.upsert(latest_df)
    assert len(table.current().inputFiles()) == 8
    assert len(table.rows_around(latest_df.select("url")).inputFiles()) == 2
    assert (
        len(table.rows_around(latest_df.select("url", "fetched_at")).inputFiles()) == 1
    )


@pytest.mark.parametrize("max_named_rows", [0, 200])
def test_lookup_returns_exactly_the_requested_pages(
    spark, sample_dir, tmp_path, monkeypatch, max_named_rows
):
    monkeypatch.setattr(page_table, "_MAX_NAMED_ROWS", max_named_rows)
    table = PageTable(spark, tmp_path)
    expected = collect_tuples(run_sql(sample_dir, web_sql.STREAM_PAGE_STORE))[:197]
    table.upsert(read_table(spark, sample_dir, "snapshots"))
    urls = [(row[0],) for row in expected + expected[:1]] + [
        ("never fetched",),
        (None,),
    ]
    assert_same_rows(table.current(spark.createDataFrame(urls, "url string")), expected)


def test_failed_fetch_clears_html_and_late_arriving_success_does_not_restore_it(
    spark, tmp_path
):
    table = PageTable(spark, tmp_path)
    upserts = [
        (("u", "x" * 5000, 200, at(DAY)), (200, at(DAY), "x" * 5000)),
        (("u", "error page", 503, at(DAY, 2)), (503, at(DAY, 2), None)),
        (("u", "late", 200, at(DAY, 1)), (503, at(DAY, 2), None)),
        (("u", None, 204, at(DAY, 30)), (204, at(DAY, 30), "")),
    ]
    for fetch, expected in upserts:
        table.upsert(fetches(spark, fetch))
        assert_same_rows(table.current(), [("u", *expected)])


def test_small_batches_are_compacted_without_rewriting_large_layer(spark, tmp_path):
    table = PageTable(spark, tmp_path)
    table.upsert(fetches(spark, ("large", "x" * 100_000, 200, at(DAY))))
    initial_layers = table.versions.current().items()
    for i in range(7):
        table.upsert(fetches(spark, (f"u{i}", "y", 200, at(DAY))))
        assert (
            initial_layers < table.versions.current().items()
            and len(table.versions.current()) <= 3
        )
    assert table.current().count() == 8


def test_crash_before_publish_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    table = PageTable(spark, tmp_path)
    data_dir = write_tables(tmp_path / "in", snapshots=[("u", "old", 200, at(DAY))])
    table.catch_up(data_dir)
    add_file(data_dir, "snapshots", [("u", "new", 200, at(DAY, 1))])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Versions, "publish", lambda *_: 1 / 0)
        table.catch_up(data_dir)
    assert table.current().first().html == "old"
    table.catch_up(data_dir)
    assert table.current().first().html == "new"


def test_concurrent_upserts_both_commit(spark, tmp_path, monkeypatch):
    table = PageTable(spark, tmp_path)
    original_stage = Versions.stage

    def stage_after_concurrent_upsert(*args):
        monkeypatch.undo()
        PageTable(spark, tmp_path).upsert(fetches(spark, ("theirs", "x", 200, at(DAY))))
        return original_stage(*args)

    monkeypatch.setattr(Versions, "stage", stage_after_concurrent_upsert)
    table.upsert(fetches(spark, ("ours", "x", 200, at(DAY))))
    assert_same_rows(table.current().select("url"), [("ours",), ("theirs",)])


def test_catch_up_reads_only_unprocessed_files(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "in put 100%", snapshots=[("a", "1", 200, at(DAY))]
    )
    web.stream_page_store(spark, data_dir, out_dir=tmp_path)
    add_file(data_dir, "snapshots", [("b", "2", 200, at(DAY))])
    table = PageTable(spark, tmp_path)
    opened_paths = []
    original_read = page_table.read_table_files
    monkeypatch.setattr(
        page_table,
        "read_table_files",
        lambda *args: opened_paths.extend(args[-1]) or original_read(*args),
    )
    for _ in range(2):
        table.catch_up(data_dir)
    assert [path.rpartition("/")[2] for path in opened_paths] == ["0001.parquet"]
    assert (
        web.stream_page_store(spark, data_dir, out_dir=tmp_path).count()
        == 2
        == table.versions.latest()[0]
    )


def test_single_file_log_is_reingested_when_overwritten(spark, tmp_path):
    table = PageTable(spark, tmp_path)
    for hour, html in enumerate(["first", "the second"]):
        add_file(tmp_path / html, "snapshots", [("u", html, 200, at(DAY, hour))])
        shutil.copy(
            tmp_path / html / "snapshots.parquet" / "0000.parquet",
            tmp_path / "snapshots.parquet",
        )
        table.catch_up(tmp_path)
        assert table.current().first().html == html


@pytest.mark.parametrize("job", [quiz.quiz_digest, web.stream_new_articles])
def test_quiz_job_on_page_table_matches_reference(spark, data_dir, tmp_path, job):
    assert_same_rows(
        job(spark, data_dir, out_dir=tmp_path),
        list(getattr(get_reference_jobs(data_dir), job.__name__)()),
    )
    assert_same_rows(
        PageTable(spark, tmp_path).current(),
        run_sql(data_dir, web_sql.STREAM_PAGE_STORE),
    )


@pytest.mark.parametrize("job", [quiz.request_articles, quiz.answer_digest])
def test_articles_from_page_table_are_filtered_by_request_run_date(
    spark, odd_dir, tmp_path, job
):
    from_clause = f"({getattr(quiz_sql, job.__name__.upper())}) AS reached JOIN requests USING (request_id)"
    ((run_date,),) = collect_tuples(
        run_sql(odd_dir, f"SELECT mode(run_date) FROM {from_clause}")
    )
    expected = run_sql(
        odd_dir, f"SELECT reached.* FROM {from_clause} WHERE run_date = '{run_date}'"
    )
    assert_same_rows(job(spark, odd_dir, run_date=run_date, out_dir=tmp_path), expected)
