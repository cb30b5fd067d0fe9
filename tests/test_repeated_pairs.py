"""Tests for a page whose unclosed bold tags yield 200 million pairs, alongside a valid one. Both sites are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from kumopost.functions.page_parts import article_parts, copy_parts
from kumopost.plans import pages, quiz
from kumopost.rules import QUIZ_RULES
from kumopost.sources.outputs import output_table
from kumopost.streaming import web
from tests.support.tables import add_file, assert_same_rows, at
from tests.test_broken_pages import (
    ARTICLE,
    DAY,
    LINK,
    MESSAGE,
    QUIZ,
    SITE,
    listed,
    measure_peak_memory,
    write_site_tables,
)

N_TAGS = 20_000
N_PAIRS = N_TAGS * (N_TAGS + 1) // 2
OTHER_SITE = "https://t.example"
BROKEN = f"{OTHER_SITE}/1"
SOUND = f"<h1>T</h1><article>{QUIZ}</article>"
LABEL, MONTH = "2월 10일", date(2025, 2, 1)


def make_nested_pairs_html(n_tags):
    """Build nested bold blocks that each contain their own pair and all later ones. Only the last answer is `y`."""
    return f"<h1>T</h1><article>{'<strong>AAA<br>정답: x<br>' * (n_tags - 1)}<strong>BBB<br>정답: y<br>"


def write_two_site_tables(base_dir, n_tags):
    """Write tables for two sites. The second site's article starts out valid and is malformed two hours later."""
    data_dir = write_site_tables(base_dir, SOUND)
    fetches = [
        (f"{OTHER_SITE}/find", LINK, 0),
        (BROKEN, SOUND, 0),
        (BROKEN, make_nested_pairs_html(n_tags), 2),
    ]
    add_file(
        data_dir,
        "snapshots",
        [(url, html, 200, at(DAY, hours)) for url, html, hours in fetches],
    )
    add_file(
        data_dir,
        "requests",
        [
            (request_id, OTHER_SITE, f"{OTHER_SITE}/find", None, DAY, at(DAY, 3))
            for request_id in (2, 3)
        ],
    )
    return data_dir


def offered(spark, out_dir, run_id):
    outbox_df = output_table(spark, out_dir, "quiz_outbox").read([str(run_id)])
    return {
        row.msg_key: json.loads(row.payload)["content"] for row in outbox_df.collect()
    }


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    return write_two_site_tables(tmp_path_factory.mktemp("flooded"), N_TAGS)


@pytest.mark.parametrize(
    "piece",
    [
        "<strong>AAA<br>정답: x<br>",
        "<strong>a title that grows with every block ",
        "<strong>" + " " * 30,
    ],
    ids=["pairs", "titles", "white space"],
)
def test_memory_scales_linearly_with_page_size(piece):
    small_peak, large_peak = (
        measure_peak_memory(article_parts, piece * n + QUIZ, QUIZ_RULES, False, True)
        for n in (2500, 5000)
    )
    assert large_peak < 2.3 * small_peak


def test_pair_repeated_in_every_block_is_deduplicated():
    assert list(copy_parts("<strong> " * N_TAGS + "AAA<br>정답: x", QUIZ_RULES)) == [
        (N_TAGS, [["AAA", "정답: x"]])
    ]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            quiz.answer_digest,
            "n_pairs content",
            [(1, MESSAGE), (N_PAIRS, None), (N_PAIRS, None)],
        ),
        (
            quiz.quiz_point_in_time,
            "n_pairs sent",
            [(1, True), (N_PAIRS, True), (N_PAIRS, False)],
        ),
        (
            quiz.request_outcomes,
            "*",
            [
                (SITE, "answers", 1),
                (OTHER_SITE, "answers", 1),
                (OTHER_SITE, "duplicate", 1),
            ],
        ),
        (quiz.extraction_drift, "n_pairs n_lost_answers", [(1, 0), (N_PAIRS, 0)]),
        (
            quiz.late_answers,
            "n_answers n_late mean_hours_late",
            [(1, 0, None), (N_PAIRS, N_PAIRS - 1, 2.0)],
        ),
        (quiz.quiz_alert_latency, "month_start n_articles", [(MONTH, 1), (MONTH, 1)]),
        (
            quiz.answer_consensus,
            "title answer n_agree",
            [("AAA", "x", 2), ("BBB", "y", 1)],
        ),
        (pages.frequent_quiz_titles, "*", [("AAA", N_PAIRS - N_TAGS + 1)]),
        (
            web.stream_new_answers,
            "url answer",
            [(ARTICLE, "x"), (BROKEN, "x"), (BROKEN, "y")],
        ),
        (web.stream_new_articles, "request_id content", [(1, MESSAGE)]),
    ],
)
def test_job_counts_all_pairs_without_materializing_them(
    spark, flooded_dir, job, columns, expected
):
    assert_same_rows(job(spark, flooded_dir).select(*columns.split()), expected)


def test_detects_change_after_send_among_duplicate_pairs(spark, tmp_path):
    data_dir = write_two_site_tables(tmp_path, N_TAGS)
    add_file(data_dir, "ledger", [(BROKEN, LABEL, at(DAY, 1))])
    assert_same_rows(
        quiz.answers_changed_after_send(spark, data_dir),
        [(BROKEN, "BBB", "y", "added")],
    )


def test_malformed_page_fails_only_its_request_and_is_queued_once_fixed(
    spark, tmp_path
):
    data_dir = write_two_site_tables(tmp_path / "in", N_TAGS)
    outcomes_df = quiz.quiz_daily_run(spark, data_dir, run_id=1, out_dir=tmp_path).drop(
        "date_label", "url"
    )
    expected = [
        (1, "offered", 1, MESSAGE),
        (2, "too_long", N_PAIRS, None),
        (3, "duplicate", None, None),
    ]
    assert_same_rows(outcomes_df, expected)
    assert offered(spark, tmp_path, 1) == {ARTICLE: MESSAGE}
    add_file(data_dir, "snapshots", [(BROKEN, SOUND, 200, at(DAY, 4))])
    quiz.quiz_daily_run(spark, data_dir, run_id=2, out_dir=tmp_path)
    assert offered(spark, tmp_path, 2) == {
        ARTICLE: MESSAGE,
        BROKEN: MESSAGE.replace(ARTICLE, BROKEN),
    }


def test_long_list_within_limit_is_not_truncated(spark, tmp_path):
    n_tags = 400
    quiz.quiz_digest(
        spark, write_two_site_tables(tmp_path / "in", n_tags), out_dir=tmp_path
    )
    pairs = [
        pair
        for i in range(n_tags)
        for pair in [("AAA", "x")] * (n_tags - 1 - i) + [("BBB", "y")]
    ]
    message = MESSAGE.replace(ARTICLE, BROKEN).replace(
        listed([("AAA", "x")]), listed(pairs)
    )
    assert offered(spark, tmp_path, 0) == {ARTICLE: MESSAGE, BROKEN: message}


def test_list_length_limit_does_not_apply_to_valid_html(spark, tmp_path):
    rules = replace(QUIZ_RULES, max_list_length=1)
    digests_df = quiz.quiz_digest(
        spark, write_two_site_tables(tmp_path / "in", 2), rules=rules, out_dir=tmp_path
    )
    assert_same_rows(
        digests_df["url", "n_pairs", "content"],
        [(ARTICLE, 1, MESSAGE), (BROKEN, 3, None)],
    )
    assert offered(spark, tmp_path, 0) == {ARTICLE: MESSAGE}
