"""A malformed page affects only its own request. All sites and pages here are synthetic."""

import json
import tracemalloc
from datetime import date
from functools import partial
from html import escape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kumopost.functions.page_parts import (
    anchor_parts,
    answer_parts,
    article_parts,
    block_parts,
    copy_parts,
    batch_by_size,
    link_hrefs,
    pairing_parts,
)
from kumopost.operators.articles import parse_quizzes
from kumopost.operators.digests import QUIZ_NO_PAIRS, with_answer_list
from kumopost.plans import pages, pages_sql, quiz
from kumopost.rules import QUIZ_RULES
from kumopost.sources.outputs import output_table
from kumopost.streaming import web
from tests.support.plain_pages import Page
from tests.support.tables import add_file, assert_same_rows, at, run_sql, write_tables

DAY, N_UNCLOSED = date(2025, 2, 10), 20_000
SITE = "https://s.example"
SEARCH, ARTICLE = f"{SITE}/find", f"{SITE}/1"
LINK = '<a href="/1">2월 10일 별콩 행운퀴즈 정답</a>'
QUIZ = "<strong>AAA<br>정답: x</strong>"
MESSAGE = f"🎯 **T**\n🔗 {ARTICLE}\n\n📅 **2월 10일 별콩 행운퀴즈 정답**\n\n**1. AAA**\n└ x\n\n"


def make_unclosed_tags(tag, n=N_UNCLOSED):
    return f"<{tag}>some words that every element around them holds too " * n


# Each layout contains the quiz once, plus n unclosed elements that match a selector.
LAYOUTS = {
    "containers after the body": lambda n: f"<h1>T</h1><article>{QUIZ}</article>{make_unclosed_tags('p class=text', n)}",
    "containers as the body": lambda n: f"<h1>T</h1>{make_unclosed_tags('p class=text', n)}{QUIZ}",
    "headings": lambda n: f"<h1>T</h1><article>{QUIZ}</article>{make_unclosed_tags('h1', n)}{make_unclosed_tags('title', n)}",
    "bodies": lambda n: f"<h1>T</h1>{make_unclosed_tags('body', n)}{QUIZ}",
    "bold outside the body": lambda n: f"<h1>T</h1>{make_unclosed_tags('strong', n)}<article>{QUIZ}</article>",
    "bold after the quiz": lambda n: f"<h1>T</h1><article>{QUIZ}{make_unclosed_tags('strong', n)}",
    "bold before the quiz": lambda n: f"<h1>T</h1><article><p>{make_unclosed_tags('strong', n)}■</p>{QUIZ}",
    "bold answers": lambda n: f"<h1>T</h1><article>{QUIZ}{'<strong>정답 - an answer that finds no title before it ' * n}",
    "bold lines": lambda n: f"<h1>T</h1><article>{QUIZ}{'<strong>정답 - an answer on a line all of its own<br>' * n}",
}


def write_site_tables(data_dir, article_html, search_html=LINK):
    snapshots = [
        (SEARCH, search_html, 200, at(DAY)),
        (ARTICLE, article_html, 200, at(DAY)),
    ]
    return write_tables(
        data_dir,
        requests=[(1, SITE, SEARCH, None, DAY, at(DAY, 1))],
        snapshots=snapshots,
    )


def make_page(blocks):
    return Page(
        "".join(
            f"<strong>{'<br>'.join(map(escape, lines))}</strong>" for lines in blocks
        )
    )


def listed(pairs):
    return "".join(
        f"**{ordinal}. {title}**\n└ {answer}\n\n"
        for ordinal, (title, answer) in enumerate(pairs, 1)
    )


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_parsing_uses_linear_memory(layout):
    html = LAYOUTS[layout](5000)
    assert measure_peak_memory(article_parts, html, QUIZ_RULES, True, True) < 40 * len(
        html
    )


@pytest.mark.parametrize(
    ("parse", "piece", "n", "n_parts"),
    [
        (anchor_parts, make_unclosed_tags("a href=/1", 1), 3000, 3000),
        (
            partial(block_parts, rules=QUIZ_RULES),
            make_unclosed_tags("strong", 1),
            3000,
            3000,
        ),
        (
            partial(answer_parts, rules=QUIZ_RULES),
            f"<strong>정답: {'x' * 1000}<br>",
            200,
            200 * 201 // 2,
        ),
        (
            partial(pairing_parts, rules=QUIZ_RULES),
            f"<strong>{'A' * 2000}<br>정답: x<br>",
            200,
            200 * 201 // 2,
        ),
    ],
    ids=["anchors", "blocks", "answers", "pairs"],
)
def test_large_parser_output_is_batched_in_bounded_memory(parse, piece, n, n_parts):
    batch_sizes = []
    assert (
        measure_peak_memory(
            lambda: batch_sizes.extend(map(len, batch_by_size(parse(piece * n))))
        )
        < 10 << 20
    )
    assert sum(batch_sizes) == n_parts and len(batch_sizes) > 15


@pytest.mark.parametrize(
    "anchor",
    [
        make_unclosed_tags("a href=/1", 1),
        '<a href="/1">2월 10일 is a date that starts inside number 1',
    ],
)
def test_search_page_parsing_uses_linear_memory(anchor):
    html = f"<p>{make_unclosed_tags('a href=/x', 5000)}</p>{anchor * 5000}{LINK}"
    assert measure_peak_memory(
        list, anchor_parts(html, QUIZ_RULES.keyword, True)
    ) < 40 * len(html)
    assert measure_peak_memory(link_hrefs, html) < 40 * len(html)
    assert measure_peak_memory(link_hrefs, html, QUIZ_RULES.keyword) < 40 * len(html)


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    article_html = LAYOUTS["containers after the body"](
        N_UNCLOSED
    ) + make_unclosed_tags("strong")
    return write_site_tables(tmp_path_factory.mktemp("broken"), article_html)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (pages.extract_articles, [("T", False, False, "AAA정답: x", QUIZ)]),
        (pages.extract_bold_blocks, [(0, "AAA정답: x", "AAA<br>정답: x")]),
        (pages.split_segments, [(0, 0, "AAA"), (0, 1, "정답: x")]),
        (
            pages.classify_segments,
            [(0, 0, "AAA", "title", None), (0, 1, "정답: x", "answer", "x")],
        ),
        (pages.extract_answers, [(0, 1, "x")]),
        (pages.pair_titles_answers, [(1, "AAA", "x")]),
        (pages.browser_repaired_answers, [(1, "AAA", "x", True)]),
        (quiz.request_articles, [(1, "2월 10일", at(DAY), "T", "AAA정답: x")]),
        (quiz.answer_digest, [(1, "2월 10일", 1, MESSAGE)]),
        (quiz.quiz_daily_run, [(1, "2월 10일", "offered", 1, MESSAGE)]),
        (web.stream_new_answers, [("AAA", "x", at(DAY), at(DAY))]),
    ],
)
def test_each_job_parses_quiz_followed_by_unclosed_tags(
    spark, broken_dir, job, expected
):
    assert_same_rows(
        job(spark, broken_dir).filter(f"url = '{ARTICLE}'").drop("url"), expected
    )


def test_message_reaches_outbox_despite_unclosed_links_and_bold_tags(spark, tmp_path):
    article_html = (
        LAYOUTS["bold before the quiz"](N_UNCLOSED)
        + make_unclosed_tags("p class=text")
        + make_unclosed_tags("strong")
    )
    data_dir = write_site_tables(
        tmp_path,
        article_html,
        f"<p>{make_unclosed_tags('a href=/x')}</p>{make_unclosed_tags('a href=/1')}{LINK}",
    )
    assert [
        json.loads(row.payload) for row in quiz.outbox_sink(spark, data_dir).collect()
    ] == [{"content": MESSAGE}]
    target_counts_df = (
        pages.resolve_links(spark, data_dir).groupBy("target", "target_state").count()
    )
    assert_same_rows(
        target_counts_df,
        [(f"{SITE}/x", "unfetched", N_UNCLOSED), (ARTICLE, "ok", N_UNCLOSED + 1)],
    )
    assert_same_rows(pages.distinct_quiz_links(spark, data_dir), [(DAY, 1, 1)])


def test_extracts_title_and_pair_from_every_malformed_layout(spark, tmp_path):
    snapshots = [
        (name, layout(N_UNCLOSED), 200, at(DAY)) for name, layout in LAYOUTS.items()
    ]
    data_dir = write_tables(tmp_path, snapshots=snapshots)
    assert_same_rows(
        pages.extract_articles(spark, data_dir)["url", "title"],
        [(name, "T") for name in LAYOUTS],
    )
    assert_same_rows(
        pages.pair_titles_answers(spark, data_dir),
        [(name, 1, "AAA", "x") for name in LAYOUTS],
    )


def test_answer_position_counts_unclosed_bold_tags_without_answers(spark, tmp_path):
    positions = {"bold after the quiz": 0, "bold before the quiz": N_UNCLOSED}
    data_dir = write_tables(
        tmp_path,
        snapshots=[
            (name, LAYOUTS[name](N_UNCLOSED), 200, at(DAY)) for name in positions
        ],
    )
    assert_same_rows(
        pages.extract_answers(spark, data_dir),
        [(name, pos, 1, "x") for name, pos in positions.items()],
    )


def test_pair_ordinals_are_consecutive_across_batches_of_a_page(spark, tmp_path):
    n, long_title = 120, "A" * 500
    html = "".join(f"<strong>{long_title}<br>정답: {i}<br>" for i in range(n))
    data_dir = write_tables(
        tmp_path,
        snapshots=[(ARTICLE, html, 200, at(DAY)), (SEARCH, QUIZ, 200, at(DAY))],
    )
    answers = (str(i) for start in range(n) for i in range(start, n))
    expected = [
        (ARTICLE, ordinal, long_title, answer)
        for ordinal, answer in enumerate(answers, 1)
    ]
    assert_same_rows(
        pages.pair_titles_answers(spark, data_dir), [*expected, (SEARCH, 1, "AAA", "x")]
    )


def test_lost_answer_count_does_not_overflow_int32(spark):
    n = 70_000
    rows = [(name, LAYOUTS[name](n)) for name in ("bold answers", "bold lines")]
    quizzes_df = parse_quizzes(spark.createDataFrame(rows, "url string, html string"))
    assert_same_rows(
        quizzes_df["url", "n_lost_answers"],
        [("bold answers", n), ("bold lines", n * (n + 1) // 2)],
    )


BOLD_FRAGMENTS = ("<strong>",) * 2 + (
    "</strong>",
    "<p>",
    "</p>",
    "<br>",
    "AAA",
    "B",
    "🎯",
    " ",
    "■",
    "정답:",
    "정",
    "답: y",
)
LINE_FRAGMENTS = (
    "<br>CCC<br>",
    "<br>정답 - z<br>",
    "<br id=1>",
    "&nbsp;",
    "&amp;",
    "정답 -",
)


@given(
    st.lists(st.sampled_from(BOLD_FRAGMENTS + LINE_FRAGMENTS), max_size=30).map("".join)
)
@settings(max_examples=1000, deadline=None)
def test_block_pruning_preserves_pairs(html):
    *_, nested, blocks = article_parts(html, QUIZ_RULES, for_pairing=True)
    pruned_page = make_page(lines for lines, _ in blocks)
    full_page = Page(html)
    n_pairs, n_lost, runs = nested or (
        len(pruned_page.pairs),
        pruned_page.n_lost,
        [(0, len(pruned_page.pairs), 0)],
    )
    indexed_pairs = [
        (offset + i, pruned_page.pairs[start + i])
        for start, length, offset in runs
        for i in range(length)
    ]
    assert (indexed_pairs, n_pairs, n_lost) == (
        list(enumerate(full_page.pairs)),
        len(full_page.pairs),
        full_page.n_lost,
    )
    expanded_pairs = (
        pair
        for n_copies, blocks in copy_parts(html, QUIZ_RULES)
        for pair in make_page(blocks).pairs * n_copies
    )
    assert sorted(expanded_pairs) == sorted(full_page.pairs)


def test_answer_list_includes_every_pair_for_randomly_nested_bold_tags(spark):
    rng = Random(1)
    html_docs = {
        "<strong>" + "".join(rng.choices(BOLD_FRAGMENTS + LINE_FRAGMENTS, k=60))
        for _ in range(500)
    }
    quizzes_df = parse_quizzes(
        spark.createDataFrame(
            [(html, html) for html in html_docs], "url string, html string"
        )
    )
    expected = [
        (html, len(pairs := Page(html).pairs), listed(pairs) or QUIZ_NO_PAIRS)
        for html in html_docs
    ]
    assert_same_rows(
        with_answer_list(quizzes_df)["url", "n_pairs", "answers"], expected
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (pages.pair_titles_answers, pages_sql.PAIR_TITLES_ANSWERS),
        (pages.extract_answers, pages_sql.EXTRACT_ANSWERS),
        (pages.classify_segments, pages_sql.CLASSIFY_SEGMENTS),
    ],
    ids=["pairs", "answers", "segments"],
)
def test_jobs_match_reference_sql_for_randomly_nested_bold_tags(
    spark, tmp_path, job, sql
):
    rng = Random(0)
    html_docs = (
        "<strong>" + "".join(rng.choices(BOLD_FRAGMENTS + LINE_FRAGMENTS, k=40))
        for _ in range(1500)
    )
    data_dir = write_tables(
        tmp_path,
        snapshots=[(str(i), html, 200, at(DAY)) for i, html in enumerate(html_docs)],
    )
    expected = run_sql(data_dir, sql)
    assert len(expected) > 1500
    assert_same_rows(job(spark, data_dir), expected)


def test_selects_inner_anchor_when_only_its_date_is_at_a_digit_boundary(
    spark, tmp_path
):
    data_dir = write_site_tables(tmp_path, QUIZ, f'<a href="/outer">page 1{LINK}')
    assert_same_rows(
        quiz.date_match_audit(spark, data_dir),
        [(1, "2월 10일", f"{SITE}/outer", ARTICLE)],
    )


INVALID_PAGE_CASES = [
    (None, 200, "empty"),
    ("\ufeff \xa0\u3000\n", 206, "empty"),
    ('{"a": "1 < 2 <한 </x <!"}', 206, "not_html"),
    ("\u200b", 204, "not_html"),
    ("<p>whole</p>", 206, "cut_off"),
    ("<HTML><body>cut</htm", 299, "cut_off"),
    ("<!-- <htmlish -->", 200, "cut_off"),
    ("</hTml <html>", 200, None),
    (make_unclosed_tags("p"), 200, None),
    ("", 404, None),
    (None, None, None),
]


def test_quarantine_reports_first_matching_reason(spark, tmp_path):
    snapshots = [
        (str(i), html, status, at(DAY))
        for i, (html, status, _) in enumerate(INVALID_PAGE_CASES)
    ]
    older_snapshots = [
        (url, "" if i % 2 else "<p>", 200, at(DAY, -1))
        for i, (url, *_) in enumerate(snapshots)
    ]
    expected = [
        (str(i), status, at(DAY), reason, 0)
        for i, (_, status, reason) in enumerate(INVALID_PAGE_CASES)
        if reason
    ]
    assert_same_rows(
        pages.page_quarantine(
            spark, write_tables(tmp_path, snapshots=snapshots * 2 + older_snapshots)
        ),
        expected,
    )


def test_quarantine_counts_distinct_requests_and_releases_fixed_pages(spark, tmp_path):
    data_dir = write_site_tables(
        tmp_path / "in",
        "",
        f'<html>{LINK}<a href="/find">2월 11일 별콩 행운퀴즈 정답</a>',
    )
    add_file(
        data_dir,
        "requests",
        [(day, SITE, SEARCH, f"2025-02-{day}", DAY, at(DAY)) for day in (10, 11, 12)],
    )
    truncated_page_row = (SEARCH, 200, at(DAY), "cut_off", 4)
    quarantine_df = pages.page_quarantine(spark, data_dir, out_dir=tmp_path)
    assert_same_rows(
        quarantine_df, [truncated_page_row, (ARTICLE, 200, at(DAY), "empty", 2)]
    )
    add_file(data_dir, "snapshots", [(ARTICLE, QUIZ, 200, at(DAY, 1))])
    pages.page_quarantine(spark, data_dir, out_dir=tmp_path)
    assert_same_rows(
        output_table(spark, tmp_path, "page_quarantine").read(), [truncated_page_row]
    )
