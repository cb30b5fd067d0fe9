"""Tests for the extraction rules, using handwritten pages with known answers, and for the quiz job's steps.

All sites and articles are synthetic.
"""

import json
from dataclasses import replace
from datetime import date
from itertools import product

from kumopost.functions.markup_repair import repaired
from kumopost.operators.articles import parse_articles, parse_quizzes
from kumopost.plans import pages, quiz
from kumopost.rules import QUIZ_RULES, QuizRules
from kumopost.sources.outputs import output_table
from kumopost.sources.tables import read_table
from tests.support.plain_jobs import get_reference_jobs
from tests.support.plain_pages import Page
from tests.support.tables import add_file, assert_same_rows, at, write_tables

DAY = date(2025, 1, 5)
SITE = "https://s.example"

# Square brackets are shorthand for a <strong> element.
PAIR_CASES = {
    "[가나다 스토어<br>정답 - 하나, 둘]": [("가나다 스토어", "하나, 둘")],
    "[AAA][정답: x]": [("AAA", "x")],
    "[AAA][BBB][정답: x]": [("BBB", "x")],
    "[AAA][정답: x][정답: y]": [("AAA", "x")],
    "[AAA][정답:][■ note][정답: y]": [("AAA", "y")],
    "[AAA][정답: x][AAA][정답: x]": [("AAA", "x"), ("AAA", "x")],
    "[AB][정답: x]": [],
    "[🎯a][정답: x]": [("🎯a", "x")],
    "[AAA][정답-x][정답 : y]": [],
    "[AAA][오늘 정답 - A 정답: B]": [("AAA", "오늘 A 정답: B")],
    "[AAA][정답-A 정답: B]": [("AAA", "A 정답: B")],
    "[AA<br>BB][정답: x]": [("AABB", "x")],
    "[AAA<br class=m>정답: x]": [],
    "[A&amp;B][정답: x&amp;y&nbsp;]": [("A&B", "x&amp;y&nbsp;")],
    "[[AAA]<br>정답: x][정답: y]": [("AAA", "x"), ("AAA", "y")],
    "<b>AAA</b>[정답: x]": [],
    "[AAA]<article>[정답: x]</article>": [],
}

ARTICLE_CASES = {
    "<p class=title>A</p><h1>B</h1>": ("A", False, True, "AB"),
    "<title> T </title><body><h1> </h1><p class=headline>B</p></body>": (
        "T",
        True,
        True,
        "B",
    ),
    "<article></article><div class=text>x</div>y": ("", True, True, "xy"),
    "<article></b></article>y": ("", True, True, "y"),
    "<article> </article>y": ("", True, False, ""),
    "<article><!-- --></article>y": ("", True, False, ""),
    "<div class=content-wrap>x<div class='a content'>y</div></div>": (
        "",
        True,
        False,
        "y",
    ),
    "": ("", True, True, ""),
}


def bold(text):
    return text.replace("[", "<strong>").replace("]", "</strong>")


def make_pages_df(spark, texts):
    return spark.createDataFrame(
        [(text, bold(text)) for text in texts], "url string, html string"
    )


def write_site_tables(data_dir, anchors, articles):
    """Write one request for 5 January, a search page with the given (href, date label) anchors, and the articles."""
    search_html = "".join(
        f'<a href="{href}">{label} 별콩 행운퀴즈 정답</a>' for href, label in anchors
    )
    snapshots = [
        (SITE + path, bold(html), 200, at(DAY))
        for path, html in {"/find": search_html, **articles}.items()
    ]
    return write_tables(
        data_dir,
        requests=[(1, SITE, f"{SITE}/find", None, DAY, at(DAY, 1))],
        snapshots=snapshots,
    )


def test_pairs_titles_with_answers(spark):
    quizzes = parse_quizzes(make_pages_df(spark, PAIR_CASES)).collect()
    assert {page.url: list(map(tuple, page.pairs)) for page in quizzes} == PAIR_CASES


def test_pairing_matches_reference_for_all_short_segment_sequences(spark):
    segments = ("[title {}]", "[정답: {}]", "[정답:]", "[■ {}]")
    bodies = [
        "".join(segment.format(n) for n, segment in enumerate(seq))
        for seq in product(segments, repeat=6)
    ]
    for body, pairs in (
        parse_quizzes(make_pages_df(spark, bodies)).select("url", "pairs").collect()
    ):
        assert list(map(tuple, pairs)) == Page(bold(body)).pairs


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT concat('<h1>a', string(X'FF'), '</h1>') AS html")
    assert parse_articles(invalid_df).first().title == "a\ufffd"


def test_extracts_title_and_body_with_fallbacks(spark):
    articles_df = parse_articles(make_pages_df(spark, ARTICLE_CASES)).drop(
        "body_html", "blocks"
    )
    assert_same_rows(
        articles_df, [(html, *expected) for html, expected in ARTICLE_CASES.items()]
    )


def test_rules_support_special_characters(spark):
    rules = QuizRules(
        bold_selectors=("b.q",),
        answer_word="(a)'",
        answer_markers=("(a)':",),
        stop_words=("\\${x}",),
    )
    html = "<b class=q>Title</b><b class=q>ad \\${x}</b><b>other</b><b class=q>(a)': yes</b>"
    assert parse_quizzes(make_pages_df(spark, [html]), rules).first().pairs == [
        ("Title", "yes")
    ]


def test_inner_html_matches_extracted_text(spark, data_dir):
    bodies_df = pages.extract_articles(spark, data_dir).select("body_text", "body_html")
    blocks_df = pages.extract_bold_blocks(spark, data_dir).select("text", "inner_html")
    assert all(
        Page(html).root.text() == text
        for text, html in bodies_df.union(blocks_df).collect()
    )


def test_date_matches_as_substring_unless_strict(spark, tmp_path):
    data_dir = write_site_tables(
        tmp_path,
        [("", "1월 5일"), ("//h/nov", "11월 5일"), ("http://h/jan", "1월 5일")],
        {},
    )
    strict_rules = replace(QUIZ_RULES, strict_date=True)
    assert_same_rows(
        quiz.first_matching_link(spark, data_dir), [(1, "1월 5일", 1, f"{SITE}//h/nov")]
    )
    assert_same_rows(
        quiz.first_matching_link(spark, data_dir, rules=strict_rules),
        [(1, "1월 5일", 2, "http://h/jan")],
    )


def test_does_not_fall_back_to_next_link_when_first_page_is_missing(spark, tmp_path):
    data_dir = write_site_tables(
        tmp_path, [("/dead", "1월 5일"), ("/1", "1월 5일")], {"/1": "x"}
    )
    assert quiz.quiz_digest(spark, data_dir).isEmpty()
    assert_same_rows(
        quiz.article_fetch_list(spark, data_dir),
        [(f"{SITE}/dead", 1, at(DAY, 1), 0, None)],
    )


def test_browser_repair_recovers_answer_lost_to_unclosed_tag(spark, tmp_path):
    articles = {"/broken": "<p>[AAA</p><p>정답: x]</p>", "/sound": "[BBB][정답: y]"}
    data_dir = write_site_tables(tmp_path, [], articles)
    assert_same_rows(
        pages.pair_titles_answers(spark, data_dir).select("title"), [("BBB",)]
    )
    assert_same_rows(
        pages.browser_repaired_answers(spark, data_dir),
        [
            (f"{SITE}/broken", 1, "AAA", "x", True),
            (f"{SITE}/sound", 1, "BBB", "y", False),
        ],
    )


def test_repair_changes_only_malformed_pages(spark, data_dir):
    reference, expected = get_reference_jobs(data_dir), []
    for url, page in reference.pages.items():
        repaired_html = repaired(reference.latest(url)["html"] or "")
        pairs = Page(repaired_html).pairs if repaired_html else page.pairs
        expected += [
            (url, ordinal, *pair, bool(repaired_html))
            for ordinal, pair in enumerate(pairs, 1)
        ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(pages.browser_repaired_answers(spark, data_dir), expected)


def test_long_article_is_not_truncated(spark, tmp_path):
    def make_article_html(last_answer):
        return bold(
            "".join(f"[title {n}<br>정답: {n}]" for n in range(10_000))
            + f"[the end][정답: {last_answer}]"
        )

    snapshots = [
        ("u", make_article_html("old"), 200, at(DAY)),
        ("u", make_article_html("new"), 200, at(DAY, 2)),
    ]
    data_dir = write_tables(
        tmp_path, snapshots=snapshots, ledger=[("u", None, at(DAY, 1))]
    )
    changes_df = quiz.answers_changed_after_send(spark, data_dir)
    assert_same_rows(
        changes_df,
        [("u", "the end", "old", "removed"), ("u", "the end", "new", "added")],
    )


def test_edited_title_or_answer_is_not_counted_as_late(spark, tmp_path):
    versions = [
        "[AAA][정답: x]",
        "[AAA edited][정답: x]",
        "[AAA edited][정답: y]",
        "[BBB][정답: z][AAA edited][정답: y]",
    ]
    snapshots = [
        (f"{SITE}/1", bold(version), 200, at(DAY, hour))
        for hour, version in enumerate(versions)
    ]
    assert_same_rows(
        quiz.late_answers(spark, write_tables(tmp_path, snapshots=snapshots)),
        [(SITE, 2, 1, 3.0, 3.0, 1)],
    )


def test_article_is_requeued_until_delivery_succeeds(spark, tmp_path):
    data_dir = write_site_tables(
        tmp_path / "in", [("/1", "1월 5일")], {"/1": "<h1>T</h1>"}
    )
    outbox, ledger = (
        output_table(spark, tmp_path, name) for name in ("quiz_outbox", "ledger")
    )

    def simulate_delivery(run_id, status):
        (message,) = outbox.read([str(run_id)]).collect()
        add_file(
            data_dir,
            "receipts",
            [(run_id, message.message_id, status, at(DAY, run_id))],
        )
        return json.loads(message.payload)

    quiz.quiz_digest(spark, data_dir, run_id=1, out_dir=tmp_path)
    content = f"🎯 **T**\n🔗 {SITE}/1\n\n📅 **1월 5일 별콩 행운퀴즈 정답**\n\n❌ 정답을 찾을 수 없습니다.\n"
    assert simulate_delivery(1, 500) == {"content": content}
    assert (
        quiz.quiz_digest_resume(spark, data_dir, run_id=2, out_dir=tmp_path)
        .first()
        .n_earlier_offers
        == 1
    )
    assert ledger.read().isEmpty()

    simulate_delivery(2, 204)
    assert quiz.quiz_digest_resume(
        spark, data_dir, run_id=3, out_dir=tmp_path
    ).isEmpty()
    assert quiz.quiz_digest(spark, data_dir, run_id=4, out_dir=tmp_path).isEmpty()
    assert_same_rows(ledger.read(), [(f"{SITE}/1", "1월 5일", at(DAY, 2))])


def test_rerun_overwrites_only_messages_with_same_run_id(spark, tmp_path):
    data_dir = write_site_tables(tmp_path / "in", [("/1", "1월 5일")], {"/1": "x"})
    for run_id in (1, 2):
        quiz.quiz_digest(spark, data_dir, run_id=run_id, out_dir=tmp_path)
    empty_requests_df = read_table(spark, data_dir, "requests").filter("request_id > 1")
    quiz.quiz_digest(
        spark, data_dir, requests=empty_requests_df, run_id=1, out_dir=tmp_path
    )
    assert_same_rows(
        output_table(spark, tmp_path, "quiz_outbox").read().select("run_id"), [(2,)]
    )


def test_site_reliability_is_unchanged_with_broadcast_disabled(
    spark, odd_dir, monkeypatch
):
    expected_df = quiz.site_reliability(spark, odd_dir, iterations=2)
    monkeypatch.setattr("kumopost.operators.joins._MAX_BROADCAST_ROWS", 0)
    assert_same_rows(quiz.site_reliability(spark, odd_dir, iterations=2), expected_df)
