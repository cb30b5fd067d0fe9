"""Tests for parsing and repairing a single page's HTML. All markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kumopost.functions import markup
from kumopost.functions.markup import LINE_BREAK, WHOLE_PAGE, outline
from kumopost.functions.markup_repair import repaired
from kumopost.functions.page_parts import anchor_parts, article_parts
from kumopost.rules import QUIZ_RULES
from tests.support.plain_pages import Page

HTML_FRAGMENTS = (
    "<strong>",
    "</strong>",
    "<STRONG class='q'>",
    "<b>",
    "</b>",
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    '<a href="/x?a=1&amp;b">',
    "</a>",
    "<li>",
    "<td>",
    "</td>",
    "<span>",
    "</span>",
    "<br>",
    "<br/>",
    '<br id="x">',
    "<img alt='<b>'>",
    "<!-- <strong> -->",
    "<script>'</b>'</script>",
    "가",
    " ",
    "&amp;",
    "&#160;",
    "1 < 2",
)
html_strategy = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join)


def extract_matches(html, selector):
    page = markup.Page(html)
    return [
        ("|".join(page.lines(element)), page.href(element))
        for element in page.matching([selector])
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<a>x</a><A HREF>y</A><a href=''>", [("x", None), ("y", ""), ("", "")]),
        ("<a href=/p/ id=1>x</a><a\nhref = ' q '>y", [("x", "/p/"), ("y", " q ")]),
        ('<a data-href="no" title="href=no >" href="1" href="2">x', [("x", "1")]),
        (
            '<a href="?a=1&amp;b=2&copy=3&#38;">&copy 3 &bogus;',
            [("© 3 &bogus;", "?a=1&b=2&copy=3&")],
        ),
        ("<p><a>x<a>y</p>z", [("xy", None), ("y", None)]),
        ("<a>x</b></p>y<br>z</a>", [("xy|z", None)]),
        ("<a/>x", [("x", None)]),
        ("<!-- <a>x</a> --><SCRIPT>'<a>'</script ><style><a></style>", []),
        ("<a>x<!-- cut", [("x", None)]),
        ("<a>x<script>cut", [("x", None)]),
        ('<a>x</a><a href="/cut', [("x", None)]),
        ("<a>1 < 2 <3 &#xD800;</a>", [("1 < 2 <3 \ufffd", None)]),
        ("<abbr>x</abbr><scripted><a>y</a></scripted>", [("y", None)]),
    ],
)
def test_anchors(html, expected):
    assert extract_matches(html, "a") == expected


def test_numeric_entity_consumes_all_digits():
    entities = f"&#{'0' * 5000}65;&#x{'0' * 40}42&#{'9' * 5000};"
    assert extract_matches(f'<a href="{entities}">{entities}</a>', "a") == [
        ("AB\ufffd", "AB\ufffd")
    ]


def test_classes_match_as_whole_case_sensitive_words():
    html = "<i class=Title>1</i><i class='sub-title'>2</i><i CLASS='big\ttitle'>3</i><i id=title>4</i>"
    assert (
        extract_matches(html, ".title")
        == extract_matches(html, "i.title")
        == [("3", None)]
    )


@given(html_strategy)
@settings(max_examples=500, deadline=None)
def test_elements_match_reference_parser(html):
    page = markup.Page(html)
    nodes = Page(html).root.find("strong")
    for element, node in zip(page.matching(["strong"]), nodes, strict=True):
        assert (
            page.lines(element)
            == node.lines()
            == Page(page.inner_html(element)).root.lines()
        )
        assert (page.text(element), page.is_empty(element)) == (
            node.text(),
            not node.children,
        )
        assert all(
            page.holds(element, [word]) == (word in node.text())
            for word in ("가", " ", "& 가", "2 1")
        )


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<div></b>",
        "<script ",
        "&#" + "9" * 50,
        "</",
        "<span></i>",
        "<p><b>x",
    ]
    + [
        '<p class="text">words',
        "<h1>words",
        "<article>",
        "<strong>words",
        "<strong> ",
        "<a href=x>별콩 행운퀴즈 정답",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    article_parts(piece * 40_000, QUIZ_RULES, with_html=True, for_pairing=True)
    list(anchor_parts(piece * 40_000, QUIZ_RULES.keyword, outermost=True))
    repaired(piece * 40_000)
    outline(piece * 40_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p><b>1</b></p><p>2", None),
        ("<p><i>1</p></b>2", None),
        ("<p><b>1</p><p>2</b>3</p>", "<p><b>1</b></p><p><b>2</b>3</p>"),
        ("<p>1<i>2<b>3</i>4</b>5</p>", "<p>1<i>2<b>3</b></i><b>4</b>5</p>"),
        ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
        ("<b><i><p>1</b>2", "<b><i></b><p><b>1</b>2"),
        (
            "<p><b class=q>1<p><i>2</i><br>3",
            "<p><b class=q>1</b><p><b class=q><i>2</i><br>3</b>",
        ),
        ("<p><b>1</p>2<b>3<br>4</b>5", "<p><b>1</b></p><b>2</b><b>3<br>4</b><b>5</b>"),
        ("<ul><li><b>1<li>2</ul>", "<ul><li><b>1</b><li><b>2</b></ul>"),
        (
            "<p><b><b><b></p>1</b></b>2</b>3",
            "<p><b><b><b></b></b></b></p><b>1</b><b>2</b>3",
        ),
        (
            "<table><tr><td><b>1</td><td>2</td></tr></table>3",
            "<table><tr><td><b>1</b></td><td>2</td></tr></table>3",
        ),
        (
            "<p><b>1</p><table><tr><td>2<td>3</table>4",
            "<p><b>1</b></p><table><tr><td>2<td>3</table><b>4</b>",
        ),
    ],
)
def test_repair_matches_browser_bold_rendering(html, expected):
    assert repaired(html) == expected


@pytest.mark.parametrize(
    "bulk",
    [f"<table>{'<tr><td>a<td>b' * 5000}</table>", "<option>x" * 5000],
    ids=["rows", "options"],
)
def test_repairs_malformed_pairs_around_large_unrelated_markup(bulk):
    malformed_html = "<p><strong>AAA</p><p>정답: x</strong></p>"
    assert (
        extract_matches(repaired(malformed_html + bulk + malformed_html), "strong")
        == [("AAA", None), ("정답: x", None)] * 2
    )


@given(html_strategy)
@settings(max_examples=500, deadline=None)
def test_outline_contains_text_of_every_element(html):
    text, elements, lines = outline(html)
    spans = {
        pos: text[start : start + size].decode().replace(LINE_BREAK, "")
        for pos, _, _, start, size in elements
    }
    page = markup.Page(html)
    tags = {selectors[0] for _, _, selectors, _, _ in elements}
    assert spans == {
        element: page.text(element) for element in [WHOLE_PAGE, *page.matching(tags)]
    }
    assert all(line in spans[parent_pos] for parent_pos, line in lines)


def test_outline_grows_linearly_with_unclosed_paragraphs():
    small_size, large_size = (
        len(repr(outline("<p>some words of a paragraph" * n))) for n in (2000, 20_000)
    )
    assert large_size < 12 * small_size


@given(html_strategy)
@settings(max_examples=500, deadline=None)
def test_repair_preserves_text(html):
    assert markup.Page(repaired(html) or html).lines(WHOLE_PAGE) == markup.Page(
        html
    ).lines(WHOLE_PAGE)
