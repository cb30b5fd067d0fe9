"""Parse pages into titles, bodies, bold blocks, segments and title/answer pairs.

Each step adds an array column to the page's row, so the steps need no shuffle and also work on streams.
The optimizer prunes columns that the caller doesn't select. Functions that return blocks, segments, answers
or pairs directly emit them as rows instead of arrays, so a page may have any number of them.
"""

import re
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.page_parts import (
    ANSWER_FIELDS,
    ARTICLE_FIELDS,
    BLOCK_FIELDS,
    COPY_FIELDS,
    PAIRING_FIELDS,
    answer_parts,
    article_parts,
    block_parts,
    chosen_pairing_parts,
    copy_parts,
    pairing_parts,
)
from kumopost.functions.text import (
    WHITE_SPACE,
    contains_any,
    escape_html,
    literal,
    trim_whitespace,
    utf16_length,
)
from kumopost.operators.pages import parse_html_to_rows, with_parsed_html
from kumopost.operators.rows import posexplode_array
from kumopost.rules import QUIZ_RULES, QuizRules


def parse_articles(
    pages: DataFrame,
    rules: QuizRules = QUIZ_RULES,
    with_html: bool = False,
    for_pairing: bool = False,
) -> DataFrame:
    """Replace `html` with `title`, `body_text`, `body_html`, their fallback flags and the body's bold `blocks`.

    An empty heading falls back to the `title` element and an empty container to `body`; later matches are never
    evaluated and add no cost. Inner HTML is null unless `with_html` is set. With `for_pairing`, nested blocks are
    deduplicated to one copy of each pair, and `nested` describes the full list of pairs they represent.
    """
    page_cols = [name for name in pages.columns if name != "html"]
    parse = partial(
        article_parts, rules=rules, with_html=with_html, for_pairing=for_pairing
    )
    text = _block_text("b.lines")
    return with_parsed_html(pages, f"parts struct<{ARTICLE_FIELDS}>", parse).selectExpr(
        *page_cols,
        "IF(parts.heading = '', parts.page_title, parts.heading) AS title",
        "parts.heading = '' AS title_fallback",
        "parts.body_fallback",
        "parts.body_text",
        "parts.body_html",
        *(["parts.nested"] if for_pairing else []),
        f"transform(parts.blocks, b -> struct({text} AS text, b.lines AS lines, b.inner_html AS inner_html)) AS blocks",
    )


def with_segments(articles: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Add `segments`. Blocks containing an answer are split into lines that keep HTML entities; others stay whole."""
    texts = _segment_texts("block.text", "block.lines", rules)
    numbered = f"transform({texts}, (text, i) -> named_struct('block_pos', block_pos, 'seg_pos', i, 'text', text))"
    return articles.selectExpr(
        "*", f"flatten(transform(blocks, (block, block_pos) -> {numbered})) AS segments"
    )


def segment_kind_expr(text: str, rules: QuizRules = QUIZ_RULES) -> str:
    """Build a rule-based SQL expression that classifies a segment as `answer`, `title` or `noise`."""
    return f"""CASE WHEN {contains_any(text, rules.answer_markers)} THEN 'answer'
                    WHEN NOT {contains_any(text, rules.stop_words)}
                         AND {utf16_length(text)} >= {rules.min_title_length} THEN 'title'
                    ELSE 'noise' END"""


def with_segment_kinds(articles: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Add `kind` to each segment and, for answers, `answer`: the text with its first marker removed."""
    classified = f"""struct(s.block_pos AS block_pos, s.seg_pos AS seg_pos, s.text AS text,
                            {segment_kind_expr("s.text", rules)} AS kind,
                            {_answer_expr("s.text", rules)} AS answer)"""
    return articles.withColumn(
        "segments", F.expr(f"transform(segments, s -> {classified})")
    )


def with_pairs(articles: DataFrame) -> DataFrame:
    """Add `pairs`, matching each answer to the latest unused title, and count unmatched answers in `n_lost_answers`.

    After noise and empty answers are filtered out, a pair is a title immediately followed by an answer.
    """
    pair_expr = "IF(s.kind = 'title' AND next.kind = 'answer', struct(s.text AS title, next.answer AS answer), NULL)"
    return (
        articles.selectExpr(
            "*", "filter(segments, s -> s.kind = 'title' OR s.answer != '') AS usable"
        )
        .selectExpr("*", "slice(usable, 2, size(usable)) AS following")
        .selectExpr(
            "*",
            f"array_compact(zip_with(usable, following, (s, next) -> {pair_expr})) AS pairs",
        )
        .selectExpr(
            "*",
            "size(array_remove(usable.kind, 'title')) - size(pairs) AS n_lost_answers",
        )
        .drop("usable", "following")
    )


def parse_quizzes(pages: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Parse each page once and apply the steps above to get its title, body, `pairs`, `n_pairs` and `n_lost_answers`.

    Pairs duplicated by nested blocks appear in `pairs` only once. `runs` holds the slices of that array that rebuild
    the full list in order; well-formed markup has one run covering it all. Pages flagged `too_long` only report counts.
    """
    articles = parse_articles(pages, rules, for_pairing=True)
    single_run = (
        "array(named_struct('first', 0, 'length', size(pairs), 'n_earlier', 0L))"
    )
    return with_pairs(
        with_segment_kinds(with_segments(articles, rules), rules)
    ).selectExpr(
        "* EXCEPT (blocks, segments, nested, n_lost_answers)",
        f"IF(nested IS NULL, {single_run}, nested.runs) AS runs",
        "nested IS NOT NULL AND nested.runs IS NULL AS too_long",
        "nvl(nested.n_pairs, size(pairs)) AS n_pairs",
        "nvl(nested.n_lost_answers, n_lost_answers) AS n_lost_answers",
    )


def count_pairs(pages: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Like `parse_quizzes`, but omit the pairs. Counts are always exact, and cost is roughly linear in page length."""
    return parse_quizzes(pages, replace(rules, max_list_length=0)).drop(
        "pairs", "runs", "too_long"
    )


def explode_pairs(quizzes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per pair, with `keep_cols`, a 1-based `ordinal`, `title` and `answer`."""
    return posexplode_array(quizzes, "pairs", *keep_cols).selectExpr(
        *keep_cols, "pos + 1 AS ordinal", "item.title", "item.answer"
    )


def parse_blocks(
    pages: DataFrame, rules: QuizRules = QUIZ_RULES, with_html: bool = False
) -> DataFrame:
    """Return one row per bold body block, with `block_pos`, `lines`, `inner_html` and `text` in place of `html`."""
    blocks = parse_html_to_rows(
        pages, BLOCK_FIELDS, partial(block_parts, rules=rules, with_html=with_html)
    )
    return blocks.withColumn("text", F.expr(_block_text("lines")))


def parse_segments(pages: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Return one row per segment, with `block_pos`, `seg_pos`, `text`, `kind` and `answer` in place of `html`."""
    block_cols = [*pages.drop("html").columns, "block_pos"]
    segments = posexplode_array(
        parse_blocks(pages, rules), _segment_texts("text", "lines", rules), *block_cols
    )
    classification_exprs = (
        f"{segment_kind_expr('item', rules)} AS kind",
        f"{_answer_expr('item', rules)} AS answer",
    )
    return segments.selectExpr(
        *block_cols, "pos AS seg_pos", "item AS text", *classification_exprs
    )


def parse_answers(pages: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Return one row per non-empty answer, with `block_pos`, `seg_pos` and `answer` in place of `html`."""
    lines = parse_html_to_rows(pages, ANSWER_FIELDS, partial(answer_parts, rules=rules))
    segments = lines.withColumn("line", F.expr(_line_text("line")))
    return segments.selectExpr(
        "* EXCEPT (line)", f"{_answer_expr('line', rules)} AS answer"
    )


def parse_pairs(pages: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Return one row per pair, with a 1-based `ordinal`, `title` and `answer` in place of `html`."""
    return _build_numbered_pairs(
        parse_html_to_rows(pages, PAIRING_FIELDS, partial(pairing_parts, rules=rules)),
        rules,
    )


def parse_pairs_with_counts(
    pages: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Like `parse_pairs`, but unordered: each row of `title` and `answer` represents `n_copies` pairs.

    This limits a page to a few rows per tag, however many duplicates its nested blocks produce.
    """
    return _build_pairs(
        parse_html_to_rows(pages, COPY_FIELDS, partial(copy_parts, rules=rules)), rules
    ).drop("ordinal")


def parse_selected_pairs(pages: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Like `parse_pairs`, but use the tag positions in each page's `heading` and `bold` columns, and add `headline`."""
    parse = partial(chosen_pairing_parts, rules=rules)
    return _build_numbered_pairs(
        parse_html_to_rows(
            pages, f"headline string, {PAIRING_FIELDS}", parse, "heading", "bold"
        ),
        rules,
    )


def _build_pairs(pairings: DataFrame, rules: QuizRules) -> DataFrame:
    blocks = F.expr(
        f"transform(blocks, lines -> struct({_block_text('lines')} AS text, lines AS lines))"
    )
    quizzes = with_pairs(
        with_segment_kinds(
            with_segments(pairings.withColumn("blocks", blocks), rules), rules
        )
    )
    return explode_pairs(quizzes, *pairings.drop("blocks").columns)


def _build_numbered_pairs(pairings: DataFrame, rules: QuizRules) -> DataFrame:
    return (
        _build_pairs(pairings, rules)
        .withColumn("ordinal", F.expr("n_earlier_pairs + ordinal"))
        .drop("n_earlier_pairs")
    )


def _block_text(lines: str) -> str:
    return trim_whitespace(f"array_join({lines}, '')")


def _line_text(line: str) -> str:
    return trim_whitespace(escape_html(line))


def _segment_texts(text: str, lines: str, rules: QuizRules) -> str:
    has_answer = contains_any(text, rules.answer_markers)
    return f"IF({has_answer}, transform({lines}, line -> {_line_text('line')}), array({text}))"


def _answer_expr(text: str, rules: QuizRules) -> str:
    """Build a SQL expression that removes a segment's first answer marker, or returns null if it has none."""
    marker_pattern = literal(
        rf"(?s)\A(.*?){re.escape(rules.answer_word)}[{WHITE_SPACE}]*[-:][{WHITE_SPACE}]*"
    )
    answer = trim_whitespace(f"regexp_replace({text}, {marker_pattern}, '$1')")
    return f"IF({contains_any(text, rules.answer_markers)}, {answer}, NULL)"
