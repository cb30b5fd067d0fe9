"""Render screen and quiz alerts and convert them to outbox messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.dates import LOCAL_UTC_OFFSET_HOURS, format_local_datetime
from kumopost.functions.text import filled, literal
from kumopost.operators.joins import skew_join
from kumopost.operators.rows import concat_in_order, with_row_numbers
from kumopost.rules import QUIZ_RULES, QuizRules

# Screen alert template: criteria, then the matches or a no-match line, then the run time.
SCREEN_MESSAGE = (
    "📊 [필터링 조건]\n"
    "- 3개월 평균 거래량 < 100만, 3개월 내 100만 이상 1회\n"
    "- 최근 7일 내 5일선이 20일선 돌파\n"
    "- 현재 주가가 일목균형표 음구름(파랑) 아래\n"
    "\n{body}\n\n"
    "⏰ **실행 시간**: {time} (KST)"
)
SCREEN_MATCHES = "✅ **조건 만족 종목 ({n_matches}개)**\n\n{lines}"
SCREEN_MATCH_LINE = "• {name} ({code}) - {close}원"
SCREEN_NO_MATCHES = "❌ 조건에 맞는 종목이 없습니다."

# Quiz alert template: article title, URL and date, then the pairs or a not-found line.
QUIZ_MESSAGE = "🎯 **{title}**\n🔗 {url}\n\n📅 **{date_label} {keyword}**\n\n{answers}"
QUIZ_PAIR = "**{ordinal}. {title}**\n└ {answer}\n\n"
QUIZ_NO_PAIRS = "❌ 정답을 찾을 수 없습니다.\n"

PAYLOAD_EXPR = "to_json(struct(content)) AS payload"

_LINE_ORDER = ("code", "name")


def _format_match_lines(matches: DataFrame) -> DataFrame:
    line = filled(SCREEN_MATCH_LINE, close="format_number(close, 0)")
    return matches.selectExpr(
        "as_of", "code", "nvl(name, '') AS name", f"{line} AS text"
    )


def _with_screen_message(runs: DataFrame, match_lists: DataFrame) -> DataFrame:
    """Left join runs to their match lists on `as_of`, and add `n_matches` and `content`."""
    matches_section = filled(SCREEN_MATCHES, n_matches="n_rows", lines="text")
    body = f"IF(n_rows IS NULL, {literal(SCREEN_NO_MATCHES)}, {matches_section})"
    content = filled(
        SCREEN_MESSAGE,
        body=body,
        time=format_local_datetime("run_ts", LOCAL_UTC_OFFSET_HOURS),
    )
    return skew_join(runs, match_lists, "as_of", "left").selectExpr(
        "*", "nvl(n_rows, 0) AS n_matches", f"{content} AS content"
    )


def build_screen_digests(runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `n_matches` and `content` to each run, using the matches for its `as_of` sorted by code and name."""
    match_lists = concat_in_order(
        _format_match_lines(matches), "as_of", _LINE_ORDER, "\n"
    )
    return _with_screen_message(runs, match_lists).select(
        *runs.columns, "n_matches", "content"
    )


def build_paged_screen_digests(
    runs: DataFrame, matches: DataFrame, lines_per_page: int
) -> DataFrame:
    """Like `build_screen_digests`, but emit one message per `page` of matches to keep message size bounded."""
    match_lists = (
        with_row_numbers(_format_match_lines(matches), "as_of", _LINE_ORDER)
        .groupBy("as_of", "n_rows", F.expr(f"row_no DIV {lines_per_page} + 1 AS page"))
        .agg(
            F.array_join(
                F.expr("sort_array(collect_list(struct(row_no, text))).text"), "\n"
            ).alias("text")
        )
    )
    return _with_screen_message(runs, match_lists).selectExpr(
        *runs.columns, "nvl(page, 1) AS page", "n_matches", "content"
    )


def with_answer_list(quizzes: DataFrame) -> DataFrame:
    """Add `answers`, the request-independent part of a quiz message. It is null if `too_long`."""
    entry = filled(
        QUIZ_PAIR,
        ordinal="run.n_earlier + i + 1",
        title="pair.title",
        answer="pair.answer",
    )
    entries = f"array_join(transform(slice(pairs, run.first + 1, run.length), (pair, i) -> {entry}), '')"
    answers = f"IF(n_pairs = 0, {literal(QUIZ_NO_PAIRS)}, array_join(transform(runs, run -> {entries}), ''))"
    return quizzes.selectExpr("*", f"{answers} AS answers")


def with_quiz_message(articles: DataFrame, rules: QuizRules = QUIZ_RULES) -> DataFrame:
    """Add `content`, rendered from the article's `title`, `url` and `answers` and the request's `date_label`.

    Messages are never truncated: `content` is null if the answer list is `too_long`.
    """
    message = filled(QUIZ_MESSAGE, keyword=literal(rules.keyword))
    return articles.selectExpr("*", f"IF(too_long, NULL, {message}) AS content")


def message_id(job: str, key: str) -> str:
    """Return the SQL expression for `message_id`. It depends only on job and key, so senders can deduplicate offers."""
    return f"sha2(concat({literal(job)}, ':', string({key})), 256) AS message_id"


def _to_outbox_rows(
    digests: DataFrame, job: str, run_id: str, key: str, date_label: str
) -> DataFrame:
    return digests.selectExpr(
        f"bigint({run_id}) AS run_id",
        message_id(job, key),
        f"{literal(job)} AS job",
        f"string({key}) AS msg_key",
        f"string({date_label}) AS date_label",
        PAYLOAD_EXPR,
    )


def build_screen_messages(digests: DataFrame, run_id: int | str) -> DataFrame:
    """Build outbox rows for screen digests, keyed by `as_of`. `run_id` is a number or a column name."""
    return _to_outbox_rows(digests, "screen", str(run_id), "as_of", "NULL")


def build_quiz_messages(digests: DataFrame, run_id: int | str) -> DataFrame:
    """Build outbox rows for quiz digests, keyed by `url`. `run_id` is a number or a column name."""
    return _to_outbox_rows(digests, "quiz", str(run_id), "url", "date_label")
