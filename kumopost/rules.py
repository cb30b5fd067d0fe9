"""Periods, thresholds, selectors and keywords that configure the stock screen and quiz jobs."""

from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta, timezone

MARKETS = ("KOSPI", "KOSDAQ")

# Jobs never read the system clock, so reruns are deterministic. These defaults apply when no date is given.
DEFAULT_AS_OF = date(2025, 2, 21)
DEFAULT_ALERT_AS_OF = date(2025, 2, 28)
DEFAULT_ALERT_RUN_TS = datetime(2025, 2, 28, 9, tzinfo=timezone.utc)
DEFAULT_RUN_DATE = date(2025, 2, 10)


@dataclass(frozen=True)
class ScreenRules:
    """Stock screen parameters. The lookback is in calendar days; all other periods are in bars."""

    lookback_days: int = 121
    min_bars: int = 78
    volume_bars: int = 90
    volume_threshold: int = 1_000_000
    fast_bars: int = 5
    slow_bars: int = 20
    cross_bars: int = 6
    conversion_bars: int = 9
    base_bars: int = 26
    span2_bars: int = 52
    displacement: int = 25

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            min_value = (
                0 if name in ("lookback_days", "min_bars", "displacement") else 1
            )
            if value < min_value:
                raise ValueError(f"{name} must be at least {min_value}, not {value}")

    def lookback_start(self, as_of: date) -> date:
        """Return the first date of the lookback window ending on `as_of`."""
        return as_of - timedelta(min(self.lookback_days, (as_of - date.min).days))


@dataclass(frozen=True)
class QuizRules:
    """Rules for detecting and parsing quiz articles. A selector is `tag`, `.class` or `tag.class`."""

    keyword: str = "별콩 행운퀴즈 정답"
    strict_date: bool = False
    title_selectors: tuple[str, ...] = ("h1", ".title", ".article-title", ".headline")
    body_selectors: tuple[str, ...] = (
        "article",
        ".article-content",
        ".content",
        ".article-body",
        ".text",
    )
    bold_selectors: tuple[str, ...] = ("strong",)
    # An answer must contain one of the markers; the answer word and its separator are then stripped.
    answer_word: str = "정답"
    answer_markers: tuple[str, ...] = ("정답 -", "정답:")
    # Bold text containing any of these is boilerplate: the word "answer", the brand, a bullet, the publisher.
    stop_words: tuple[str, ...] = ("정답", "별콩", "■", "zq뉴스")
    min_title_length: int = 3
    # Unclosed bold tags duplicate title/answer pairs, so even a small page can yield too many to fit in one value.
    # Above this many characters, pairs are counted but the article gets no message. Well-formed HTML has no limit.
    max_list_length: int = 1 << 26


SCREEN_RULES = ScreenRules()
QUIZ_RULES = QuizRules()
