"""Generate a full set of small input tables covering many edge cases.

All data is synthetic, including the sites, the corrupted files and the malformed markup.
"""

import json
import math
from datetime import date, timedelta
from itertools import product
from random import Random

from kumopost.rules import DEFAULT_ALERT_AS_OF, DEFAULT_AS_OF, DEFAULT_RUN_DATE
from tests.support.tables import at, write_tables

_EDGE_CASE_PRICES = (None, math.nan, math.inf, -math.inf, 0.0)
_STATUSES = (200, 200, 200, 200, 200, 200, 204, 299, 199, 300, 403, 429, 500, None)
_SITES = (
    "https://a.example",
    "https://b.example",
    "http://c.example",
    "https://한.example",
)
_QUIZ_DAYS = (
    date(2024, 11, 5),
    date(2024, 12, 5),
    date(2025, 1, 5),
    date(2025, 1, 15),
    date(2025, 2, 5),
)
_LABELS = ("title", "answer", "?", None)
_BODIES = (
    "<article>{}</article>",
    "<div class='wide content'></b>{}</div>",
    "<div class=text></div>{}",
    "<div class=Content>{}",
)

BOLD_TEXTS = (
    "가나다 쿠폰",
    "라마바 적금",
    "A&amp;B 특가",
    "🎁a",
    "AB",
    "",
    " ",
    "■ 안내",
    "zq뉴스 제보",
    "별콩 앱",
    "정답: 하나",
    "정답 - 둘, 셋",
    "정답:",
    "정답-넷",
    "정답 : 다섯",
    "오늘 정답 - A 정답: B",
    "정답\u3000:x 정답: y",
    "가나다 쿠폰<br>정답 - x&amp;y &lt;z&gt;",
    "&nbsp;라마바 적금<BR/>\n정답:&#160;7\ufeff",
    "사아자<br class='m'>정답: 8",
    "<span>차카타<br >정답</span> - 9",
    "AA<br>BB",
    "<br>정답: 10<br>",
    "정<!-- 숨김 -->답: 11<script>'<br>'</script>",
    "<strong>파하하</strong><br>정답 - 12",
    "&quot;따옴표&#34; 출석",
)


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    rng = Random(seed)
    bars = _make_bars(rng)
    codes = sorted({bar[0] for bar in bars})
    article_urls = [
        f"{site}/read?id={article_id}&day={day}"
        for site in _SITES
        for day in _QUIZ_DAYS
        for article_id in range(3)
    ]
    outbox_log, receipts = _make_deliveries(rng, article_urls)
    return write_tables(
        data_dir,
        listings=_make_listings(rng, codes),
        bars=bars,
        bar_files=_make_bar_files(rng, codes),
        screen_runs=_make_screen_runs(rng),
        requests=_make_requests(rng),
        snapshots=_make_snapshots(rng, article_urls),
        segment_labels=[
            (
                index,
                rng.choice((*BOLD_TEXTS, None)),
                rng.choice(_LABELS),
                _random_timestamp(rng),
            )
            for index in range(80)
        ],
        ledger=[
            (
                url,
                rng.choice(("1월 5일", None, 'q"\\\n/')),
                rng.choice((_random_timestamp(rng), _random_timestamp(rng), None)),
            )
            for url in [
                *rng.sample(article_urls, 20),
                "no slashes",
                "",
                'https://a.example/"\\\t😀',
            ]
        ],
        ledger_files=_make_ledger_files(rng, article_urls),
        outbox_log=outbox_log,
        receipts=receipts,
    )


def _random_timestamp(rng: Random):
    """Return a coarse random timestamp so ties are common. Values cluster within hours on days spanning months."""
    return at(
        rng.choice(_QUIZ_DAYS),
        rng.choice((-0.25, 0, 0.25, 0.5, 0.75, 1, 14.9999999, 30)),
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_price_path(rng: Random, last_day: date, reversal_day: date):
    """Yield daily bars that fall, level off and tick up around `reversal_day`, approximating the screen's pattern."""
    trading_days_per_week = rng.choice((5, 5, 7))
    first_day = last_day - timedelta(rng.choice((40, 112, 135, 135, 300)))
    reversal_day -= timedelta(rng.randrange(9))
    for day in (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ):
        is_halted = (last_day - day).days in range(135, 270)
        if (
            day.weekday() < trading_days_per_week
            and not is_halted
            and rng.random() > 0.01
        ):
            close = (
                950.0
                if day >= reversal_day
                else float(max(900, 900 + 14 * ((reversal_day - day).days - 30)))
            )
            volume = rng.choices(
                (100_000, 999_999, 1_000_000, 0, None, 9 * 10**17),
                (900, 20, 25, 20, 20, 1),
            )[0]
            yield day, close + 10, close - 10, close, volume


def _make_bars(rng: Random) -> list:
    versions = {}
    for index in range(36):
        code = f"0{index:03d}E{index % 10}"
        last_day = DEFAULT_AS_OF + timedelta(rng.choice((-3, 0, 6, 6, 6)))
        for day, *values in _make_price_path(
            rng, last_day, DEFAULT_AS_OF + timedelta(rng.choice((0, 0, 5)))
        ):
            if rng.random() < 0.003:
                values[rng.randrange(3)] = rng.choice(_EDGE_CASE_PRICES)
            versions[
                code, day, at(day, rng.choices((7, 15, 100, 900), (300, 9, 3, 1))[0])
            ] = values
            for poll in range(30 if index == 0 else rng.random() < 0.05):
                intraday_values = [
                    values[0],
                    values[1],
                    rng.choice((890.0, 960.0, values[2])),
                    rng.choice((5, 10**6)),
                ]
                versions[code, day, at(day, poll / 5)] = intraday_values
    return _with_duplicates(
        rng,
        [
            (code, day, *values, timestamp)
            for (code, day, timestamp), values in versions.items()
        ],
    )


def _make_listings(rng: Random, codes: list[str]) -> list:
    markets = (
        "KOSPI",
        "KOSPI",
        "KOSDAQ",
        "KOSDAQ",
        "KOSDAQ",
        "KONEX",
        "kospi",
        "KOSPI ",
    )
    names = ("가나", " padded ", "", None, "😀", "\uff21", "{name}")
    rows = [
        (rng.choice(markets), code, rng.choice(names)) for code in [*codes, "none"] * 2
    ]
    return _with_duplicates(rng, rows)


def _make_screen_runs(rng: Random) -> list:
    offsets = (-400, -140, -9, -4, -3, -2, -1, 0, 0, 0, 1, 2, 4, 6, 20, 200)
    days = [DEFAULT_AS_OF + timedelta(offset) for offset in offsets]
    return [
        (index * 3, day, at(day, rng.choice((3, 3.1, 7, 9, 200))))
        for index, day in enumerate(days)
    ]


def _make_bar_files(rng: Random, codes: list[str]) -> list:
    mutations = (
        lambda text: None,
        lambda text: "\ufeff\r\n\n",
        lambda text: text.split("\n")[0],
        lambda text: text.replace("High", "high"),
        lambda text: text.replace("Open", "Close"),
        lambda text: text + "\n" + text.split("\n")[1],
        lambda text: text + "\n2025-02-30,1,1,1,1,1",
        lambda text: text + "\n2020-01-01,1,1,1,1,1.0",
        lambda text: text + "\n2020-01-01,1,1e3,1,1,1",
        lambda text: text + "\n2020-01-01,1,1,1,1",
        lambda text: text + "\n2020-01-01,?,,NaN,0.50,\n\n",
        lambda text: "\ufeff" + text.replace("\n", "\r\n"),
        lambda text: "\n".join(
            ",".join(reversed(line.split(","))) for line in text.split("\n")
        ),
    )
    files = []
    for index, code in enumerate(codes + codes[::5]):
        lines = [
            f"{day},1,{high},{low:.0f},{close + 0.5},{'' if volume is None else volume}"
            for day, high, low, close, volume in _make_price_path(
                rng, DEFAULT_ALERT_AS_OF, DEFAULT_ALERT_AS_OF
            )
        ]
        text = "\n".join(
            ["Date,Open,High,Low,Close,Volume", *rng.sample(lines, len(lines))]
        )
        body = mutations[index - 1](text) if 0 < index <= len(mutations) else text
        files.append(
            (
                index,
                code,
                at(DEFAULT_ALERT_AS_OF, 6 if 0 <= index - len(codes) < 3 else 7),
                body,
            )
        )
    return files


def _make_requests(rng: Random) -> list:
    date_inputs = (
        None,
        None,
        None,
        "",
        "2025-01-05",
        "0001-02-05",
        "0000-01-05",
        "2025-02-30",
        "2025-1-5",
        "2025-01-05\n",
    )
    scheduled = [
        (
            index,
            site,
            f"{site}/find?page={page}",
            str(day),
            DEFAULT_RUN_DATE,
            at(DEFAULT_RUN_DATE),
        )
        for index, (site, page, day) in enumerate(
            product(_SITES, range(3), _QUIZ_DAYS), 401
        )
    ]
    return scheduled + [
        (
            index * 37 % 401,
            site + rng.choice(("", "", "", "/")),
            f"{site}/find?page={rng.randrange(3)}",
            rng.choice(date_inputs),
            rng.choice(_QUIZ_DAYS),
            _random_timestamp(rng),
        )
        for index, site in enumerate(
            rng.choices((*_SITES, "https://never.example"), k=400)
        )
    ]


def _anchor(rng: Random, url: str) -> str:
    day = date.fromisoformat(url[-10:])
    path = "/" + url.split("/", 3)[3]
    href = rng.choice((url, url, path, path, "#top", "")).replace("&", "&amp;")
    text = rng.choice(
        (
            "{} 별콩 행운퀴즈 정답",
            " <em>별콩</em> 행운퀴즈 정답 ({})\n",
            "{} 별콩 행운퀴즈 정답",
            "{} 날씨",
        )
    )
    start_tag = rng.choice(
        (
            '<a href="{}">',
            "<A class=x HREF='{}'>",
            '<a title="a>b" href="{}">',
            '<a data-href="{}">',
        )
    )
    end_tag = rng.choice(("</a>", "</A >", ""))
    return f"<li>{start_tag.format(href)}{text.format(f'{day.month}월 {day.day}일')}{end_tag}</li>"


def _make_article_html(rng: Random, article_urls: list[str]) -> str:
    heading = rng.choice(
        (
            "<h1> 제목 &amp; </h1>",
            "<p class='a title'>머리</p><h1>둘째</h1>",
            "<h1>&nbsp;</h1>",
            "",
        )
    )
    texts = [
        "가나다 쿠폰",
        f"정답: {rng.choice('aab가😀')}",
        *rng.sample(BOLD_TEXTS, 7),
    ]
    blocks = "".join(
        rng.choice(
            (
                "<p><strong>{}</strong></p>",
                "<STRONG>{}</STRONG>",
                "<div><strong>{}</div>",
            )
        ).format(text)
        for text in texts[: rng.choice((0, 9, 9, 9))]
    )
    body = rng.choice(_BODIES)
    links = "".join(_anchor(rng, url) for url in rng.sample(article_urls, 2))
    page = (
        f"{heading}{body.format(blocks)}<ul>{links}</ul><strong>어제 정답 - 0</strong>"
    )
    return rng.choice(
        (
            "<title>창</title><body>{}</body>",
            "<!DOCTYPE html><title> 창 </title>{}",
            "{}",
        )
    ).format(page)


def _make_snapshots(rng: Random, article_urls: list[str]) -> list:
    fetches = {}
    for url in rng.sample(article_urls, len(article_urls) - 6):
        versions = [_make_article_html(rng, article_urls) for _ in range(2)]
        for _ in range(rng.randint(1, 16)):
            fetches[url, _random_timestamp(rng)] = rng.choices(
                [*versions, None, '{"error":1}'], (9, 9, 1, 1)
            )[0]
    for site in _SITES:
        for page in range(3):
            site_urls = [url for url in article_urls if url.startswith(site)]
            versions = [
                "".join(_anchor(rng, url) for url in rng.sample(site_urls, 12))
                for _ in range(2)
            ]
            for _ in range(60):
                fetches[f"{site}/find?page={page}", _random_timestamp(rng)] = (
                    rng.choice(versions)
                )
    rows = [
        (url, html, rng.choice(_STATUSES), timestamp)
        for (url, timestamp), html in fetches.items()
    ]
    well_formed = (
        "no-site",
        "<p><strong>가나다 쿠폰<br>정답 - 0</strong></p>",
        200,
        at(_QUIZ_DAYS[0]),
    )
    return [*_with_duplicates(rng, rows), well_formed]


def _make_ledger_files(rng: Random, article_urls: list[str]) -> list:
    def make_entry() -> str:
        timestamp = (
            _random_timestamp(rng)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )
        valid_entry = json.dumps(
            {"date": "1월 5일", "timestamp": timestamp}, ensure_ascii=rng.random() < 0.5
        )
        edge_case_entries = (
            "null",
            "true",
            "[1]",
            json.dumps(valid_entry),
            '{"date": 5, "timestamp": "2025-02-30T00:00:00.000Z"}',
            '{"date": "a", "date": "b", "timestamp": "2025-01-05T01:02:03Z", "more": {"date": "c"}}',
        )
        return valid_entry if rng.random() < 0.6 else rng.choice(edge_case_entries)

    def make_json_members() -> str:
        keys = (
            json.dumps(url).replace("/r", "\\/r")
            for url in rng.choices(article_urls[:25], k=8)
        )
        return ",\n".join(f"{key}: {make_entry()}" for key in keys)

    malformed_templates = (
        "{%s,}",
        "{%s",
        "[{%s}]",
        "{%s}{}",
        "{%s},{}",
        "{%s} x",
        "{%s,'a':1}",
        '{%s,"a":NaN}',
    )
    bodies = [
        template % make_json_members()
        for template in (*["{%s}"] * 6, " {%s}\n", *malformed_templates)
    ] + [None, "", "null", "{}"]
    return [
        (index, _SITES[0], _random_timestamp(rng), body)
        for index, body in enumerate(bodies)
    ]


def _make_deliveries(rng: Random, article_urls: list[str]) -> tuple[list, list]:
    outbox_entries = {
        (rng.choice((-5, 1, 2, 3, 5000, 2**62)), f"m{rng.randrange(30)}"): (
            rng.choice(("quiz", "quiz", "quiz", "screen", "other")),
            rng.choice(article_urls),
            rng.choice(("1월 5일", "2월 5일", None)),
            _random_timestamp(rng),
        )
        for _ in range(120)
    }
    for offset in range(-6, 6):
        outbox_entries[7, f"d{offset}"] = (
            "screen",
            str(DEFAULT_AS_OF + timedelta(offset)),
            None,
            _random_timestamp(rng),
        )
    attempted_keys = rng.choices([*outbox_entries, (9, "never offered")], k=110)
    receipts = [
        (*key, rng.choice(_STATUSES[4:]), _random_timestamp(rng))
        for key in attempted_keys
    ]
    return _with_duplicates(
        rng, [(*key, *values) for key, values in outbox_entries.items()]
    ), _with_duplicates(rng, receipts)
