"""Brute-force, in-memory reference implementations of the HTML and JSON jobs. Each job method yields its rows."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from functools import cache
from statistics import mean, median

from kumopost.plans.ledger_sql import LEDGER_UPSERT
from tests.support.plain_pages import WHITESPACE, page_of
from tests.support.tables import records, run_sql, collect_tuples

KEYWORD = "별콩 행운퀴즈 정답"


def is_ok(fetch):
    return fetch is not None and fetch["status"] in range(200, 300)


def site_of(url):
    return "/".join(url.split("/")[:3])


def to_absolute_url(base_url, href):
    return href if href.startswith("http") else base_url + href


def _try_parse(text, pattern, parse):
    try:
        return (
            parse(text)
            if isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_file_entries(body):
    """Yield the URL, date label and timestamp of each entry in a sender's JSON ledger file."""
    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return
    for url, value in document.items() if isinstance(document, dict) else ():
        label, raw_ts = (
            value.get(name) if isinstance(value, dict) else None
            for name in ("date", "timestamp")
        )
        timestamp = _try_parse(
            raw_ts, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", datetime.fromisoformat
        )
        yield url, label if isinstance(label, str) else None, timestamp


def _message_id(url):
    return hashlib.sha256(f"quiz:{url}".encode()).hexdigest()


class ReferenceJobs:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.fetches = defaultdict(dict)
        for fetch in records(data_dir, "snapshots"):
            self.fetches[fetch["url"]][fetch["fetched_at"]] = fetch
        self.fetches = dict(self.fetches)
        self.pages = {
            url: page_of(self.latest(url)["html"])
            for url in self.fetches
            if is_ok(self.latest(url))
        }
        self.ledger = {entry["url"]: entry for entry in records(data_dir, "ledger")}
        self.requests = sorted(
            records(data_dir, "requests"), key=lambda request: request["request_id"]
        )
        for request in self.requests:
            day = (
                _try_parse(request["date_arg"], r"\d{4}-\d\d-\d\d", date.fromisoformat)
                or request["run_date"]
            )
            request.update(day=day, label=f"{day.month}월 {day.day}일")
            request["pos"], request["url"] = self.link(
                request, self.pages.get(request["index_url"])
            )
        self.linked = [request for request in self.requests if request["url"]]
        self.reaching = [
            request for request in self.requests if request["url"] in self.pages
        ]

    def latest(self, url, as_of=None, only_ok=False):
        fetches = self.fetches.get(url, {})
        timestamps = [
            ts
            for ts in fetches
            if (as_of is None or ts <= as_of) and (is_ok(fetches[ts]) or not only_ok)
        ]
        return fetches[max(timestamps)] if timestamps else None

    def ok_fetches(self):
        return (
            fetch
            for fetches in self.fetches.values()
            for fetch in fetches.values()
            if is_ok(fetch)
        )

    @staticmethod
    def candidates(request, page, before=""):
        for pos, (text, href) in enumerate(page.anchors if page else ()):
            if href and KEYWORD in text and re.search(before + request["label"], text):
                yield pos, text, href

    def link(self, request, page, before=""):
        links = (
            (pos, to_absolute_url(request["base_url"], href))
            for pos, _, href in self.candidates(request, page, before)
        )
        return next(links, (None, None))

    def content(self, request, pages=None):
        page = (pages or self.pages)[request["url"]]
        answers = "".join(
            f"**{n}. {title}**\n└ {answer}\n\n"
            for n, (title, answer) in enumerate(page.pairs, 1)
        )
        header = f"🎯 **{page.title}**\n🔗 {request['url']}\n\n📅 **{request['label']} {KEYWORD}**\n\n"
        return header + (answers or "❌ 정답을 찾을 수 없습니다.\n")

    def offers(self):
        outbox_log = records(self.data_dir, "outbox_log")
        return {
            (offer["run_id"], offer["message_id"]): offer["msg_key"]
            for offer in outbox_log
            if offer["job"] == "quiz"
        }

    def deliveries(self):
        offers = self.offers()
        delivery_times = defaultdict(list)
        for receipt in filter(is_ok, records(self.data_dir, "receipts")):
            delivery_times[
                offers.get((receipt["run_id"], receipt["message_id"]))
            ].append(receipt["attempted_at"])
        return delivery_times

    def claims(self):
        answers_by_quiz = defaultdict(set)
        for request in self.reaching:
            for title, answer in self.pages[request["url"]].pairs:
                answers_by_quiz[request["day"], title].add(
                    (request["base_url"], answer)
                )
        return answers_by_quiz

    def extract_anchors(self):
        return (
            (url, pos, *anchor)
            for url, page in self.pages.items()
            for pos, anchor in enumerate(page.anchors)
        )

    def resolve_links(self):
        for url, pos, _, href in self.extract_anchors():
            if href:
                target = to_absolute_url(site_of(url), href)
                state = (
                    "ok"
                    if target in self.pages
                    else "failed" if target in self.fetches else "unfetched"
                )
                yield url, pos, target, state

    def extract_articles(self):
        for url, page in self.pages.items():
            yield url, page.title, page.title_fallback, page.body_fallback, page.body.text()

    def extract_bold_blocks(self):
        return (
            (url, pos, block.text())
            for url, page in self.pages.items()
            for pos, block in enumerate(page.blocks)
        )

    def classify_segments(self):
        return (
            (url, *segment)
            for url, page in self.pages.items()
            for segment in page.segments
        )

    def split_segments(self):
        return (segment[:4] for segment in self.classify_segments())

    def extract_answers(self):
        return (
            (*segment[:3], segment[-1])
            for segment in self.classify_segments()
            if segment[-1]
        )

    def pair_titles_answers(self):
        return (
            (url, n, *pair)
            for url, page in self.pages.items()
            for n, pair in enumerate(page.pairs, 1)
        )

    def frequent_quiz_titles(self):
        counts = Counter(title for _, _, title, _ in self.pair_titles_answers())
        return (
            (title, count)
            for title, count in counts.items()
            if count * 200 >= counts.total()
        )

    def page_quarantine(self):
        request_counts = Counter(
            url
            for request in self.requests
            for url in {request["index_url"], request["url"]}
        )
        for url in self.pages:
            fetch = self.latest(url)
            html = (fetch["html"] or "").encode().lower().decode()
            failure_conditions = {
                "empty": not html.strip(WHITESPACE),
                "not_html": not re.search("<[a-z]", html),
                "cut_off": fetch["status"] == 206
                or ("<html" in html and "</html" not in html),
            }
            if reason := next(filter(failure_conditions.get, failure_conditions), None):
                yield url, fetch["status"], fetch["fetched_at"], reason, request_counts[
                    url
                ]

    def link_depth(self):
        depths = {request["index_url"]: 0 for request in self.requests}
        links, depth = [(url, target) for url, _, target, _ in self.resolve_links()], 0
        while frontier := {
            target
            for url, target in links
            if depths.get(url) == depth and target not in depths
        }:
            depth += 1
            depths.update(dict.fromkeys(frontier, depth))
        return ((url, depths.get(url)) for url in self.pages)

    def anchor_keyword_filter(self):
        return {
            (request["index_url"], request["label"], *anchor)
            for request in self.requests
            for anchor in self.candidates(request, self.pages.get(request["index_url"]))
        }

    def first_matching_link(self):
        return (
            (request["request_id"], request["label"], request["pos"], request["url"])
            for request in self.linked
        )

    def unprocessed_anti_join(self):
        return (
            link for link in self.first_matching_link() if link[-1] not in self.ledger
        )

    def date_match_audit(self):
        for request in self.linked:
            _, strict_url = self.link(
                request, self.pages[request["index_url"]], before="(?<![0-9])"
            )
            if strict_url != request["url"]:
                yield request["request_id"], request["label"], request[
                    "url"
                ], strict_url

    def request_articles(self):
        for request in self.reaching:
            url = request["url"]
            page = self.pages[request["url"]]
            fetched_at = self.latest(url)["fetched_at"]
            yield request["request_id"], url, request[
                "label"
            ], fetched_at, page.title, page.body.text()

    def answer_digest(self):
        for request in self.reaching:
            n_pairs = len(self.pages[request["url"]].pairs)
            yield request["request_id"], request["url"], request[
                "label"
            ], n_pairs, self.content(request)

    def quiz_digest(self):
        for url, request in {
            request["url"]: request for request in reversed(self.reaching)
        }.items():
            if url not in self.ledger:
                page = self.pages[url]
                content = self.content(request)
                article = page.title, len(page.pairs), content
                yield url, request["request_id"], request[
                    "label"
                ], *article, _message_id(url)

    def outbox_sink(self):
        for url, _, label, _, _, content, message_id in self.quiz_digest():
            payload = json.dumps(
                {"content": content}, ensure_ascii=False, separators=(",", ":")
            )
            yield 0, message_id, "quiz", url, label, payload

    def quiz_digest_resume(self):
        deliveries = self.deliveries()
        offer_counts = Counter(self.offers().values())
        for url, request_id, label, _, _, content, _ in self.quiz_digest():
            if not deliveries[url]:
                yield url, request_id, label, content, offer_counts[url]

    def stream_new_articles(self):
        deliveries = self.deliveries()
        for request in self.reaching:
            url = request["url"]
            if url not in self.ledger and all(
                ts > request["requested_at"] for ts in deliveries[url]
            ):
                yield request["request_id"], url, request["label"], self.content(
                    request
                ), _message_id(url)

    def stream_new_answers(self):
        fetch_times = defaultdict(list)
        for fetch in self.ok_fetches():
            for pair in page_of(fetch["html"]).pairs:
                fetch_times[fetch["url"], *pair].append(fetch["fetched_at"])
        return (
            (*key, min(timestamps), max(timestamps))
            for key, timestamps in fetch_times.items()
        )

    def late_answers(self):
        delays = defaultdict(list)
        intervals = defaultdict(list)
        correction_counts = Counter()
        for url, fetches in self.fetches.items():
            pair_counts = sorted(
                (ts, len(page_of(fetch["html"]).pairs))
                for ts, fetch in fetches.items()
                if is_ok(fetch)
            )
            for pair_index in range(
                max((n_pairs for _, n_pairs in pair_counts), default=0)
            ):
                first_seen_at = next(
                    ts for ts, n_pairs in pair_counts if n_pairs > pair_index
                )
                delays[site_of(url)].append(
                    (first_seen_at - pair_counts[0][0]).total_seconds() / 3600
                )
        for url, title, _, *interval in self.stream_new_answers():
            intervals[url, title].append(interval)
        for (url, _), group in intervals.items():
            correction_counts[site_of(url)] += sum(
                any(end < start for _, end in group) for start, _ in group
            )
        for site, delay_hours in delays.items():
            late_hours = list(filter(None, delay_hours))
            yield site, len(delay_hours), len(late_hours), (
                mean(late_hours) if late_hours else None
            ), max(late_hours, default=None), correction_counts[site]

    def quiz_alert_latency(self):
        first_seen = {
            url: ts
            for url, _, _, ts, _ in sorted(
                self.stream_new_answers(), key=lambda row: row[3]
            )[::-1]
        }
        offered_urls = set(self.offers().values())
        deliveries = self.deliveries()
        groups = defaultdict(list)
        for url, ts in first_seen.items():
            groups[site_of(url), ts.date().replace(day=1)].append(url)
        for key, urls in groups.items():
            latencies = [
                (min(deliveries[url]) - first_seen[url]).total_seconds()
                for url in urls
                if deliveries[url]
            ]
            valid_latencies = [latency for latency in latencies if latency >= 0]
            counts = (
                len(urls),
                len(offered_urls.intersection(urls)),
                len(latencies),
                len(latencies) - len(valid_latencies),
            )
            yield *key, *counts, (
                median(valid_latencies) if valid_latencies else None
            ), max(valid_latencies, default=None)

    def daily_run(self, run_date):
        cutoff = datetime.fromisoformat(f"{run_date}T23:59:59.999999+09:00")
        deliveries = self.deliveries()
        seen_urls = set()
        pages = {
            url: page_of(fetch["html"])
            for url in self.fetches
            if is_ok(fetch := self.latest(url, cutoff))
        }
        for request in (
            request for request in self.requests if request["run_date"] == run_date
        ):
            _, url = self.link(request, pages.get(request["index_url"]))
            outcome_conditions = {
                "no_search_page": request["index_url"] not in pages,
                "no_link": url is None,
                "no_article": url not in pages,
                "already_processed": url in self.ledger or deliveries[url],
                "duplicate": url in seen_urls,
            }
            outcome = next(
                filter(outcome_conditions.get, outcome_conditions), "offered"
            )
            message = (
                (len(pages[url].pairs), self.content(request | {"url": url}, pages))
                if outcome == "offered"
                else (None, None)
            )
            yield request["request_id"], request["label"], url, outcome, *message
            seen_urls.add(url)

    def request_outcomes(self):
        counts, seen_urls = Counter(), set()
        for request in self.requests:
            url = request["url"]
            outcome_conditions = {
                "no_search_page": request["index_url"] not in self.pages,
                "no_link": url is None,
                "no_article": url not in self.pages,
                "already_processed": url in self.ledger,
                "duplicate": url in seen_urls,
                "no_pairs": url in self.pages and not self.pages[url].pairs,
                "answers": True,
            }
            counts[
                request["base_url"],
                next(filter(outcome_conditions.get, outcome_conditions)),
            ] += 1
            seen_urls.add(url)
        return ((*key, count) for key, count in counts.items())

    def article_fetch_list(self):
        for url in (
            {request["url"] for request in self.linked}
            - self.pages.keys()
            - self.ledger.keys()
        ):
            request_times = [
                request["requested_at"]
                for request in self.linked
                if request["url"] == url
            ]
            yield url, len(request_times), min(request_times), len(
                self.fetches.get(url, ())
            ), (self.latest(url) or {}).get("status")

    def quiz_point_in_time(self):
        sent_urls = set()
        for request in sorted(
            self.requests, key=lambda request: request["requested_at"]
        ):
            index_fetch = self.latest(request["index_url"], request["requested_at"])
            _, url = self.link(
                request, is_ok(index_fetch) and page_of(index_fetch["html"])
            )
            article_fetch = self.latest(url, request["requested_at"])
            if is_ok(article_fetch):
                n_pairs = len(page_of(article_fetch["html"]).pairs)
                yield request["request_id"], url, index_fetch[
                    "fetched_at"
                ], article_fetch["fetched_at"], n_pairs, url not in sent_urls
                sent_urls.add(url)

    def answers_changed_after_send(self):
        for url, entry in self.ledger.items():
            if fetch_at_send := entry["processed_at"] and self.latest(
                url, entry["processed_at"], only_ok=True
            ):
                before, after = (
                    set(page_of(fetch["html"]).pairs)
                    for fetch in (fetch_at_send, self.latest(url, only_ok=True))
                )
                yield from (
                    (url, *pair, "added" if pair in after else "removed")
                    for pair in before ^ after
                )

    def extraction_drift(self):
        groups = defaultdict(list)
        for url in {request["url"] for request in self.reaching}:
            page = self.pages[url]
            month = min(self.fetches[url]).date().replace(day=1)
            counts = (
                1,
                page.title_fallback,
                page.body_fallback,
                not page.pairs,
                len(page.pairs),
                page.n_lost,
            )
            groups[site_of(url), month].append(counts)
        return ((*key, *map(sum, zip(*counts))) for key, counts in groups.items())

    def answer_consensus(self):
        for quiz, site_answers in self.claims().items():
            votes = Counter(answer for _, answer in site_answers)
            answer = max(sorted(votes), key=votes.get)
            yield *quiz, answer, votes[answer], len(dict(site_answers)), len(votes)

    def site_reliability(self):
        multi_site_quizzes = [
            site_answers
            for site_answers in self.claims().values()
            if len(dict(site_answers)) > 1
        ]
        weights = defaultdict(lambda: 1.0)
        for _ in range(10):
            agreement_scores = defaultdict(list)
            for site_answers in multi_site_quizzes:
                for site, answer in site_answers:
                    answer_weight = sum(
                        weights[other_site]
                        for other_site, other_answer in site_answers
                        if other_answer == answer
                    )
                    agreement_scores[site].append(
                        answer_weight
                        / sum(weights[other_site] for other_site, _ in site_answers)
                    )
            weights = {
                site: sum(scores) / len(scores)
                for site, scores in agreement_scores.items()
            }
        return (
            (site, len(scores), weights[site])
            for site, scores in agreement_scores.items()
        )

    def ledger_import(self):
        for file in records(self.data_dir, "ledger_files"):
            yield from (
                (file["file_id"], *entry) for entry in parse_file_entries(file["body"])
            )

    def ledger_consolidate(self):
        candidates = defaultdict(list)
        for url, entry in self.ledger.items():
            candidates[url].append((entry["date_label"], entry["processed_at"], None))
        for file_id, url, label, ts in sorted(
            self.ledger_import(), key=lambda entry: -entry[0]
        ):
            candidates[url].append((label, ts, file_id))
        for url, entries in candidates.items():
            latest_entry = max(
                entries, key=lambda entry: (entry[1] is not None, entry[1] or 0)
            )
            yield url, *latest_entry, len(entries) - (url in self.ledger)

    def sender_state_sync(self):
        entries = {
            url: (label, ts) for url, label, ts, _, _ in self.ledger_consolidate()
        }
        sender_state = {}
        for url, label, ts, _ in collect_tuples(run_sql(self.data_dir, LEDGER_UPSERT)):
            existing_ts = entries.get(url, (None, None))[1]
            if ts and (existing_ts is None or ts > existing_ts):
                entries[url] = label, ts
        for file in sorted(
            records(self.data_dir, "ledger_files"),
            key=lambda file: (file["saved_at"], file["file_id"]),
        ):
            sender_state[file["base_url"]] = {
                url: (label, ts) for url, label, ts in parse_file_entries(file["body"])
            }
        for url, (label, ts) in entries.items():
            entry = label, ts and ts.replace(microsecond=ts.microsecond // 1000 * 1000)
            old_entry = sender_state.get(site_of(url), {}).get(url)
            yield url, site_of(url), *entry, (
                "added"
                if old_entry is None
                else "same" if old_entry == entry else "changed"
            )


get_reference_jobs = cache(ReferenceJobs)
