"""Test URL verdicts against brute-force rule matching, and Bloom cascade exactness. All URLs are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from kumopost.llm.bloom_cascade import build_cascade
from kumopost.llm.queries import URL_RULES
from kumopost.llm.url_filter import classify_urls
from kumopost.sources.workspace import scratch_tables
from tests.llm.support import collect_sorted, with_conflicting_columns


def collect_url_verdicts(spark, urls, rules=URL_RULES, **options):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    ).coalesce(2)
    rules = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    result_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "key", "verdict"), rules, **options
    )
    return [
        row[1:]
        for row in collect_sorted(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]


def test_classifies_example_urls(spark):
    cases = [
        (
            "https://Blog.Example.ORG/es/x?y=/",
            ("blog.example.org", "/es/x", "example.org/es/", "block"),
        ),
        (
            "http://example.org/en/12#top",
            ("example.org", "/en/12", "example.org/en/1", "block"),
        ),
        ("http://example.org/ES/", ("example.org", "/ES/", "org/", "allow")),
        ("http://myexample.org/es/", ("myexample.org", "/es/", "org/", "allow")),
        ("http://example.org?/es/", ("example.org", "", None, "allow")),
        ("http://example.org:80/es/", ("example.org:80", "/es/", None, "allow")),
        ("x://com/de/\n://org/", ("com", "/de/\n://org/", "com/de/", "block")),
        ("http://É.com/fr/", ("É.com", "/fr/", "com/fr/", "allow")),
        (
            f"http://{'a.' * 50_000}com/de/",
            (f"{'a.' * 50_000}com", "/de/", "com/de/", "block"),
        ),
        *[
            (url, ("", "", None, "allow"))
            for url in ("example.org/es/", "", None, None)
        ],
    ]
    assert collect_url_verdicts(spark, [url for url, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(7)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab", "c"], repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(letters)
            for n in range(4)
            for letters in product("xy/", repeat=n)
        ),
    ]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(500)
    ]
    expected = []
    for host, path in product(hosts, paths):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (host, path, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (host, path, None, "block")
        )
    assert (
        collect_url_verdicts(
            spark,
            [f"http://{host}{path}" for host, path, *_ in expected],
            rules,
            default="block",
        )
        == expected
    )


def test_cascade_is_exact_on_its_universe_and_enforces_size_limit(spark):
    universe_df = spark.range(60_000, numPartitions=2).selectExpr("string(id) AS key")
    members_df = universe_df.filter("int(key) % 7 = 0")
    with scratch_tables(spark) as materialize:
        cascade = build_cascade(
            members_df, universe_df.union(universe_df), materialize, max_bytes=16_000
        )
        with pytest.raises(ValueError, match="bytes"):
            build_cascade(members_df, universe_df, materialize, max_bytes=1000)
    assert len(cascade.levels) >= 3
    assert cascade.contains(pa.array(map(str, range(60_000)))).tolist() == [
        n % 7 == 0 for n in range(60_000)
    ]


def test_edge_case_rules_and_empty_tables(spark):
    edge_case_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("A.b", None, "allow"),
        ("a.B", "", "block"),
    ]
    assert collect_url_verdicts(spark, ["x://a.b", "x:///"], edge_case_rules) == [
        ("a.b", "", "a.b", "block"),
        ("", "/", None, "allow"),
    ]
    assert collect_url_verdicts(spark, ["x://a.b/"], []) == [
        ("a.b", "/", None, "allow")
    ]
    assert collect_url_verdicts(spark, []) == []
    with pytest.raises(SparkRuntimeException, match="malformed"):
        collect_url_verdicts(spark, [], [("a.b", "/", None)])
