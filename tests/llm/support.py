"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !?",
    "\x00",
    "é" * 40,
    "한국어 문장 😀",
    "a" * 3000,
    "A b",
    "a  B",
]

_SYLLABLES = {
    "aa": "ka ri mo tan shi yu ne ko".split(),
    "bb": "sch ung ber keit zu ein pf ä".split(),
    "cc": "eau ç que lle oi é ment ou".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, n_words, language))


def documents(spark: SparkSession, rows: list, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` tuples, or from plain texts with IDs assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add dummy string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in columns))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by the first column."""
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: (row[0] is not None, row[0] or 0, repr(row)),
    )
