"""Test the corpus jobs on the sample tables against reference SQL, the `tokenizers` library or brute force."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kumopost.catalog import discover_jobs
from kumopost.llm import queries, queries_sql
from kumopost.llm.ranges import compute_range_boundaries, find_range_index
from tests.llm import test_near_duplicates, test_repeats
from tests.llm.support import collect_sorted
from tests.llm.test_tokenizers import load_reference_tokenizer, reference_token_ids


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.mark.parametrize(
    "name",
    [name for name in discover_jobs([queries]) if hasattr(queries_sql, name.upper())],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(queries_sql, name.upper()))
    result_df = getattr(queries, name)(spark, sample_dir).select(*expected.columns)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall()) != []


def test_token_counts(spark, sample_dir, texts):
    counts = map(len, reference_token_ids(queries.BYTE_TOKENIZER, texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert (
        collect_sorted(queries.document_token_counts(spark, sample_dir), "*")
        == expected
    )


def test_encodings(spark, sample_dir, texts):
    decode = load_reference_tokenizer(queries.WORD_TOKENIZER).decode
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            texts, reference_token_ids(queries.WORD_TOKENIZER, texts.values())
        )
    ]
    assert (
        collect_sorted(queries.document_encodings(spark, sample_dir), "*") == expected
    )


def test_licenses(spark, sample_dir, texts):
    rows = queries.document_licenses(spark, sample_dir).collect()
    license_by_notice = {
        "under the GNU General Public License, version 3": "GPL-3.0",
        "under the MIT License": "MIT",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        (doc_id, license_by_notice[notice])
        for doc_id, text in texts.items()
        for notice in license_by_notice
        if notice.lower() in text.lower()
    }
    assert {row.doc_id for row in rows} == texts.keys()
    assert (
        {(row.doc_id, row.license) for row in rows if row.license} == expected != set()
    )
    assert all(row.wording in texts[row.doc_id] for row in rows if row.license)


def test_languages(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % row.doc_id) % 4 == 2 for row in rows
    ]
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_repeated_passages(spark, sample_dir, texts):
    reference = test_repeats.brute_force_repeats(texts.items(), 50)
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, n_removed, spans, kept_bytes in reference
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample_dir), "*") == expected


def test_near_duplicate_groups(spark, sample_dir, texts):
    expected = list(test_near_duplicates.brute_force_duplicate_groups(texts.items(), 2))
    assert (
        collect_sorted(queries.near_duplicate_documents(spark, sample_dir), "*")
        == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "document_token_counts",
        "document_licenses",
        "page_verdicts",
        "benchmark_contamination",
    ],
)
def test_per_row_job_uses_one_arrow_udf_without_shuffle(spark, sample_dir, name):
    plan = (
        getattr(queries, name)(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )


def test_ranges_are_ordered_and_balanced_by_weight(spark):
    df = spark.range(-10_000, 10_000).selectExpr(
        "id * id * id AS key", "IF(id < 5000, 10, 100) AS weight"
    )
    boundaries = compute_range_boundaries(df, "key", "weight", 65_000)
    assert boundaries == compute_range_boundaries(
        df.repartition(3), "key", "weight", 65_000
    )
    range_stats = collect_sorted(
        df.groupBy(find_range_index(F.col("key"), boundaries)).agg(
            F.min("key"), F.sum("weight")
        ),
        "*",
    )
    assert [min_key for _, min_key, _ in range_stats[1:]] == boundaries
    assert (
        7 <= len(range_stats) <= 13
        and max(weight for _, _, weight in range_stats) < 2 * 65_000
    )
