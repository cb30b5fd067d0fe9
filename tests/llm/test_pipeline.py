"""Test the corpus pipeline on a synthetic corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    LANGUAGES,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokenizers import reference_token_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
N_CLEAN = 45
NO_TEXT, NO_LETTERS, FOREIGN, COPY, NEAR_COPY, QUOTING, ALL_QUOTES, LEAKING = range(
    100, 108
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    texts = {
        doc_id: generate_text(rng, 200, LANGUAGES[doc_id % 3])
        for doc_id in range(N_CLEAN)
    }
    benchmark_text = generate_text(rng, 20)
    unique_text = generate_text(rng, 150)
    texts |= {
        NO_TEXT: None,
        NO_LETTERS: "12 34",
        FOREIGN: "совсем другой язык",
        COPY: texts[0],
        NEAR_COPY: texts[3][:-30],
    }
    texts |= {
        QUOTING: f"{unique_text}({texts[6][:500]})",
        ALL_QUOTES: texts[9][:400],
        LEAKING: f"{generate_text(rng, 90)} {benchmark_text}",
    }
    rows = [
        (
            n,
            text,
            LANGUAGES[n % 3] if 0 < n < N_CLEAN else None,
            None,
            text and len(text),
        )
        for n, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:2], SCHEMA), "score", "kept", "n_hit"
    )
    documents_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir), texts, unique_text


def test_each_stage_removes_only_its_target_documents(
    spark, corpus, tmp_path, monkeypatch
):
    data_dir, texts, unique_text = corpus
    result = collect_sorted(
        corpus_pipeline.run(spark, data_dir, out_dir=str(tmp_path)),
        "doc_id",
        "token_ids",
    )
    removed_ids, input_ids = [], set(texts)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(
            str(tmp_path / (tmp_path / f"{name}.done").read_text())
        )
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert stage_df.select("score", "kept", "n_hit").distinct().collect() == [
            ("clash",) * 3
        ]
        assert stage_df.filter("n_chars != length(text)").isEmpty()
        output_ids = {row.doc_id for row in stage_df.collect()}
        removed_ids.append(input_ids - output_ids)
        input_ids = output_ids
    assert removed_ids == [
        {NO_TEXT, NO_LETTERS, FOREIGN},
        {COPY, NEAR_COPY},
        {ALL_QUOTES},
        {LEAKING},
    ]
    expected_texts = {doc_id: texts[doc_id] for doc_id in range(N_CLEAN)} | {
        QUOTING: f"{unique_text}()"
    }
    assert result == list(
        zip(
            expected_texts,
            reference_token_ids("word_bpe_49k.json", expected_texts.values()),
        )
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, data_dir, out_dir=str(tmp_path)),
            "doc_id",
            "token_ids",
        )
        == result
    )


def make_edge_case_rows(spark, data_dir):
    """Return rows keyed by case name. The two long texts differ only in that one ends with a benchmark item."""
    long_text = generate_text(random.Random(0), 150_000)
    benchmark_text = spark.read.parquet(f"{data_dir}/benchmark.parquet").first().text
    return {
        "no id": (None, "kari mo", None, None, None),
        "no text": (1, None, "aa", None, None),
        "empty": (2, "", "", "", 0),
        "long": (3, long_text, "aa", "s", 1),
        "long again": (3, long_text, "aa", "s", 1),
        "leaking": (4, f"{long_text} {benchmark_text}", "aa", "s", 1),
        "what is new in it": (
            4,
            f" {benchmark_text}",
            "aa",
            "s",
            len(benchmark_text) + 1,
        ),
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", ["no id", "long", "long again", "leaking"]),
        ("near_dedup", ["no id", "no text", "empty", "long"]),
        (
            "suffix_dedup",
            ["no id", "no text", "empty", "long", "long again", "what is new in it"],
        ),
        ("decontamination", ["no id", "no text", "empty", "long", "long again"]),
        (
            "bpe_encoding",
            ["no id", "no text", "empty", "long", "long again", "leaking"],
        ),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = make_edge_case_rows(spark, corpus[0])
    documents_df = with_conflicting_columns(
        spark.createDataFrame(list(rows.values())[:-1], SCHEMA), "kept", "n_tokens"
    )
    result_df, expected = stage(spark, documents_df, corpus[0]), [
        rows[case_name] for case_name in expected
    ]
    if name == "bpe_encoding":
        reference_ids = reference_token_ids(
            "word_bpe_49k.json", [row[1] or "" for row in expected]
        )
        expected_encodings = [
            (row[0], len(token_ids), token_ids)
            for row, token_ids in zip(expected, reference_ids)
        ]
        assert (
            collect_sorted(result_df, "doc_id", "n_tokens", "token_ids")
            == expected_encodings
        )
    else:
        assert collect_sorted(result_df, "*") == [
            (*row, "clash", "clash") for row in expected
        ]
    assert stage(spark, spark.createDataFrame([], SCHEMA), corpus[0]).collect() == []
