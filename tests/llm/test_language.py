"""Tests for language identification: held-out accuracy and agreement with exact kernel ridge regression."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from kumopost.llm.language import fit_language_model, identify_languages, ngram_sets
from tests.llm.support import (
    LANGUAGES,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def make_labelled_examples(seed, counts, length_range=(3, 80)):
    rng = random.Random(seed)
    return [
        (generate_text(rng, rng.randint(*length_range), language), language)
        for language, n in zip(LANGUAGES, counts)
        for _ in range(n)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        make_labelled_examples(1, (400, 60, 15))
        + [
            (None, "aa"),
            ("", "zz"),
            ("123", "zz"),
            ("kari", None),
        ]
        + [("kari mo", "aa")] * 300
    )
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "label", "lot", "rank"
    )
    return fit_language_model(labelled_df, examples_per_language=100, n_landmarks=60)


def test_identifies_held_out_texts_including_rare_language(spark, model):
    held_out = make_labelled_examples(2, (100, 100, 100))
    predictions = collect_sorted(
        identify_languages(documents(spark, [text for text, _ in held_out]), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == LANGUAGES
    assert [language for _, language, _ in predictions] == [
        language for _, language in held_out
    ]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    long_text = f"{'1234 ' * 100_000}{generate_text(rng, 50, 'cc')}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 😀 ?"),
        (3, long_text),
        (4, "KEITUNG"),
        (4, "KEITUNG"),
        (5, "совсем другой язык"),
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "lang", "lang_pred", "score"),
        model,
    )
    *known, unknown = collect_sorted(result_df, "doc_id", "lang_pred", "score")
    assert known[:3] == [(None, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert [language for _, language, _ in known[3:]] == ["cc", "bb", "bb"]
    assert unknown[2] == pytest.approx(1 / 3, abs=0.06)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_examples(spark):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_sorted(
        identify_languages(documents(spark, ["kari"]), empty_model),
        "doc_id",
        "lang_pred",
        "score",
    ) == [(0, "und", 0)]


def ngrams(text, max_n):
    padded = f" {text.lower()}{' ' * max_n}"
    return {
        padded[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(padded) - n + 1)
    }


def to_binary_array(texts):
    return pa.array(texts).cast(pa.binary())


def test_hashed_ngram_sets_preserve_intersection_sizes():
    texts = ["Banana", "bandana é", "x", "\x00\x00x"]
    sets = ngram_sets(to_binary_array(texts), 3)
    hashed = [
        set(sets.hashes[sets.columns[sets.rows == row]]) for row in range(len(texts))
    ]
    unhashed = [ngrams(text, 3) for text in texts]
    assert [len(a & b) for a, b in product(hashed, hashed)] == [
        len(a & b) for a, b in product(unhashed, unhashed)
    ]


# Synthetic languages, each defined as (first code point, alphabet size, maximum word length).
SCRIPTS = {
    "cyrillic": (0x430, 32, 9),
    "han": (0x4E00, 5000, 3),
    "hangul": (0xAC00, 2000, 4),
    "latin": (0x61, 26, 9),
}


def generate_text_in_script(script, rng, n_words):
    first_code_point, alphabet_size, max_word_length = SCRIPTS[script]
    code_points = range(first_code_point, first_code_point + alphabet_size)
    return " ".join(
        "".join(map(chr, rng.choices(code_points, k=rng.randint(1, max_word_length))))
        for _ in range(n_words)
    )


def test_matches_exact_kernel_ridge_at_any_text_length_when_all_examples_are_landmarks(
    spark,
):
    rng = random.Random(4)
    rows = [
        (generate_text_in_script(script, rng, 150), script)
        for script in SCRIPTS
        for _ in range(8)
    ]
    fitted_model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), n_landmarks=32, ridge=0.01
    )
    training_ngrams = [ngrams(text, 4) for text, _ in rows]

    def kernel(query):
        return [
            len(query & example) / np.sqrt(len(query) * len(example))
            for example in training_ngrams
        ]

    targets = np.array(
        [[script == label for label in SCRIPTS] for _, script in rows], float
    )
    dual_coef = np.linalg.solve(
        np.array(list(map(kernel, training_ngrams)))
        + 0.01 * len(rows) * np.eye(len(rows)),
        targets,
    )
    for script, n_words in product(SCRIPTS, (20, 200_000)):
        text = generate_text_in_script(script, rng, n_words)
        assert fitted_model.responses(to_binary_array([text]))[0] == pytest.approx(
            kernel(ngrams(text, 4)) @ dual_coef, abs=1e-5
        )
        assert fitted_model.predict(to_binary_array([text]))[0].to_pylist() == [script]


def test_model_stays_bounded_and_accurate_with_very_long_examples(spark, monkeypatch):
    monkeypatch.setattr("kumopost.llm.language.MAX_LANDMARK_NGRAMS", 40_000)
    monkeypatch.setattr("kumopost.llm.language.MAX_WEIGHTS", 100_000)
    rng = random.Random(5)
    rows = [
        (generate_text_in_script(script, rng, 5000), script)
        for script in [*SCRIPTS] * 2
    ]
    fitted_model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert fitted_model.weights.size == 100_000
    assert fitted_model.predict(
        to_binary_array(
            [generate_text_in_script(script, rng, 200) for script in SCRIPTS]
        )
    )[0].to_pylist() == [*SCRIPTS]
