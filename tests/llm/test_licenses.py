"""Tests for license scanning on documents with verbatim, edited and look-alike license text."""

import random
import re
from functools import cache

import numpy as np
import pytest

from kumopost.llm.license_templates import TEMPLATES, Template, read_templates
from kumopost.llm.licenses import UNKNOWN_VARIANT, align_in_band, scan_licenses, winnow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT = TEMPLATES[0].text
LICENSE_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if template.form in ("text", "header")
}


def collect_license_matches(spark, texts, **options):
    """Return a list of (license, form, coverage, matched text) tuples for each document."""
    rows = collect_sorted(
        scan_licenses(
            with_conflicting_columns(documents(spark, texts), "licenses"), **options
        ),
        "doc_id",
        "text",
        "licenses",
    )
    return [
        [
            (*match[:3], text.encode()[match.first_byte : match.end_byte].decode())
            for match in matches
        ]
        for _, text, matches in rows
    ]


def test_each_template_matches_only_itself(spark):
    rng = random.Random(3)
    actual = collect_license_matches(
        spark,
        [
            f"{generate_text(rng, 30, 'cc')}\n{template.text}\n{generate_text(rng, 9)}"
            for template in TEMPLATES
        ],
    )
    assert actual == [
        [(*template[:2], 1.0, template.text.strip("\n./"))] for template in TEMPLATES
    ]


def test_edited_text_with_comment_markers_matches_with_lower_coverage(spark):
    words = MIT.split()
    edited = " ".join(
        [
            "someone" if index % 12 == 2 else word
            for index, word in enumerate(words)
            if index % 31 != 9
        ]
    )
    edited = (
        edited.replace("conditions:", "conditions of Made Up Name Limited:")
        .replace(", ", ",\n * ")
        .swapcase()
    )
    (edited_match,), (truncated_match,), fragment_matches = collect_license_matches(
        spark, [edited, " ".join(words[:110]), " ".join(words[:40])]
    )
    assert edited_match[0] == truncated_match[0] == "MIT"
    assert 0.85 < edited_match[2] < 0.92 and edited_match[3] == edited.rstrip(".")
    assert truncated_match[2] == pytest.approx(110 / len(words), abs=0.01)
    assert fragment_matches == []


def collect_license_names(spark, texts, **options):
    return [
        [match[0] for match in matches]
        for matches in collect_license_matches(spark, list(texts), **options)
    ]


def test_notice_matching_tolerates_edits_except_to_license_name_and_version(spark):
    cc_notice = "licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"
    expected = {
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Licensed under the terms of the MIT License": ["MIT"],
        "Distributed under the GNU Lesser General Public Licence v2.1.": ["LGPL-2.1"],
        cc_notice: ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "Licensed under the MIT License. Licensed under the ISC License.": [
            "MIT",
            "ISC",
        ],
        "Licensed under the Apache License, Version 1.1": [UNKNOWN_VARIANT],
        "Licensed under the GNU General Public License, version 2.5": [UNKNOWN_VARIANT],
        "Licensed under CC BY-SA-NC 4.0": [UNKNOWN_VARIANT],
        cc_notice.replace("NonCommercial", "Non-Commercial"): [UNKNOWN_VARIANT],
        "SPDX-License-Identifier: Made-Up": [UNKNOWN_VARIANT],
    }
    mentions = [
        "all rights are reserved",
        "Licensed under the",
        "MIT License",
        "I like the MIT License",
        "All rights",
    ]
    expected |= dict.fromkeys(
        [*mentions, "reserved", "licensed under the old driving license"], []
    )
    assert dict(zip(expected, collect_license_names(spark, expected))) == expected


def test_long_license_text_is_identified_by_name_and_version_regardless_of_coverage(
    spark,
):
    gpl3_only_text = re.sub(
        r"(?s)(as published.*Foundation), either.*later version",
        r"version 3 \1",
        LICENSE_TEXTS["GPL-2.0"],
    )
    expected = {
        gpl3_only_text: ["GPL-3.0"],
        LICENSE_TEXTS["GPL-2.0"].replace("2.0", "7"): [UNKNOWN_VARIANT],
        LICENSE_TEXTS["GPL-2.0"].replace("GNU", "GNU Made Up"): [UNKNOWN_VARIANT],
        LICENSE_TEXTS["Apache-2.0"].replace("Apache License", "Made Up License"): [
            UNKNOWN_VARIANT
        ],
        LICENSE_TEXTS["BSD-2-Clause"].replace(
            "THIS", "3. It must never be sold. THIS", 1
        ): [UNKNOWN_VARIANT],
    }
    assert collect_license_names(spark, expected) == list(expected.values())
    non_mpl_templates = [
        template for template in TEMPLATES if not template.license.startswith("MPL")
    ]
    (match,) = (
        scan_licenses(documents(spark, [LICENSE_TEXTS["MPL-1.1"]]), non_mpl_templates)
        .first()
        .licenses
    )
    assert (match.license, match.resembles) == (UNKNOWN_VARIANT, "Apache-2.0")


def test_reads_full_text_templates_from_table(spark):
    # Two versions of a synthetic license share these terms.
    terms = generate_text(random.Random(6), 3000, "bb")
    rows = [
        ("Own-2", "text", f"Own License 2.0 {terms}", ["Own License"], "2"),
        ("Bare", "text", "free for all", None, None),
    ]
    templates_df = spark.createDataFrame(
        rows,
        "license string, form string, text string, names array<string>, version string",
    )
    texts = [f"Own License v2 {terms[:-900]}", f"Own License 3 {terms}", "free for all"]
    assert collect_license_names(
        spark, texts, templates=read_templates(templates_df)
    ) == [["Own-2"], [UNKNOWN_VARIANT], ["Bare"]]


WORD_PATTERN = re.compile(r"(?:\d\.(?=\d)|[^\W_])+")


@cache
def plain_words(text):
    return [
        re.sub(r"^v(?=\d)|\.0$", "", word)
        for word in WORD_PATTERN.findall(text.lower())
    ]


def align_unbanded(template, words):
    """Return (score, matched word count, start, end) of the best local alignment over the full scoring matrix."""
    empty_cell = (0, 0, 0)
    prev_row = [empty_cell] * (len(words) + 1)
    best = (*empty_cell, 0)
    for template_word in plain_words(template.text):
        row = [empty_cell]
        for position, word in enumerate(words):
            score, n_matched, start = max(
                prev_row[position], prev_row[position + 1], row[-1]
            )
            row.append((score - 1, n_matched, start) if score > 1 else empty_cell)
            if word == template_word:
                score, n_matched, start = prev_row[position]
                match_cell = (score + 2, n_matched + 1, start if score else position)
                row[-1], best = max(row[-1], match_cell), (
                    (*match_cell, position + 1) if match_cell > best[:3] else best
                )
        prev_row = row
    return best


def plain_scan(text):
    """Find the best match across all templates by brute force, without an index or banded alignment."""
    words = plain_words(text)
    spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    candidates = []
    for template_index, template in enumerate(TEMPLATES):
        template_words = plain_words(template.text)
        if 2 * sum(word in words for word in template_words) < len(template_words):
            continue
        score, n_matched, start, end = align_unbanded(template, words)
        passage, coverage = f" {' '.join(words[start:end])} ", n_matched / len(
            template_words
        )
        cue_offsets, name_offsets = (
            [passage.find(f" {' '.join(plain_words(phrase))} ") for phrase in phrases]
            for phrases in template[3:5]
        )
        if coverage >= 0.5 and n_matched >= 3 and -1 not in cue_offsets:
            versions = (
                re.findall(r" (\d\S*)", passage[name_offsets[0] :])
                if template.version
                else []
            )
            is_known = -1 not in name_offsets and versions[:1] == plain_words(
                template.version or ""
            )
            name = template.license if is_known else UNKNOWN_VARIANT
            matched_text = text[spans[start][0] : spans[end - 1][1]]
            candidates.append(
                (
                    -score * (1 + is_known),
                    -coverage,
                    template_index,
                    name,
                    template.form,
                    coverage,
                    matched_text,
                )
            )
    return [best[3:] for best in sorted(candidates)[:1]]


def test_scan_of_edited_license_texts_matches_brute_force(spark):
    rng, texts = random.Random(7), []
    for template in TEMPLATES * 2:
        words = template.text.split()
        for _ in range(1 + len(words) // 12):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 3)
            ).split()
        texts.append(" ".join([generate_text(rng, 9), *words, generate_text(rng, 9)]))
    expected = list(map(plain_scan, texts))
    assert collect_license_matches(spark, texts) == expected
    assert (
        sum(
            UNKNOWN_VARIANT != match[0] and match[2] < 1
            for matches in expected
            for match in matches
        )
        > 30
    )


def test_finds_all_occurrences_in_order_in_very_long_text(spark):
    filler = generate_text(random.Random(4), 100_000)
    (matches,) = collect_license_matches(
        spark,
        [
            f"{'All rights reserved. ' * 300}{filler}{MIT}{MIT}{filler} Released under the ISC license"
        ],
    )
    assert [match[0] for match in matches] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 300 + ["MIT", "MIT", "ISC"]


def test_handles_edge_cases_duplicate_rows_custom_templates_and_empty_input(spark):
    assert collect_license_matches(spark, EDGE_CASE_TEXTS) == [[]] * len(
        EDGE_CASE_TEXTS
    )
    custom_templates = [Template("Own", "notice", "free for all")]
    rows = [(None, "FREE, for all!"), (1, "FREE, for all!"), (1, "FREE, for all!")]
    assert (
        collect_license_matches(spark, rows, templates=custom_templates)
        == [[("Own", "notice", 1.0, "FREE, for all")]] * 3
    )
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ValueError):
        collect_license_matches(
            spark, [], templates=[Template("Own", "notice", "too short")]
        )


def test_winnowing_selects_minimum_of_each_window():
    hashes = np.random.default_rng(0).integers(0, 20, 200)
    expected = {
        max(range(start, start + 4), key=lambda position: (-hashes[position], position))
        for start in range(197)
    }
    assert winnow(hashes, 4).tolist() == sorted(expected)


def test_banded_alignment_scores_match_dynamic_programming_reference():
    rng = np.random.default_rng(1)
    template = rng.integers(1, 5, 12)
    windows = rng.integers(1, 5, (200, 18))
    expected = []
    for window in windows:
        scores = {}
        for i, word in enumerate(template):
            for j in range(i, i + 7):
                diagonal = scores.get((i - 1, j - 1), 0) + (
                    2 if word == window[j] else -1
                )
                scores[i, j] = max(
                    0,
                    diagonal,
                    scores.get((i - 1, j), 0) - 1,
                    scores.get((i, j - 1), 0) - 1,
                )
        expected.append(max(scores.values()))
    assert align_in_band(template, windows)[0].tolist() == expected
