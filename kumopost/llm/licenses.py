"""Detect license texts and notices, using winnowing to generate candidates and banded alignment to score them.

An inverted index stores the lowest word trigram hash in each sliding window of a template (Schleimer et al., 2003),
plus one bigram from each cue (a required phrase). All trigrams and bigrams of a document are looked up, and each hit
votes for a diagonal: the offset between document and template. Word-level local alignment around diagonals with
enough votes allows for changed names, dates and other edits. Licenses share most of their wording, so a match is
assigned its template's license only if it contains that license's identifying phrases.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby, pairwise
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from kumopost.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    slice_by_weight,
    row_ids_to_offsets,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    to_struct_array,
)
from kumopost.llm.batches import utf8, with_computed_columns
from kumopost.llm.license_templates import MAX_TEMPLATE_WORDS, TEMPLATES, Template
from kumopost.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, tokenize_words
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

UNKNOWN_VARIANT = "LicenseRef-Unknown-Variant"

_GRAM_WORDS, _CUE_GRAM_WORDS = 3, 2
_WINNOWING_WINDOW = 4
_MAX_BAND_WIDTH = 48
_FILTER_BITS = 22
_CELLS_PER_BATCH = 1 << 21
# Each alignment cell bit-packs (score, matched word count, start position), so cells compare by score first.
_POINT, _MATCH = 1 << 41, 1 << 21
_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, form: string, coverage: double, first_byte: int, end_byte: int, "
    "resembles: string>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text_col: str = "text",
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add a `licenses` column listing the template matches in each text, ordered by position.

    Each match has the template's `form`, the fraction of template words matched as `coverage`, and a span of half-open
    UTF-8 byte offsets. A match requires `min_coverage`, at least three words and all the template's cues. `resembles`
    is always the template's license. `license` is the same if the names and version match, else `UNKNOWN_VARIANT`.
    Overlapping matches are resolved by alignment score (halved for variants), then coverage, then template order.
    Only the first license of a multi-license SPDX tag is detected.

    Each row is scanned independently on its full text. No rows are dropped, even with duplicate or null texts or
    ids, and empty input gives empty output. Null and empty texts have no matches. An existing `licenses` column is
    overwritten. Each template must have at least three words.
    """
    return with_computed_columns(
        documents,
        utf8(text_col),
        _Scanner(templates, min_coverage).scan,
        _MATCHES_SCHEMA,
    )


class _Match(NamedTuple):
    row: int
    score: int
    coverage: float
    template: int
    identified: bool
    first: int
    end: int


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts and return the words and their hashes, with the lowest bit set for numeric tokens.

    `2.1` is a single token, and both `2.0` and `v2` are normalized to `2`.
    """
    data, offsets = flatten_bytes(texts)
    digit_mask, data = _is_digit(data), data.copy()
    decimal_points = (
        np.flatnonzero((data[1:-1] == ord(".")) & digit_mask[:-2] & digit_mask[2:]) + 1
    )
    data[np.setdiff1d(decimal_points, [offsets, offsets - 1])] = ord("p")
    words = tokenize_words(to_binary_array(data, offsets), PUNCTUATION_TRANSLATION)
    spellings = pc.replace_substring_regex(
        words.spellings, "^v?([0-9][0-9p]*?)(p0)?$", r"\1"
    )
    words = replace(
        words, spellings=pc.replace_substring(spellings, "licenc", "licens")
    )
    word_bytes, word_offsets = flatten_bytes(words.spellings)
    return (
        words,
        words.hashes() << 1 | _is_digit(word_bytes[word_offsets[:-1]])[words.numbers],
    )


def _is_digit(characters: np.ndarray) -> np.ndarray:
    return characters - ord("0") < 10


def _hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - n_words + 1), np.uint64)
    for step in range(n_words):
        hashes = (hashes + word_hashes[step : step + len(hashes)]) * GOLDEN_GAMMA
    return hashes


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, window_size)
    return sorted_distinct(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    template: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the score, matched word count, start and end of the template's best local alignment with each row.

    Each row of `candidates` has length `len(template) + band_width - 1`. A matching word scores +2, and a
    substitution, deletion or insertion scores -1.
    """
    band_width = candidates.shape[1] - len(template) + 1
    diagonals = np.arange(band_width)
    cells, best, ends = np.zeros((len(candidates), band_width), np.int64), *np.zeros(
        (2, len(candidates)), np.int64
    )
    for position, word in enumerate(template):
        is_match = candidates[:, position : position + band_width] == word
        match_cells = np.where(
            is_match,
            np.where(cells >= _POINT, cells, position + diagonals)
            + 2 * _POINT
            + _MATCH,
            0,
        )
        next_cells = np.where(is_match, match_cells, cells - _POINT)
        next_cells[:, :-1] = np.maximum(next_cells[:, :-1], cells[:, 1:] - _POINT)
        cells = (
            np.maximum.accumulate(next_cells + diagonals * _POINT, axis=1)
            - diagonals * _POINT
        )
        ends = np.where(
            match_cells.max(axis=1) > best,
            position + match_cells.argmax(axis=1) + 1,
            ends,
        )
        best = np.maximum(best, match_cells.max(axis=1))
    return best // _POINT, best % _POINT // _MATCH, best % _MATCH, ends


def _drop_overlapping_matches(
    accepted: list[_Match], candidates: list[_Match]
) -> Iterator[_Match]:
    """Yield the accepted matches plus the best non-overlapping candidates, ordered by position."""
    candidates = sorted(
        candidates,
        key=lambda match: (-match.score, -match.coverage, match.template, match.first),
    )
    for _, row_matches in groupby(
        sorted(accepted + candidates, key=attrgetter("row")), attrgetter("row")
    ):
        selected = []
        for match in row_matches:
            index = bisect_right(selected, match.first, key=attrgetter("end"))
            if index == len(selected) or match.end <= selected[index].first:
                selected.insert(index, match)
        yield from selected


class _Pattern:
    """A template compiled to word hashes and fingerprints, for alignment around candidate diagonals."""

    def __init__(
        self, template_id: int, template: Template, min_coverage: float
    ) -> None:
        words, hashes = _tokenize(
            pa.array(
                [template.text, template.version or "", *template.cues, *template.names]
            )
        )
        self.words, self._version, *phrases = (
            hashes[start:end] for start, end in pairwise(words.offsets)
        )
        cues = phrases[: len(template.cues)]
        names = phrases[len(template.cues) :]
        self._cues, self._names = (
            [phrase.tobytes() for phrase in group] for group in (cues, names)
        )
        if (
            len(self.words) < _GRAM_WORDS
            or not self._has_cues(self.words)
            or not self._identifies(self.words)
        ):
            raise ValueError(
                f"{template[:2]} must have {_GRAM_WORDS} words and hold its own cues, names and version"
            )
        self._number, self._least_words = template_id, max(
            _GRAM_WORDS, ceil(min_coverage * len(self.words))
        )

        ngrams = _hash_ngrams(self.words, _GRAM_WORDS)
        positions = winnow(ngrams, min(_WINNOWING_WINDOW, len(ngrams))).tolist()
        self.fingerprints = [
            (ngrams[position], template_id, position) for position in positions
        ]
        # Scattered edits affect more trigrams than words, so set the vote threshold well below the required coverage.
        self._least_votes = max(1, int(len(positions) * min_coverage / 4))
        for cue in cues:
            if len(bigrams := _hash_ngrams(cue, _CUE_GRAM_WORDS)):
                self.fingerprints.append(
                    (
                        bigrams.min(),
                        template_id,
                        _find_phrase(cue.tobytes(), self.words) + bigrams.argmin(),
                    )
                )

    def matches(
        self, votes: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best match in each band. `votes` holds sorted, bit-packed (row, diagonal) pairs."""
        band_radius = min(_MAX_BAND_WIDTH, len(self.words))
        vote_counts = np.searchsorted(
            votes, votes + band_radius, "right"
        ) - np.searchsorted(votes, votes - band_radius)
        votes = votes[vote_counts >= self._least_votes]
        votes = votes[run_start_mask(votes // (band_radius // 4 + 1))]
        window = np.arange(len(self.words) + 2 * band_radius)
        for batch_slice in slice_by_weight(
            np.full(len(votes), len(window)), _CELLS_PER_BATCH
        ):
            rows = votes[batch_slice] >> 32
            window_starts = (
                (votes[batch_slice] & 0xFFFFFFFF) - MAX_TEMPLATE_WORDS - band_radius
            )
            positions = window_starts[:, None] + window
            in_bounds = (positions >= offsets[rows, None]) & (
                positions < offsets[rows + 1, None]
            )
            scores, counts, starts, ends = align_in_band(
                self.words, hashes.take(positions, mode="clip") * in_bounds
            )
            alignments = np.column_stack(
                (rows, scores, counts, window_starts + starts, window_starts + ends)
            )
            for row, score, n_matched, start, end in alignments[
                counts >= self._least_words
            ].tolist():
                if self._has_cues(hashes[start:end]):
                    identified = self._identifies(hashes[start:end])
                    coverage = n_matched / len(self.words)
                    yield _Match(
                        row,
                        score * (1 + identified),
                        coverage,
                        self._number,
                        identified,
                        start,
                        end,
                    )

    def _has_cues(self, passage: np.ndarray) -> bool:
        return all(_find_phrase(cue, passage) >= 0 for cue in self._cues)

    def _identifies(self, passage: np.ndarray) -> bool:
        name_positions = [_find_phrase(name, passage) for name in self._names] or [0]
        suffix = passage[name_positions[0] :]
        return min(name_positions) >= 0 and np.array_equal(
            suffix[suffix & 1 == 1][: len(self._version)], self._version
        )


def _find_phrase(phrase: bytes, passage: np.ndarray) -> int:
    """Return the word index of the phrase's first occurrence in the passage, or -1 if not found."""
    return passage.tobytes().find(phrase) // passage.itemsize


class _Scanner:
    """License scanner backed by an inverted index of template fingerprints."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._licenses, self._forms = (
            pa.array([template[field] for template in templates]) for field in (0, 1)
        )
        self._patterns = [
            _Pattern(template_id, template, min_coverage)
            for template_id, template in enumerate(templates)
        ]
        if (
            not 0
            < sum(len(pattern.words) for pattern in self._patterns)
            <= MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"there must be templates, with at most {MAX_TEMPLATE_WORDS} words in all"
            )
        postings = sorted(
            posting for pattern in self._patterns for posting in pattern.fingerprints
        )
        self._grams, self._numbers, self._positions = map(np.array, zip(*postings))
        self._indexed = np.zeros(1 << _FILTER_BITS, bool)
        self._indexed[self._grams >> (64 - _FILTER_BITS)] = True

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        """Find the license matches in each text.

        Each band yields only its best match, so matched words are masked and the scan repeats until it finds no more.
        """
        words, hashes = _tokenize(texts)
        positions, template_ids, votes = self._votes(hashes, words.offsets)
        accepted, previous_count = [], -1
        while len(accepted) > previous_count:
            previous_count = len(accepted)
            is_unmatched = hashes[positions] != 0
            candidates = []
            positions = positions[is_unmatched]
            template_ids = template_ids[is_unmatched]
            votes = votes[is_unmatched]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(template_ids)), len(template_ids)]
            ):
                candidates += self._patterns[template_ids[start]].matches(
                    votes[start:end], hashes, words.offsets
                )
            accepted = list(_drop_overlapping_matches(accepted, candidates))
            for match in accepted:
                hashes[match.first : match.end] = 0
        return [
            self._as_lists(
                _Match(*np.array(accepted).reshape(-1, len(_Match._fields)).T), words
            )
        ]

    def _votes(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word position, template id and vote of each index hit, sorted by template id and vote."""
        hits = []
        for ngrams in (
            _hash_ngrams(hashes, n_words) for n_words in (_GRAM_WORDS, _CUE_GRAM_WORDS)
        ):
            positions = np.flatnonzero(self._indexed[ngrams >> (64 - _FILTER_BITS)])
            starts, ends = (
                np.searchsorted(self._grams, ngrams[positions], side)
                for side in ("left", "right")
            )
            hits.append(
                (
                    np.repeat(positions, ends - starts),
                    concat_ranges(starts, ends - starts),
                )
            )
        positions, postings = np.concatenate(hits, axis=1)
        rows = np.searchsorted(offsets, positions, "right") - 1
        template_ids = self._numbers[postings]
        votes = (
            (rows << 32) + MAX_TEMPLATE_WORDS + positions - self._positions[postings]
        )
        return np.stack((positions, template_ids, votes))[
            :, np.lexsort((votes, template_ids))
        ]

    def _as_lists(self, columns: _Match, words: TokenizedTexts) -> pa.Array:
        rows, template_ids, starts, ends = np.array(
            [columns.row, columns.template, columns.first, columns.end], np.int64
        )
        starts, ends = words.byte_spans(
            rows, starts - words.offsets[rows], ends - words.offsets[rows]
        )
        matches = to_struct_array(
            license=pc.if_else(
                columns.identified > 0,
                self._licenses.take(template_ids),
                UNKNOWN_VARIANT,
            ),
            form=self._forms.take(template_ids),
            coverage=columns.coverage,
            first_byte=starts,
            end_byte=ends,
            resembles=self._licenses.take(template_ids),
        )
        return to_list_array(matches, row_ids_to_offsets(rows, len(words.offsets) - 1))
