"""Extract answers and title-answer pairs from nested bold blocks.

Each block repeats the lines of all its descendants, so thousands of unclosed tags produce millions of segments.
However, a line between two breaks is identical in every enclosing block, so each line is classified once, in place,
and only requested segments are materialized. Pairs are likewise deduplicated, with each block represented as a few
index ranges (runs) over them. This allows counting and sizing all of a page's pairs without expanding them.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import accumulate, compress, pairwise
from typing import NamedTuple

from kumopost.functions.markup import Page, TextIndex
from kumopost.functions.text import HTML_ESCAPES, WHITE_SPACE
from kumopost.rules import QuizRules

_HTML_ESCAPE_TABLE = str.maketrans(HTML_ESCAPES)
# Approximate per-pair message overhead for numbering and formatting, in characters.
_ENTRY_LENGTH = 18


class _Segment(NamedTuple):
    """The trimmed text span of a title or non-empty answer, covering either one line of a block or a whole block."""

    start: int
    stop: int
    is_answer: bool
    is_line: bool


Pair = tuple[_Segment, _Segment]


class Pairing(NamedTuple):
    """Distinct pairs with occurrence counts. Concatenating `pairs[first:end]` for each run gives the full sequence."""

    pairs: list[Pair]
    copies: list[int]
    runs: list[tuple[int, int]]

    def list_length(self) -> int:
        """Estimate the length in characters of a message listing all pairs, including duplicates."""
        lengths = (
            _ENTRY_LENGTH + sum(segment.stop - segment.start for segment in pair)
            for pair in self.pairs
        )
        return sum(n_copies * length for n_copies, length in zip(self.copies, lengths))


class NestedBlocks:
    """Index of the titles and answers in the given blocks of a page. A title pairs with the answer right after it."""

    def __init__(self, page: Page, blocks: Sequence[int], rules: QuizRules) -> None:
        self._page = page
        self._blocks = blocks
        self._rules = rules
        self._escaped = TextIndex(
            [text.translate(_HTML_ESCAPE_TABLE) for text in page.index.texts]
        )
        self._bare_marker = re.compile(
            rf"{re.escape(rules.answer_word)}[{WHITE_SPACE}]*[-:]"
        )
        lines = {
            start: line
            for start, end in pairwise(page.line_breaks)
            for line in self._usable(start, end)
        }
        self._starts = list(lines)
        self._lines = list(lines.values())
        self._answers_before = [0, *accumulate(line.is_answer for line in self._lines)]

    def pairing(self) -> Pairing:
        """Pair titles with answers. A block's interior pairs form one run; boundary pairs are matched individually."""
        lines = self._lines
        title_indices = [
            i
            for i, (prev, curr) in enumerate(pairwise(lines))
            if curr.is_answer and not prev.is_answer
        ]
        pair_ids = {
            (lines[i], lines[i + 1]): pair_id for pair_id, i in enumerate(title_indices)
        }
        runs = []
        title = None
        for first, low, high, last in self._stretches():
            if title and first.is_answer:
                pair_id = pair_ids.setdefault((title, first), len(pair_ids))
                runs.append((pair_id, pair_id + 1))
            if (start := bisect_left(title_indices, low)) < (
                end := bisect_left(title_indices, high - 1)
            ):
                runs.append((start, end))
            title = None if last.is_answer else last
        return _drop_unused_pairs(list(pair_ids), runs)

    def blocks_of(self, pair: Pair) -> list[list[str]]:
        """Return one or two blocks, as lists of lines, that produce exactly this pair."""
        texts = [self._text(segment) for segment in pair]
        return [texts] if pair[0].is_line else [[text] for text in texts]

    def answers(self) -> Iterator[tuple[int, int, str]]:
        """Yield the block index, line index within the block and text of each non-empty answer."""
        breaks = self._page.line_breaks
        answers = [
            (bisect_right(breaks, pos), line)
            for pos, line in zip(self._starts, self._lines)
            if line.is_answer
        ]
        for block_idx, block in enumerate(self._blocks):
            head, low, high, tail = self._cut(block)
            first = bisect_left(breaks, block)
            last = bisect_left(breaks, self._page.end(block))
            interior_answers = answers[
                self._answers_before[low] : self._answers_before[high]
            ]
            for line_idx, line in (
                *zip([first], head),
                *interior_answers,
                *zip([last], tail),
            ):
                if line.is_answer:
                    yield block_idx, line_idx - first, self._text(line)

    def count_answers(self) -> int:
        """Count the results of `answers` without materializing them."""
        return sum(
            self._answers_before[high]
            - self._answers_before[low]
            + sum(line.is_answer for line in head + tail)
            for head, low, high, tail in map(self._cut, self._blocks)
        )

    def _stretches(self) -> Iterator[tuple[_Segment, int, int, _Segment]]:
        """Yield each contiguous segment range in order, as its first segment, bounds in `_lines` and last segment."""
        for head, low, high, tail in map(self._cut, self._blocks):
            yield from ((segment, 0, 0, segment) for segment in head)
            if low < high:
                yield self._lines[low], low, high, self._lines[high - 1]
            yield from ((segment, 0, 0, segment) for segment in tail)

    def _cut(self, block: int) -> tuple[list[_Segment], int, int, list[_Segment]]:
        """Split a block into a head segment, `_lines` bounds between its first and last break, and a tail segment."""
        breaks = self._page.line_breaks
        end = self._page.end(block)
        if not self._page.holds(block, self._rules.answer_markers):
            return self._usable(block, end, is_line=False), 0, 0, []
        first = bisect_left(breaks, block)
        last = bisect_left(breaks, end) - 1
        if first > last:
            return self._usable(block, end), 0, 0, []
        low = bisect_left(self._starts, breaks[first])
        high = bisect_left(self._starts, breaks[last])
        return (
            self._usable(block, breaks[first]),
            low,
            high,
            self._usable(breaks[last], end),
        )

    def _text(self, segment: _Segment) -> str:
        span = slice(segment.start, segment.stop)
        return (
            unescape(self._escaped.text[span])
            if segment.is_line
            else self._page.index.text[span]
        )

    def _usable(
        self, start_pos: int, end_pos: int, is_line: bool = True
    ) -> list[_Segment]:
        """Return `[segment]` between two tags, or `[]` for noise or an empty answer. Lines stay HTML-escaped."""
        index = self._escaped if is_line else self._page.index
        rules = self._rules
        span = index.span(start_pos, end_pos)
        if is_answer := index.holds(start_pos, end_pos, rules.answer_markers):
            valid = not self._bare_marker.fullmatch(index.text, *span)
        else:
            prefix = index.opening(start_pos, end_pos, rules.min_title_length).encode(
                "utf-16-le"
            )
            valid = len(prefix) >= 2 * rules.min_title_length and not index.holds(
                start_pos, end_pos, rules.stop_words
            )
        return [_Segment(*span, is_answer, is_line)] if valid else []


def _drop_unused_pairs(pairs: list[Pair], runs: list[tuple[int, int]]) -> Pairing:
    """Count the runs covering each pair, drop uncovered pairs (those outside every block) and reindex the runs."""
    deltas = [0] * (len(pairs) + 1)
    for first, end in runs:
        deltas[first] += 1
        deltas[end] -= 1
    counts = list(accumulate(deltas))
    new_indices = [0, *accumulate(int(count > 0) for count in counts)]
    runs = [(new_indices[first], new_indices[end]) for first, end in runs]
    return Pairing(list(compress(pairs, counts)), list(filter(None, counts)), runs)
