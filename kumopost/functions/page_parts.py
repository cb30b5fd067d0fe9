"""Extract the fields that jobs need from a single HTML page.

Elements are selected by their tags alone, and text is materialized only for the selected ones. Unclosed tags nest,
each containing the rest of the page, so materializing every match would use memory quadratic in page length.
Results that do list such elements are generated one element at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

from kumopost.functions.markup import WHOLE_PAGE, Page
from kumopost.functions.nested_blocks import NestedBlocks
from kumopost.rules import QuizRules

_LONGEST_DATE_LABEL = len("12월 31일")
# The size at which a batch is flushed, in characters or bytes, and the fixed overhead counted for each value.
_LOAD_SIZE, _VALUE_SIZE = 1 << 20, 8

ANCHOR_FIELDS = "pos int, text string, href string"
BLOCK_FIELDS = "block_pos int, lines array<string>, inner_html string"
ANSWER_FIELDS = "block_pos int, seg_pos int, line string"
PAIRING_FIELDS = "n_earlier_pairs int, blocks array<array<string>>"
COPY_FIELDS = "n_copies bigint, blocks array<array<string>>"
_NESTED_FIELDS = "n_pairs: bigint, n_lost_answers: bigint, runs: array<struct<first: int, length: int, n_earlier: bigint>>"
ARTICLE_FIELDS = (
    "heading string, page_title string, body_fallback boolean, body_text string, body_html string, "
    f"nested struct<{_NESTED_FIELDS}>, blocks array<struct<lines: array<string>, inner_html: string>>"
)


def article_parts(
    html: str, rules: QuizRules, with_html: bool = False, for_pairing: bool = False
) -> tuple:
    """Extract a page's `ARTICLE_FIELDS`: its first heading, `title`, body and the bold blocks in the body.

    The body is the first matching container, unless that is missing or empty. `for_pairing` reduces nested blocks
    to deduplicated pairs, and `nested` then stores the page's counts and the runs needed to restore the duplicates.
    If the expanded list would exceed `rules.max_list_length`, only the counts are kept.
    """
    page = Page(html)
    body, is_fallback = _find_body(page, rules)
    blocks = list(page.matching(rules.bold_selectors, body))
    get_html = page.inner_html if with_html else lambda _: None
    if for_pairing and _has_nested_blocks(page, blocks):
        nested, contents = _summarize_nested_blocks(
            NestedBlocks(page, blocks, rules), rules.max_list_length
        )
    else:
        nested = None
        contents = [(page.lines(block), get_html(block)) for block in blocks]
    headings = page.first(rules.title_selectors), page.first(["title"])
    titles = ("" if heading is None else page.text(heading) for heading in headings)
    return *titles, is_fallback, page.text(body), get_html(body), nested, contents


def block_parts(
    html: str, rules: QuizRules, with_html: bool = False
) -> Iterator[tuple]:
    """Yield a `BLOCK_FIELDS` row for each bold block in a page's body."""
    page = Page(html)
    for pos, block in enumerate(_find_bold_blocks(page, rules)):
        yield pos, page.lines(block), page.inner_html(block) if with_html else None


def answer_parts(html: str, rules: QuizRules) -> Iterator[tuple]:
    """Yield an `ANSWER_FIELDS` row per non-empty answer in the body's bold blocks. Only answers are materialized."""
    page = Page(html)
    return NestedBlocks(page, _find_bold_blocks(page, rules), rules).answers()


def pairing_parts(html: str, rules: QuizRules) -> Iterator[tuple]:
    """Yield `PAIRING_FIELDS` rows: block groups that can be paired independently and cover all of a page's pairs."""
    page = Page(html)
    return _iter_pairings(page, _find_bold_blocks(page, rules), rules)


def copy_parts(html: str, rules: QuizRules) -> Iterator[tuple]:
    """Yield `COPY_FIELDS` rows. Like `pairing_parts`, but deduplicates and counts pairs repeated by nested blocks."""
    page = Page(html)
    blocks = _find_bold_blocks(page, rules)
    if _has_nested_blocks(page, blocks):
        nested = NestedBlocks(page, blocks, rules)
        pairs, counts, _ = nested.pairing()
        yield from zip(counts, map(nested.blocks_of, pairs))
    elif blocks:
        yield 1, [page.lines(block) for block in blocks]


def chosen_pairing_parts(
    html: str, heading: int | None, blocks: Sequence[int], rules: QuizRules
) -> Iterator[tuple]:
    """Yield the heading text with each `PAIRING_FIELDS` row. `heading` and `blocks` are start tag indices."""
    page = Page(html)
    headline = None if heading is None else page.text(heading)
    return ((headline, *row) for row in _iter_pairings(page, blocks, rules))


def anchor_parts(
    html: str, keyword: str | None = None, outermost: bool = False
) -> Iterator[tuple]:
    """Yield an `ANCHOR_FIELDS` row per anchor, optionally only those containing `keyword` with a non-empty href.

    Any date label in a nested anchor already appears in its outer anchor, unless the nested anchor starts in the
    middle of a number. With `outermost`, only a prefix of such anchors is emitted and other nested ones are skipped.
    """
    page, outer = Page(html), None
    for pos, anchor in _iter_anchors(page, keyword):
        if not outermost or outer is None or not page.encloses(outer, anchor):
            outer = anchor
            yield pos, page.text(anchor), page.href(anchor)
        elif page.splits_number(anchor):
            yield pos, page.index.opening(
                anchor, page.end(anchor), _LONGEST_DATE_LABEL
            ), page.href(anchor)


def link_hrefs(html: str, keyword: str | None = None) -> list[str | None]:
    """Return each anchor's href. With `keyword`, return only the non-empty hrefs of anchors whose text contains it."""
    page = Page(html)
    return [page.href(anchor) for _, anchor in _iter_anchors(page, keyword)]


def batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches, preserving order. A batch exceeds the size threshold by at most its last row."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _estimate_size(row)
        if size >= _LOAD_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _estimate_size(value: object) -> int:
    if isinstance(value, (tuple, list)):
        return sum(map(_estimate_size, value))
    return _VALUE_SIZE + len(value) if isinstance(value, (str, bytes)) else _VALUE_SIZE


def _find_body(page: Page, rules: QuizRules) -> tuple[int, bool]:
    """Return the article's container element and whether the fallback (`body` or the whole page) was used."""
    container = page.first(rules.body_selectors)
    is_fallback = container is None or page.is_empty(container)
    return page.first(["body"], WHOLE_PAGE) if is_fallback else container, is_fallback


def _find_bold_blocks(page: Page, rules: QuizRules) -> list[int]:
    return list(page.matching(rules.bold_selectors, _find_body(page, rules)[0]))


def _has_nested_blocks(page: Page, blocks: Sequence[int]) -> bool:
    return any(page.encloses(*adjacent_blocks) for adjacent_blocks in pairwise(blocks))


def _summarize_nested_blocks(
    nested: NestedBlocks, max_list_length: int
) -> tuple[tuple, list[tuple]]:
    pairing = nested.pairing()
    n_pairs = sum(pairing.copies)
    counts = n_pairs, nested.count_answers() - n_pairs
    if pairing.list_length() > max_list_length:
        return (*counts, None), []
    run_offsets = accumulate((end - first for first, end in pairing.runs), initial=0)
    runs = [
        (first, end - first, offset)
        for (first, end), offset in zip(pairing.runs, run_offsets)
    ]
    return (*counts, runs), [
        (lines, None) for pair in pairing.pairs for lines in nested.blocks_of(pair)
    ]


def _iter_pairings(
    page: Page, blocks: Sequence[int], rules: QuizRules
) -> Iterator[tuple]:
    if _has_nested_blocks(page, blocks):
        nested = NestedBlocks(page, blocks, rules)
        pairs, _, runs = nested.pairing()
        yield from enumerate(
            nested.blocks_of(pair) for first, end in runs for pair in pairs[first:end]
        )
    elif blocks:
        yield 0, [page.lines(block) for block in blocks]


def _iter_anchors(page: Page, keyword: str | None) -> Iterator[tuple[int, int]]:
    for pos, anchor in enumerate(page.matching(["a"])):
        if keyword is None or page.holds(anchor, [keyword]) and page.href(anchor):
            yield pos, anchor
