"""Parse an HTML page into elements. This runs in Python because Spark's built-in functions can't handle nesting.

Names are case-insensitive. Comments, scripts and styles contribute no elements or text. Void elements are
empty, any other unclosed element ends with its parent or the page, and unmatched end tags are ignored.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator
from functools import cached_property
from html import unescape
from html.entities import html5
from itertools import accumulate, chain, groupby

from kumopost.functions.text import WHITE_SPACE

# `pos` and `end` are tag indices, so an element's descendants have a `pos` between its own `pos` and `end`.
# An outline stores the page's UTF-8 text once, with `LINE_BREAK` for each `br`, and each element as a span of it.
OUTLINE_FIELDS = (
    "text binary, elements array<struct<pos: int, end: int, selectors: array<string>, start: int, size: int>>, "
    "lines array<struct<holder: int, text: string>>"
)
LINE_BREAK = "\x00"
WHOLE_PAGE = -1

# Elements that HTML defines as having no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that HTML defines as implicitly closing an open paragraph.
BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul".split()
)
# Table elements whose start or end tag also closes a cell, followed by all tags that separate lines of text.
CELL_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
BOUNDARY_TAGS = BLOCK_TAGS | CELL_TAGS | frozenset("body head html title".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""(<(?: (script|style)(?=[\s/>]) {_ATTRIBUTES} .*? (?:</\2(?=[\s/>])[^>]*+>?|\Z)
             | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >
             | !--(?:-?>|.*?(?:--!?>|\Z))
             | [a-z].*
             | [!?/][^>]*+>?
        ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Eight significant digits already exceed the Unicode range, so further digits can be ignored.
_ENTITY = re.compile(
    r"&(?:(#)0*([0-9]{1,8})[0-9]*;?|(#[xX])0*([0-9a-fA-F]{1,8})[0-9a-fA-F]*;?|([0-9a-zA-Z]+[;=]?))"
)
# A lone surrogate can't occur in decoded text, so it is a safe line break sentinel.
_BREAK = "\ud800"


def split_markup(html: str) -> tuple[list[str], list[str], list[str], list[str]]:
    """Tokenize a page into text nodes and the source, name and attributes of each markup token between them.

    Names are lowercase, with a leading slash for end tags. The name is empty for comments, scripts,
    styles, declarations and a tag truncated by the end of the page.
    """
    parts = _MARKUP.split(html)
    return (
        parts[0::5],
        parts[1::5],
        [name.lower() if name else "" for name in parts[3::5]],
        parts[4::5],
    )


def _decode_entity(entity: re.Match) -> str:
    return unescape("&" + "".join(entity.groups("")))


def _decode_text(text: str) -> str:
    return _ENTITY.sub(_decode_entity, text)


def _decode_attribute_value(value: str) -> str:
    """Decode entities. Unlike in text, named entities must match in full, which keeps `?a=1&copy=2` intact."""
    return _ENTITY.sub(
        lambda match: (
            html5.get(match[5], match[0]) if match[5] else _decode_entity(match)
        ),
        value,
    )


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            value = "".join(value_groups)
            return _decode_attribute_value(value) if "&" in value else value
    return None


def _class_selectors(tag: str, attributes: str) -> list[str]:
    classes = dict.fromkeys(
        re.findall(r"[^\t\n\f\r ]+", _get_attribute(attributes, "class") or "")
    )
    return [f"{prefix}.{name}" for name in classes for prefix in ("", tag)]


def find_element_ends(names: list[str]) -> dict[int, int]:
    """Map each start tag's index to the index of the tag at which its element ends."""
    ends = {}
    stack = []
    open_counts = dict.fromkeys(names, 0)
    page_end = len(names)
    for pos, name in enumerate(names):
        if not name:
            continue
        if name[0] == "/":
            tag, closed_tag = name[1:], None
            while closed_tag != tag and open_counts.get(tag):
                start = stack.pop()
                ends[start], closed_tag = pos, names[start]
                open_counts[closed_tag] -= 1
        elif name in VOID_TAGS:
            ends[pos] = pos
        else:
            ends[pos] = page_end
            stack.append(pos)
            open_counts[name] += 1
    return ends


class TextIndex:
    """Offset index over a page's concatenated text nodes, for trimming and searching between tags without copying."""

    def __init__(self, texts: list[str]) -> None:
        self.texts, self.text = texts, "".join(texts)
        self._places: dict[str, list[int]] = {}
        self._starts = [0, *accumulate(map(len, texts))]
        self._filled = [
            i for i, text in enumerate(texts) if text and text.strip(WHITE_SPACE)
        ]
        self._filled_spans: dict[int, tuple[int, int]] = {}

    def untrimmed(self, start_pos: int, end_pos: int) -> str:
        """Return the untrimmed text between two tags."""
        return self.text[self._starts[start_pos + 1] : self._starts[end_pos + 1]]

    def span(self, start_pos: int, end_pos: int) -> tuple[int, int]:
        """Return the start and stop offsets in `text` of the trimmed text between two tags."""
        low = bisect_right(self._filled, start_pos)
        high = bisect_right(self._filled, end_pos)
        if low == high:
            return 0, 0
        return (
            self._filled_span(self._filled[low])[0],
            self._filled_span(self._filled[high - 1])[1],
        )

    def opening(self, start_pos: int, end_pos: int, length: int) -> str:
        """Return up to `length` leading characters of the trimmed text between two tags."""
        start, stop = self.span(start_pos, end_pos)
        return self.text[start : min(stop, start + length)]

    def holds(self, start_pos: int, end_pos: int, words: Iterable[str]) -> bool:
        """Return whether the trimmed text between two tags contains any of `words`. Matches are cached per word."""
        start, stop = self.span(start_pos, end_pos)
        for word in words:
            if word not in self._places:
                self._places[word] = [
                    *_occurrences(self.text, word),
                    len(self.text) + 1,
                ]
            offsets = self._places[word]
            if offsets[bisect_left(offsets, start)] + len(word) <= stop:
                return True
        return False

    def _filled_span(self, node_idx: int) -> tuple[int, int]:
        if node_idx not in self._filled_spans:
            left_trimmed = self.texts[node_idx].lstrip(WHITE_SPACE)
            start = self._starts[node_idx + 1] - len(left_trimmed)
            self._filled_spans[node_idx] = start, start + len(
                left_trimmed.rstrip(WHITE_SPACE)
            )
        return self._filled_spans[node_idx]


class Page:
    """A parsed HTML page. Elements are identified by start tag index, and their content is materialized lazily."""

    def __init__(self, html: str) -> None:
        self._raw_texts, self._sources, self._names, self._attributes = split_markup(
            html
        )
        self._ends = find_element_ends(self._names)
        self._ends[WHOLE_PAGE] = len(self._names)
        self.index = TextIndex(
            [_decode_text(text) if "&" in text else text for text in self._raw_texts]
        )

    def matching(
        self, selectors: Collection[str], within: int = WHOLE_PAGE
    ) -> Iterator[int]:
        """Yield descendants of `within` that match any selector (`tag`, `.class` or `tag.class`), in document order."""
        selector_set = frozenset(selectors)
        names = self._names
        attributes = self._attributes
        has_class_selector = any("." in selector for selector in selector_set)
        for pos in range(within + 1, self._ends[within]):
            if names[pos] in selector_set or (
                has_class_selector
                and (tag_attrs := attributes[pos])
                and "class" in tag_attrs.lower()
                and not selector_set.isdisjoint(_class_selectors(names[pos], tag_attrs))
            ):
                if pos in self._ends:
                    yield pos

    def first(
        self, selectors: Collection[str], default: int | None = None
    ) -> int | None:
        """Return the first element in document order that matches any selector, regardless of selector order."""
        return next(self.matching(selectors), default)

    def end(self, element: int) -> int:
        """Return the index of the tag at which an element ends."""
        return self._ends[element]

    def encloses(self, outer: int, inner: int) -> bool:
        """Return whether `inner` is a descendant of `outer`."""
        return outer < inner < self._ends[outer]

    def is_empty(self, element: int) -> bool:
        """Return whether an element has no content. Whitespace and comments count as content."""
        end = self._ends[element]
        only_end_tags = all(
            name.startswith("/") for name in self._names[element + 1 : end]
        )
        return only_end_tags and not any(self.index.texts[element + 1 : end + 1])

    def href(self, element: int) -> str | None:
        """Return the decoded `href`, None if it is absent, or an empty string if it has no value."""
        return _get_attribute(self._attributes[element], "href")

    def text(self, element: int) -> str:
        """Return an element's decoded, trimmed text. No separator is inserted for `br` tags."""
        return self.index.text[slice(*self.index.span(element, self._ends[element]))]

    def lines(self, element: int) -> list[str]:
        """Return an element's untrimmed text, split at every `br` that has no attributes."""
        text, starts = self._broken_text
        return text[starts[element + 1] : starts[self._ends[element] + 1]].split(_BREAK)

    def inner_html(self, element: int) -> str:
        """Return an element's inner HTML exactly as it appears in the source."""
        inner_slice = slice(element + 1, self._ends[element] + 1)
        return "".join(
            chain.from_iterable(
                zip(["", *self._sources[inner_slice]], self._raw_texts[inner_slice])
            )
        )

    def holds(self, element: int, words: Iterable[str]) -> bool:
        """Return whether an element's `text` contains any of `words`."""
        return self.index.holds(element, self._ends[element], words)

    def splits_number(self, element: int) -> bool:
        """Return whether an element's `text` begins between two digits."""
        start, _ = self.index.span(element, self._ends[element])
        return start > 0 and self.index.text[start - 1 : start + 1].isdigit()

    @cached_property
    def line_breaks(self) -> list[int]:
        """Indices of all `br` tags that have no attributes."""
        return [
            pos
            for pos in self.matching(["br"])
            if not _ATTRIBUTE.search(self._attributes[pos])
        ]

    @cached_property
    def _broken_text(self) -> tuple[str, list[int]]:
        """The page text with a sentinel for each line break, and the start offset of each text node in it."""
        texts = self.index.texts.copy()
        for pos in self.line_breaks:
            texts[pos + 1] = _BREAK + texts[pos + 1]
        return "".join(texts), [0, *accumulate(map(len, texts))]


def _occurrences(text: str, word: str) -> Iterator[int]:
    offset = -1
    while (offset := text.find(word, offset + 1)) >= 0:
        yield offset


def outline(html: str) -> tuple[bytes, list[tuple], list[tuple]]:
    """Return a page's text, elements and lines. Output size is linear in page size, regardless of nesting depth.

    An element's span covers its trimmed text. A line's `holder` is the innermost element containing the whole line.
    """
    raw_texts, _, names, attributes = split_markup(html)
    ends = find_element_ends(names)
    texts = [_decode_text(text).replace(LINE_BREAK, "\ufffd") for text in raw_texts]
    break_flags = [
        False,
        *(
            name == "br" and not _ATTRIBUTE.search(attrs)
            for name, attrs in zip(names, attributes)
        ),
    ]
    encoded = [
        (LINE_BREAK * is_break + text).encode()
        for is_break, text in zip(break_flags, texts)
    ]
    end_offsets = list(accumulate(map(len, encoded)))
    non_blank = [i for i, text in enumerate(texts) if text.strip(WHITE_SPACE)]
    trimmed_starts = [
        end_offsets[i] - len(texts[i].lstrip(WHITE_SPACE).encode()) for i in non_blank
    ]
    trimmed_ends = [
        start + len(texts[i].strip(WHITE_SPACE).encode())
        for i, start in zip(non_blank, trimmed_starts)
    ]

    def get_span(pos: int, end: int) -> tuple[int, int]:
        low = bisect_right(non_blank, pos)
        high = bisect_right(non_blank, end)
        return (
            (trimmed_starts[low], trimmed_ends[high - 1] - trimmed_starts[low])
            if low < high
            else (0, 0)
        )

    elements = (
        []
        if "body" in names
        else [(-1, len(names), ["body"], *get_span(-1, len(names)))]
    )
    for pos, end in ends.items():
        elements.append(
            (
                pos,
                end,
                [names[pos], *_class_selectors(names[pos], attributes[pos])],
                *get_span(pos, end),
            )
        )

    boundaries = (
        is_break or name.lstrip("/") in BOUNDARY_TAGS
        for is_break, name in zip(break_flags, ["", *names])
    )
    line_numbers = list(accumulate(boundaries))
    lines = []
    ancestors = [-1]
    pending = list(reversed(ends))
    for _, (first, *rest) in groupby(non_blank, line_numbers.__getitem__):
        last = rest[-1] if rest else first
        while pending and pending[-1] < first:
            ancestors.append(pending.pop())
        while ends.get(ancestors[-1], last) < last:
            ancestors.pop()
        lines.append(
            (ancestors[-1], "".join(texts[first : last + 1]).strip(WHITE_SPACE))
        )
    return b"".join(encoded), elements, lines
