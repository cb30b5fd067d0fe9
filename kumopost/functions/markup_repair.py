"""Repair unclosed and misnested bold tags in an HTML page to match how a browser renders them.

In a browser, bold formatting stays active until its end tag or the end of its table cell, even if other elements
close first. A malformed bold element is therefore closed at each boundary it would cross and reopened
afterwards. Well-formed elements and all other tags are unchanged. The repair is a single pass with no limits.
"""

from collections import Counter, defaultdict

from kumopost.functions.markup import (
    BOUNDARY_TAGS,
    CELL_TAGS,
    find_element_ends,
    split_markup,
)

_BOLD_TAGS = ("b", "strong")


class _RepairWriter:
    """Output buffer that tracks which malformed bold tags are active and which are open in the repaired HTML."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self._tables = [defaultdict(list)]
        self._open: list[tuple[str, int]] = []
        self._n_open = Counter()

    def _write_start(self, tag: str, source: str, pos: int) -> None:
        self.parts.append(source)
        self._open.append((tag, pos))
        self._n_open[tag] += 1

    def _write_end(self) -> str:
        tag, _ = self._open.pop()
        self.parts.append(f"</{tag}>")
        self._n_open[tag] -= 1
        return tag

    def resume(self, pos: int) -> None:
        """Reopen the active bold tags. One element per tag name is enough to make the same text bold."""
        for tag, sources in self._tables[-1].items():
            if sources and not self._n_open[tag]:
                self._write_start(tag, sources[-1], pos)

    def suspend(self, after_pos: int = -1) -> None:
        """Close the bold tags opened after `after_pos`. They stay active, so `resume` can reopen them."""
        while self._open and self._open[-1][1] > after_pos:
            self._write_end()

    def start(self, tag: str, source: str, pos: int) -> None:
        self._tables[-1][tag].append(source)
        self._write_start(tag, source, pos)

    def end(self, tag: str) -> None:
        if self._tables[-1][tag]:
            self._tables[-1][tag].pop()
            while self._n_open[tag] and self._write_end() != tag:
                pass

    def cross(self, boundary_tag: str) -> None:
        """Handle a block's start or end tag. Bold formatting does not propagate into or out of a table cell."""
        self.suspend()
        if boundary_tag == "table":
            self._tables.append(defaultdict(list))
        elif boundary_tag == "/table" and len(self._tables) > 1:
            self._tables.pop()
        elif boundary_tag.lstrip("/") in CELL_TAGS and len(self._tables) > 1:
            self._tables[-1].clear()


def _find_malformed_bold_tags(names: list[str]) -> set[int]:
    """Return the indices of bold tags that are unmatched or whose element would close a block prematurely."""
    ends = find_element_ends(names)
    block_ends = {end for start, end in ends.items() if names[start] in BOUNDARY_TAGS}
    malformed = {
        pos for pos, name in enumerate(names) if name.lstrip("/") in _BOLD_TAGS
    }
    for start in malformed & ends.keys():
        end = ends[start]
        if end not in block_ends and names[end : end + 1] == [f"/{names[start]}"]:
            malformed -= {start, end}
    return malformed


def repaired(html: str) -> str | None:
    """Return the HTML with all bold elements closed and properly nested, or None if no repair is needed."""
    texts, sources, names, _ = split_markup(html)
    malformed = _find_malformed_bold_tags(names)
    if all(names[pos].startswith("/") for pos in malformed):
        return None
    ends = find_element_ends(
        ["" if pos in malformed else name for pos, name in enumerate(names)]
    )
    outermost_start = {end: start for start, end in reversed(ends.items())}
    writer, valid_bold_end = _RepairWriter(), -1
    writer.parts.append(texts[0].replace("<", "&lt;"))
    for pos, (name, source, text) in enumerate(zip(names, sources, texts[1:])):
        if pos not in malformed:
            if name.lstrip("/") in BOUNDARY_TAGS:
                writer.cross(name)
            elif name in _BOLD_TAGS:
                # This element is already bold. Nesting it in a repaired element would extract its text twice.
                writer.suspend()
                valid_bold_end = max(valid_bold_end, ends[pos])
            elif name.startswith("/"):
                writer.suspend(outermost_start.get(pos, pos))
            elif name and pos > valid_bold_end:
                writer.resume(pos)
            writer.parts.append(source)
        elif name.startswith("/"):
            writer.end(name[1:])
        else:
            writer.start(name, source, pos)
        if text.strip() and pos >= valid_bold_end:
            writer.resume(pos + 1)
        writer.parts.append(text.replace("<", "&lt;"))
    writer.suspend()
    return "".join(writer.parts)
