"""Pure-Python reference implementation of page extraction, built on the standard library's HTML parser."""

import re
from functools import cache
from html.parser import HTMLParser

WHITESPACE = (
    "".join(
        c
        for c in map(chr, range(0x3001))
        if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
    + "\ufeff"
)
_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.descendants()

    def find(self, tag, *classes):
        nodes = (node for node in self.descendants() if isinstance(node, Node))
        return [
            n
            for n in nodes
            if n.tag == tag or set(classes) & set(n.attributes.get("class", "").split())
        ]

    def lines(self):
        lines = [""]
        for item in self.descendants():
            if isinstance(item, str):
                lines[-1] += item
            elif item.tag == "br" and not item.attributes:
                lines.append("")
        return lines

    def text(self):
        return "".join(self.lines()).strip(WHITESPACE)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("page")]

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, attrs))
        if tag not in _VOID_TAGS:
            self.path.append(self.path[-1].children[-1])

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.path[-1].children.append("")

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def _has_answer_marker(text):
    return "정답 -" in text or "정답:" in text


class Page:
    """A parsed HTML page with all the fields that the jobs extract."""

    def __init__(self, html):
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
        self.root = root = builder.path[0]
        self.anchors = [
            (node.text(), node.attributes.get("href")) for node in root.find("a")
        ]
        heading = "".join(
            node.text()
            for node in root.find("h1", "title", "article-title", "headline")[:1]
        )
        self.title = heading or "".join(node.text() for node in root.find("title")[:1])
        self.title_fallback = not heading
        containers = root.find(
            "article", "article-content", "content", "article-body", "text"
        )
        self.body_fallback = not (containers and containers[0].children)
        self.body = (
            [*root.find("body"), root][0] if self.body_fallback else containers[0]
        )
        self.blocks = self.body.find("strong")
        self.segments = [
            (block_pos, seg_pos, text, *self._classify(text))
            for block_pos, block in enumerate(self.blocks)
            for seg_pos, text in enumerate(self._cut(block))
        ]
        self.pairs = []
        self.n_lost = 0
        pending_titles = []
        for *_, text, kind, answer in self.segments:
            if kind == "title":
                pending_titles = [text]
            elif answer and pending_titles:
                self.pairs.append((pending_titles.pop(), answer))
            elif answer:
                self.n_lost += 1

    @staticmethod
    def _cut(block):
        entities = str.maketrans(
            {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\xa0": "&nbsp;"}
        )
        if not _has_answer_marker(block.text()):
            return [block.text()]
        return [line.translate(entities).strip(WHITESPACE) for line in block.lines()]

    @staticmethod
    def _classify(text):
        if _has_answer_marker(text):
            return "answer", re.sub(
                f"정답[{WHITESPACE}]*[-:][{WHITESPACE}]*", "", text, count=1
            ).strip(WHITESPACE)
        is_title = len(text.encode("utf-16-le")) > 4 and not re.search(
            "정답|별콩|■|zq뉴스", text
        )
        return "title" if is_title else "noise", None


@cache
def page_of(html):
    return Page(html or "")
