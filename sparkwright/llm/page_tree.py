"""The blocks of a web page as a tree, read from imperfect HTML."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark "
                   "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br "
                   "input".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style noscript template title svg iframe object select textarea "
                   "button datalist canvas audio video math".split())
#: What can stand in a head: elements with content, and tags that open nothing there.
HEAD_PARTS = frozenset("noframes noscript script style template title".split())
HEAD_TAGS = frozenset("base basefont bgsound head html link meta".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the first kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LABEL = "data-main-text"
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Node:
    """An element or, with tag ``#text``, a run of text that nothing divides."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    linked: int = 0
    label: str | None = None
    children: list[int] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "#page")]
        self.open = [0]
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.hidden: list[str] = []

    def end_text(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.add(Node(self.open[-1], "#text", text=text, linked=self.linked))
            self.parts, self.linked = [], 0

    def add(self, node: Node) -> None:
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_head(tag)
        if self.hidden:
            inner = HEAD_PARTS if self.hidden[-1] == "head" else self.hidden[-1:]
            if tag in inner:
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            self.hidden = [tag]
            return
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "a":
                self.in_link = True
            return
        self.end_text()
        if tag in EMPTY or tag in ("html", "body"):
            return
        if self.nodes[self.open[-1]].tag == "p":  # a paragraph holds no blocks
            self.open.pop()
        if self.nodes[self.open[-1]].tag in ENDS.get(tag, ()):
            self.open.pop()
        given = dict(attrs)
        said = " ".join(given.get(a) or "" for a in ("class", "id", "role", "aria-label"))
        names = tuple(dict.fromkeys(w.lower() for w in _WORDS.findall(said)))
        self.add(Node(self.open[-1], tag, names, label=given.get(LABEL)))
        self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("svg", "math"):  # only these can close themselves
            self.end_head(tag)
        else:
            self.handle_starttag(tag, attrs)

    def end_head(self, tag: str) -> None:
        """End an open head before an element that can't stand in it."""
        if self.hidden[:1] == ["head"] and (tag == "body" or (
                len(self.hidden) == 1 and tag not in HEAD_PARTS | HEAD_TAGS)):
            self.hidden = []

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[0] == "head":
                self.hidden = []
            elif tag == self.hidden[-1]:
                self.hidden.pop()
            return
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        self.end_text()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[depth]].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head("#text")
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def read_tree(html: str) -> list[Node]:
    """Elements and texts in page order, parents before children. Markup that
    makes no sense is passed over; every text outside hidden elements is kept."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_text()
    return reader.nodes
