"""HTML pages as flat trees of elements, with figures for each element."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
SILENT = frozenset("script style noscript template head title svg canvas iframe object select option textarea math".split())
# Elements whose start tag ends an open element of the same group.
CLOSES = {"body": {"head"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Text right inside these stands in a paragraph of its own, as browsers show it.
FRAMES = frozenset({"root", "html", "body"})

# Words in tag names, classes, ids and roles that speak for or against main text.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert aside author banner bar breadcrumb breadcrumbs button comment comments consent "
    "contentinfo cookie cookies copyright disclaimer disqus footer foot form header legal links login masthead menu meta "
    "modal nav navbar navigation newsletter notice pagination pager popup privacy promo promoted promotion recommended "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser "
    "toolbar widget".split()
)
CONTENT_WORDS = frozenset("article articlebody body content entry main post story text".split())

FEATURES = [
    "depth", "log_text", "text_share", "link_share", "chars_per_tag", "stops_per_char", "sibling_place", "siblings",
    "parent_share", "paragraphs", "boilerplate_words", "content_words", "boilerplate_above", "content_above", "is_heading",
    "is_paragraph", "list_share",
]


class Node:
    """An element: its place in the tree and the text runs right inside it."""

    __slots__ = ("tag", "words", "parent", "children", "chars", "link_chars", "stops", "tags")

    def __init__(self, tag: str, words: frozenset[str], parent: int):
        self.tag, self.words, self.parent = tag, words, parent
        self.children: list[int] = []
        self.chars = self.link_chars = self.stops = self.tags = 0


class PageTree(HTMLParser):
    """Parse a page, however broken, into block elements and runs of text.

    ``runs`` lists (node, block, text) in page order; a new block begins wherever a
    block element starts or ends. Inline elements belong to the block around them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("root", frozenset(), -1)]
        self.open: list[tuple[str, int]] = [("root", 0)]
        self.runs: list[tuple[int, int, str]] = []
        self.block = self.silent = self.links = 0
        self.loose = (-1, 0)  # block and node of the latest paragraph without a tag
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = self.open[-1][1]
        self.nodes[node].tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag not in INLINE and tag not in SILENT:
            self._close_before(tag)
            node = self.open[-1][1]
            if not self.silent:
                self.block += 1
                node = self._add(tag, attrs)
        self.silent += tag in SILENT
        self.links += tag == "a"
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _add(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        words = frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower()))
        parent = self.open[-1][1]
        self.nodes.append(Node(tag, words | {tag}, parent))
        self.nodes[parent].children.append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def _close_before(self, tag: str) -> None:
        """End the paragraph, list item or cell that this start tag implies is over."""
        ended = CLOSES.get(tag, frozenset()) | {"p"}
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name in ended:
                self._close_to(i)
            elif name not in INLINE:
                break

    def _close_to(self, place: int) -> None:
        outer = self.open[place][0]
        for name, _ in self.open[place:]:
            self.silent -= name in SILENT
            self.links -= name == "a"
        del self.open[place:]
        # A paragraph goes on after a script or an icon inside it.
        self.block += not self.silent and outer not in SILENT

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag in INLINE:
                    self.links -= tag == "a"
                    del self.open[i]
                else:
                    self._close_to(i)
                return

    def handle_data(self, data: str) -> None:
        if self.silent or not data:
            return
        place = self.open[-1][1]
        if self.nodes[place].tag in FRAMES:
            if self.loose[0] != self.block and data.strip():
                self.loose = self.block, self._add("p", [])
            if self.loose[0] == self.block:
                place = self.loose[1]
        node = self.nodes[place]
        self.runs.append((place, self.block, data))
        size = len(data) - data.count(" ")
        node.chars += size
        node.link_chars += size if self.links else 0
        node.stops += data.count(".") + data.count(",")


def block_texts(runs: list[tuple[int, int, str]]) -> str:
    """Text of the runs: white space within a block becomes one space, blocks are joined by line ends."""
    blocks: dict[int, list[str]] = {}
    for _, block, text in runs:
        blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of ``FEATURES`` for every node; parents come before their children."""
    n = len(nodes)
    sums = np.array([[x.chars, x.link_chars, x.stops, x.tags + 1, x.tag == "p", x.chars * (x.tag == "li")] for x in nodes], float)
    for i in range(n - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    rows = np.zeros((n, len(FEATURES)))
    above = [(0, 0, 0)] * n
    total = max(sums[0, 0], 1)
    for i, x in enumerate(nodes):
        depth, bad, good = above[i]
        own_bad, own_good = len(x.words & BOILERPLATE_WORDS), len(x.words & CONTENT_WORDS) if x.tag != "body" else 0
        chars, links, stops, tags, paragraphs, listed = sums[i]
        some = max(chars, 1)
        parent = max(sums[x.parent, 0], 1) if x.parent >= 0 else total
        rows[i, :6] = depth, math.log1p(chars), chars / total, links / some, chars / tags, stops / some
        rows[i, 8:] = (
            chars / parent, paragraphs, own_bad, own_good, bad, good, x.tag in ("h1", "h2", "h3", "h4"), x.tag == "p", listed / some,
        )
        for place, child in enumerate(x.children):
            above[child] = depth + 1, bad + own_bad, good + own_good
            rows[child, 6:8] = place / len(x.children), len(x.children)
    return rows
