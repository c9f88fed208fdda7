"""Main text of web pages, by boosted trees over the elements of the page.

Gradient-boosted trees judge every block element from its text, links, place
and names. Decoding then labels the whole tree at once: on the way down from
the root, elements are first outside the main text, then part of it, then cut
from it again, in this order only. So nothing inside a comment section counts as
article, whatever it looks like alone.

Training needs no hand-made labels. Pages that mark their article and their menus
by element show what both look like. Each is also learned from under other names,
with foreign blocks set into the article, with lists, tables and captions made of
its paragraphs, and without an element around it, so that the trees do not depend
on the habits of a few sites. Where no page marks its article, trees fitted earlier on
other pages, which come with the library, judge instead.
"""

from __future__ import annotations

import copy
import random
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.page_tree import BOILERPLATE_WORDS, FEATURES, Node, PageTree, block_texts, node_features
from marketlens.llm.storage import in_small_batches

SAMPLE_PAGES = 2000
ROUNDS = 12
DEPTH = 4
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_PATTERN = r"(?i)<(article|main)[\s/>]"
KEPT_TREES = Path(__file__).with_name("element_trees.txt")
OTHER_TAGS = frozenset("nav header footer aside form menu dialog button".split())
ARTICLE_NAMES = [("article", ()), ("main", ()), ("div", ("content",)), ("div", ("post", "body")), ("section", ("article",)),
                 ("div", ("entry",)), ("div", ("story", "text")), ("div", ()), ("td", ("main",))]
# Elements inside an article that hold text in parts, from the outermost on.
PARTED_TEXT = [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("table", "tr", "td"), ("table", "tbody", "tr", "td"), ("figure", "figcaption"),
               ("blockquote", "p"), ("pre",)]
HASHES = 1 << 62


def _labels(nodes: list[Node]) -> list[bool] | None:
    """Whether each element is part of the article, or None for a page that does not mark one."""
    label, cut = [False] * len(nodes), [False] * len(nodes)
    for i, x in enumerate(nodes[1:], 1):
        cut[i] = cut[x.parent] or x.tag in OTHER_TAGS or (x.tag not in ARTICLE_TAGS and bool(x.words & BOILERPLATE_WORDS))
        label[i] = not cut[i] and (label[x.parent] or x.tag in ARTICLE_TAGS)
    return label if any(label) else None


def _rename(x: Node, tag: str, words: tuple[str, ...]) -> None:
    x.tag, x.words = tag, frozenset({tag, *words})


def _variant(html: str, dice: random.Random) -> tuple[list[Node], list[bool]] | None:
    """The page under other names, with some of its foreign blocks moved into the article."""
    nodes = PageTree(html).nodes
    label = _labels(nodes)
    if label is None:
        return None
    roots = [i for i in range(1, len(nodes)) if label[i] and not label[nodes[i].parent]]
    foreign = [i for i in range(1, len(nodes)) if not label[i] and nodes[i].tag not in ("html", "body") and nodes[nodes[i].parent].tag in ("html", "body", "root")]
    words = sorted(BOILERPLATE_WORDS)
    for i in foreign:
        _rename(nodes[i], dice.choice(("div", "section", "aside", "ul", "nav", "footer", "form", "header")), (dice.choice(words),))
        earlier = [r for r in roots if r < i]
        if earlier and dice.random() < 0.3:
            nodes[nodes[i].parent].children.remove(i)
            nodes[i].parent = earlier[-1]
            nodes[earlier[-1]].children.append(i)
    written = [i for i in range(1, len(nodes)) if label[i] and not nodes[i].children and nodes[i].chars]
    _add_lookalikes(nodes, label, roots, written, dice)
    _add_parted_text(nodes, label, written, dice)
    for i in roots:
        _rename(nodes[i], *dice.choice(ARTICLE_NAMES))
    if dice.random() < 0.25:
        _unwrap(nodes, roots, foreign if dice.random() < 0.5 else [])
    return nodes, label


def _add_child(nodes: list[Node], label: list[bool], parent: int, tag: str, main: bool) -> int:
    nodes.append(Node(tag, frozenset({tag}), parent))
    nodes[parent].children.append(len(nodes) - 1)
    nodes[parent].tags += 1
    label.append(main)
    return len(nodes) - 1


def _add_parted_text(nodes: list[Node], label: list[bool], written: list[int], dice: random.Random) -> None:
    """Add lists, tables, captions and quotes to the article, filled with parts of its paragraphs."""
    for _ in range(dice.randrange(4) if written else 0):
        *outer, last = dice.choice(PARTED_TEXT)
        parent = nodes[dice.choice(written)].parent
        for tag in outer[:1]:
            parent = _add_child(nodes, label, parent, tag, True)
        for _ in range(1 if last in ("figcaption", "pre") else dice.randint(1, 8)):
            holder = parent
            for tag in outer[1:]:
                holder = _add_child(nodes, label, holder, tag, True)
            for _ in range(dice.randint(1, 4) if last == "td" else 1):
                part, source = nodes[_add_child(nodes, label, holder, last, True)], nodes[dice.choice(written)]
                share = dice.choice((1, dice.random(), dice.random() / 10))
                part.chars, part.stops = max(1, int(source.chars * share)), int(source.stops * share)
                part.link_chars = part.chars // 3 if dice.random() < 0.1 else 0


def _unwrap(nodes: list[Node], roots: list[int], dropped: list[int]) -> None:
    """Let the parts of the article stand right in the element around it, and drop some blocks from the page."""
    for i in dropped:
        nodes[nodes[i].parent].children.remove(i)
    for i in roots:
        around = nodes[nodes[i].parent].children
        place = around.index(i)
        around[place:place + 1] = nodes[i].children
        for child in nodes[i].children:
            nodes[child].parent = nodes[i].parent


def _add_lookalikes(nodes: list[Node], label: list[bool], roots: list[int], written: list[int], dice: random.Random) -> None:
    """Add blocks such as comments, whose paragraphs read like the article's and only their names tell apart."""
    for word in dice.sample(sorted(BOILERPLATE_WORDS), dice.randrange(4) if written else 0):
        parent = dice.choice([roots[-1], max(nodes[roots[-1]].parent, 0)])
        nodes[parent].children.append(len(nodes))
        nodes.append(Node("", frozenset(), parent))
        block = len(nodes) - 1
        _rename(nodes[block], dice.choice(("div", "section", "aside", "ul")), (word,))
        for i in dice.choices(written, k=dice.randint(1, 5)):
            nodes[block].children.append(len(nodes))
            nodes.append(copy.copy(nodes[i]))
            nodes[-1].parent, nodes[-1].children = block, []
        label += [False] * (len(nodes) - len(label))


class BoostedTrees:
    """A fitted ensemble as plain arrays, for use inside tasks."""

    def __init__(self, description: str):
        """Read the trees from the text that Spark's models give of themselves."""
        self.trees: list[tuple[float, list]] = []
        for part in re.split(r"\n\s*Tree \d+ ", description)[1:]:
            weight, _, body = part.partition("\n")
            lines = iter([line.strip() for line in body.splitlines() if line.strip()])
            self.trees.append((float(re.search(r"weight ([-\d.eE]+)", weight)[1]), self._node(lines)))

    def _node(self, lines: Iterator[str]) -> list:
        line = next(lines)
        if line.startswith("Predict"):
            return [float(line.split()[1])]
        feature, limit = re.match(r"If \(feature (\d+) <= ([-\d.eE]+)\)", line).groups()
        left = self._node(lines)
        next(lines)  # the matching Else
        return [int(feature), float(limit), left, self._node(lines)]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Half the log-odds of every row."""
        total = np.zeros(len(rows))
        for weight, tree in self.trees:
            stack = [(tree, np.arange(len(rows)))]
            while stack:
                node, part = stack.pop()
                if len(node) == 1:
                    total[part] += weight * node[0]
                elif len(part):
                    low = rows[part, node[0]] <= node[1]
                    stack += [(node[2], part[low]), (node[3], part[~low])]
        return total


def fit_element_trees(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BoostedTrees:
    """Learn from about ``sample_pages`` of the pages that mark their article, chosen by a hash.

    If there are none, the trees kept with the library are returned.
    """
    pages = in_small_batches(pages).where(F.col("html").rlike(ARTICLE_PATTERN)).select("html")
    total = pages.count()
    if total > sample_pages:
        pages = pages.where(F.pmod(F.xxhash64("html"), F.lit(HASHES)) < HASHES * sample_pages // total)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels = [np.zeros((0, len(FEATURES)))], []
            for html in batch.column(0).to_pylist():
                dice = random.Random(html)
                nodes = PageTree(html).nodes
                for own, label in filter(None, [(nodes, _labels(nodes)), _variant(html, dice), _variant(html, dice)]):
                    if label:
                        order = _parents_first(own)
                        features.append(node_features(order[0]))
                        labels += [float(label[i]) for i in order[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(np.concatenate(features)), pa.list_(pa.float64())), pa.array(labels, pa.float64())], names=["features", "label"]
            )

    rows = pages.mapInArrow(examples, "features array<double>, label double")
    rows = rows.select(array_to_vector("features").alias("features"), "label").persist()
    try:
        if rows.agg(F.count_distinct("label")).first()[0] < 2:
            return BoostedTrees(KEPT_TREES.read_text())
        return BoostedTrees(GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows).toDebugString)
    finally:
        rows.unpersist()


def _parents_first(nodes: list[Node]) -> tuple[list[Node], list[int]]:
    """Nodes renumbered so that parents come before children, and their former numbers."""
    order, stack = [], [0]
    while stack:
        i = stack.pop()
        order.append(i)
        stack += reversed(nodes[i].children)
    place = {old: new for new, old in enumerate(order)}
    for i in order:
        nodes[i].children = [place[c] for c in nodes[i].children]
        nodes[i].parent = place.get(nodes[i].parent, -1)
    return [nodes[i] for i in order], order


def decode_tree(nodes: list[Node], margins: np.ndarray) -> np.ndarray:
    """Whether each element is part of the main text, by the best labelling of the whole tree.

    A child of an outside element is outside or begins the main text; a child of a main
    element is main or cut; everything in a cut element is cut.
    """
    main = -np.log1p(np.exp(-2 * np.clip(margins, -50, 50)))
    other = -np.log1p(np.exp(2 * np.clip(margins, -50, 50)))
    outside, inside, cut = other.copy(), main.copy(), other.copy()
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        outside[up] += max(outside[i], inside[i])
        inside[up] += max(inside[i], cut[i])
        cut[up] += cut[i]
    state = np.zeros(len(nodes), np.int8)  # 0 outside, 1 main, 2 cut
    for i in range(1, len(nodes)):
        above = state[nodes[i].parent]
        state[i] = 2 if above == 2 else (1 if inside[i] >= cut[i] else 2) if above == 1 else int(inside[i] > outside[i])
    return state == 1


def extract_main_text(html: Column, trees: BoostedTrees) -> Column:
    """Main text of an html column: blocks in page order, joined by line ends.

    Null and empty pages give an empty text.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for i in range(0, len(pages), 256):
            parsed = [PageTree(page or "") for page in pages.slice(i, 256).to_pylist()]
            rows = np.concatenate([node_features(page.nodes) for page in parsed])
            margins = trees.margin(rows)
            for page, own in zip(parsed, np.split(margins, np.cumsum([len(p.nodes) for p in parsed])[:-1])):
                main = decode_tree(page.nodes, own)
                texts.append(block_texts([run for run in page.runs if main[run[0]]]))
        return pa.array(texts, pa.string())

    return extract(html)
