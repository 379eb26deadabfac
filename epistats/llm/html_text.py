"""Extracts the main text of web pages with a tree-structured graphical model.

A page's block elements and texts form a tree. Every node either belongs to the
main text or not. Its tag, its class and id words, and for texts their length, links
and ending speak for one or the other; potentials between parents and children say
how likely a part of the page changes sides. Messages go up the tree and down
again (sum-product), which gives each text's exact marginal. All potentials are
counted from labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.llm import labelled_pages
from epistats.llm.text import text_udf

# Elements that begin a block of their own; others, such as <b>, are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html label legend li main menu nav noscript ol option p pre search section select summary "
    "table tbody td textarea tfoot th thead tr ul".split()
)
# What they hold is never shown as text.
_UNSEEN = frozenset("head iframe object script style svg template title".split())
_UNSEEN_ENDS = {"head": frozenset({"body"})}
# An element that is still open ends where one of these begins, unless a list or table has begun since.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_WITHIN = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}

# Features are counted in so many buckets, which bounds the model whatever class names pages use.
BUCKETS = 1 << 16
# A feature counts as if it had been seen so many times more, evenly on all sides.
PRIOR = 5


@lru_cache(1 << 16)
def _marks(tag: str, names: str) -> tuple[int, ...]:
    """An element's features: its tag, and the words of its class, id and role."""
    words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    return tuple(crc32(f.encode()) % BUCKETS for f in ["<" + tag, *words])


_WHOLE = {_marks(tag, "")[0] for tag in ("page", "html", "body")}


@lru_cache(1 << 16)
def _text_marks(length: int, linked: int, end: str) -> tuple[int, ...]:
    return tuple(crc32(f.encode()) % BUCKETS for f in (f"#{length}", f"@{linked}", "." + end))


class _Tree(HTMLParser):
    """Reads one page into ``nodes``: (parent, depth, features, text), elements with the text None, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def read(self, html: str) -> list[tuple[int, int, tuple[int, ...], str | None]]:
        self.reset()
        self.nodes = [(-1, 0, _marks("page", ""), None)]
        self.open = [("page", 0)]
        self.where: dict[str, list[int]] = {}
        self.said: list[str] = []
        self.linked, self.in_link, self.unseen = 0, False, ""
        self.feed(html)
        self.close()
        self.end_text()
        return self.nodes

    def end_text(self) -> None:
        text = " ".join("".join(self.said).split())
        if text:
            marks = _text_marks(len(text).bit_length(), 4 * self.linked // max(len(text), self.linked), "full" if text[-1] in ".!?:;\"'”»)…" else "open")
            self.nodes.append((self.open[-1][1], len(self.open), marks, text))
        self.said, self.linked = [], 0

    def leave(self, place: int) -> None:
        """Close the element at ``place`` of those that are open, and all within it."""
        while len(self.open) > place:
            self.where[self.open.pop()[0]].pop()

    def last(self, tags: tuple[str, ...]) -> int:
        return max((self.where[t][-1] for t in tags if self.where.get(t)), default=0)

    def handle_starttag(self, tag, attrs):
        if self.unseen:
            if tag not in _UNSEEN_ENDS.get(self.unseen, ()):
                return
            self.unseen = ""
        if tag in _UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "hr", "img"):
            self.said.append(" ")
        if tag not in BLOCKS:
            return
        self.end_text()
        if self.open[-1][0] == "p":
            self.leave(len(self.open) - 1)
        if tag in _ENDS and (place := self.last(_ENDS[tag])) > self.last(_WITHIN[tag]):
            self.leave(place)
        self.where.setdefault(tag, []).append(len(self.open))
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.nodes.append((self.open[-1][1], len(self.open), _marks(tag, names), None))
        self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "object"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_text()
            if self.where.get(tag):
                self.leave(self.where[tag][-1])

    def handle_data(self, data):
        if not self.unseen:
            self.said.append(data)
            self.linked += len(data) if self.in_link else 0


@dataclass
class PageModel:
    """Log potentials for (side of the parent, own side), side 1 being the main text.

    ``evidence`` has them for each feature, ``change`` for elements and for texts
    as such, ``root`` only for the own side.
    """

    evidence: np.ndarray
    change: np.ndarray
    root: np.ndarray


def marginals(parent: np.ndarray, depth: np.ndarray, potential: np.ndarray, root: np.ndarray) -> np.ndarray:
    """For each node of a forest the probability of side 1, given the whole tree.

    ``potential`` has each node's log potentials for (side of the parent, own
    side), ``root`` those of the own side of nodes without a parent (-1). Nodes of
    one depth send their messages together, from the deepest up, then down again.
    """
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    below = np.zeros((len(parent), 2))  # what all children say, for both sides of the node
    up = np.zeros((len(parent), 2))  # what each node tells its parent, for both sides of the parent
    for nodes in reversed(levels):
        up[nodes] = np.logaddexp.reduce(potential[nodes] + below[nodes][:, None, :], axis=2)
        up[nodes] -= up[nodes].max(axis=1)[:, None]
        inner = nodes[parent[nodes] >= 0]
        np.add.at(below, parent[inner], up[inner])
    belief = np.zeros((len(parent), 2))
    for nodes in levels:
        top = parent[nodes] < 0
        others = belief[parent[nodes]] - up[nodes]  # the parent without this child
        belief[nodes] = below[nodes] + np.where(top[:, None], root, np.logaddexp.reduce(potential[nodes] + others[:, :, None], axis=1))
        belief[nodes] -= belief[nodes].max(axis=1)[:, None]
    odds = np.exp(belief)
    return odds[:, 1] / odds.sum(axis=1)


def sides(nodes: list[tuple], main: set[str]) -> list[int]:
    """1 for every node of a labelled page that belongs to its main text, else 0.

    That is a text in ``main``; and an element that has only such texts, or
    that has some and lies within the smallest one that has them all, unless that
    is the whole body.
    """
    texts, own = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    for i in range(len(nodes) - 1, -1, -1):
        if nodes[i][3] is not None:
            texts[i], own[i] = 1, nodes[i][3] in main
        if i:
            texts[nodes[i][0]] += texts[i]
            own[nodes[i][0]] += own[i]
    smallest = np.flatnonzero(own == own[0])[-1] if own[0] else len(nodes)  # the last of a chain of ancestors
    if smallest < len(nodes) and nodes[smallest][2][0] in _WHOLE:
        smallest = len(nodes)
    return [int(n > 0 and (n == t or i >= smallest)) for i, (n, t) in enumerate(zip(own, texts))]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, pair, n) over labelled pages; a pair is 2 * the parent's side + the own one. Elements, texts and roots follow the features."""
    tree, counts = _Tree(), np.zeros((BUCKETS + 3, 4), np.int64)
    for batch in batches:
        for html, text in zip(*(c.to_pylist() for c in batch.columns)):
            nodes = tree.read(html or "")
            side = sides(nodes, set((text or "").split("\n")))
            counts[BUCKETS + 2, side[0]] += 1
            for (parent, _, marks, words), own in zip(nodes[1:], side[1:]):
                counts[[*marks, BUCKETS + (words is not None)], 2 * side[parent] + own] += 1
    feature, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(pair), pa.array(counts[feature, pair])], ["feature", "pair", "n"])


def train(labelled: DataFrame, html: str = "html", text: str = "text") -> PageModel:
    """A model of pages whose main ``text`` is given, one block a line, with white space as single blanks.

    Tasks count; the driver gets at most four numbers for each of ``BUCKETS``
    features. Pages without main text are fine; so are NULLs.
    """
    counts = labelled.select(html, text).mapInArrow(_counted, "feature long, pair long, n long").groupBy("feature", "pair").agg(F.sum("n").alias("n"))
    seen = np.zeros((BUCKETS + 3, 4))
    for feature, pair, n in counts.collect():
        seen[feature, pair] = n
    change = seen[BUCKETS : BUCKETS + 2] + 1
    total = change.sum(axis=0)
    usual = np.maximum(seen[:BUCKETS].sum(axis=1, keepdims=True), 1) / total.sum()
    evidence = np.log((seen[:BUCKETS] + PRIOR * usual) / (total + PRIOR) / usual)  # 0 for a feature that is unknown
    evidence[seen[:BUCKETS].sum(axis=1) == 0] = 0
    change = change.reshape(2, 2, 2)
    root = seen[BUCKETS + 2, :2] + 1
    return PageModel(evidence.reshape(-1, 2, 2), np.log(change / change.sum(axis=2, keepdims=True)), np.log(root / root.sum()))


def default_model(spark: SparkSession) -> PageModel:
    """The model of the pages in ``labelled_pages``."""
    tree = _Tree()
    pages = [(html, "\n".join(n[3] for n in tree.read(article) if n[3] is not None)) for html, article in labelled_pages.labelled_pages()]
    return train(spark.createDataFrame(pages, "html string, text string"))


def main_text(model: PageModel):
    """A function of an html column: the main text, its blocks in page order, one a line.

    Character references are decoded and white space within a block is one
    blank. NULL, empty pages and pages without main text give ''. Broken markup is
    read as far as it goes; pages are read whole.
    """

    def make():
        tree = _Tree()

        def extract(pages: pa.Array) -> pa.Array:
            trees = [tree.read(html or "") for html in pages.to_pylist()]
            begin = np.cumsum([0, *map(len, trees)])
            nodes = [n for t in trees for n in t]
            if not nodes:
                return pa.array([], pa.string())
            parent = np.array([n[0] for n in nodes])
            parent += np.where(parent >= 0, np.repeat(begin[:-1], np.diff(begin)), 0)
            marks = [n[2] for n in nodes]
            sizes = np.array([len(m) for m in marks])
            is_text = np.array([n[3] is not None for n in nodes])
            potential = np.add.reduceat(model.evidence[np.array([f for m in marks for f in m])], np.cumsum(sizes) - sizes) + model.change[is_text.astype(int)]
            main = marginals(parent, np.array([n[1] for n in nodes]), potential, model.root) >= 0.5
            return pa.array(["\n".join(n[3] for n, m in zip(nodes[a:b], main[a:b]) if m and n[3] is not None) for a, b in zip(begin, begin[1:])], pa.string())

        return extract

    return text_udf(make, "string")
