"""Main text of web pages by gradient-boosted trees over DOM nodes.

For each block element, the trees give the odds that main text lies in it, from the
density of text and links in its subtree, the words of its class, id and role, its
depth, and how it compares with its siblings. A decoding step then labels the whole
tree at once, with the highest joint odds among labellings in which nothing below a
rejected element is kept.

The trees are trained on ``TRAINING_PAGES`` pages built from common layouts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .dom import Node, block_text, parse
from .page_samples import MARK, NAMES, PageMaker
from .tables import table

TRAINING_PAGES = 700
TREES = 60
DEPTH = 4
BINS = 32
RATE = 0.25

_TAGS = ["article main", "section", "div", "p", "h1", "h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody tr td th",
         "nav", "header", "footer", "aside", "form fieldset", "blockquote pre figure", "body html root"]
_TAG = {name: i for i, names in enumerate(_TAGS) for name in names.split()}
_PART = {name: 1 << i for i, names in enumerate(NAMES.values()) for name in names.split()}


def features(nodes: list[Node], texts: list[str]) -> np.ndarray:
    """One row of numbers for each node. ``texts`` holds each node's own text."""
    n = len(nodes)
    parent = np.array([max(0, x.parent) for x in nodes])
    chars, linked, stops, below, paragraphs = (np.zeros(n) for _ in range(5))
    own, above = np.zeros(n, np.int64), np.zeros(n, np.int64)
    tag = np.array([_TAG.get(x.tag, len(_TAGS)) for x in nodes])
    count, place = np.zeros(n), np.zeros(n)
    for i, (node, text) in enumerate(zip(nodes, texts)):
        chars[i], linked[i] = len(text), node.linked
        stops[i] = text.count(".") + text.count(",") if text else 0
        paragraphs[i] = node.tag == "p" and len(text) > 40
        for name in node.names:
            own[i] |= _PART.get(name, 0)
        if i:
            up = node.parent
            above[i] = above[up] | own[up] | (1 << 20 + tag[up])
            place[i] = count[up]
            count[up] += 1
    before = np.concatenate([[0], np.cumsum(chars)[:-1]])
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent
        chars[up] += chars[i]
        linked[up] += linked[i]
        stops[up] += stops[i]
        paragraphs[up] += paragraphs[i]
        below[up] += below[i] + 1
    total, up = max(1.0, chars[0]), np.maximum(chars[parent], 1)
    numbers = [np.log1p(chars), linked / np.maximum(chars, 1), 20 * stops / np.maximum(chars, 20), np.log1p(below),
               chars / (below + 1), np.array([x.depth for x in nodes]), count[parent], place / np.maximum(count[parent], 1),
               chars / total, chars / up, before / total, np.log1p(paragraphs), paragraphs / np.maximum(paragraphs[parent], 1),
               linked[parent] / up, np.array([x.hidden for x in nodes]), tag, tag[parent]]
    bits = np.arange(len(NAMES))
    inside = 20 + np.array([0, 9, 10, 11, 12, 13])
    return np.concatenate([np.stack(numbers, 1), own[:, None] >> bits & 1, above[:, None] >> bits & 1,
                           above[:, None] >> inside & 1], axis=1).astype(np.float32)


@dataclass
class Trees:
    """Boosted trees of equal depth over binned features."""

    edges: np.ndarray    # features x bin edges
    feature: np.ndarray  # trees x inner nodes
    bin: np.ndarray
    value: np.ndarray    # trees x leaves
    start: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)], 1).astype(np.uint8)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        x, rows = self.binned(x), np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, cut, value in zip(self.feature, self.bin, self.value):
            at = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += value[at - len(feature)]
        return total


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Second-order boosting of the log loss with histograms."""
    inner = 2 ** DEPTH - 1
    edges = np.stack([np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]) for c in x.T])
    rate = min(max(y.mean(), 1e-6), 1 - 1e-6)
    trees = Trees(edges, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), 255, np.int64),
                  np.zeros((TREES, inner + 1)), float(np.log(rate / (1 - rate))))
    bins, width = trees.binned(x), x.shape[1]
    slots = bins + np.arange(width) * BINS
    odds = np.full(len(x), trees.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            first = 2 ** level - 1
            for node in range(first, 2 * first + 1):
                rows = np.flatnonzero(at == node)
                if len(rows) < 20:
                    continue
                own = slots[rows].reshape(-1)
                g, h = (np.bincount(own, np.repeat(v[rows], width), width * BINS).reshape(width, BINS).cumsum(1)
                        for v in (slope, bend))
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                feature, cut = np.unravel_index(gain.argmax(), gain.shape)
                trees.feature[t, node], trees.bin[t, node] = feature, cut
            at = 2 * at + 1 + (bins[np.arange(len(x)), trees.feature[t, at]] > trees.bin[t, at])
        leaf = at - inner
        trees.value[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        odds += trees.value[t][leaf]
    return trees


@lru_cache(maxsize=1)
def trained() -> Trees:
    """Trees fitted to the layout samples."""
    maker, rows, labels = PageMaker(11), [], []
    for _ in range(TRAINING_PAGES):
        nodes = parse(maker.page())
        texts = own_texts(nodes)
        main = np.array([MARK in t for t in texts])
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i].parent] |= main[i]
        rows.append(features(nodes, [t.replace(MARK, "") for t in texts]))
        labels.append(main)
    return fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def own_texts(nodes: list[Node]) -> list[str]:
    return [" ".join(block_text(r) for r in node.runs if isinstance(r, list)) for node in nodes]


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The most likely labels in which a kept node has only kept ancestors."""
    keep = np.minimum(0, log_odds) - np.log1p(np.exp(-np.abs(log_odds)))
    drop = keep - log_odds
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = [keep[0] >= drop[0]]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and keep[i] >= drop[i])
    return kept


def page_text(nodes: list[Node], kept: list[bool]) -> str:
    """The text blocks of kept nodes in page order, joined by an empty line."""
    blocks, todo = [], [(0, iter(nodes[0].runs))]
    while todo:
        at, runs = todo[-1]
        for run in runs:
            if isinstance(run, list):
                text = block_text(run) if kept[at] else ""
                if text:
                    blocks.append(text)
            else:
                todo.append((run, iter(nodes[run].runs)))
                break
        else:
            todo.pop()
    return "\n\n".join(blocks)


def main_texts(trees: Trees, pages: list[str | None]) -> list[str]:
    """The main text of each page; NULL and pages without any give ''."""
    parsed = [parse(p or "") for p in pages]
    if not parsed:
        return []
    odds = trees.log_odds(np.concatenate([features(nodes, own_texts(nodes)) for nodes in parsed]))
    ends = np.cumsum([len(nodes) for nodes in parsed])
    return [page_text(nodes, decode(nodes, odds[end - len(nodes):end])) for nodes, end in zip(parsed, ends)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages``."""
    shared = pages.sparkSession.sparkContext.broadcast(trained())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 200):
                part = batch.slice(a, 200)
                texts = main_texts(shared.value, part.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(table(spark, root, "pages"))
