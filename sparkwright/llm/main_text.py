"""The main text of web pages, by a tree-structured graphical model.

Each block of a page is main text or not. Its own features speak for either
(tag, class names, length, share of links), and so does its parent: children
mostly share their parent's side. Messages are passed from the leaves to the
root and back, which gives the exact probability of every block in two
passes. Weights are learnt from labelled pages by the same messages: they
move until expected and labelled features agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.page_examples import labelled_pages
from sparkwright.llm.page_tree import Node, read_tree

EXAMPLES, ROUNDS = 400, 12


def features(node: Node) -> list[str]:
    """What a block shows by itself."""
    if node.tag == "#text":
        words = node.text.count(" ") + 1
        return ["text", f"words{min(words.bit_length(), 6)}",
                f"links{round(3 * node.linked / max(1, len(node.text)))}"]
    return [f"<{node.tag}>", *node.names]


def bond(child: Node) -> str:
    """The kind of tie between a node and its parent."""
    return "text" if child.tag == "#text" else "named" if child.names else "plain"


@dataclass(frozen=True)
class PageModel:
    """``own`` weighs features for being main text; ``ties`` a child's side,
    given its parent's: weights for (parent, child) = (0, 0), (0, 1), (1, 0), (1, 1)."""

    own: dict[str, float]
    ties: dict[str, tuple[float, float, float, float]]

    def beliefs(self, nodes: list[Node]) -> tuple[list[float], list[tuple[float, ...]]]:
        """For each node the probability of being main text, and that of each
        combination with its parent. Sum-product, up and then down the tree."""
        up = [[1.0, exp(max(-30.0, min(30.0, sum(self.own.get(f, 0.0) for f in features(n)))))]
              for n in nodes]
        ties = [tuple(map(exp, self.ties.get(bond(n), (0.0,) * 4)))
                if i else None for i, n in enumerate(nodes)]
        sent: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (no, yes), (a, b, c, d) = up[i], ties[i]
            m0, m1 = a * no + b * yes, c * no + d * yes
            m0, m1 = m0 / (m0 + m1), m1 / (m0 + m1)
            sent[i] = (m0, m1)
            above = up[nodes[i].parent]
            above[0] *= m0
            above[1] *= m1
            scale = above[0] + above[1]
            above[0] /= scale
            above[1] /= scale
        whole = [(0.0, 0.0)] * len(nodes)
        pairs: list[tuple[float, ...]] = [(0.0,) * 4] * len(nodes)
        total = up[0][0] + up[0][1]
        whole[0] = (up[0][0] / total, up[0][1] / total)
        for i in range(1, len(nodes)):
            p0, p1 = whole[nodes[i].parent]
            p0, p1 = p0 / max(sent[i][0], 1e-300), p1 / max(sent[i][1], 1e-300)
            (no, yes), (a, b, c, d) = up[i], ties[i]
            joint = (p0 * a * no, p0 * b * yes, p1 * c * no, p1 * d * yes)
            total = sum(joint)
            joint = tuple(x / total for x in joint)
            pairs[i], whole[i] = joint, (joint[0] + joint[2], joint[1] + joint[3])
        return [w[1] for w in whole], pairs


def sides(nodes: list[Node]) -> list[int]:
    """The labelled side of each node: that of the nearest marked ancestor."""
    out = [0]
    for n in nodes[1:]:
        out.append(int(n.label) if n.label is not None else out[n.parent])
    return out


def train(pages: list[str], rounds: int = ROUNDS, rate: float = 0.3,
          penalty: float = 0.002) -> PageModel:
    """Learn from pages whose main text is marked by the attribute ``LABEL``.

    Stochastic gradient: after each page, weights move by the difference
    between labelled and expected features.
    """
    own: dict[str, float] = defaultdict(float)
    ties: dict[str, list[float]] = defaultdict(lambda: [0.0] * 4)
    trees = [read_tree(p) for p in pages]
    seen: dict[str, int] = defaultdict(int)
    for nodes in trees:
        for name in {f for n in nodes for f in features(n)}:
            seen[name] += 1
    for turn in range(rounds):
        step = rate / (1 + turn)
        model = PageModel(own, ties)
        for nodes in trees:
            belief, pairs = model.beliefs(nodes)
            truth = sides(nodes)
            for i, node in enumerate(nodes):
                off = truth[i] - belief[i]
                for name in features(node):
                    if seen[name] > 1:
                        own[name] += step * (off - penalty * own[name])
                if i:
                    tie, labelled = ties[bond(node)], \
                        2 * truth[node.parent] + truth[i]
                    for k in range(4):
                        tie[k] += step * ((k == labelled) - pairs[i][k] - penalty * tie[k])
    return PageModel(dict(own), {k: tuple(v) for k, v in ties.items()})


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """A model of ``EXAMPLES`` generated pages, a few seconds' work."""
    return train(labelled_pages(EXAMPLES))


def main_text(html: str, model: PageModel) -> str:
    """The blocks that are more likely main text than not, one a line."""
    nodes = read_tree(html)
    belief, _ = model.beliefs(nodes)
    return "\n".join(n.text for n, p in zip(nodes, belief) if n.tag == "#text" and p > 0.5)


def extract(pages: DataFrame, model: PageModel | None = None, html: str = "html",
            text: str = "text") -> DataFrame:
    """Replace column ``html`` by ``text``, the page's main text.

    Character references are decoded and white space inside a block is one
    blank. A null or empty page, or one without main text, gives an empty text.
    """
    learnt = model or default_model()
    kept = [f for f in pages.schema.fields if f.name not in (html, text)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", learnt) for h in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())],
                names=[*(f.name for f in kept), text])

    return pages.select(*[F.col(f"`{f.name}`") for f in kept], html).mapInArrow(
        run, T.StructType([*kept, T.StructField(text, T.StringType())]))
