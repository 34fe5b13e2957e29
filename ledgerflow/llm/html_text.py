"""Extracts the main text of web pages with a probabilistic model of the page's tree.

Every block element is a node that either carries main text or does not. Its
tag, class names, links and length speak for one or the other, and a potential
between parent and child lets neighbours in the tree decide together: messages
run from the leaves to the root and back, and the text of nodes with a marginal
of one half or more is kept. All parameters are counted on labelled pages, in
which ``data-main`` marks an element with main text and ``data-other`` a part
of it that is none; the pages in ``labelled_pages`` are made up for this.

Scripts, styles, comments and the page's head are never text. Character
references are decoded, white space inside a block becomes one blank, and
blocks are joined by one newline in page order. Null, empty and textless pages
give an empty text; unclosed tags and cut-off pages are read as far as they go.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style head template noscript".split())
# elements that end where the next of their kind starts
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAMES = re.compile(r"[a-z]{2,}")
SMOOTHING = 0.5


class PageTree(HTMLParser):
    """Block elements of a page as nodes (parents first), and the text blocks with their nodes."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.marks = [-1], [("#page", "")]
        self.labels: list[bool] = [False]
        self.letters, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.stack = [("#page", 0)]
        self.text: list[str] = []
        self.hidden = self.links = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if self.text:
            if words := " ".join("".join(self.text).split()):
                self.blocks.append((self.stack[-1][1], words))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN:
            self._flush()
            self.hidden += 1
        elif self.hidden:
            if tag == "body":  # a head that was never closed
                self.hidden = 0
                self.handle_starttag(tag, attrs)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in EMPTY:
            if tag == "hr":
                self._flush()
        elif tag not in INLINE:
            self._flush()
            self.links = 0
            top = self.stack[-1][0]
            if top == "p" or top in CLOSED_BY_NEXT.get(tag, ()):
                self.stack.pop()
            values = dict(attrs)
            parent = self.stack[-1][1]
            self.stack.append((tag, len(self.parents)))
            self.parents.append(parent)
            self.marks.append((tag, f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower()))
            self.labels.append("data-main" in values or self.labels[parent] and "data-other" not in values)
            self.letters.append(0)
            self.linked.append(0)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif not self.hidden and tag not in INLINE and any(t == tag for t, _ in self.stack):
            self._flush()
            while self.stack.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            node, size = self.stack[-1][1], len(data.strip())
            self.letters[node] += size
            self.linked[node] += size if self.links else 0

    def evidence(self, node: int) -> tuple:
        """What speaks for or against a node: its names, the share of links in its text, and the text's length."""
        size = self.letters[node]
        return *self.marks[node], min(2, 3 * self.linked[node] // size) if size else -1, min(3, size // 30) if size else -1


def _features(evidence: tuple) -> list[str]:
    tag, names, links, length = evidence
    return [f"<{tag}>", *(f".{n}" for n in dict.fromkeys(NAMES.findall(names))), f"links {links}", f"length {length}"]


class TreeModel:
    """Node and parent-child potentials, counted on labelled pages."""

    def __init__(self, pages: Iterable[str]):
        seen: dict[str, Counter] = defaultdict(Counter)
        nodes, steps = Counter(), Counter()
        for page in pages:
            tree = PageTree(page)
            for i, label in enumerate(tree.labels):
                nodes[label] += 1
                for feature in _features(tree.evidence(i)):
                    seen[feature][label] += 1
                if i:
                    steps[tree.labels[tree.parents[i]], label] += 1

        def share(n: int, total: int) -> float:
            return (n + SMOOTHING) / (total + 2 * SMOOTHING)

        self.weights = {f: math.log(share(n[True], nodes[True]) / share(n[False], nodes[False])) for f, n in seen.items()}
        self.step = [[share(steps[a, b], steps[a, True] + steps[a, False]) for b in (False, True)] for a in (False, True)]
        self.odds = lru_cache(maxsize=50_000)(lambda evidence: math.exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in _features(evidence))))))

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability of main text for every node, by messages up and down the tree."""
        (n0, n1), (y0, y1) = self.step
        count, parents = len(tree.parents), tree.parents
        own0, own1 = [1.0] * count, [self.odds(tree.evidence(i)) for i in range(count)]
        up0, up1 = [1.0] * count, [1.0] * count
        for i in range(count - 1, 0, -1):  # children before parents
            a, b = own0[i], own1[i]
            total = a + b
            up0[i], up1[i] = (n0 * a + n1 * b) / total, (y0 * a + y1 * b) / total
            p = parents[i]
            a, b = own0[p] * up0[i], own1[p] * up1[i]
            own0[p], own1[p] = a / (a + b), b / (a + b)
        out = [own1[0] / (own0[0] + own1[0])]
        for i in range(1, count):  # parents first; what the child itself had told its parent is taken out again
            rest1 = out[parents[i]] / up1[i]
            rest0 = (1 - out[parents[i]]) / up0[i]
            a, b = own0[i] * (rest0 * n0 + rest1 * y0), own1[i] * (rest0 * n1 + rest1 * y1)
            out.append(b / (a + b))
        return out

    def main_text(self, html: str | None) -> str:
        """Main text of a page."""
        if not html:
            return ""
        tree = PageTree(html)
        keep = self.marginals(tree)
        return "\n".join(text for node, text in tree.blocks if keep[node] >= 0.5)


@lru_cache(maxsize=1)
def default_model() -> TreeModel:
    """The model of the labelled pages that come with the library."""
    pages = sorted((files("ledgerflow.llm") / "labelled_pages").iterdir(), key=lambda page: page.name)
    return TreeModel(page.read_text(encoding="utf-8") for page in pages)


def main_text(html: Column) -> Column:
    """Main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        model = default_model()
        return pages.map(model.main_text, na_action=None)

    return extract(html)
