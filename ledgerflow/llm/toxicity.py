"""Toxicity scores from the nearest labelled examples.

Labelled texts and new texts become TF-IDF vectors over the terms that tell
the labels apart. Each text is compared with the examples through an inverted
index whose postings carry the largest weight of every block of examples: the
blocks are visited in the order of their bounds, and the search ends when no
block can hold a better example, so the neighbours are exact. Neighbours vote
with their squared cosine; a vote of fixed weight for the base rate keeps
scores with little evidence near it.

Terms are words and word beginnings, lower-cased. Texts without any telling
term (null and empty ones too) get the share of toxic examples among the
examples that have none either. Without labelled rows every score is 0.
Repeated documents are scored alike; repeated ids among the labels count once,
as toxic if any of their rows is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
PREFIXES = (4, 5)
# Bounds of the fitted model: labelled rows it learns from (those with the
# smallest hash of their id) and terms it keeps (those that tell most).
MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000
NEIGHBOURS = 20
BASE_RATE_VOTES = 0.5
BLOCK = 64


def terms(text: str | None) -> Counter:
    """Words of a text and their beginnings (marked ``^``), with their counts."""
    words = Counter(WORDS.findall((text or "").lower()))
    found = Counter(words)
    for word, n in words.items():
        for size in PREFIXES:
            if len(word) > size:
                found[f"^{word[:size]}"] += n
    return found


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(doc_id, text, label) of a bounded sample of the labelled documents, each text once."""
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg((F.max(label) > 0).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_examples rows of two numbers
    return rows.withColumn("_text", F.xxhash64("text")).dropDuplicates(["_text"]).select("doc_id", "text", F.col("_label").alias("label"))


def telling_terms(examples: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """Terms found mostly in toxic examples, and more often than chance among so many terms allows; the most telling first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for rows in batches:
            for text, y in zip(rows["text"], rows["label"]):
                seen[y].update([*terms(text), ""])
        every = list(seen[0] | seen[1])
        yield pd.DataFrame({"term": every, "other": [seen[0][t] for t in every], "toxic": [seen[1][t] for t in every]})

    counts = examples.mapInPandas(count, "term string, other long, toxic long").groupBy("term").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")
    ).filter(F.col("toxic") + F.col("other") > 2).checkpoint()
    sizes = counts.filter("term = ''").first()
    if sizes is None or not sizes["toxic"] or not sizes["other"]:
        return []
    n, n1 = float(sizes["toxic"] + sizes["other"]), float(sizes["toxic"])
    k, k1 = F.col("toxic") + F.col("other"), F.col("toxic")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    gain = 2 * (
        part(k1, k * n1 / n) + part(k - k1, k * (n - n1) / n) + part(n1 - k1, (n - k) * n1 / n) + part(n - k - n1 + k1, (n - k) * (n - n1) / n)
    )
    least = 2 * math.log(max(2, counts.count()))
    best = counts.filter((F.col("term") != "") & (2 * k1 > k)).select("term", gain.alias("gain")).filter(F.col("gain") > least)
    return [r["term"] for r in best.orderBy(F.desc("gain"), "term").limit(max_terms).collect()]


def with_vectors(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replaces ``text`` by ``vector``: positions in the vocabulary and their counts."""
    shared = df.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    @F.pandas_udf("struct<terms:array<int>,counts:array<int>>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        index, out = shared.value, []
        beginnings = {t[1:]: i for t, i in index.items() if t[0] == "^"}
        for text in texts:
            found: Counter = Counter()
            for word, n in Counter(WORDS.findall((text or "").lower())).items() if index else ():
                if word in index:
                    found[index[word]] += n
                for size in PREFIXES:
                    if len(word) > size and (at := beginnings.get(word[:size])) is not None:
                        found[at] += n
            at = sorted(found)
            out.append((at, [found[i] for i in at]))
        return pd.DataFrame(out, columns=["terms", "counts"])

    return df.select(*[c for c in df.columns if c not in ("text", "vector")], vector("text").alias("vector"))


@dataclass
class ExampleIndex:
    """Inverted index of unit vectors with the largest weight of every term in every block of examples."""

    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    rows: list[tuple[np.ndarray, np.ndarray]]
    silent_rate: float
    base_rate: float
    known: dict = field(default_factory=dict)

    @classmethod
    def build(cls, idf: np.ndarray, examples: list) -> ExampleIndex:
        labels = np.array([e["label"] for e in examples], float)
        told = np.array([bool(e["vector"]["terms"]) for e in examples], bool)
        silent, some = labels[~told], [e for e in examples if e["vector"]["terms"]]
        index = cls(idf, np.array([e["doc_id"] for e in some]), labels[told], [], silent.mean() if len(silent) else 0.0, labels.mean() if len(labels) else 0.0)
        index.rows = [index.unit(e["vector"]["terms"], e["vector"]["counts"]) for e in some]
        return index

    def unit(self, at: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        at = np.asarray(at, int)
        weights = (1 + np.log(np.asarray(counts, float))) * self.idf[at]
        return at, weights / np.linalg.norm(weights)

    def open(self) -> ExampleIndex:
        """Lays out postings and block bounds; done once in each worker."""
        if not hasattr(self, "bounds"):
            owners = np.repeat(np.arange(len(self.rows)), [len(a) for a, _ in self.rows]) if self.rows else np.zeros(0, int)
            at = np.concatenate([a for a, _ in self.rows] or [np.zeros(0, int)])
            weights = np.concatenate([w for _, w in self.rows] or [np.zeros(0)])
            order = np.lexsort((owners, at))
            self.owners, self.weights = owners[order], weights[order]
            blocks = -(-len(self.rows) // BLOCK) or 1
            # postings of term t in block b begin at first[t * blocks + b]
            self.first = np.searchsorted(at[order] * blocks + self.owners // BLOCK, np.arange(len(self.idf) * blocks + 1))
            self.bounds = np.zeros((len(self.idf), blocks))
            np.maximum.at(self.bounds, (at, owners // BLOCK), weights)
        return self

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine (earlier ones first among equals) and their cosines."""
        bounds = weights @ self.bounds[at]
        order = np.argsort(-bounds, kind="stable")
        best, cosines = np.zeros(0, int), np.zeros(0)
        begin, step = 0, 4
        while begin < len(order):
            highest = bounds[order[begin]]
            if not highest or len(best) == k and highest < cosines[-1] - 1e-12:
                break
            cells = at[:, None] * len(order) + order[begin : begin + step]
            begin, step = begin + step, 2 * step
            first, size = self.first[cells], self.first[cells + 1] - self.first[cells]
            before = np.cumsum(size).reshape(size.shape) - size
            postings = np.arange(size.sum()) + np.repeat(first - before, size.ravel())
            scores = np.bincount(self.owners[postings], np.repeat(weights, size.sum(axis=1)) * self.weights[postings])
            found = np.flatnonzero(scores)
            best, cosines = np.concatenate([best, found]), np.concatenate([cosines, scores[found]])
            top = np.lexsort((best, -cosines.round(12)))[:k]
            best, cosines = best[top], cosines[top]
        return best, cosines

    def score(self, at: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """Probability of the toxic label, and the ids of the examples that decided it."""
        if not len(at):
            return self.silent_rate, []
        key = (tuple(at), tuple(counts))
        if key not in self.known:
            best, cosines = self.nearest(*self.unit(at, counts), NEIGHBOURS)
            votes = cosines**2
            toxic = (votes @ self.labels[best] + BASE_RATE_VOTES * self.base_rate) / (votes.sum() + BASE_RATE_VOTES)
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = float(min(1.0, max(0.0, toxic))), self.ids[best].tolist()
        return self.known[key]


def score_toxicity(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``neighbours`` (ids of the deciding examples) to every document; drops ``text``.

    Document frequencies come from all documents, by one pass over their texts.
    """
    examples = examples.checkpoint()
    vocabulary = telling_terms(examples)
    vectors = with_vectors(docs, vocabulary).checkpoint()
    seen = dict(vectors.select(F.explode("vector.terms").alias("t")).groupBy("t").count().collect())  # one row per vocabulary term
    n = vectors.count()
    idf = np.array([1 + math.log((1 + n) / (1 + seen.get(i, 0))) for i in range(len(vocabulary))])
    fitted = ExampleIndex.build(idf, with_vectors(examples, vocabulary).orderBy("doc_id").collect())
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("struct<score:double,neighbours:array<long>>")
    def vote(vector: pd.DataFrame) -> pd.DataFrame:
        index = shared.value.open()
        return pd.DataFrame([index.score(t, c) for t, c in zip(vector["terms"], vector["counts"])], columns=["score", "neighbours"])

    others = [c for c in docs.columns if c not in ("text", "vector", "score", "neighbours")]
    return vectors.select(*others, vote("vector").alias("_vote")).select(*others, "_vote.score", "_vote.neighbours")
