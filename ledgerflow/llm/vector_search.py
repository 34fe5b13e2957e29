"""Exact search for the vectors of largest inner product, through metric trees.

Vectors are dealt to trees of bounded size. A tree's nodes keep a pivot, the
radius that covers their members, and their distance to the parent's pivot;
leaves are pages of vectors. With one more coordinate that gives all vectors of
a tree the same length, the largest inner product is the smallest distance, so
the triangle inequality bounds the best score inside a node: first from the
stored distance to the parent alone, and only for nodes that pass from the
distance to their own pivot. A query visits nodes in the order of their bounds
and stops when none can improve its results.

Components are turned into integers (floor of ``scale`` times the value), which
makes scores exact; ties go to the smaller id. Vectors that are null, empty or
hold a null or non-finite component take no part. Queries meet only vectors of
their own length. Repeated rows are candidates of their own; a query's id is
never among its results. Queries with the same id and vector are answered once.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREE_VECTORS = 16_384
QUERY_BLOCK = 1_024
PAGE = 128
FANOUT = 12


def usable(vector: Column) -> Column:
    """Whether a vector exists and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers; those that no long holds count as the nearest long."""
    most = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(query.astype(float)).max(initial=0)) * len(query)
    if most < 1 << 62:
        return vectors @ query
    longs = np.iinfo(np.int64)
    return np.clip(vectors.astype(object) @ query.astype(object), longs.min, longs.max).astype(np.int64)


class MetricTree:
    """Pages of integer vectors under nodes with pivots and covering radii."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = (vectors.astype(float) ** 2).sum(axis=1)
        self.reach = float(norms.max())
        # doubles hold whole numbers below 2**53 exactly and multiply much faster
        self.ids, self.vectors = ids, vectors.astype(float) if self.reach < 1 << 53 else vectors
        points = np.hstack([vectors, np.sqrt(self.reach - norms)[:, None]])
        self.nodes: list[tuple] = []
        self.root = self._grow(np.arange(len(ids)), points, points[0])

    def _grow(self, members: np.ndarray, points: np.ndarray, pivot: np.ndarray) -> int:
        """Adds a node over the members; returns its place. A leaf is (ids, vectors), an inner node its children's bounds."""
        if len(members) <= PAGE:
            order = members[np.argsort(self.ids[members], kind="stable")]
            self.nodes.append((self.ids[order], self.vectors[order]))
            return len(self.nodes) - 1
        own = points[members]
        pivots, nearest = [own[0]], np.linalg.norm(own - own[0], axis=1)
        while len(pivots) < FANOUT and nearest.max() > 0:  # each further pivot is the member farthest from the others
            pivots.append(own[nearest.argmax()])
            nearest = np.minimum(nearest, np.linalg.norm(own - pivots[-1], axis=1))
        if len(pivots) == 1:  # equal vectors: pages by id
            order = members[np.argsort(self.ids[members], kind="stable")]
            parts = np.array_split(order, min(FANOUT, -(-len(order) // PAGE)))
        else:
            near = np.argmin([np.linalg.norm(own - p, axis=1) for p in pivots], axis=0)
            parts = [members[near == k] for k in range(len(pivots))]
        rows = []
        for part in parts:
            if len(part):
                centre = points[part].mean(axis=0)
                radius = np.linalg.norm(points[part] - centre, axis=1).max()
                rows.append((centre, radius, np.linalg.norm(centre - pivot), self.ids[part].min(), self._grow(part, points, centre)))
        centres, radii, to_parent, least, below = zip(*rows)
        self.nodes.append((np.array(centres), np.array(radii), np.array(to_parent), np.array(least), np.array(below), pivot))
        return len(self.nodes) - 1

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, -id) for a query, leaving out its own id."""
        point = np.append(query.astype(float), 0.0)
        length = float(point @ point)
        exact = self.vectors.dtype == float and length * self.reach < 1 << 106
        slack = 1e-3 + 1e-13 * (length + self.reach)  # more than square roots and large sums can be off
        best: list[tuple[int, int]] = []
        queue = [(-np.inf, 0, self.root, None)]
        while queue:
            bound, least, node, far = heapq.heappop(queue)
            if len(best) == k and (-bound, -least) < best[0]:
                break
            node = self.nodes[node]
            if len(node) == 2:
                ids, scores = node[0], node[1] @ point[:-1] if exact else inner_products(node[1].astype(np.int64), query)
                worth = np.flatnonzero((scores >= best[0][0]) & (ids != own)) if len(best) == k else np.flatnonzero(ids != own)
                if len(worth) > k:
                    worth = worth[np.lexsort((ids[worth], -scores[worth]))[:k]]
                for i in worth.tolist():
                    found = (int(scores[i]), -int(ids[i]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
                continue
            centres, radii, to_parent, smallest, below, pivot = node
            far = np.linalg.norm(point - pivot) if far is None else far
            floor = best[0][0] if len(best) == k else -np.inf

            def highest(gap: np.ndarray) -> np.ndarray:
                """Largest score at this distance or more, rounded up."""
                return np.floor((length + self.reach - np.maximum(gap, 0) ** 2) / 2 + slack)

            open_ = np.flatnonzero(highest(np.abs(far - to_parent) - radii) >= floor)
            distance = np.linalg.norm(centres[open_] - point, axis=1)
            for i, d, top in zip(open_.tolist(), distance.tolist(), highest(distance - radii[open_]).tolist()):
                if top >= floor:
                    heapq.heappush(queue, (-top, int(smallest[i]), int(below[i]), d))
        return sorted(best, reverse=True)


def build_trees(vectors: DataFrame, scale: int = 64, tree_vectors: int = TREE_VECTORS) -> DataFrame:
    """(size, tree): packed metric trees over all usable rows of (vec_id, embedding)."""
    rows = _integers(vectors, scale).withColumn("size", F.size("v"))
    trees = max(1, -(-rows.count() // tree_vectors))

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        tree = MetricTree(group["vec_id"].to_numpy(np.int64), np.stack(group["v"].to_numpy()))
        return pd.DataFrame({"size": [len(group["v"].iloc[0])], "tree": [pickle.dumps(tree)]})

    place = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id() % 64), F.lit(trees))
    return rows.withColumn("part", place).groupBy("size", "part").applyInPandas(grow, "size int, tree binary")


def _integers(vectors: DataFrame, scale: int) -> DataFrame:
    own = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    return own.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of largest inner product for every query row."""
    trees = build_trees(vectors, scale).checkpoint()
    asked = _integers(queries, scale).dropDuplicates()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = asked.groupBy(F.size("v").alias("size"), F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "v")).alias("asked"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed_tree, block in zip(batch["tree"], batch["asked"]):
                tree = pickle.loads(packed_tree)
                found = [(q["vec_id"], -i, s) for q in block for s, i in tree.search(q["vec_id"], np.asarray(q["v"], np.int64), k)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # every block of queries meets every tree; both are few and of bounded size
    pairs = trees.join(packed.checkpoint(), "size").repartition(F.xxhash64("block", F.md5("tree"))).select("tree", "asked")
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
