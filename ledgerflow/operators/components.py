"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): component is its smallest node.

    Every round first links each node's larger neighbours to its smallest
    neighbour, then its smaller ones, until the edges form stars. That takes a
    number of rounds that grows with the logarithm of the longest chain, and
    each round is aggregations and equi-joins in which one side has one row per
    node, so a node with very many neighbours can be split over tasks. Rounds
    end when the edges stay the same, however many that takes. Edges with a
    null end are ignored; a node linked only to itself is its own component.
    """
    checkpoint_root(edges.sparkSession)
    clean = edges.select("a", "b").filter(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    nodes = clean.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = clean.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    return nodes.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash of the edges; equal exactly when a round changed nothing."""
    h = F.xxhash64("a", "b")
    row = links.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first()
    return tuple(row)
