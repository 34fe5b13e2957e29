"""Similarity self-join of documents: who shares 0.8 or more of their five-word shingles with whom.

Every distinct shingle set gets a MinHash signature, cut into bands, here called
trees. All bands have one length, the longest under which pairs at the threshold
share at least one band with the wanted probability; the sets that share a band
(a node) are then compared exactly. Texts with the same shingles are one class
and are compared once. A crowded node is cut into blocks and every
pair of blocks is its own task-sized group, which returns counts and the
members' connections, never pairs, so large groups of near copies stay whole
without being written out.

Shingles are compared as 32-bit hashes. Null and empty texts have no shingles
and no links. Repeated rows count as copies of each other. A text of fewer than
five words is one shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.shingles import WORDS_PER_SHINGLE, MinHasher, mix, shingles
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.session import stored

THRESHOLD = 0.8
TREES = 16
LONGEST_PREFIX = 8
RECALL = 0.999
BLOCK = 256
PIECE_BYTES = 1 << 18  # text that is hashed at once
KEY_BYTES = 24  # of a set's key and document, or of a node with its size
BROADCAST_BYTES = 32 << 20


def prefix_length(threshold: float, trees: int = TREES, recall: float = RECALL, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix under which pairs at the threshold still meet in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts (the last column) have about PIECE_BYTES together; a longer text is a piece of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(zero_copy_only=False).astype(int))
    cuts = [0, *(np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield batch.slice(a, b - a)


def sketches(docs: DataFrame, depth: int, trees: int = TREES, size: int = WORDS_PER_SHINGLE) -> DataFrame:
    """Replaces ``text`` by the key of its shingle set, its node in each tree and its sorted hashes."""
    others = [c for c in docs.columns if c not in ("text", "set_key", "nodes", "shingles")]
    source = docs.select(*others, "text")
    added = [T.StructField("set_key", T.BinaryType()), T.StructField("nodes", T.ArrayType(T.LongType())), T.StructField("shingles", T.BinaryType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(trees * depth)
        for piece in (p for batch in batches for p in pieces(batch)):
            hashes, number = shingles(piece.columns[-1].to_pylist(), size)
            told = np.flatnonzero(number)
            keys, nodes, sets = ([None] * len(number) for _ in range(3))
            if len(told):
                prefixes = hasher(hashes, (np.cumsum(number) - number)[told]).reshape(len(told), trees, depth).astype(np.uint64)
                node = np.broadcast_to(np.arange(1, trees + 1, dtype=np.uint64), prefixes.shape[:2])
                for level in range(depth):
                    node = mix(mix(node) ^ prefixes[:, :, level])
                owner = np.repeat(np.arange(len(number), dtype=np.uint64), number)
                distinct = np.unique(owner << np.uint64(32) | hashes >> np.uint64(32))
                ends = np.cumsum(np.bincount((distinct >> np.uint64(32)).astype(int), minlength=len(number)))
                short = distinct.astype("<u4")
                for i, own in zip(told, node.view(np.int64)):
                    sets[i] = short[ends[i - 1] if i else 0 : ends[i]].tobytes()
                    keys[i] = hashlib.md5(sets[i], usedforsecurity=False).digest()
                    nodes[i] = own
            columns = [*piece.columns[: len(others)], pa.array(keys, pa.binary()), pa.array(nodes, pa.list_(pa.int64())), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "set_key", "nodes", "shingles"])

    return source.mapInArrow(run, T.StructType([*source.select(*others).schema.fields, *added]))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows that share their first ``keys`` columns, from batches sorted by them."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and rows[0][:keys] != row[:keys]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every left set with every right set."""
    sets = left + right
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[seen[column] > 1], column[seen[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for a in range(0, len(values), 4096):
        x, y = np.searchsorted(column, (a, a + 4096))
        if x < y:
            used, place = np.unique(column[x:y], return_inverse=True)
            present = np.zeros((len(sets), len(used)), np.float32)
            present[row[x:y], place] = 1
            common += present[: len(left)] @ present[len(left) :].T
    return common


def _compare(members: list[tuple], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of each member, and the first member it is connected with, within one group.

    A member is (tree, node, low, high, block, set_key, copies, nodes, shingles).
    A pair that meets under several nodes is counted under the first one only.
    """
    tree, _, low, high = members[0][:4]
    block = np.array([m[4] for m in members])
    sets = [np.frombuffer(m[8], "<u4") for m in members]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    common = shared_counts([sets[i] for i in left], [sets[i] for i in right]) if len(left) and len(right) else np.zeros((len(left), len(right)))
    size = np.array([len(s) for s in sets], float)
    together = size[left][:, None] + size[right][None, :] - common
    i, j = np.nonzero(common >= threshold * together - 1e-6)
    i, j = left[i], right[j]
    i, j = (i[i < j], j[i < j]) if low == high else (i, j)
    nodes = np.array([m[7] for m in members])
    first = np.argmax((nodes[i] == nodes[j]) & (nodes[i] != 0), axis=1) == tree if len(i) else np.zeros(0, bool)
    copies = np.array([m[6] for m in members])
    links = np.zeros(len(members), np.int64)
    np.add.at(links, i[first], copies[j[first]])
    np.add.at(links, j[first], copies[i[first]])
    root = np.arange(len(members))
    while len(i):
        least = np.minimum(root[i], root[j])
        if (least == root[i]).all() and (least == root[j]).all():
            break
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
    return links, root


def similar_sets(sketched: DataFrame, threshold: float, trees: int = TREES) -> DataFrame:
    """(set_key, copies, first_doc, linked, component) for every shingle set of stored sketches.

    ``linked`` counts the rows of other sets that reach the threshold,
    ``component`` names the sets connected through such links.
    """
    told = sketched.filter(F.col("set_key").isNotNull())
    sets = told.groupBy("set_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc"), F.first("nodes").alias("nodes"))
    sets = stored(sets, "shingle-sets")

    # nodes with two or more sets; of nodes with the same members one is enough
    members = sets.select("set_key", F.posexplode("nodes").alias("tree", "node"))
    crowded = (
        members.groupBy("tree", "node")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("who"))
        .filter("n > 1")
    )
    kept = crowded.groupBy("n", "who").agg(F.min_by(F.struct("tree", "node"), F.struct("tree", "node")).alias("at")).select("n", "at.*")
    kept = broadcast_if_small(stored(kept, "crowded-nodes"), F.lit(KEY_BYTES), BROADCAST_BYTES)
    met = members.join(kept, ["tree", "node"])
    candidates = met.groupBy("set_key").agg(F.collect_list(F.struct("tree", "node", "n")).alias("met"))  # one entry for each tree at most
    candidates = candidates.join(sets.select("set_key", "copies", F.col("first_doc").alias("doc_id")), "set_key")
    # stored first, so that their number is known: few candidates are sent to the shingles, not all shingles to them
    candidates = stored(candidates, "candidates")
    wanted = broadcast_if_small(candidates.select("set_key", "doc_id"), F.lit(KEY_BYTES), BROADCAST_BYTES)
    shingled = told.select("set_key", "doc_id", "shingles").join(wanted, ["set_key", "doc_id"], "left_semi")
    rows = candidates.join(shingled, ["set_key", "doc_id"]).dropDuplicates(["set_key"])

    by_tree = F.map_from_entries(F.transform("met", lambda m: F.struct(m["tree"], m["node"])))
    by_place = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.coalesce(F.try_element_at("_nodes", t), F.lit(0).cast("long")))
    blocks = F.ceil(F.col("at.n") / BLOCK).cast("int")
    paired = (
        rows.withColumn("_nodes", by_tree).withColumn("nodes", by_place).withColumn("at", F.explode("met"))
        .withColumn("block", F.pmod(F.xxhash64("set_key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("at.tree", "at.node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_key", "copies", "nodes", "shingles")
    )
    group = ["tree", "node", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_rows in _groups(batches, len(group)):
            links, root = _compare(group_rows, threshold)
            keys = [m[5] for m in group_rows]
            out = [(keys[k], int(links[k]), keys[root[k]]) for k in np.flatnonzero((links > 0) | (root != np.arange(len(root))))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.binary()))], names=["a", "links", "b"])

    verified = stored(paired.repartition(*group).sortWithinPartitions(*group).mapInArrow(verify, "a binary, links long, b binary"), "links")
    linked = verified.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("linked"))
    components = connected_components(verified.select("a", "b")).withColumnRenamed("node", "set_key")
    known = sets.select("set_key", "copies", "first_doc").join(linked, "set_key", "left").join(components, "set_key", "left")
    return known.select("set_key", "copies", "first_doc", F.coalesce("linked", F.lit(0)).alias("linked"), F.coalesce("component", "set_key").alias("component"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, size: int = WORDS_PER_SHINGLE) -> DataFrame:
    """(doc_id, class_id, links) for every document.

    ``links`` counts the other documents whose similarity reaches the
    threshold; ``class_id`` is the smallest doc_id among all documents that are
    connected through links.
    """
    sketched = stored(sketches(docs.select("doc_id", "text"), prefix_length(threshold), size=size), "sketches")
    known = similar_sets(sketched, threshold)
    classes = known.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    known = known.join(classes, "component").select("set_key", "class_id", (F.col("linked") + F.col("copies") - 1).alias("links"))
    return sketched.select("doc_id", "set_key").join(known, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links")
    )
