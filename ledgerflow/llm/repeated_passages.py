"""Finds passages of 50 or more words that repeat word for word, wherever they begin and end.

Texts are taken as words, across line ends. Of all runs of 25 words within a
passage the one with the smallest hash is its unit, so equal passages have equal
units wherever they stand. Units seen in two places point to the passages worth
comparing; these are compared by their own hashes, and neighbouring passages
with the same first occurrence are joined to the exact repeated run. No pairs
are built: the work grows with the words, not with the repeats of a passage.

Words are compared in lower case. Texts that are copies of each other are
compared once and reported whole. Null and shorter texts hold no passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.jaccard_join import BROADCAST_BYTES, pieces
from ledgerflow.llm.shingles import mix, word_hashes
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.session import stored

PASSAGE_WORDS = 50
UNIT_WORDS = 25
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words, from running sums over the hashes of the words."""
    up, down = (np.cumprod(np.full(len(words), base, np.uint64)) for base in (_BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * down, dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * up[: len(words) - size + 1])


def _passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, where each text begins, the text of each word, and every passage's place and unit."""
    split = [(text or "").lower().split() for text in texts]
    words = word_hashes([word for own in split for word in own])
    length = np.array([len(own) for own in split], int)
    begins, owner = np.cumsum(length) - length, np.repeat(np.arange(len(texts)), length)
    if len(words) < PASSAGE_WORDS:
        return words, begins, owner, np.zeros(0, int), np.zeros(0, int)
    near = np.lib.stride_tricks.sliding_window_view(run_hashes(words, UNIT_WORDS), PASSAGE_WORDS - UNIT_WORDS + 1)
    at = np.flatnonzero(owner[: len(near)] == owner[PASSAGE_WORDS - 1 :])
    return words, begins, owner, at, at + near.argmin(axis=1)[at]


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in (p for batch in batches for p in pieces(batch)):
        words, begins, owner, _, unit = _passages(piece.columns[-1].to_pylist())
        unit = np.unique(unit)
        ends = pa.array(np.searchsorted(owner[unit], np.arange(piece.num_rows + 1)), pa.int32())
        hashes = run_hashes(words, UNIT_WORDS)[unit].view(np.int64) if len(unit) else np.zeros(0, np.int64)
        own = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in ((unit - begins[owner[unit]]).astype(np.int32), hashes)]
        size = pa.array(np.bincount(owner, minlength=piece.num_rows).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*piece.columns[:-1], size, *own], names=["doc_id", "text_key", "size", "at", "unit"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in (p for batch in batches for p in pieces(batch)):
        words, begins, owner, at, unit = _passages(piece.columns[-1].to_pylist())
        shared = np.zeros(len(words), bool)
        for begin, places in zip(begins, piece.columns[-2]):
            shared[begin + places.values.to_numpy()] = True
        at = at[shared[unit]]
        if len(at):
            kept = [column.take(pa.array(owner[at])) for column in piece.columns[:-2]]
            place, hashes = (at - begins[owner[at]]).astype(np.int32), run_hashes(words, PASSAGE_WORDS)[at].view(np.int64)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(place), pa.array(hashes)], names=["text_key", "doc_id", "copies", "at", "passage"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, place, until, first_doc, first_place, occurrences, removed) for every run of words that occurs more than once.

    ``place`` and ``until`` count words from 0, ``until`` is exclusive. A run
    whose parts first occurred in different places is reported in parts, which
    overlap. ``occurrences`` is that of the rarest passage within the run.
    """
    keyed = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    doc_type = docs.schema["doc_id"].dataType
    fields = [("doc_id", doc_type), ("text_key", T.LongType()), ("size", T.IntegerType()), ("at", T.ArrayType(T.IntegerType())), ("unit", T.ArrayType(T.LongType()))]
    known = stored(keyed.mapInArrow(_units, T.StructType([T.StructField(*f) for f in fields])), "passage-units").filter(F.col("size") >= PASSAGE_WORDS)
    texts = known.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"))
    texts = stored(texts, "passage-texts")

    units = known.select("text_key", F.explode(F.arrays_zip("at", "unit")).alias("u")).select("text_key", "u.at", "u.unit")
    where = F.xxhash64("text_key", "at")
    shared = units.groupBy("unit").agg(F.min(where).alias("low"), F.max(where).alias("high")).filter("low <> high").select("unit")
    shared = broadcast_if_small(stored(shared, "shared-units"), F.lit(16), BROADCAST_BYTES)
    wanted = units.join(shared, "unit").groupBy("text_key").agg(F.collect_set("at").alias("at")).join(texts.drop("size"), "text_key")
    wanted = stored(wanted.select("text_key", F.xxhash64("doc_id", "text_key").alias("row_key"), "copies", "at"), "passage-candidates")
    wanted = broadcast_if_small(wanted, F.lit(48) + 4 * F.size("at"), BROADCAST_BYTES)
    rows = keyed.withColumn("row_key", F.xxhash64("doc_id", "text_key")).join(wanted, ["text_key", "row_key"]).dropDuplicates(["text_key"])
    fields = [("text_key", T.LongType()), ("doc_id", doc_type), ("copies", T.LongType()), ("at", T.IntegerType()), ("passage", T.LongType())]
    met = stored(rows.select("text_key", "doc_id", "copies", "at", "text").mapInArrow(_met, T.StructType([T.StructField(*f) for f in fields])), "passages")

    first = F.min(F.struct("doc_id", "text_key", "at")).alias("first")
    again = met.groupBy("passage").agg(first, F.sum("copies").alias("occurrences"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = stored(again.select("passage", "occurrences", F.col("first.doc_id").alias("first_doc"), F.col("first.text_key").alias("first_key"), F.col("first.at").alias("first_at")), "repeated-passages")
    again = broadcast_if_small(again, F.lit(48), BROADCAST_BYTES)
    aligned = met.select("text_key", "at", "passage").join(again, "passage").withColumn("shift", F.col("at") - F.col("first_at"))
    line = ["text_key", "first_key", "shift"]
    unbroken = F.col("at") - F.row_number().over(Window.partitionBy(*line).orderBy("at"))
    runs = aligned.withColumn("run", unbroken).groupBy(*line, "run").agg(
        F.min("at").alias("place"), (F.max("at") + PASSAGE_WORDS).alias("until"), F.min("first_doc").alias("first_doc"), F.min("first_at").alias("first_place"), F.min("occurrences").alias("occurrences")
    )
    columns = ["text_key", "place", "until", "first_doc", "first_place", "occurrences"]
    whole = texts.filter("copies > 1").select("text_key", F.lit(0).alias("place"), F.col("size").alias("until"), F.col("doc_id").alias("first_doc"), F.lit(0).alias("first_place"), F.col("copies").alias("occurrences"))
    runs = broadcast_if_small(stored(runs.select(columns).union(whole), "passage-runs"), F.lit(64), BROADCAST_BYTES)
    removed = ~F.struct("doc_id", "place").eqNullSafe(F.struct(F.col("first_doc").alias("doc_id"), F.col("first_place").alias("place")))
    return known.select("doc_id", "text_key").join(runs, "text_key").select("doc_id", *columns[1:], removed.alias("removed"))
