"""Finds paragraphs that repeat, word for word or nearly, within and across documents.

Paragraphs (lines) of at least 20 words get MinHash signatures cut into bands.
Rows per band are tuned so that paragraphs at the threshold share a band almost
surely; colliding paragraphs are verified by the exact Jaccard similarity of
their five-word shingles. Connected paragraphs form a cluster, of which the
first occurrence stays and the others are removed.

Shorter lines are never reported: licence lines, headings and menus repeat by
nature. Null and empty texts have no paragraphs. Rows that repeat a document
repeat its paragraphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.jaccard_join import THRESHOLD, prefix_length, similar_sets, sketches
from ledgerflow.session import stored

LEAST_WORDS = 20
BANDS = 10
RECALL = 0.998


def paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, place, text) of every line with enough words; place counts lines from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
    return lines.filter(F.col("text").rlike(rf"^\s*(?:\S+\s+){{{least_words - 1}}}\S"))


def repeated_paragraphs(docs: DataFrame, threshold: float = THRESHOLD, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, place, first_doc, first_place, occurrences, removed) for every paragraph that occurs more than once."""
    rows = prefix_length(threshold, BANDS, RECALL)
    sketched = stored(sketches(paragraphs(docs, least_words), rows, BANDS), "paragraphs")
    clusters = stored(similar_sets(sketched, threshold, BANDS).select("set_key", "component", "copies"), "paragraph-clusters")
    repeated = clusters.groupBy("component").agg(F.sum("copies").alias("occurrences")).filter("occurrences > 1")
    places = sketched.select("doc_id", "place", "set_key").join(clusters.join(repeated, "component"), "set_key")
    places = stored(places.select("doc_id", "place", "component", "occurrences"), "occurrences")
    first = places.groupBy("component").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    at = F.struct("doc_id", "place")
    return places.join(first, "component").select(
        "doc_id", "place", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place"), "occurrences", (at != F.col("first")).alias("removed")
    )


def without_repeats(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents without their removed paragraphs; the other lines keep their order."""
    gone = repeated.filter("removed").groupBy("doc_id").agg(F.collect_set("place").alias("_gone"))
    lines = F.split("text", "\n")
    kept = F.filter(F.transform(lines, lambda line, i: F.when(~F.array_contains("_gone", i), line)), lambda line: line.isNotNull())
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, "doc_id", "left").withColumn("text", text).select(*docs.columns)
