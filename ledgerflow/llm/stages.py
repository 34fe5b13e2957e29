"""Stages of the corpus pipeline: each takes (spark, docs, tables_dir) and returns documents.

Stages drop or change documents by their text alone; rows that share a doc_id
share its fate, and rows without one always stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, decontamination, jaccard_join, personal_data, toxicity
from ledgerflow.session import checkpoint_root, stored
from ledgerflow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones.

    The ids are stored first: their size is then known, and Spark broadcasts
    them where they are few instead of moving the texts.
    """
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose toxicity score reaches one half."""
    checkpoint_root(spark)
    examples = toxicity.labelled_examples(docs, read_table(spark, tables_dir, "labels"), "toxic")
    return without(docs, toxicity.score_toxicity(docs.select("doc_id", "text"), examples).filter("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of every group of near copies."""
    return without(docs, jaccard_join.similar_documents(docs).filter("class_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that give away items of the benchmark."""
    return without(docs, decontamination.benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind in brackets."""
    found = personal_data.personal_data(docs)
    return found.withColumn("text", personal_data.masked(F.col("text"), F.col("found"))).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts with the multilingual byte-level vocabulary named by TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs, ranks)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
