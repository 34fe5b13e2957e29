"""The corpus operators applied to the stored tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, decontamination, html_text, jaccard_join, paragraph_dedup, repeated_passages, sentence_pieces, sharding, toxicity, vector_search, whitening
from ledgerflow.llm import personal_data as personal_data_in
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no label is learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples, learnt from four fifths of the labels."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.labelled_examples(docs, labels, "toxic"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by the multilingual byte-level vocabulary and decoded again, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies and number of similar documents, for every document."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that give away benchmark items, with the items."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = personal_data_in.personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda m: m["kind"] != "context")
    return found.select("doc_id", *map(number, personal_data_in.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    dealt = sharding.shards(read_table(spark, tables_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs and passages that occur more than once in the documents, with the first occurrence of each.

    ``place`` (inclusive) and ``until`` (exclusive) count lines for the kind
    ``paragraph`` and words for the kind ``passage``.
    """
    docs = read_table(spark, tables_dir, "documents")
    lines = paragraph_dedup.repeated_paragraphs(docs).withColumns({"kind": F.lit("paragraph"), "until": F.col("place") + 1})
    return lines.unionByName(repeated_passages.repeated_passages(docs).withColumn("kind", F.lit("passage")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    checkpoint_root(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.top_matches(vectors, vectors.filter("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into sentence pieces, with begin and end, and decoded again, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentence_pieces.decode(sentence_pieces.encode(docs, model), model).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight components of greatest variance of every embedding, uncorrelated and of unit variance."""
    whitened = whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), scale=1024, most=8)
    return whitened.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("one.whitened").alias("whitened"),
        F.col("one.explained").alias("explained"),
        "identity_error",
    )
