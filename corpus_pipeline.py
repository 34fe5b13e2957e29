"""Cleans a corpus of documents in stages and encodes what remains.

Every stage is a function of (spark, docs, tables_dir) that works on all
documents the stage before it kept. :func:`run` writes each stage's result as
Parquet under the session's checkpoint folder and hands what it reads back to
the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import stages
from ledgerflow.session import stored
from ledgerflow.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_copies),
    ("decontamination", stages.drop_benchmark_leaks),
    ("personal_data", stages.mask_personal_data),
    ("encoding", stages.encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded documents that pass every stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace("_", "-"))
    return docs
