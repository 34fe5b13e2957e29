"""The corpus pipeline over a small table set with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_keeps_the_columns_and_the_last_encodes(spark):
    result = corpus_pipeline.run(spark, data_dir("odd"))
    documents = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    assert set(documents.columns) - {"text"} <= set(result.columns)
    assert 0.5 * documents.count() < result.count() < documents.count()
    assert result.filter("n_tokens is null").count() == 0
