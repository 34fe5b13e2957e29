"""Counts the tokens of every document in flat token files that have no index.

A file is a run of little-endian token ids in which an end-of-document id closes
each document. Files are read in blocks, so one large file keeps many tasks
busy. Every block finds its separators with one vectorised comparison; a prefix
scan over the blocks then carries the last separator and the number of closed
documents across their borders.

Tokens after the last separator count as a document of their own. Two
separators in a row close an empty document. Empty files have no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4 << 20


def token_counts(spark: SparkSession, paths: list[str], end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, ordinal, n_tokens) for every document of the token files, by its 0-based place in its file.

    ``width`` is the number of bytes of a token id, 2 or 4. Separators are not counted.
    """
    step = block_tokens * width
    files = spark.read.format("binaryFile").load(paths).select("path", "length").filter("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("begin"))
    blocks = blocks.repartition(F.col("path"), F.col("begin"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, begin in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(step, length - begin), begin), f"<u{width}")
                ends = begin // width + np.flatnonzero(ids == end_id)
                if begin + step >= length and ids[-1] != end_id:
                    ends = np.append(ends, length // width)  # the file's end closes the last document
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([begin]), pa.array([ends], pa.list_(pa.int64()))], names=["path", "begin", "ends"])

    scanned = blocks.mapInArrow(scan, "path string, begin long, ends array<long>")
    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select(
        "path",
        "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("closed"),
    )
    documents = carried.select("path", "closed", F.posexplode(F.zip_with("ends", F.concat(F.array("last"), "ends"), lambda end, last: end - last - 1)).alias("i", "n_tokens"))
    return documents.filter("n_tokens is not null").select("path", (F.col("closed") + F.col("i")).alias("ordinal"), "n_tokens")
