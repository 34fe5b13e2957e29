"""Deals documents into contiguous shards of nearly equal size in bytes.

Documents are ordered by a hash of their text and numbered and summed globally:
totals of small units of neighbouring documents are turned into prefix sums,
and only then are documents placed inside their unit. Shards are cut at equal
targets of the running size. Copies of a text are neighbours and cut in runs of
at most a hundredth of a shard, so copies stay together unless they alone
outweigh that.

Null texts weigh only their separator. Repeated rows take slots of their own.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

# Units are at most this many salts of one text's copies, so that a text with a
# large share of all rows is numbered by many tasks.
SALTS = 256
SECTIONS = 4096


def shards(docs: DataFrame, count: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 length plus one separator; ``slot`` numbers
    the documents of a shard from 0 without gaps.
    """
    raw = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw.cast("binary")).alias("text_crc32"), F.xxhash64(raw).alias("key"))
    rows = rows.withColumn("section", F.shiftrightunsigned("key", 52).cast("int")).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    rows = stored(rows, "document-sizes")

    unit = ["section", "key", "salt"]
    units = stored(rows.groupBy(*unit).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")), "units")
    sections = units.groupBy("section").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))  # at most SECTIONS rows
    before = Window.orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = sections.select("section", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n"), F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    target = max(1.0, total / count)

    inside = Window.partitionBy("section").orderBy("key", "salt").rowsBetween(Window.unboundedPreceding, -1)
    placed = units.join(F.broadcast(sections), "section").select(
        *unit,
        (F.col("_n") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("first_row"),
        (F.col("_bytes") + F.coalesce(F.sum("bytes").over(inside), F.lit(0))).alias("first_byte"),
    )
    copies = Window.partitionBy("section", "key")
    placed = placed.withColumn("text_byte", F.min("first_byte").over(copies))

    nth = F.row_number().over(Window.partitionBy(*unit).orderBy("doc_id")) - 1
    dealt = rows.withColumn("nth", nth).join(placed, unit)
    run = max(1.0, target / 100)
    offset = F.col("first_byte") + F.col("nth") * F.col("size") - F.col("text_byte")
    begins = F.col("text_byte") + F.floor(offset / run) * run
    dealt = dealt.select("doc_id", "size", "text_crc32", F.least(F.lit(count - 1), F.floor(begins / target)).cast("int").alias("shard"), (F.col("first_row") + F.col("nth")).alias("row"))
    dealt = stored(dealt, "dealt")
    firsts = dealt.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return dealt.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
