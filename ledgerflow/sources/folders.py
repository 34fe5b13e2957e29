"""Reading the files of a folder as a bank's customer saves them: text exports and rule files.

Exports are Latin-1 text. Large files are read by several tasks, each a stretch
of the file; a line's number is its place in its stretch plus the lines of all
stretches before, so no file has to pass through one task to be numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import columns as C

EXPORT_FILES = "*.csv"
RULE_FILES = "rules_*.json"


def scan_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every export file of a folder, in the stretches in which tasks read them.

    Columns: file_name, stretch (where it starts in the file), place (rising
    within the stretch) and line, without its line feed. ``place`` depends on
    how the files are dealt to tasks: store the rows before numbering them.
    """
    lines = spark.read.option("lineSep", "\n").text(folder, pathGlobFilter=EXPORT_FILES)
    return lines.select(
        C.restored_path("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("stretch"),
        F.monotonically_increasing_id().alias("place"),
        F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
    )


def number_lines(scanned: DataFrame) -> DataFrame:
    """Stored rows of :func:`scan_export_lines` as (file_name, line_no, line), lines counted from 1."""
    stretches = scanned.groupBy("file_name", "stretch").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("file_name", "stretch", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("start"))
    return scanned.join(starts, ["file_name", "stretch"]).select("file_name", (F.col("place") + F.col("start")).alias("line_no"), "line")


def read_rule_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule file of a folder whole: file_name, saved_at (its last change) and content."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=RULE_FILES)
    return files.select(C.restored_path("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("saved_at"), F.col("value").alias("content"))
