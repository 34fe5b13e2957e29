"""Bookings that later downloads no longer show, and bookings that go when export files are withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import merge as M
from ledgerflow.sinks.ledger_versions import in_ranges

A = S.ACCOUNT
SHOWN_COLUMNS = [*A, "booking_date", "counterparty", "purpose", "debit", "credit", "batch_seq", "line_no"]


def vanished(ledger: DataFrame, downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bookings of a ledger without repeats that at least one later download of their day lacks.

    A download covers a booking of its account when it was exported after the
    booking's source and its window holds the booking day. ``covering_files``
    is counted by sweeping the files and the bookings of each account's day
    from the latest export to the earliest, so that no booking is paired with
    the files that lack it; the files that do show it are counted by an
    equi-join, and the rest lack it.
    """
    files = catalog.filter((F.col("kind") == C.KIND_DOWNLOAD) & F.col("header_ok") & (F.col("window_start") <= F.col("window_end")))
    days = files.select(*A, F.explode(F.sequence("window_start", "window_end")).alias("booking_date"), F.col("export_stamp").alias("batch_seq"))
    # one row an account: the days themselves are many more than Spark expects of the file list, too many to broadcast
    spans = files.groupBy(*A).agg(F.min("window_start").alias("_from"), F.max("window_end").alias("_to"))
    covered = ledger.join(spans, A).filter(F.col("booking_date").between(F.col("_from"), F.col("_to"))).drop("_from", "_to")
    sweep = Window.partitionBy(*A, "booking_date").orderBy(F.desc("batch_seq"), "is_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        covered.withColumn("is_file", F.lit(0))
        .unionByName(days.withColumn("is_file", F.lit(1)), allowMissingColumns=True)
        .withColumn("covering_files", F.sum("is_file").over(sweep))
        .filter((F.col("is_file") == 0) & (F.col("covering_files") > 0))
    )
    windows = files.select("file_name", "window_start", "window_end")
    shown = downloads.join(windows, "file_name").filter(F.col("booking_date").between(F.col("window_start"), F.col("window_end")))
    # the downloads of one account that show one booking
    showing = shown.groupBy(*M.SAME_BOOKING).agg(F.collect_set(F.struct(F.col("batch_seq").alias("stamp"), "file_name")).alias("showing"))
    later = F.size(F.filter("showing", lambda f: f["stamp"] > F.col("batch_seq")))
    lacking = F.col("covering_files") - F.when(F.col("showing").isNull(), 0).otherwise(later)
    return M.key_join(swept, showing, M.SAME_BOOKING, "left").withColumn("lacking_files", lacking).filter("lacking_files > 0").select(*SHOWN_COLUMNS, "covering_files", "lacking_files")


# ---------------------------------------------------------------- withdrawn files

# What is left of a booking besides its key, in the order in which copies win a merge.
COPY = ["rank", *S.ORDERING, *[c for c in S.ORDER_TIE_BREAK if c not in M.SAME_BOOKING]]


def survivors_without(ledger: DataFrame, files: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """For every booking the copy that a merge keeps (``old``), and the one it keeps without the withdrawn files (``new``).

    Stored rows belong to a withdrawn download when account and export stamp
    agree. Both copies come from one aggregation within ranges of account and
    day, in which the rows can be written as ledger versions without moving again.
    """
    names = withdrawn.select("file_name", F.lit(True).alias("file_gone"))
    stamps = withdrawn.filter(F.col("kind") == C.KIND_DOWNLOAD).select(*A, F.col("export_stamp").alias("batch_seq"), F.lit(True).alias("stamp_gone")).distinct()
    rows = M.append_files(ledger, files).join(names, "file_name", "left")
    rows = M.key_join(rows, stamps, [*A, "batch_seq"], "left")
    stored = F.col("origin") == S.ORIGIN_LEDGER
    gone = F.coalesce(F.when(stored, F.col("stamp_gone")).otherwise(F.col("file_gone")), F.lit(False))
    copy = F.struct(M.origin_rank().alias("rank"), *COPY[1:])
    rows = in_ranges(rows.select(*M.SAME_BOOKING, copy.alias("copy"), gone.alias("gone")))
    return rows.groupBy("accounts", *M.SAME_BOOKING).agg(F.min("copy").alias("old"), F.min(F.when(~F.col("gone"), F.col("copy"))).alias("new")).drop("accounts")


def ledger_columns(side: str) -> list[Column]:
    """The ledger columns of one side of :func:`survivors_without`."""
    return [F.col(c) if c in M.SAME_BOOKING else F.col(f"{side}.{c}").alias(c) for c in S.LEDGER_COLUMNS]


def withdrawal_report(survivors: DataFrame) -> DataFrame:
    """The bookings that a withdrawal removes or replaces by another copy."""
    kept = F.struct(*[F.col(f"old.{c}") for c in COPY[1:]]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in COPY[1:]]))
    removed = F.col("new").isNull()
    return survivors.filter(removed | ~kept).select(
        *[F.col(c) for c in SHOWN_COLUMNS if c in M.SAME_BOOKING],
        F.col("old.batch_seq").alias("batch_seq"),
        F.col("old.line_no").alias("line_no"),
        F.when(removed, "removed").otherwise("replaced").alias("outcome"),
        F.col("new.batch_seq").alias("new_batch_seq"),
        F.col("new.line_no").alias("new_line_no"),
    )
