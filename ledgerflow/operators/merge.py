"""Folding exported bookings into the stored ledger.

Two rows are the *same booking* when they share the account key and the 11
booking-key columns (booking and value date, type, counterparty, purpose, IBAN,
BIC, creditor id, debit, credit, currency), nulls comparing equal and text
compared exactly. Of each such group one row survives, the first in this order:
stored ledger rows, then full-history file rows, then download rows (by export
stamp), each by ``batch_seq`` and ``line_no``.

Grouping runs on the 14 key columns. Survivor selection uses
``row_number() = 1``, which Spark plans with a partial group limit before the
shuffle, so even a group holding a large share of all rows is reduced to one
row per input partition before it moves. Rows that come in ranges of account
and day are not moved again; all copies of a booking then meet in one task,
which drops them as it reads them. Counting and flagging work with
partial (map-side) aggregation and equi-joins on the key; nothing collects a
group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S

SAME_BOOKING = S.ACCOUNT + S.BOOKING_KEY
APPENDED_COLUMNS = S.LEDGER_COLUMNS + ["origin", "file_name"]
# A task sorts about so many bookings at most where their number is known.
BOOKINGS_PER_TASK = 1_000_000


def origin_rank(origin: str | Column = "origin") -> Column:
    c = F.col(origin) if isinstance(origin, str) else origin
    return (
        F.when(c == S.ORIGIN_LEDGER, F.lit(0))
        .when(c == S.ORIGIN_HISTORY, F.lit(1))
        .when(c == S.ORIGIN_DOWNLOAD, F.lit(2))
    )


# Columns outside the booking key that can still differ between rows tied on
# origin, batch_seq and line_no; they break such ties so that the survivor is
# the same on every run (rows equal in all of them are exact repeats).
TIE_BREAK = S.ORDER_TIE_BREAK


def stored_order() -> list[Column]:
    """Order of rows within one source: batch_seq, line_no, then the tie-break columns."""
    return [F.col("batch_seq").asc(), F.col("line_no").asc()] + [F.col(c).asc_nulls_first() for c in TIE_BREAK]


def survivor_order() -> list[Column]:
    return [origin_rank().asc()] + stored_order()


def with_row_id(ledger: DataFrame) -> DataFrame:
    """Stored rows with ``row_id``: their file and position in the Parquet table.

    Exact repeats of the ledger are otherwise indistinguishable; the physical
    position makes every stored row identifiable and is stable on re-reads.
    """
    return ledger.select(
        *S.LEDGER_COLUMNS,
        F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")).alias("row_id"),
    )


def append_bookings(ledger: DataFrame | None, history: DataFrame | None, downloads: DataFrame | None) -> DataFrame:
    """Stack stored rows, history-file bookings and download bookings.

    Adds ``origin`` (ledger, history, download) and ``file_name`` (null for
    stored rows). Columns are aligned by name and must match exactly; nothing
    is dropped or changed.
    """
    parts = []
    if ledger is not None:
        parts.append(
            ledger.select(*S.LEDGER_COLUMNS, F.lit(S.ORIGIN_LEDGER).alias("origin"), F.lit(None).cast("string").alias("file_name"))
        )
    if history is not None:
        parts.append(
            history.select(
                *S.ACCOUNT, *S.FIELDS, F.lit(0).cast("bigint").alias("batch_seq"), "line_no",
                F.lit(S.ORIGIN_HISTORY).alias("origin"), "file_name",
            )
        )
    if downloads is not None:
        parts.append(
            downloads.select(*S.LEDGER_COLUMNS, F.lit(S.ORIGIN_DOWNLOAD).alias("origin"), "file_name")
        )
    return reduce(lambda a, b: a.unionByName(b), parts).select(*APPENDED_COLUMNS)


def append_files(ledger: DataFrame | None, files: DataFrame) -> DataFrame:
    """Stack stored rows with file bookings that already carry their origin.

    ``files`` has the 23 ledger columns plus ``origin`` and ``file_name`` (see
    :func:`ledgerflow.sources.statements.file_bookings`), so the parsed lines
    are read once for both file kinds.
    """
    parts = [files.select(*APPENDED_COLUMNS)]
    if ledger is not None:
        parts.insert(
            0,
            ledger.select(*S.LEDGER_COLUMNS, F.lit(S.ORIGIN_LEDGER).alias("origin"), F.lit(None).cast("string").alias("file_name")),
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def dealt(rows: DataFrame, by: list[str], number: int = 0) -> DataFrame:
    """Rows in ranges of ``by``, in more of them than the session's shuffles have where ``number`` rows call for it.

    The memory of a task then stays the same however large the table is.
    """
    ranges = number // BOOKINGS_PER_TASK
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(ranges, *by) if ranges > usual else rows.repartitionByRange(*by)


def deduplicate(df: DataFrame, keys: list[str] = SAME_BOOKING, order: list[Column] | None = None) -> DataFrame:
    """Keep the first row of each group of equal ``keys`` (nulls equal)."""
    if order is None:
        order = stored_order()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def consolidate(appended: DataFrame) -> DataFrame:
    """The new ledger: the survivor of every booking group, 23 columns."""
    return deduplicate(appended, SAME_BOOKING, survivor_order()).select(*S.LEDGER_COLUMNS)


def key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on null-safe equality of ``keys``; the right side's key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def booking_digest() -> Column:
    """A short key that tells bookings of one account apart: the digest of their key columns, nulls left out by name."""
    return F.unhex(F.md5(F.to_json(F.struct(*S.BOOKING_KEY))))


def merge_audit(appended: DataFrame, written: DataFrame | None = None) -> DataFrame:
    """Per account: rows in by origin, rows kept and dropped, new rows, and a check.

    One pass over the appended rows: they are aggregated per booking group,
    known by its digest (map-side combined, so a group holding many rows shrinks before the
    shuffle) into its counts by origin and its best origin, and the groups
    are then rolled up per account. kept_rows counts the account's rows in the
    written ledger (without one: the groups, of which each leaves one row);
    the check fails where they are not as many as the groups. new_rows are the
    groups whose survivor came from a file.
    """
    groups = appended.groupBy(*S.ACCOUNT, booking_digest().alias("_booking")).agg(
        F.min(origin_rank()).alias("_best"),
        F.count_if(F.col("origin") == S.ORIGIN_LEDGER).alias("_l"),
        F.count_if(F.col("origin") == S.ORIGIN_HISTORY).alias("_h"),
        F.count_if(F.col("origin") == S.ORIGIN_DOWNLOAD).alias("_d"),
        F.count(F.lit(1)).alias("_n"),
    )
    out = groups.groupBy(*S.ACCOUNT).agg(
        F.sum("_l").alias("ledger_rows"),
        F.sum("_h").alias("history_rows"),
        F.sum("_d").alias("download_rows"),
        F.sum("_n").alias("_appended"),
        F.count(F.lit(1)).alias("_groups"),
        F.count_if(F.col("_best") > 0).alias("new_rows"),
    )
    if written is None:
        out = out.withColumn("kept_rows", F.col("_groups"))
    else:
        kept = written.groupBy(*S.ACCOUNT).agg(F.count(F.lit(1)).alias("_kept"))
        counts = ["ledger_rows", "history_rows", "download_rows", "_appended", "_groups", "new_rows"]
        # an account that only one side has is reported too, and fails the check
        out = out.withColumn("_kept", F.lit(0)).unionByName(kept, allowMissingColumns=True).groupBy(*S.ACCOUNT)
        out = out.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.sum("_kept").alias("kept_rows"))
    out = out.withColumn("union_rows", F.col("ledger_rows") + F.col("history_rows") + F.col("download_rows"))
    out = out.withColumn("dropped_rows", F.col("union_rows") - F.col("kept_rows"))
    ok = (
        (F.col("union_rows") == F.col("_appended"))
        & (F.col("kept_rows") == F.col("_groups"))
        & (F.col("kept_rows") <= F.col("union_rows"))
        & (F.col("new_rows") <= F.col("kept_rows"))
        & (F.col("kept_rows") >= F.when(F.col("union_rows") > 0, F.lit(1)).otherwise(F.lit(0)))
    )
    return out.select(
        *S.ACCOUNT,
        *[F.col(c).cast("bigint").alias(c) for c in ["ledger_rows", "history_rows", "download_rows", "union_rows", "kept_rows", "dropped_rows", "new_rows"]],
        ok.alias("ok"),
    )


def _identified(appended_with_ids: DataFrame) -> DataFrame:
    return appended_with_ids.withColumn(
        "_row_key",
        F.coalesce(F.col("row_id"), F.concat_ws("#", F.col("file_name"), F.col("line_no").cast("string"))),
    )


def dropped_bookings(appended_with_ids: DataFrame) -> DataFrame:
    """Every appended row that is not its group's survivor, beside the survivor.

    Input: appended rows with ``row_id`` for stored rows (see
    :func:`with_row_id`). Each group is sorted once in a total order (origin,
    batch_seq, line_no, row identity), and its first row is set beside the
    others, so the rows move once.
    """
    rows = _identified(appended_with_ids)
    group = Window.partitionBy(*SAME_BOOKING).orderBy(*survivor_order(), F.col("_row_key").asc())
    copy = F.struct("origin", "batch_seq", "line_no", "customer_ref", "_row_key")
    first = F.first(copy).over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("_survivor", first).filter(F.col("_row_key") != F.col("_survivor._row_key")).select(
        *S.ACCOUNT,
        "booking_date",
        "origin",
        "file_name",
        "batch_seq",
        "line_no",
        "customer_ref",
        *[F.col(f"_survivor.{c}").alias(f"survivor_{c}") for c in ("origin", "batch_seq", "line_no", "customer_ref")],
    )


def overlap_status(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Status of every accepted download booking against what came before it.

    ``files`` are the accepted file bookings with ``origin`` (see
    :func:`ledgerflow.sources.statements.file_bookings`). status is the first
    that applies of ``ledger`` (already stored), ``earlier_file`` (in a
    history file or an earlier download of the account), ``repeat`` (on an
    earlier line of the same file) and ``new``.
    """
    downloads = files.filter(F.col("origin") == S.ORIGIN_DOWNLOAD).drop("origin")
    file_rows = files.select(*SAME_BOOKING, "batch_seq")
    seen = (
        ledger.select(*SAME_BOOKING, F.lit(True).alias("_stored"), F.lit(None).cast("bigint").alias("batch_seq"))
        .unionByName(file_rows.select(*SAME_BOOKING, F.lit(False).alias("_stored"), "batch_seq"))
        .groupBy(*SAME_BOOKING)
        .agg(F.max("_stored").alias("_stored"), F.min("batch_seq").alias("_first_batch"))
    )
    first_line = downloads.groupBy(*SAME_BOOKING, "file_name").agg(F.min("line_no").alias("_first_line"))
    d = key_join(downloads, seen, SAME_BOOKING, "left")
    d = key_join(d, first_line, SAME_BOOKING + ["file_name"], "left")
    status = (
        F.when(F.col("_stored"), F.lit("ledger"))
        .when(F.col("_first_batch") < F.col("batch_seq"), F.lit("earlier_file"))
        .when(F.col("_first_line") < F.col("line_no"), F.lit("repeat"))
        .otherwise(F.lit("new"))
    )
    return d.select(*downloads.columns, status.alias("status"))


def overlap_report(ledger: DataFrame, files: DataFrame, accepted_downloads: DataFrame) -> DataFrame:
    """Per accepted download: rows and the count of each overlap status."""
    st = overlap_status(ledger, files)
    counts = st.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "ledger").alias("in_ledger"),
        F.count_if(F.col("status") == "earlier_file").alias("in_earlier_file"),
        F.count_if(F.col("status") == "repeat").alias("repeats"),
        F.count_if(F.col("status") == "new").alias("new_rows"),
    )
    out = accepted_downloads.join(counts, "file_name", "left")
    return out.select(
        "file_name",
        *S.ACCOUNT,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "in_ledger", "in_earlier_file", "repeats", "new_rows"]],
    )


def twin_groups(rows: DataFrame, source: Column) -> DataFrame:
    """Booking groups that one source holds more than once."""
    return (
        rows.select(source.alias("source"), *SAME_BOOKING, "customer_ref")
        .groupBy("source", *SAME_BOOKING)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("customer_ref").alias("distinct_refs"))
        .filter(F.col("copies") >= 2)
        .select(
            "source", *S.ACCOUNT, "booking_date", "counterparty", "purpose", "debit", "credit",
            F.col("copies").cast("bigint"), F.col("distinct_refs").cast("bigint"),
        )
    )


def possible_twins(ledger: DataFrame, file_bookings: DataFrame) -> DataFrame:
    """Groups repeated within the ledger or within one accepted file."""
    return twin_groups(ledger, F.lit(S.ORIGIN_LEDGER)).unionByName(twin_groups(file_bookings, F.col("file_name")))
