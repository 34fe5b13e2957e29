"""A second reading of what the strict reading of export files refuses.

Two faults leave bookings readable. A file whose header lacks a column, or has
one too many, still names the column of each field. A booking whose quoted text
was broken over several lines is whole again when these are joined.

Lines are joined from one with an odd number of quotes through the next such
line, when the result is a booking and no line in between is one by itself. Only
lines that are no bookings are numbered and moved for this; a joined booking
is held by one task, as any booking is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import merge as M
from ledgerflow.sources import statements as ST

# Running sums are taken within spans of so many neighbouring line numbers.
SPAN = 1 << 16
FILE_COLUMNS = ["file_name", "kind", *S.ACCOUNT, "batch_seq"]


def header_layouts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Where each known file's header puts the documented columns.

    Adds to the catalog: ``places`` (the field of each documented column,
    counted from 1, the first where a name is repeated, 0 where it is missing),
    ``width`` (the header's number of fields) and ``lacks`` (the missing columns).
    """
    known = catalog.filter(F.col("kind") != C.KIND_UNKNOWN)
    headers = lines.filter(F.col("line_no").isin(ST.HISTORY_HEADER_LINE, ST.DOWNLOAD_HEADER_LINE))
    headers = headers.select("file_name", F.col("line_no").alias("header_line_no"), C.split_fields(C.strip_cr("line")).alias("names"))
    names = F.coalesce("names", F.array().cast("array<string>"))
    placed = known.join(headers, ["file_name", "header_line_no"], "left").select(
        *known.columns, F.array(*[F.array_position(names, name) for name in S.HEADER_NAMES]).alias("places"), F.size(names).alias("width")
    )
    missing = F.array(*[F.when(F.get("places", F.lit(i)) == 0, F.lit(name)) for i, name in enumerate(S.FIELDS)])
    return placed.withColumn("lacks", F.array_compact(missing))


def _converted(rows: DataFrame, text: Column) -> DataFrame:
    """Booking fields read from ``text`` by each file's own header."""
    fields = C.split_fields(text)
    split = rows.withColumns({"fields_ok": text.rlike(C.LINE_PATTERN) & (F.size(fields) == F.col("width")), "_fields": fields, "header_ok": F.lit(True)})
    split = split.withColumn("raw", F.transform("places", lambda place: F.get("_fields", place.cast("int") - 1)))
    return ST.convert_fields(split.drop("_fields")).drop("header_ok")


def reread_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every line of a refused file, and every line of the others that is no booking, read by the file's own header.

    ``reason`` is null for bookings, which only refused files have here. Empty
    lines are kept, since a broken text may hold them.
    """
    rows = ST.line_roles(lines, layouts).filter(F.col("role") != ST.ROLE_FRAMING)
    rows = rows.select(*FILE_COLUMNS[:-1], F.col("export_stamp").alias("batch_seq"), "line_no", "line", "places", "width", "lacks", F.col("header_ok").alias("accepted_file"))
    return _converted(rows, C.strip_cr("line")).filter(~F.col("accepted_file") | F.col("reason").isNotNull())


def running_sum(rows: DataFrame, keys: list[str], order: str, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over a group's rows up to each, in the order of a whole number that is unique in the group.

    Spans of neighbouring numbers are summed first, so no task sorts a whole group.
    """
    spans = rows.withColumn("_span", F.floor(F.col(order) / SPAN))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.groupBy(*keys, "_span").agg(F.sum(value).alias("_sum")).select(*keys, "_span", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_span").orderBy(order)
    summed = spans.withColumn(name, F.sum(value).over(inside)).join(before, [*keys, "_span"])
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_span", "_before")


def joined_lines(reread: DataFrame) -> DataFrame:
    """Bookings that become readable when broken lines are joined; candidates that share a line are all listed.

    ``reread`` must be stored. Adds ``pair`` (the number of the first line among
    the file's lines with an odd number of quotes) and ``last_line_no``.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    failed = reread.filter(F.col("reason").isNotNull()).select(*FILE_COLUMNS, "line_no", C.strip_cr("line").alias("text"), (quotes % 2).alias("odd"))
    numbered = running_sum(failed, ["file_name"], "line_no", F.col("odd"), "pair")
    # a line with an odd number of quotes ends one stretch and begins the next
    shared = F.when(F.col("odd") == 1, F.array(F.col("pair") - 1, F.col("pair"))).otherwise(F.array("pair"))
    members = numbered.withColumn("pair", F.explode(shared)).filter("pair > 0")
    whole = members.groupBy("file_name", "pair").agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("last_line_no"), F.count(F.lit(1)).alias("n"), F.sum("odd").alias("ends"))
    # with a booking in between, line numbers are missing
    whole = whole.filter((F.col("ends") == 2) & (F.col("last_line_no") - F.col("line_no") + 1 == F.col("n"))).drop("n", "ends")
    texts = members.join(whole.select("file_name", "pair"), ["file_name", "pair"]).groupBy(*FILE_COLUMNS, "pair")
    texts = texts.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda part: part["text"]), "\n").alias("line"))
    layouts = reread.select("file_name", "places", "width", "lacks").distinct()
    candidates = texts.join(whole, ["file_name", "pair"]).join(layouts, "file_name")
    return _converted(candidates, F.col("line")).filter(F.col("reason").isNull())


def first_of_overlapping(candidates: DataFrame) -> DataFrame:
    """Joined bookings as they come when a file is read from its top: none uses a line of the one before.

    Neighbouring candidates share a line, so of each row of neighbours the
    first, third, fifth ... stay. ``candidates`` must be stored.
    """
    ranked = running_sum(candidates, ["file_name"], "pair", F.lit(1), "_rank")
    row = ranked.withColumn("_row", F.col("pair") - F.col("_rank"))
    starts = row.groupBy("file_name", "_row").agg(F.min("pair").alias("_first"))
    return row.join(starts, ["file_name", "_row"]).filter((F.col("pair") - F.col("_first")) % 2 == 0).drop("_rank", "_row", "_first")


def still_rejected(reread: DataFrame, joined: DataFrame) -> DataFrame:
    """Lines that no recovered booking uses: file_name, line_no, reason and the stored line."""
    used = joined.select("file_name", F.explode(F.sequence("line_no", "last_line_no")).alias("line_no"))
    failed = reread.filter(F.col("reason").isNotNull() & (C.strip_cr("line") != ""))
    return failed.join(used, ["file_name", "line_no"], "left_anti").select("file_name", "line_no", "reason", "line")


def held_by(bookings: DataFrame, ledger: DataFrame) -> DataFrame:
    """The distinct bookings (booking key and ``lacks``) that a ledger holds, leaving out the columns that their files lack.

    A ledger row is compared once for each different set of missing columns
    among the bookings of its account and day, never with the bookings one by one.
    """
    day = [*S.ACCOUNT, "booking_date"]
    keys = bookings.select(*M.SAME_BOOKING, "lacks").distinct()
    asked = ledger.select(*M.SAME_BOOKING).join(bookings.select(*day, "lacks").distinct(), day)
    seen = asked.select(*day, "lacks", *[F.when(~F.array_contains("lacks", c), F.col(c)).alias(c) for c in M.SAME_BOOKING if c not in day])
    return M.key_join(keys, seen, [*M.SAME_BOOKING, "lacks"], "left_semi")
