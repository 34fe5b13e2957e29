"""Reading bank export files from their raw lines.

Export files land as rows of ``statement_lines`` (file_name, line_no, line).
Two kinds are told apart by the file name:

* a *download* ``<prefix>_<bbb>_<aaaaaaass>_<yyyyMMdd>_<HHmmss>.csv`` has four
  preamble lines, the header on line 5, data lines and one footer line;
* a *history* ``<prefix>_<bbb>_<aaaaaaass>_Alle.csv`` has the header on line 1
  and data lines.

A file whose header line differs from the 18 documented names is refused
whole. Every other non-empty data line becomes either a typed booking or a
rejected line with a reason; nothing is dropped silently.

All work is expressed as DataFrame operations: one aggregate per file finds
the framing (header text, last line), which is joined back to the lines (a
broadcast when the file table is small, a shuffle join otherwise), and the
fields are split and converted with JVM regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C

DOWNLOAD_HEADER_LINE = 5
HISTORY_HEADER_LINE = 1

REASON_HEADER = "header"
REASON_FIELDS = "fields"
REASON_DATE = "date"
REASON_AMOUNT = "amount"
REASON_COUNT = "count"

ROLE_FRAMING = "framing"
ROLE_DATA = "data"
ROLE_EMPTY = "empty"


def file_catalog(lines: DataFrame) -> DataFrame:
    """One row per file of the raw lines, with its framing and header check.

    Columns: file_name, kind, account key, export_stamp, exported_at,
    last_line, header_line_no, header_ok, field_count, window_start,
    window_end (the period a download claims to cover, from line 2).

    Every per-file fact is first computed per line as a fixed-width value
    (a boolean, a count, a date), so the aggregation is a hash aggregation
    with map-side combining rather than a sort over the raw lines.
    """
    n = F.col("line_no")
    text = C.strip_cr("line")
    window = text.rlike(C.WINDOW_PATTERN)
    start = C.parse_date(F.regexp_extract(text, C.WINDOW_PATTERN, 1))
    end = C.parse_date(F.regexp_extract(text, C.WINDOW_PATTERN, 2))
    fields = F.size(F.split(F.col("line"), ";", -1))
    per_file = lines.groupBy("file_name").agg(
        F.max("line_no").alias("last_line"),
        F.max(F.when(n == HISTORY_HEADER_LINE, text == F.lit(S.HEADER_LINE))).alias("_ok1"),
        F.max(F.when(n == DOWNLOAD_HEADER_LINE, text == F.lit(S.HEADER_LINE))).alias("_ok5"),
        F.max(F.when(n == HISTORY_HEADER_LINE, fields)).alias("_f1"),
        F.max(F.when(n == DOWNLOAD_HEADER_LINE, fields)).alias("_f5"),
        F.max(F.when((n == 2) & window, start)).alias("_ws"),
        F.max(F.when((n == 2) & window, end)).alias("_we"),
    )
    kind = C.file_kind("file_name")
    is_download = kind == C.KIND_DOWNLOAD
    is_history = kind == C.KIND_HISTORY
    return per_file.select(
        "file_name",
        *C.file_attributes("file_name"),
        "last_line",
        F.when(is_download, F.lit(DOWNLOAD_HEADER_LINE)).when(is_history, F.lit(HISTORY_HEADER_LINE)).alias("header_line_no"),
        F.coalesce(F.when(is_download, F.col("_ok5")).when(is_history, F.col("_ok1")), F.lit(False)).alias("header_ok"),
        F.when(is_download, F.col("_f5")).when(is_history, F.col("_f1")).cast("int").alias("field_count"),
        F.when(is_download, F.col("_ws")).alias("window_start"),
        F.when(is_download, F.col("_we")).alias("window_end"),
    )


def line_roles(lines: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """The lines of known export files with their file's attributes and role.

    role is ``framing`` (preamble, header, footer), ``empty`` (nothing left
    after dropping a trailing carriage return) or ``data``. Lines of files
    with unknown names are left out.
    """
    if catalog is None:
        catalog = file_catalog(lines)
    known = catalog.filter(F.col("kind") != C.KIND_UNKNOWN)
    joined = lines.join(known, "file_name")
    n = F.col("line_no")
    download_framing = (n <= DOWNLOAD_HEADER_LINE) | (n == F.col("last_line"))
    history_framing = n <= HISTORY_HEADER_LINE
    framing = F.when(F.col("kind") == C.KIND_DOWNLOAD, download_framing).otherwise(history_framing)
    text = C.strip_cr("line")
    return joined.select(
        "*",
        F.when(framing, F.lit(ROLE_FRAMING))
        .when(text == "", F.lit(ROLE_EMPTY))
        .otherwise(F.lit(ROLE_DATA))
        .alias("role"),
    )


def parse_data_lines(lines: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Every data line of known export files, split, converted and checked.

    One row per data line with the file attributes, ``batch_seq`` (export
    stamp, 0 for history files), the 18 typed fields, the original ``line``
    and ``reason``: null for an accepted booking, otherwise the first failing
    check (header, fields, date, amount, count).
    """
    data = line_roles(lines, catalog).filter(F.col("role") == ROLE_DATA)
    text = C.strip_cr("line")
    fields = C.split_fields(text)
    split = data.select(
        "file_name", "kind", *S.ACCOUNT, F.col("export_stamp").alias("batch_seq"), "line_no", "line", "header_ok",
        (text.rlike(C.LINE_PATTERN) & (F.size(fields) == len(S.FIELDS))).alias("fields_ok"),
        fields.alias("raw"),
    )
    return convert_fields(split).select("file_name", "kind", *S.ACCOUNT, "batch_seq", "line_no", *S.FIELDS, "line", "reason")


def convert_fields(split: DataFrame) -> DataFrame:
    """Typed booking fields and the first failing check of lines that are split already.

    ``split`` has ``raw`` (the 18 still quoted fields in documented order),
    ``fields_ok`` (whether the line had the right fields) and ``header_ok``;
    its other columns are kept.
    """
    kept = [c for c in split.columns if c not in ("raw", "fields_ok")]
    raw = {name: C.unquote(F.get(F.col("raw"), i)) for i, name in enumerate(S.FIELDS)}
    typed = {}
    for name in S.FIELDS:
        if name in S.DATE_FIELDS:
            typed[name] = C.parse_date(raw[name])
        elif name in S.AMOUNT_FIELDS:
            typed[name] = C.parse_amount(raw[name])
        elif name in S.COUNT_FIELDS:
            typed[name] = C.parse_count(raw[name])
        else:
            typed[name] = raw[name]
    checked = [name for name in S.AMOUNT_FIELDS + S.COUNT_FIELDS]
    parsed = F.struct(
        F.col("fields_ok").alias("_fields_ok"),
        *[typed[name].alias(name) for name in S.FIELDS],
        *[raw[name].isNotNull().alias(f"_has_{name}") for name in checked],
    )
    # The one-row generator is a boundary for the optimizer: filters on the
    # parse result (such as "accepted lines only") stay above it instead of
    # being pushed down with every field expression copied into them.
    converted = split.select(*kept, F.inline(F.array(parsed)))

    def bad(names: list[str]):
        out = F.lit(False)
        for name in names:
            out = out | (F.col(f"_has_{name}") & F.col(name).isNull())
        return out

    reason = (
        F.when(~F.col("header_ok"), F.lit(REASON_HEADER))
        .when(~F.col("_fields_ok"), F.lit(REASON_FIELDS))
        .when(F.col("booking_date").isNull() | F.col("value_date").isNull(), F.lit(REASON_DATE))
        .when(bad(S.AMOUNT_FIELDS), F.lit(REASON_AMOUNT))
        .when(bad(S.COUNT_FIELDS), F.lit(REASON_COUNT))
    )
    return converted.select(*kept, *S.FIELDS, reason.alias("reason"))


BOOKING_FILE_COLUMNS = S.ACCOUNT + ["file_name", "batch_seq", "line_no"] + S.FIELDS


def accepted_bookings(parsed: DataFrame, kind: str | None = None) -> DataFrame:
    """Accepted bookings of parsed lines, optionally of one file kind."""
    ok = parsed.filter(F.col("reason").isNull())
    if kind is not None:
        ok = ok.filter(F.col("kind") == kind)
    return ok.select(*BOOKING_FILE_COLUMNS)


def file_bookings(parsed: DataFrame) -> DataFrame:
    """Accepted bookings of both file kinds in one pass, marked with their origin.

    origin is ``history`` or ``download``; batch_seq is 0 for history files
    and the export stamp for downloads.
    """
    ok = parsed.filter(F.col("reason").isNull())
    origin = F.when(F.col("kind") == C.KIND_HISTORY, F.lit(S.ORIGIN_HISTORY)).otherwise(F.lit(S.ORIGIN_DOWNLOAD))
    return ok.select(*S.ACCOUNT, *S.FIELDS, "batch_seq", "line_no", origin.alias("origin"), "file_name")


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected data lines: file_name, line_no, reason and the stored line."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def read_downloads(lines: DataFrame) -> DataFrame:
    """Typed bookings of every accepted line of every download export."""
    return accepted_bookings(parse_data_lines(lines), C.KIND_DOWNLOAD)


def read_histories(lines: DataFrame) -> DataFrame:
    """Typed bookings of every accepted line of every full-history export."""
    return accepted_bookings(parse_data_lines(lines), C.KIND_HISTORY)


def header_report(lines: DataFrame) -> DataFrame:
    """Kind and header check of every file, with its count of data lines.

    data_lines counts the lines after the header, without the footer of a
    download and without lines that are empty after dropping a trailing
    carriage return.
    """
    catalog = file_catalog(lines)
    counts = (
        line_roles(lines, catalog)
        .filter(F.col("role") == ROLE_DATA)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_data"))
    )
    return catalog.join(counts, "file_name", "left").select(
        "file_name",
        "kind",
        "header_ok",
        "field_count",
        F.when(F.col("kind") != C.KIND_UNKNOWN, F.coalesce(F.col("_data"), F.lit(0)))
        .cast("bigint")
        .alias("data_lines"),
    )


def attribute_files(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Account, kind and export time of every known export file name.

    Names come from both the raw lines and the arrival log; first_received_at
    is the earliest logged arrival and has_lines tells whether lines exist.
    """
    line_names = lines.select("file_name").distinct().select("file_name", F.lit(True).alias("_has"))
    logged = arrivals.groupBy("file_name").agg(F.min("received_at").alias("first_received_at"))
    names = line_names.join(logged, "file_name", "full_outer")
    return names.select(
        "file_name",
        *C.file_attributes("file_name"),
        "first_received_at",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_lines"),
    ).filter(F.col("kind") != C.KIND_UNKNOWN)
