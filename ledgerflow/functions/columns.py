"""Column expressions used across the ledger jobs.

Everything here builds JVM-side Spark expressions (no Python per row), so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import schema as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- derived columns


def direction(debit: str | Column = "debit") -> Column:
    """`Ausgabe` (expense) when a debit is present, whatever its sign, else `Einnahme`."""
    return F.when(col(debit).isNotNull(), F.lit(S.EXPENSE)).otherwise(F.lit(S.INCOME))


def match_text(
    parts: tuple[str, ...] = ("booking_type", "counterparty", "purpose"),
    null_text: str = S.NULL_TEXT,
    separator: str = S.MATCH_SEPARATOR,
) -> Column:
    """The text that rule keywords are searched in: the parts joined by `` | ``.

    A missing part is written as ``nan``; nothing is trimmed or recased.
    """
    return F.concat_ws(separator, *[F.coalesce(col(p), F.lit(null_text)) for p in parts])


def year_month(date: str | Column = "booking_date") -> Column:
    """Month bucket `yyyy/MM` of a date."""
    return F.date_format(col(date), "yyyy/MM")


def amount(debit: str | Column = "debit", credit: str | Column = "credit") -> Column:
    """Signed amount: the debit when present (already negative), else the credit."""
    return F.coalesce(col(debit), col(credit))


def zero_if_null(c: Column, dtype: str = "decimal(28,2)") -> Column:
    """A sum that is 0.00 instead of null when no value was summed."""
    return F.coalesce(c, F.lit(0).cast(dtype)).cast(dtype)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of non-null values, 0.00 when there are none."""
    return zero_if_null(F.sum(col(c)))


def with_derived_columns(df, prefix: str = ""):
    """Add direction, match_text, year_month and amount to bookings."""
    return df.select(
        "*",
        direction().alias(prefix + "direction"),
        match_text().alias(prefix + "match_text"),
        year_month().alias(prefix + "year_month"),
        amount().alias(prefix + "amount"),
    )


# ---------------------------------------------------------------- file names

# Export file names: `<prefix>_<bbb>_<aaaaaaass>_<yyyyMMdd>_<HHmmss>.csv` for a
# download and `<prefix>_<bbb>_<aaaaaaass>_Alle.csv` for a full history.
DOWNLOAD_NAME = r"\A(?:.*/)?([^_/]+)_(\d{3})_(\d{7})(\d{2})_(\d{8})_(\d{6})\.csv\z"
HISTORY_NAME = r"\A(?:.*/)?([^_/]+)_(\d{3})_(\d{7})(\d{2})_Alle\.csv\z"

KIND_DOWNLOAD = "download"
KIND_HISTORY = "history"
KIND_UNKNOWN = "unknown"


def restored_path(path: str | Column) -> Column:
    """A path or name from Spark's file metadata, with blanks and other escaped characters restored."""
    return F.url_decode(F.replace(col(path), F.lit("+"), F.lit("%2B")))


def file_kind(name: str | Column = "file_name") -> Column:
    n = col(name)
    return (
        F.when(n.rlike(DOWNLOAD_NAME), F.lit(KIND_DOWNLOAD))
        .when(n.rlike(HISTORY_NAME), F.lit(KIND_HISTORY))
        .otherwise(F.lit(KIND_UNKNOWN))
    )


def _name_part(name: Column, group: int) -> Column:
    return F.when(name.rlike(DOWNLOAD_NAME), F.regexp_extract(name, DOWNLOAD_NAME, group)).when(
        name.rlike(HISTORY_NAME), F.regexp_extract(name, HISTORY_NAME, group)
    )


def file_attributes(name: str | Column = "file_name") -> list[Column]:
    """Account key, kind and export stamp/time of an export file name.

    The export stamp is ``yyyyMMddHHmmss`` as a number for downloads and 0 for
    history files; other names give nulls and kind ``unknown``.
    """
    n = col(name)
    stamp_text = F.concat(F.regexp_extract(n, DOWNLOAD_NAME, 5), F.regexp_extract(n, DOWNLOAD_NAME, 6))
    is_download = n.rlike(DOWNLOAD_NAME)
    return [
        file_kind(n).alias("kind"),
        _name_part(n, 2).alias("branch"),
        _name_part(n, 3).alias("account_no"),
        _name_part(n, 4).alias("sub_account"),
        F.when(is_download, stamp_text.cast("bigint"))
        .when(n.rlike(HISTORY_NAME), F.lit(0).cast("bigint"))
        .alias("export_stamp"),
        F.when(is_download, F.try_to_timestamp(stamp_text, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")).alias(
            "exported_at"
        ),
    ]


# ---------------------------------------------------------------- line parsing

# One field of an export line: characters other than `;`, and anything between
# two quotes. A doubled quote inside a quoted field reads as one quoted part
# ending and the next beginning.
_FIELD = r'(?:[^;"]++|"[^"]*+")*+'
# A field that is quoted as a whole (inner quotes doubled).
QUOTED_FIELD = r'\A"(?:[^"]++|"")*+"\z'
# A whole line made of such fields separated by `;`.
LINE_PATTERN = rf"\A(?:{_FIELD})(?:;(?:{_FIELD}))*+\z"
# Each field of a valid line, one match per field (empty fields included).
FIELD_PATTERN = rf"(?<=\A|;)({_FIELD})"

AMOUNT_PATTERN = r"\A-?(?:\d+|\d{1,3}(?:\.\d{3})+),\d{2}\z"
DATE_PATTERN = r"\A\d{2}\.\d{2}\.\d{4}\z"
COUNT_PATTERN = r"\A\d+\z"
WINDOW_PATTERN = r"\A(\d{2}\.\d{2}\.\d{4}) - (\d{2}\.\d{2}\.\d{4})\z"


def strip_cr(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(col(line), r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Array of the raw (still quoted) fields of a line, split on `;` outside quotes."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """Field value: quotes around it removed and doubled ones undone, quotes within plain text kept, empty as null."""
    value = F.when(
        raw.rlike(QUOTED_FIELD), F.regexp_replace(F.substring(raw, 2, F.length(raw) - 2), '""', '"')
    ).otherwise(raw)
    return F.when(value == "", F.lit(None)).otherwise(value)


def parse_date(text: Column) -> Column:
    """A real dd.MM.yyyy date, else null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "dd.MM.yyyy"))


def parse_amount(text: Column) -> Column:
    """`-1.234,50` as an exact decimal(18,2); null when not a valid amount."""
    plain = F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")
    return F.when(text.rlike(AMOUNT_PATTERN), plain.try_cast(S.MONEY))


def parse_count(text: Column) -> Column:
    return F.when(text.rlike(COUNT_PATTERN), text.try_cast("int"))


# ---------------------------------------------------------------- export formatting


def format_decimal(c: str | Column) -> Column:
    """Exactly two decimals with `,`, no thousands mark, `-` for negatives."""
    return F.translate(col(c).cast("decimal(38,2)").cast("string"), ".", ",")


def format_date(c: str | Column) -> Column:
    return F.date_format(col(c), "dd.MM.yyyy")


def quote_text(c: str | Column) -> Column:
    """Wrap a text holding `;`, `"`, CR or LF in quotes, doubling inner quotes."""
    t = col(c)
    return F.when(t.rlike('[;"\r\n]'), F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(t)


def export_field(name: str, value: Column | None = None) -> Column:
    """One booking field as export text; null as empty."""
    v = col(name) if value is None else value
    dtype = S.field_type(name)
    if dtype == S.MONEY:
        text = format_decimal(v)
    elif name in S.DATE_FIELDS:
        text = format_date(v)
    elif name in S.COUNT_FIELDS:
        text = v.cast("string")
    else:
        text = quote_text(v)
    return F.coalesce(text, F.lit(""))


def join_fields(fields: list[Column]) -> Column:
    return F.concat_ws(";", *fields)
