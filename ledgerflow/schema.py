"""Column names, types and fixed texts of the bank bookings data model.

A booking is one account activity of a bank export. Stored bookings carry the
account key (branch, account number, sub-account), the 18 export fields and two
ordering columns that say where the row came from (``batch_seq``: 0 for the
original history, otherwise the export stamp ``yyyyMMddHHmmss`` of its
download; ``line_no``: its position in the source file).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Account key of every booking: branch (3 digits), account number (7 digits)
# and sub-account (2 digits), all text with leading zeros kept.
ACCOUNT = ["branch", "account_no", "sub_account"]

# The 18 fields of an export line, in file order.
FIELDS = [
    "booking_date",
    "value_date",
    "booking_type",
    "counterparty",
    "purpose",
    "iban",
    "bic",
    "customer_ref",
    "mandate_ref",
    "creditor_id",
    "foreign_fees",
    "source_amount",
    "alt_recipient",
    "order_count",
    "cheque_count",
    "debit",
    "credit",
    "currency",
]

# The bank's header names for the 18 fields, in the same order. The mandate
# reference header really ends with a blank.
HEADER_NAMES = [
    "Buchungstag",
    "Wert",
    "Umsatzart",
    "Begünstigter / Auftraggeber",
    "Verwendungszweck",
    "IBAN",
    "BIC",
    "Kundenreferenz",
    "Mandatsreferenz ",
    "Gläubiger ID",
    "Fremde Gebühren",
    "Betrag",
    "Abweichender Empfänger",
    "Anzahl der Aufträge",
    "Anzahl der Schecks",
    "Soll",
    "Haben",
    "Währung",
]
HEADER_LINE = ";".join(HEADER_NAMES)

# Extra header names of the categorized export: direction, match text,
# category and month bucket.
CATEGORIZED_EXTRA_HEADERS = ["Aus_Ein", "Kriterienquellen", "Kategorie", "JahrMonat"]

# Header of the per-file verification export: booking day, debit, credit.
DAILY_TOTALS_HEADER = "Buchungstag;Soll;Haben"

# Leading header cells of the category-by-month export.
PIVOT_HEADER_PREFIX = ["Aus_Ein", "Kategorie"]

# Output values of the derived columns.
EXPENSE = "Ausgabe"
INCOME = "Einnahme"
NO_CATEGORY = "no cat."
NULL_TEXT = "nan"
MATCH_SEPARATOR = " | "

# Fields that make two rows the same booking (together with the account key).
BOOKING_KEY = [
    "booking_date",
    "value_date",
    "booking_type",
    "counterparty",
    "purpose",
    "iban",
    "bic",
    "creditor_id",
    "debit",
    "credit",
    "currency",
]

ORDERING = ["batch_seq", "line_no"]
# Columns that settle rows tied on batch_seq and line_no: first the carried
# columns outside the booking key, then the rest of the fields, so rows still
# tied after all of them are exact repeats.
ORDER_TIE_BREAK = [
    "customer_ref", "mandate_ref", "foreign_fees", "source_amount", "alt_recipient", "order_count", "cheque_count",
    "value_date", "booking_type", "counterparty", "purpose", "iban", "bic", "creditor_id", "debit", "credit", "currency",
]
LEDGER_COLUMNS = ACCOUNT + FIELDS + ORDERING

DATE_FIELDS = ["booking_date", "value_date"]
AMOUNT_FIELDS = ["debit", "credit"]
COUNT_FIELDS = ["order_count", "cheque_count"]
TEXT_FIELDS = [c for c in FIELDS if c not in DATE_FIELDS + AMOUNT_FIELDS + COUNT_FIELDS]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

_FIELD_TYPES = {
    **{c: T.DateType() for c in DATE_FIELDS},
    **{c: MONEY for c in AMOUNT_FIELDS},
    **{c: T.IntegerType() for c in COUNT_FIELDS},
}


def field_type(name: str) -> T.DataType:
    """Spark type of one of the 18 booking fields."""
    return _FIELD_TYPES.get(name, T.StringType())


LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ACCOUNT]
    + [T.StructField(c, field_type(c)) for c in FIELDS]
    + [T.StructField(c, T.LongType()) for c in ORDERING]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_income", T.BooleanType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("keyword_pos", T.IntegerType()),
    ]
)

# Origins of appended rows, in the order in which they win a merge.
ORIGIN_LEDGER = "ledger"
ORIGIN_HISTORY = "history"
ORIGIN_DOWNLOAD = "download"
ORIGIN_RANK = {ORIGIN_LEDGER: 0, ORIGIN_HISTORY: 1, ORIGIN_DOWNLOAD: 2}
