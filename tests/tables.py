"""Build small table folders from rows written in a test."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from ledgerflow import schema as S

LINES_SCHEMA = "file_name string, line_no bigint, line string"
FILES_SCHEMA = "file_name string, received_at timestamp_ntz, channel string"
RULES_SCHEMA = "file_name string, saved_at timestamp_ntz, content string"
OPENING_SCHEMA = "branch string, account_no string, sub_account string, opening_balance decimal(18,2)"


def file_lines(name: str, lines: list[str]) -> list[tuple]:
    return [(name, i + 1, line) for i, line in enumerate(lines)]


def rule_file(name: str, categories: list[tuple[str, bool, list[str]]], saved: str = "2024-01-01 00:00:00") -> tuple:
    content = json.dumps({c: {"Einnahme": inc, "Stichworte": kws} for c, inc, kws in categories}, ensure_ascii=False)
    return (name, dt.datetime.fromisoformat(saved), content)


def booking(account: tuple[str, str, str], day: str, *, value_day: str | None = None, booking_type=None,
            counterparty=None, purpose=None, iban=None, customer_ref=None, debit=None, credit=None,
            currency="EUR", batch_seq=0, line_no=1) -> tuple:
    d = dt.date.fromisoformat(day)
    v = dt.date.fromisoformat(value_day) if value_day else d
    fields = {
        "booking_date": d, "value_date": v, "booking_type": booking_type, "counterparty": counterparty,
        "purpose": purpose, "iban": iban, "bic": None, "customer_ref": customer_ref, "mandate_ref": None,
        "creditor_id": None, "foreign_fees": None, "source_amount": None, "alt_recipient": None,
        "order_count": None, "cheque_count": None,
        "debit": None if debit is None else Decimal(debit), "credit": None if credit is None else Decimal(credit),
        "currency": currency,
    }
    return (*account, *[fields[f] for f in S.FIELDS], batch_seq, line_no)


def write_tables(spark, folder: str, *, ledger=(), lines=(), arrivals=(), rules=(), opening=()) -> str:
    spark.createDataFrame(list(ledger), S.LEDGER_SCHEMA).write.parquet(os.path.join(folder, "ledger.parquet"))
    spark.createDataFrame(list(lines), LINES_SCHEMA).write.parquet(os.path.join(folder, "statement_lines.parquet"))
    spark.createDataFrame(list(arrivals), FILES_SCHEMA).write.parquet(os.path.join(folder, "statement_files.parquet"))
    spark.createDataFrame(list(rules), RULES_SCHEMA).write.parquet(os.path.join(folder, "rule_files.parquet"))
    spark.createDataFrame(list(opening), OPENING_SCHEMA).write.parquet(os.path.join(folder, "opening_balances.parquet"))
    return folder
