"""Refused export files and broken lines read again, against a reader that goes line by line.

The export lines written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from ledgerflow import schema as S
from ledgerflow.operators import merge as M
from ledgerflow.plans import catalog, runs
from ledgerflow.sinks.ledger_versions import LedgerVersions
from ledgerflow.sources import recovery
from tests.conftest import data_dir
from tests.tables import booking, file_lines, write_tables

DOWNLOAD = "Liste_417_000000100_20240201_120000.csv"
OTHER = "Liste_417_000000100_20240301_120000.csv"
HISTORY = "Liste_417_000000100_Alle.csv"


def fields(text: str) -> list[str] | None:
    """The values of a line's fields, or None where a quote stays open."""
    out, quoted = [""], False
    for char in text:
        quoted ^= char == '"'
        if char == ";" and not quoted:
            out.append("")
        else:
            out[-1] += char
    plain = [v[1:-1].replace('""', '"') if re.fullmatch(r'"(?:[^"]|"")*"', v) else v for v in out]
    return None if quoted else plain


def read(text: str, header: list[str]) -> tuple | None:
    """The 18 values of a booking, or None."""
    values = fields(text)
    if values is None or len(values) != len(header):
        return None
    row = {}
    for field, name in zip(S.FIELDS, S.HEADER_NAMES):
        value = (values[header.index(name)] if name in header else "") or None
        try:
            if field in S.DATE_FIELDS:
                value = dt.datetime.strptime(re.fullmatch(r"\d\d\.\d\d\.\d{4}", value or "")[0], "%d.%m.%Y").date()
            elif value is not None and field in S.AMOUNT_FIELDS:
                value = Decimal(re.fullmatch(r"-?(\d+|\d{1,3}(\.\d{3})+),\d\d", value)[0].replace(".", "").replace(",", "."))
            elif value is not None and field in S.COUNT_FIELDS:
                value = int(re.fullmatch(r"\d+", value)[0])
        except (TypeError, ValueError):
            return None
        row[field] = value
    return tuple(row.values())


def recovered_one_by_one(lines) -> dict[tuple, tuple]:
    """(file_name, line_no) to the booking, reading each file from its top."""
    files, out = {}, {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_no] = re.sub(r"\r\Z", "", r.line)
    for name, by_number in files.items():
        if not re.search(r"_\d{3}_\d{9}_(\d{8}_\d{6}|Alle)\.csv\Z", name):
            continue
        first, last = (2, max(by_number)) if name.endswith("_Alle.csv") else (6, max(by_number) - 1)
        header = by_number.get(first - 1, "").split(";")
        n = first
        while n <= last:
            row, end = read(by_number[n], header), n
            if row is None and by_number[n].count('"') % 2:
                end = next((m for m in range(n + 1, last + 1) if by_number[m].count('"') % 2), None)
                if end is not None and not any(read(by_number[m], header) for m in range(n + 1, end)):
                    row = read("\n".join(by_number[m] for m in range(n, end + 1)), header)
            if row is not None and (end > n or header != S.HEADER_NAMES):
                out[name, n] = row
            n = end + 1 if row is not None else n + 1
    return out


def line(purpose: str, day: str = "02.01.2024", currency: str = "EUR", extra: str = "") -> str:
    return f"{day};{day};Lastschrift;Shop;{purpose};;;;;;;;;;;-1,00;;{currency}{extra}"


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_recovered_bookings_equal_a_reader_that_goes_line_by_line(spark, scratch, tables):
    folder = data_dir(tables)
    rows = runs.recover_rejected_bookings(spark, folder, os.path.join(scratch, "ledger"), os.path.join(scratch, "run")).collect()
    want = recovered_one_by_one(spark.read.parquet(f"{folder}/statement_lines.parquet").collect())
    assert want and {(r.file_name, r.line_no): tuple(r[f] for f in S.FIELDS) for r in rows} == want and len(rows) == len(want)
    rejected = {(r.file_name, r.line_no) for r in catalog.reject_bad_lines(spark, folder).collect()}
    assert set(want) <= rejected
    ledger = LedgerVersions(spark, os.path.join(scratch, "ledger"))
    before, after = (ledger.read(ledger.version(n)).count() for n in (1, 2))
    new = {tuple(r[c] for c in M.SAME_BOOKING) for r in rows if not r.in_ledger}
    assert 0 < after - before <= len(new) and ledger.read().select(*M.SAME_BOOKING).distinct().count() == after
    again = runs.recover_rejected_bookings(spark, folder, os.path.join(scratch, "ledger"), os.path.join(scratch, "again"))
    assert again.filter("not in_ledger").count() == 0 and ledger.latest().number == 2


def test_broken_lines_and_other_headers(spark, scratch, monkeypatch):
    monkeypatch.setattr(recovery, "SPAN", 3)  # several spans in files this small
    begin, end = line('"open').split(";;")[0], 'close";;;;;;;;;;;-1,00;;EUR'
    broken = [
        begin, end,  # two lines
        begin, "", "a; b", end,  # an empty line and a semicolon within the text
        begin, line("booking in between"), end,  # neither half can be read
        begin, begin, end,  # the first stays, the other two belong together
        'lone"', line("31st", "31.02.2024"),
    ]
    no_currency, extra = ";".join(S.HEADER_NAMES[:-1]), ";".join([*S.HEADER_NAMES, "Wert"])
    lines = [
        *file_lines(HISTORY, [S.HEADER_LINE, *[f"{text}\r" for text in broken]]),
        *file_lines(DOWNLOAD, ["", "", "", "", no_currency, *[line(p)[:-4] for p in ("stored", "new", "new", "both")], line("too long"), "end"]),
        *file_lines(OTHER, ["", "", "", "", extra, line("both", extra=";x"), begin, f"{end};x", begin, "end"]),
        *file_lines("notes.csv", [line("no export")]),
    ]
    account = ("417", "0000001", "00")
    stored = booking(account, "2024-01-02", booking_type="Lastschrift", counterparty="Shop", purpose="stored", debit="-1.00")
    tables = write_tables(spark, os.path.join(scratch, "tables"), ledger=[stored], lines=lines)
    ledger, run = os.path.join(scratch, "ledger"), os.path.join(scratch, "run")
    rows = runs.recover_rejected_bookings(spark, tables, ledger, run).collect()
    assert {(r.file_name, r.line_no): tuple(r[f] for f in S.FIELDS) for r in rows} == recovered_one_by_one(spark.read.parquet(f"{tables}/statement_lines.parquet").collect())
    got = sorted((r.file_name, r.line_no, r.purpose, r.in_ledger) for r in rows)
    assert got == [
        (DOWNLOAD, 6, "stored", True), (DOWNLOAD, 7, "new", False), (DOWNLOAD, 8, "new", False), (DOWNLOAD, 9, "both", False),
        (OTHER, 6, "both", False), (OTHER, 7, "open\nclose", False),
        (HISTORY, 2, "open\nclose", False), (HISTORY, 4, "open\n\na; b\nclose", False), (HISTORY, 12, "open\nclose", False),
    ]
    published = LedgerVersions(spark, ledger).read().select("purpose", "currency").collect()
    assert sorted(map(tuple, published), key=repr) == sorted([
        ("stored", "EUR"), ("booking in between", "EUR"), ("new", None), ("both", "EUR"), ("open\nclose", "EUR"), ("open\n\na; b\nclose", "EUR"),
    ], key=repr)
    left = spark.read.parquet(f"{run}/still_rejected/*").collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in left) == [
        (DOWNLOAD, 10, "fields"), (OTHER, 9, "fields"),
        (HISTORY, 8, "fields"), (HISTORY, 10, "fields"), (HISTORY, 11, "fields"), (HISTORY, 14, "fields"), (HISTORY, 15, "date"),
    ]
