"""A complete run over one small, hand-written account: ingest, merge, categorize, report.

All bookings, names and texts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerflow import schema as S
from ledgerflow.plans import catalog, jobs
from tests.tables import file_lines, rule_file, write_tables

HISTORY = "Kontoumsaetze_100_123456700_Alle.csv"
DOWNLOAD = "Kontoumsaetze_100_123456700_20180106_080000.csv"
ACCOUNT = ("100", "1234567", "00")

HISTORY_LINES = [
    S.HEADER_LINE,
    "07.12.2017;07.12.2017;Überweisung;Acme GmbH;Invoice 17;DE01;BIC1;REF-OLD;;;;;;;;-999,99;;EUR",
    "01.12.2017;01.12.2017;Gutschrift;Beta AG;Salary Dec;DE02;BIC2;;;;;;;;;;2500,00;EUR",
]
DOWNLOAD_LINES = [
    "Umsätze Girokonto",
    "05.12.2017 - 05.01.2018",
    "",
    "Nur gebuchte Umsätze",
    S.HEADER_LINE,
    "07.12.2017;07.12.2017;Überweisung;Acme GmbH;Invoice 17;DE01;BIC1;REF-NEW;;;;;;;;-999,99;;EUR",
    "02.01.2018;02.01.2018;Lastschrift;Spendenbau;Roofer visit;DE03;BIC3;;;;;;;;;-1.234,50;;EUR",
    "03.01.2018;03.01.2018;Kartenzahlung;;Kiosk;;;;;;;;;;;-3,20;;EUR",
    "03.01.2018;03.01.2018;Kartenzahlung;;Kiosk;;;;;;;;;;;-3,20;;EUR",
    '03.01.2018;04.01.2018;Gutschrift;Verein;"Spende; Erstattung";DE04;BIC4;;;;;;;;;;20,00;EUR',
    "05.01.2018;05.01.2018;Lastschrift;Beta AG;salary correction;DE02;BIC2;;;;;;;;;-100,00;;EUR",
    "Kontostand;05.01.2018;;;282,31;EUR",
]
# Deliberately not in alphabetical order: the written order is the priority.
RULES = [
    ("House", False, ["Roofer", "Painter"]),
    ("Donations", False, ["Spende"]),
    ("Wages", True, ["Salary"]),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(
        spark,
        folder,
        lines=file_lines(HISTORY, HISTORY_LINES) + file_lines(DOWNLOAD, DOWNLOAD_LINES),
        arrivals=[(DOWNLOAD, dt.datetime(2018, 1, 6, 8, 5), "web")],
        rules=[rule_file("rules_00.json", RULES)],
        opening=[(*ACCOUNT, Decimal("100.00"))],
    )


def test_merged_and_categorized_newest_first(spark, golden):
    ledger = jobs.consolidate_downloads(spark, golden)
    assert ledger.count() == 6
    acme = ledger.filter("counterparty = 'Acme GmbH'").collect()
    assert [r.customer_ref for r in acme] == ["REF-OLD"]
    assert ledger.filter("purpose = 'Kiosk'").count() == 1

    # the categorized view of the merged ledger, through the statement run
    run = jobs.statement_run(spark, golden)
    row = run.collect()[0]
    assert (row.row_count, row.opening_balance, row.debit_sum, row.credit_sum, row.closing_balance) == (
        6, Decimal("100.00"), Decimal("-2337.69"), Decimal("2520.00"), Decimal("282.31"),
    )


def test_profiles_of_inputs(spark, golden):
    prof = {r.file_name: r for r in catalog.file_profile(spark, golden).collect()}
    h, d = prof[HISTORY], prof[DOWNLOAD]
    assert (h.row_count, h.debit_sum, h.credit_sum, h.first_date, h.last_date) == (
        2, Decimal("-999.99"), Decimal("2500.00"), dt.date(2017, 12, 1), dt.date(2017, 12, 7))
    assert (d.row_count, d.debit_sum, d.credit_sum, d.first_date, d.last_date) == (
        6, Decimal("-2340.89"), Decimal("20.00"), dt.date(2017, 12, 7), dt.date(2018, 1, 5))


def test_merge_audit(spark, golden):
    audit = catalog.merge_audit(spark, golden).collect()
    assert len(audit) == 1
    a = audit[0]
    assert (a.ledger_rows, a.history_rows, a.download_rows, a.union_rows, a.kept_rows, a.dropped_rows, a.new_rows, a.ok) == (
        0, 2, 6, 8, 6, 2, 6, True)


def test_categories_follow_rule_order_and_case(spark, tmp_path, golden):
    # categorize the merged ledger: write it as the stored ledger of a new folder
    merged = jobs.consolidate_downloads(spark, golden)
    folder = str(tmp_path / "after")
    os.makedirs(folder)
    merged.write.parquet(os.path.join(folder, "ledger.parquet"))
    for t in ["statement_lines", "statement_files", "rule_files", "opening_balances"]:
        spark.read.parquet(os.path.join(golden, f"{t}.parquet")).write.parquet(os.path.join(folder, f"{t}.parquet"))
    cats = {
        (r.booking_date, r.counterparty): (r.amount, r.direction, r.category)
        for r in catalog.recategorize_ledger(spark, folder).collect()
    }
    assert cats == {
        (dt.date(2018, 1, 5), "Beta AG"): (Decimal("-100.00"), "Ausgabe", "no cat."),
        (dt.date(2018, 1, 3), None): (Decimal("-3.20"), "Ausgabe", "no cat."),
        (dt.date(2018, 1, 3), "Verein"): (Decimal("20.00"), "Einnahme", "Donations"),
        (dt.date(2018, 1, 2), "Spendenbau"): (Decimal("-1234.50"), "Ausgabe", "House"),
        (dt.date(2017, 12, 7), "Acme GmbH"): (Decimal("-999.99"), "Ausgabe", "no cat."),
        (dt.date(2017, 12, 1), "Beta AG"): (Decimal("2500.00"), "Einnahme", "Wages"),
    }
    totals = {(r.year_month, r.direction, r.category): r.total for r in catalog.monthly_report(spark, folder).collect()}
    assert totals == {
        ("2017/12", "Ausgabe", "no cat."): Decimal("-999.99"),
        ("2017/12", "Einnahme", "Wages"): Decimal("2500.00"),
        ("2018/01", "Ausgabe", "House"): Decimal("-1234.50"),
        ("2018/01", "Ausgabe", "no cat."): Decimal("-103.20"),
        ("2018/01", "Einnahme", "Donations"): Decimal("20.00"),
    }
    daily = {r.booking_date: (r.debit, r.credit) for r in catalog.daily_control_totals(spark, folder).collect()}
    assert daily == {
        dt.date(2017, 12, 1): (Decimal("0.00"), Decimal("2500.00")),
        dt.date(2017, 12, 7): (Decimal("-999.99"), Decimal("0.00")),
        dt.date(2018, 1, 2): (Decimal("-1234.50"), Decimal("0.00")),
        dt.date(2018, 1, 3): (Decimal("-3.20"), Decimal("20.00")),
        dt.date(2018, 1, 5): (Decimal("-100.00"), Decimal("0.00")),
    }
    pivot = [r.line for r in sorted(jobs.export_pivot_csv(spark, folder).collect(), key=lambda r: r.line_no)]
    assert pivot == [
        "Aus_Ein;Kategorie;2017/12;2018/01",
        "Ausgabe;House;;-1234,50",
        "Ausgabe;no cat.;-999,99;-103,20",
        "Einnahme;Donations;;20,00",
        "Einnahme;Wages;2500,00;",
    ]


def test_folding_the_same_download_again_changes_nothing(spark, tmp_path, golden):
    first = jobs.consolidate_downloads(spark, golden)
    folder = str(tmp_path / "again")
    os.makedirs(folder)
    first.write.parquet(os.path.join(folder, "ledger.parquet"))
    for t in ["statement_lines", "statement_files", "rule_files", "opening_balances"]:
        spark.read.parquet(os.path.join(golden, f"{t}.parquet")).write.parquet(os.path.join(folder, f"{t}.parquet"))
    second = jobs.consolidate_downloads(spark, folder)
    assert sorted(map(tuple, second.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
