"""Edge cases of parsing, matching, merging and exporting. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import categorize as CAT
from ledgerflow.plans import catalog, jobs
from ledgerflow.sources import statements as ST
from tests.tables import LINES_SCHEMA, booking, file_lines, rule_file, write_tables

DL = "Umsatzliste_200_765432101_20240301_101500.csv"
HEAD = ["Umsätze", "01.02.2024 - 29.02.2024", "", "Nur gebuchte Umsätze"]


def parse(spark, rows):
    parsed = ST.parse_data_lines(spark.createDataFrame(rows, LINES_SCHEMA))
    return {r.line_no: r for r in parsed.collect()}


def test_balanced_quotes_inside_a_field_are_kept(spark):
    line = '05.02.2024;05.02.2024;Gutschrift;Verein "Nord" e.V.;an "A; B";;;;;;;;;;;;2,00;EUR'
    row = parse(spark, file_lines(DL, [*HEAD, S.HEADER_LINE, line, "Kontostand;1,00;EUR"]))[6]
    assert (row.reason, row.counterparty, row.purpose) == (None, 'Verein "Nord" e.V.', 'an "A; B"')


def test_download_lines_are_framed_split_and_checked(spark):
    lines = HEAD + [
        S.HEADER_LINE + "\r",
        "05.02.2024;05.02.2024;Kartenzahlung;Kiosk;Zeitung;;;;;;;;;;;-1.234,50;;EUR\r",
        "31.02.2024;05.02.2024;Kartenzahlung;Kiosk;Zeitung;;;;;;;;;;;-1,00;;EUR",
        ";05.02.2024;Kartenzahlung;Kiosk;Zeitung;;;;;;;;;;;-1,00;;EUR",
        "05.02.2024;05.02.2024;Kartenzahlung;Kiosk;Zeitung;;;;;;;;;;;47.11;;EUR",
        "05.02.2024;05.02.2024;Kartenzahlung;Kiosk;Zeitung;;;;;;;;;;;-1,001;;EUR",
        "05.02.2024;05.02.2024;Kartenzahlung;Kiosk;Zeitung;;;;;;;;;;;n/a;;EUR",
        "05.02.2024;05.02.2024;Kartenzahlung;Kiosk;Zeitung;;;;;;;;;x;;-1,00;;EUR",
        '05.02.2024;05.02.2024;Gutschrift;"Verein ""Nord""";"Spende; Dank";;;;;;;;;;;;2,00;EUR',
        '06.02.2024;06.02.2024;Gutschrift;Verein;"broken',
        'text";;;;;;;;;;;;2,00;EUR',
        "",
        "05.02.2024;05.02.2024;Kartenzahlung;NA;000123;;;;;;;;;;;-1,00;;EUR;extra",
        "Kontostand;1,00;EUR",
    ]
    got = parse(spark, file_lines(DL, lines))
    assert set(got) == set(range(6, 18)) - {16}
    ok = got[6]
    assert ok.reason is None and ok.debit == Decimal("-1234.50") and ok.booking_date == dt.date(2024, 2, 5)
    assert ok.branch == "200" and ok.account_no == "7654321" and ok.sub_account == "01" and ok.batch_seq == 20240301101500
    assert [got[n].reason for n in range(7, 13)] == ["date", "date", "amount", "amount", "amount", "count"]
    quoted = got[13]
    assert quoted.reason is None and quoted.counterparty == 'Verein "Nord"' and quoted.purpose == "Spende; Dank"
    assert got[14].reason == "fields" and got[15].reason == "fields"
    assert got[17].reason == "fields"


def test_a_wrong_header_refuses_the_whole_file(spark):
    bad_header = S.HEADER_LINE.replace(";Währung", "")
    lines = HEAD + [bad_header, "05.02.2024;05.02.2024;A;B;C;;;;;;;;;;;-1,00;;", "footer"]
    got = parse(spark, file_lines(DL, lines))
    assert [r.reason for r in got.values()] == ["header"]
    report = ST.header_report(spark.createDataFrame(file_lines(DL, lines), LINES_SCHEMA)).collect()[0]
    assert (report.kind, report.header_ok, report.field_count, report.data_lines) == ("download", False, 17, 1)


def test_history_files_have_no_framing_and_empty_downloads_no_rows(spark):
    hist = file_lines("Umsatzliste_200_765432101_Alle.csv", [S.HEADER_LINE, "05.02.2024;05.02.2024;A;B;C;;;;;;;;;;;;3,00;USD"])
    empty = file_lines(DL, HEAD + [S.HEADER_LINE, "Kontostand;0,00;EUR"])
    got = ST.parse_data_lines(spark.createDataFrame(hist + empty, LINES_SCHEMA)).collect()
    assert [(r.kind, r.batch_seq, r.line_no, r.credit, r.currency) for r in got] == [("history", 0, 2, Decimal("3.00"), "USD")]


def _categorize(spark, texts, categories, method):
    rules = spark.createDataFrame(
        [("s", p, c, False, k, i) for p, (c, ks) in enumerate(categories) for i, k in enumerate(ks)], S.RULES_SCHEMA
    )
    config = CAT.RuleConfig.from_rows({"k": ("own", "s")}, CAT.collect_rules(rules))
    df = spark.createDataFrame([(i, "k", t) for i, t in enumerate(texts)], "id int, key string, match_text string")
    out = CAT.categorize(df, config, key_col="key", method=method)
    return [r.category for r in out.orderBy("id").collect()]


@pytest.mark.parametrize("method", ["array", "automaton"])
def test_keyword_matching_is_literal_and_ordered(spark, method):
    texts = ["abc 100", "x | Miete | y", "Lastschrift | nan | Kiosk", "MIETE", "a.c 10%"]
    assert _categorize(spark, texts, [("Dots", ["a.c", "10%"])], method) == ["no cat.", "no cat.", "no cat.", "no cat.", "Dots"]
    assert _categorize(spark, texts, [("Span", ["e | y"]), ("Nan", ["| nan |"])], method) == [
        "no cat.", "Span", "Nan", "no cat.", "no cat."]
    assert _categorize(spark, texts, [("Empty list", []), ("All", [""])], method) == ["All"] * 5
    assert _categorize(spark, texts, [("First", ["Kiosk"]), ("Second", ["Kiosk", "abc"])], method) == [
        "Second", "no cat.", "First", "no cat.", "no cat."]


def test_automaton_and_array_agree_on_real_rules(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    a = catalog.categorized_ledger(spark, d, method="array").select("sub_account", "batch_seq", "line_no", "match_text", "category")
    b = catalog.categorized_ledger(spark, d, method="automaton").select("sub_account", "batch_seq", "line_no", "match_text", "category")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_amount_rules_and_exact_sums(spark, tmp_path):
    acct = ("300", "1111111", "00")
    ledger = [
        booking(acct, "2024-01-02", debit="-5.00", credit="7.00", counterparty="Both", line_no=1),
        booking(acct, "2024-01-02", counterparty="Neither", line_no=2),
        booking(acct, "2024-01-03", debit="0.00", counterparty="Zero", line_no=3),
        booking(acct, "2024-01-04", credit="0.10", counterparty="NA", customer_ref="000123", line_no=4),
        booking(acct, "2024-01-04", credit="0.20", currency="USD", line_no=5),
    ]
    folder = write_tables(spark, str(tmp_path), ledger=ledger)
    derived = {r.line_no: (r.direction, r.amount) for r in catalog.derive_columns(spark, folder).collect()}
    assert derived == {
        1: ("Ausgabe", Decimal("-5.00")), 2: ("Einnahme", None), 3: ("Ausgabe", Decimal("0.00")),
        4: ("Einnahme", Decimal("0.10")), 5: ("Einnahme", Decimal("0.20")),
    }
    bal = catalog.closing_balances(spark, folder).collect()[0]
    assert (bal.debit_sum, bal.credit_sum, bal.closing_balance) == (Decimal("-5.00"), Decimal("7.30"), Decimal("2.30"))
    lines = {r.line_no: r.line for r in jobs.export_ledger_csv(spark, folder).collect()}
    assert lines[2].split(";")[16] == "0,10" and lines[3].split(";")[16] == "0,20"
    assert lines[2].split(";")[3] == "NA" and lines[2].split(";")[7] == "000123"
    totals = catalog.daily_control_totals(spark, folder).filter(F.col("booking_date") == dt.date(2024, 1, 4)).collect()[0]
    assert totals.credit == Decimal("0.30")


def test_bookings_stay_in_the_export_whatever_their_category_is_called(spark, tmp_path):
    ledger = [booking(("300", "1111111", "00"), "2024-01-02", counterparty="Shop", debit="-1.00")]
    folder = write_tables(spark, str(tmp_path), ledger=ledger, rules=[rule_file("rules_00.json", [("Für €", False, ["Shop"])])])
    assert [r.line.split(";")[-2] for r in jobs.export_categorized_csv(spark, folder).orderBy("line_no").collect()] == ["Kategorie", "Für €"]
    assert "Ausgabe;Für €;-1,00" in [r.line for r in jobs.export_pivot_csv(spark, folder).collect()]


def test_same_booking_in_two_accounts_or_other_value_date_is_kept(spark, tmp_path):
    a, b = ("300", "1111111", "00"), ("300", "2222222", "00")
    ledger = [
        booking(a, "2024-01-02", counterparty="X", debit="-1.00", line_no=1),
        booking(b, "2024-01-02", counterparty="X", debit="-1.00", line_no=1),
        booking(a, "2024-01-02", value_day="2024-01-03", counterparty="X", debit="-1.00", line_no=2),
        booking(a, "2024-01-02", counterparty="X", debit="-1.00", line_no=3, customer_ref="other"),
    ]
    folder = write_tables(spark, str(tmp_path), ledger=ledger)
    kept = {(r.account_no, r.value_date, r.line_no) for r in catalog.deduplicate_ledger(spark, folder).collect()}
    assert kept == {("1111111", dt.date(2024, 1, 2), 1), ("2222222", dt.date(2024, 1, 2), 1), ("1111111", dt.date(2024, 1, 3), 2)}


def test_rule_sets_fall_back_only_for_00(spark, tmp_path):
    acct = lambda s: ("300", "1111111", s)
    ledger = [booking(acct(s), "2024-01-02", purpose="Miete Jan", debit="-1.00") for s in ["00", "02", "03"]]
    rules = [
        rule_file("rules_default.json", [("Wohnen", False, ["Miete"])]),
        ("rules_03.json", dt.datetime(2024, 1, 1), '{"Wohnen": {"Einnahme": false, "Stichworte": ["Miete",]}}'),
    ]
    folder = write_tables(spark, str(tmp_path), ledger=ledger, rules=rules)
    resolved = {r.sub_account: (r.status, r.rule_set) for r in catalog.resolve_rule_sets(spark, folder).collect()}
    assert resolved == {"00": ("default", "default"), "02": ("none", None), "03": ("malformed", None)}
    cats = {r.sub_account: r.category for r in catalog.categorize_bookings(spark, folder).collect()}
    assert cats == {"00": "Wohnen", "02": "no cat.", "03": None}
