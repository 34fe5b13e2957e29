"""Folders of export and rule files, written by the tests with made-up bookings."""

from __future__ import annotations

import json
import os

from ledgerflow import schema as S
from ledgerflow.plans import runs
from ledgerflow.sinks.ledger_versions import LedgerVersions
from ledgerflow.sources import folders

NAME = "Meine Umsätze+neu_417_000000100_Alle.csv"


def data_line(purpose: str, debit: str) -> str:
    return f"02.01.2024;02.01.2024;Karte;Bäcker;{purpose};;;;;;;;;;;{debit};;EUR"


def test_lines_of_a_file_read_by_many_tasks_keep_their_numbers(spark, scratch):
    lines = [("ä" * (i % 50) + f";{i}" + "\r" * (i % 3 == 0)) if i % 7 else "" for i in range(20_000)]
    for name, own in ((NAME, lines), ("short.csv", ["x"]), ("empty.csv", [])):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write("".join(f"{line}\n" for line in own).encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        folders.scan_export_lines(spark, scratch).write.parquet(os.path.join(scratch, "scanned"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    scanned = spark.read.parquet(os.path.join(scratch, "scanned"))
    assert scanned.select("stretch").distinct().count() > 20
    rows = folders.number_lines(scanned).orderBy("file_name", "line_no").collect()
    assert [(r.line_no, r.line) for r in rows if r.file_name == NAME] == list(enumerate(lines, 1))
    assert [tuple(r) for r in rows if r.file_name != NAME] == [("short.csv", 1, "x")]


def test_a_second_run_over_the_same_folder_changes_nothing(spark, scratch):
    folder, ledger_dir = os.path.join(scratch, "files"), os.path.join(scratch, "ledger")
    os.makedirs(folder)
    with open(os.path.join(folder, NAME), "wb") as file:
        lines = [S.HEADER_LINE, data_line("Brötchen", "-2,50"), data_line("Brötchen", "-2,50"), data_line("Torte", "-30,00"), data_line("kaputt", "2.50")]
        file.write("\n".join(lines).encode("latin-1"))
    rules = {"Frühstück": {"Einnahme": False, "Stichworte": ["Brötchen"], "Notiz": {"seit": [2024, 1e3]}}}
    with open(os.path.join(folder, "rules_00.json"), "w", encoding="utf-8") as file:
        json.dump(rules, file, ensure_ascii=False)
    want = {("Frühstück", 1, "-2.50"), ("no cat.", 1, "-30.00")}
    for run in ("first", "second"):
        report = runs.run_export_folder(spark, folder, ledger_dir, os.path.join(scratch, run)).collect()
        assert {(r.category, r.bookings, str(r.total)) for r in report} == want
        assert [r.reason for r in spark.read.parquet(os.path.join(scratch, run, "rejected_lines", "*")).collect()] == ["amount"]
        assert LedgerVersions(spark, ledger_dir).latest().number == 1
