"""What has to hold whatever the data's size: no lost rows, strict rules, stable matches."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions.matching import first_match_by_set
from ledgerflow.operators import analytics, categorize, merge, reports
from ledgerflow.operators.components import connected_components
from ledgerflow.plans import catalog, jobs
from ledgerflow.session import new_work_dir
from ledgerflow.sources import rules
from ledgerflow.streaming import consolidate
from tests.conftest import data_dir
from tests.tables import booking, file_lines

GOOD = '{"Miete": {"Einnahme": false, "Stichworte": ["haus", "a\\"b"]}, "Leer": {"Einnahme": true, "Stichworte": []}}'


@pytest.mark.parametrize(
    "content, valid",
    [
        (GOOD, True),
        ("{}", True),
        (GOOD.replace("[]", '[], "Notiz": {"seit": [1, {"Tag": null}]}'), True),
        (GOOD.replace("[]", '[], "Notiz": [1, 2]'), True),
        (GOOD.replace("[]", '[], "Notiz": 1e3'), True),
        (f" \n{GOOD}\t", True),
        (GOOD.replace("true", "1"), False),
        (GOOD.replace('"haus"', "null"), False),
        (GOOD + "}", False),
        (GOOD + "]", False),
        (GOOD.replace('"', "'"), False),
        (GOOD + " x", False),
        (GOOD + GOOD, False),
        (GOOD.replace('"haus"', "7"), False),
        (GOOD.replace('"haus"', '{"a": "b"}'), False),
        (GOOD.replace("[]", "[],"), False),
        (GOOD[:-1], False),
    ],
)
def test_only_strict_json_is_a_rule_file(spark, content, valid):
    df = spark.createDataFrame([("rules_01.json", content)], "file_name string, content string")
    assert rules._parsed(df).first()["valid"] is valid


def test_both_matchers_report_the_empty_keyword_of_every_category(spark):
    rows = [{"rule_set": "1", "priority": p, "keyword": k, "category": c} for p, k, c in [(0, "", "A"), (1, "x", "B"), (2, "", "C")]]
    config = categorize.RuleConfig.from_rows({"01": ("own", "1")}, rows)
    df = spark.createDataFrame([("01", "x y"), ("01", "z")], "sub_account string, match_text string")
    for method in ("array", "automaton", "auto"):
        found = categorize.matched_priorities(df, config, method=method).orderBy("match_text").collect()
        assert [r.matched for r in found] == [[0, 1, 2], [0, 2]]


def test_a_new_rule_table_never_gets_the_matches_of_an_old_one():
    for i in range(50):
        table = {"1": [(0, "a", f"category {i}")]}
        assert first_match_by_set(table, pd.Series(["1"]), pd.Series(["a"]))[0] == f"category {i}"
        del table


def test_names_linked_over_several_hundred_steps_are_one_group(spark):
    rows = [(f"name {i:03d}", f"IBAN{j}") for i in range(400) for j in (i, i + 1)]
    ledger = spark.createDataFrame(rows, "counterparty string, iban string")
    groups = analytics.counterparty_groups(ledger).select("group_id", "names", "ibans").distinct().collect()
    assert [tuple(g) for g in groups] == [("name 000", 400, 401)]
    assert connected_components(spark.createDataFrame([(3, 3), (None, 1)], "a int, b int")).collect() == [(3, 3)]


def test_the_audit_fails_for_a_ledger_with_a_missing_row(spark):
    appended = catalog._appended(spark, data_dir("odd"))
    written = merge.consolidate(appended)
    assert merge.merge_audit(appended, written).filter(~F.col("ok")).count() == 0
    key = written.select(*S.ACCOUNT).first()
    short = written.filter(~((F.col("branch") == key[0]) & (F.col("account_no") == key[1]) & (F.col("sub_account") == key[2])))
    assert merge.merge_audit(appended, short).filter(~F.col("ok")).count() == 1
    elsewhere = written.limit(1).withColumn("branch", F.lit("999"))
    assert merge.merge_audit(appended, written.unionByName(elsewhere)).filter(~F.col("ok")).count() == 1


def test_untouched_months_keep_their_stored_rows(spark):
    ledger = spark.read.parquet(data_dir("odd") + "/ledger.parquet")
    run = jobs.touched_months(spark, data_dir("odd"), new_work_dir(spark, "test"))
    after = jobs.with_rewritten_months(ledger, run["touched"], run["slices"])
    month = F.date_format("booking_date", "yyyy/MM")

    def untouched(df):
        return merge.key_join(df.withColumn("year_month", month), run["touched"], [*S.ACCOUNT, "year_month"], "left_anti")

    before = untouched(ledger)
    assert before.count() > 0
    assert before.exceptAll(untouched(after).select(*before.columns)).count() == 0
    assert after.count() == before.count() + run["report"].agg(F.sum("rows_after")).first()[0]


def test_positions_within_a_full_day_need_no_single_task(spark, monkeypatch):
    monkeypatch.setattr(reports, "NUMBERED_LINES", 4)
    account = ("417", "0000001", "00")  # made up, as are its bookings
    rows = [booking(account, f"2024-01-0{1 + n % 2}", purpose=str(n % 3), debit="-1.00", batch_seq=n % 5, line_no=n // 3) for n in range(200)]
    got = reports.newest_first(spark.createDataFrame(rows, S.LEDGER_SCHEMA)).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 201))
    order = [(-r.booking_date.toordinal(), r.batch_seq, r.line_no, r.purpose) for r in got]
    assert order == sorted(order)


def test_a_long_stream_reads_few_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(consolidate, "MERGED_BATCHES", 2)
    name = "Liste_417_000000100_2024010{}_120000.csv"
    stored = spark.createDataFrame([], S.LEDGER_SCHEMA)
    for batch in range(5):  # made up; each file repeats a booking, the last two hold nothing new
        data = [f"0{n}.01.2024;0{n}.01.2024;Lastschrift;Shop;;;;;;;;;;;;-1,00;;EUR" for n in (min(batch, 2) + 1, min(batch, 2) + 2)]
        lines = file_lines(name.format(batch + 1), ["", "", "", "", S.HEADER_LINE, *data, "end"])
        landed = spark.createDataFrame([(*line, dt.datetime(2024, 1, batch + 1)) for line in lines], consolidate.LANDING_SCHEMA)
        fold = consolidate.BatchFolder(stored, scratch)
        fold(landed, batch)
    fold(landed, 4)  # replayed after a restart
    assert all(len(consolidate.committed_tables(spark, scratch, output)) == 2 for output in consolidate.OUTPUTS)  # batches 0 to 3, and 4
    ledger = consolidate.current_ledger(spark, stored, scratch).collect()
    assert sorted(r.booking_date.day for r in ledger) == [1, 2, 3, 4]
    quality = consolidate.stream_output(spark, scratch, "file_quality").collect()
    assert sorted((r.arrival_rank, r.new_rows) for r in quality) == [(1, 2), (2, 1), (3, 1), (4, 0), (5, 0)]
