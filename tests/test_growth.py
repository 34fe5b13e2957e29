"""What lets the jobs grow with their tables: short keys, rows that move once, work dealt to many tasks.

All accounts and bookings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import analytics, merge, reports, rule_analysis, withdrawals
from ledgerflow.plans import jobs, runs
from ledgerflow.sinks import ledger_versions
from ledgerflow.streaming import consolidate
from tests.tables import booking

ACCOUNT = ("417", "0000001", "00")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_suggestions_tell_long_texts_apart_by_a_short_key(spark):
    rows = spark.createDataFrame([booking(ACCOUNT, "2024-01-02", purpose="Miete " * n + str(n)) for n in (1, 500)], S.LEDGER_SCHEMA)
    keys = [r.doc_key for r in analytics._documents(rows).select("doc_key").collect()]
    assert len(set(keys)) == 2 and {len(k) for k in keys} == {32}


def test_common_and_rare_tokens_weigh_the_same(spark, monkeypatch):
    labeled = spark.createDataFrame([("01", "A", ["x", "y"]), ("01", "A", ["x"]), ("01", "B", ["z", "x"])], "rule_set string, category string, tokens array<string>")
    docs = spark.createDataFrame([("01", "1", ["x", "y"]), ("01", "2", ["z"]), ("01", "3", ["new"])], "rule_set string, doc_key string, tokens array<string>")
    model, found = analytics.train_category_model(labeled), []
    for share in (0, 2, 20_000):  # all rare, some of both, all common
        monkeypatch.setattr(analytics, "COMMON_TOKEN", share)
        rows = analytics.predict_categories(model, docs).orderBy("doc_key").collect()
        found.append([(r.doc_key, r.suggested_category, round(r.confidence, 9)) for r in rows])
    assert found[0] == found[1] == found[2]
    assert [category for _, category, _ in found[0]] == ["A", "B", "A"]


def test_days_of_all_downloads_are_listed_once(spark):
    ledger = spark.createDataFrame([booking(ACCOUNT, "2024-01-02", purpose="a", debit="-1.00")], S.LEDGER_SCHEMA)
    day = dt.date(2024, 1, 1)
    catalog = spark.createDataFrame(
        [("f", "download", *ACCOUNT, 20240201000000, True, day, dt.date(2024, 1, 31))],
        "file_name string, kind string, branch string, account_no string, sub_account string, export_stamp long, header_ok boolean, window_start date, window_end date",
    )
    out = withdrawals.vanished(ledger, ledger.withColumn("file_name", F.lit("g")), catalog)
    assert _plan(out).count("Generate explode") == 1
    assert [(r.covering_files, r.lacking_files) for r in out.collect()] == [(1, 1)]


def test_dropped_bookings_need_no_join(spark):
    rows = spark.createDataFrame([booking(ACCOUNT, "2024-01-02", purpose="a", debit="-1.00", line_no=n) for n in (1, 2, 3)], S.LEDGER_SCHEMA)
    rows = rows.select("*", F.lit(S.ORIGIN_LEDGER).alias("origin"), F.lit(None).cast("string").alias("file_name"), F.col("line_no").cast("string").alias("row_id"))
    out = merge.dropped_bookings(rows)
    assert "Join" not in _plan(out)
    assert sorted((r.line_no, r.survivor_line_no) for r in out.collect()) == [(2, 1), (3, 1)]


def test_the_first_run_takes_back_stored_bookings_without_a_second_look(spark):
    group = (*ACCOUNT, "2024/01", "out", "rent")
    rows = spark.createDataFrame([(*group, source, Decimal(amount)) for source, amount in [(0, 1), (0, 1), (1, 1), (2, 5)]], ", ".join(f"{c} string" for c in runs.GROUP) + ", source int, amount decimal(18,2)")
    assert sorted((r.run, int(r.change)) for r in runs._changes_by_run(rows).collect()) == [(0, 2), (1, -1), (2, 5)]


def _shuffles(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line and "partitioning(" in line]


def _copies(spark):
    rows = spark.createDataFrame([booking(ACCOUNT, "2024-01-02", purpose=p, debit="-1.00", line_no=n) for n, p in enumerate(["a", "a", "", None])], S.LEDGER_SCHEMA)
    return rows.withColumns({"origin": F.lit(S.ORIGIN_DOWNLOAD), "file_name": F.lit("x.csv")})


def test_consolidation_moves_rows_once(spark):
    merged = jobs.consolidated_by_day(_copies(spark))
    assert len(_shuffles(merged)) == 1 and "rangepartitioning" in _shuffles(merged)[0]
    assert sorted(r.line_no for r in merged.collect()) == [0, 2, 3]


def test_the_merge_check_moves_no_texts(spark):
    audit = merge.merge_audit(_copies(spark))
    assert not [s for s in _shuffles(audit) if "purpose" in s]
    assert [(r.union_rows, r.kept_rows, r.ok) for r in audit.collect()] == [(4, 3, True)]


def test_a_ledger_in_ranges_is_categorized_where_it_is(spark, monkeypatch):
    monkeypatch.setattr(jobs.CAT, "categorize", lambda rows, _: rows)
    monkeypatch.setattr(jobs.CAT.RuleConfig, "from_files", lambda _: None)
    assert not _shuffles(jobs.categorized_in_place(_copies(spark), None))


def test_withdrawals_move_rows_once(spark):
    withdrawn = spark.createDataFrame([("x.csv", "download", *ACCOUNT, 1)], "file_name string, kind string, branch string, account_no string, sub_account string, export_stamp long")
    both = withdrawals.survivors_without(None, _copies(spark), withdrawn)
    assert [s for s in _shuffles(both) if "purpose" in s or "range" in s] == [s for s in _shuffles(both) if "rangepartitioning(accounts" in s]
    assert [r.new for r in both.collect()] == [None] * 3


def test_one_large_bucket_is_written_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put these few rows together again
    try:
        days = spark.range(200).select(F.lit(0).alias("bucket"), F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("booking_date"))
        assert consolidate.in_buckets(days).select(F.spark_partition_id().alias("task")).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_tasks_that_write_bookings_stay_small_with_few_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(merge, "BOOKINGS_PER_TASK", 10)
    days = spark.range(400).select(
        *[F.lit(v).alias(c) for c, v in zip(S.ACCOUNT, ACCOUNT)], F.lit(0).alias("bucket"), F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("booking_date")
    )
    for rows in (consolidate.in_buckets(days, 400), ledger_versions.in_ranges(days, 400)):
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 400 and max(sizes) < 30


def test_a_large_account_meets_new_bookings_day_by_day(spark):
    stored = spark.createDataFrame([booking(ACCOUNT, day, purpose="a") for day in ("2024-01-02", "2024-01-03")], S.LEDGER_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more accounts than can be sent to all tasks
    try:
        met = consolidate.of_same_days(stored, stored.filter("booking_date = '2024-01-03'"))
        assert _shuffles(met) and all("booking_date" in s.split("partitioning(")[1] for s in _shuffles(met))
        assert [str(r.booking_date) for r in met.collect()] == ["2024-01-03"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_pivot_keeps_no_empty_cells_while_it_gathers(spark):
    rows = [(*ACCOUNT, "Ausgabe", None, "2024/01", Decimal(1)), (*ACCOUNT, "Ausgabe", None, "2024/03", Decimal(3)), (*ACCOUNT, "Ausgabe", "Miete", "2024/02", Decimal(2))]
    monthly = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*S.ACCOUNT, "direction", "category", "year_month"]) + ", total decimal(28,2)")
    pivot = reports.monthly_pivot(monthly, ["2024/03", "2024/02", "2024/01"])
    assert "pivotfirst" not in _plan(pivot).lower()
    assert sorted([[None if v is None else int(v) for v in r[5:]] for r in pivot.collect()], key=str) == [[1, None, 3], [None, 2, None]]


def test_standing_payments_are_gathered_once(spark):
    days = ["2024-01-02", "2024-02-02", "2024-02-02", "2024-03-02", "2024-05-02"]
    rows = spark.createDataFrame([booking(ACCOUNT, day, counterparty="Vermieter", debit="-1.00") for day in days], S.LEDGER_SCHEMA)
    out = analytics.recurring_payments(rows)
    assert "Join" not in _plan(out)
    assert [(r.run_months, r.first_month, r.last_month, r.bookings) for r in out.collect()] == [(3, "2024/01", "2024/03", 5)]


def test_equal_purposes_are_counted_before_their_words(spark):
    rows = spark.createDataFrame([("00", "no cat.", "Köln 1"), ("00", "no cat.", "Köln 1"), ("00", "no cat.", "Köln Köln")], "sub_account string, category string, purpose string")
    out = rule_analysis.keyword_suggestions(rows)
    assert "Aggregate [sub_account" in _plan(out).split("ArrowEvalPython")[1]
    assert [tuple(r) for r in out.collect()] == [("00", 1, "köln", 3)]
