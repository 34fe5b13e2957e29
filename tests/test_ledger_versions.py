"""A published ledger moves on whole: readers keep their version and no writer's bookings get lost.

All accounts and bookings here are made up for the tests.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import merge as M
from ledgerflow.plans import runs
from ledgerflow.sinks import ledger_versions
from ledgerflow.sinks.ledger_versions import LedgerVersions
from tests.conftest import data_dir
from tests.tables import booking

ACCOUNT = ("417", "0000001", "00")


def bookings(spark, purposes, file_name="Liste_417_000000100_20240101_120000.csv"):
    rows = spark.createDataFrame([booking(ACCOUNT, "2024-01-02", purpose=p, debit="-1.00", batch_seq=20240101120000, line_no=i) for i, p in enumerate(purposes)], S.LEDGER_SCHEMA)
    return rows.withColumns({"origin": F.lit(S.ORIGIN_DOWNLOAD), "file_name": F.lit(file_name)})


def purposes(ledger):
    return sorted(r.purpose for r in ledger.select("purpose").collect())


def test_merges_add_what_is_new_and_readers_keep_their_version(spark, scratch):
    ledger = LedgerVersions(spark, scratch)
    assert ledger.latest() is None and ledger.read().count() == 0
    first = ledger.merge(bookings(spark, ["a", "a", "b"]))
    opened = ledger.read()
    second = ledger.merge(bookings(spark, ["b", "c", "c"]))
    assert (first.number, second.number) == (1, 2)
    assert purposes(opened) == ["a", "b"] and purposes(ledger.read()) == ["a", "b", "c"]
    assert second.figures == {"rows_before": 2, "rows_after": 3, "added_rows": 1, "incoming_rows": 3}
    assert ledger.merge(bookings(spark, ["c"])).number == 2  # nothing new, nothing published
    assert ledger.merge(bookings(spark, ["c"]), label="2024/01").number == 3
    assert ledger.merge(bookings(spark, ["d"]), label="2024/01").number == 3  # done before under this label


def test_two_writers_at_once_lose_no_bookings(spark, scratch):
    LedgerVersions(spark, scratch).merge(bookings(spark, ["a"]))
    with ThreadPoolExecutor(4) as pool:
        done = list(pool.map(lambda p: LedgerVersions(spark, scratch).merge(bookings(spark, [p, "a"])), "bcde"))
    ledger = LedgerVersions(spark, scratch)
    assert sorted(v.number for v in done) == [2, 3, 4, 5]
    assert purposes(ledger.read()) == ["a", "b", "c", "d", "e"]


def test_a_taken_number_is_never_published_twice(spark, scratch):
    ledger = LedgerVersions(spark, scratch)
    version = ledger.merge(bookings(spark, ["a"]))
    exists, ledger._files = ledger._files, _Blind(ledger._files)  # as if the other writer came between the look and the rename
    assert ledger._publish(version) is False
    ledger._files = exists
    assert ledger.latest() == version and purposes(ledger.read()) == ["a"]


class _Blind:
    """A file system that does not see a version's folder when asked for it the first time."""

    def __init__(self, files):
        self.files, self.asked = files, False

    def exists(self, path):
        first, self.asked = not self.asked, True
        return not first and self.files.exists(path)

    def __getattr__(self, name):
        return getattr(self.files, name)


def test_many_merges_leave_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger_versions, "MOST_PARTS", 3)
    ledger = LedgerVersions(spark, scratch)
    for purpose in "abcdef":
        version = ledger.merge(bookings(spark, [purpose]))
        assert len(version.parts) <= 3
    assert purposes(ledger.read()) == list("abcdef") and version.figures["rows_after"] == 6


def test_a_small_merge_reads_only_the_files_that_can_hold_its_bookings(spark, scratch):
    rows = [booking(("417", f"{a:07d}", "00"), f"2024-{m:02d}-01", purpose="rent", debit="-1.00", line_no=m) for a in range(40) for m in range(1, 13)]
    stored = spark.createDataFrame(rows, S.LEDGER_SCHEMA)
    ledger = LedgerVersions(spark, os.path.join(scratch, "with blank+plus"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else a ledger this small is one file
    try:
        version = ledger.merge(bookings(spark, ["first"]), start=stored)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = ledger.read().select("_metadata.file_path").distinct().count()
    download = stored.filter("account_no = '0000007' and booking_date < '2024-03-01'").withColumn("purpose", F.explode(F.array(F.lit("rent"), F.lit("new"))))
    download = download.withColumns({"origin": F.lit(S.ORIGIN_DOWNLOAD), "file_name": F.lit("x.csv")})
    assert files > 4 and 1 <= len(ledger.files_for(download, version)) <= 2
    whole = M.consolidate(M.append_files(ledger.read(), download))
    ledger.merge(download)
    assert sorted(map(tuple, ledger.read().collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_a_merge_moves_rows_once_and_only_stored_bookings_of_its_months(spark, scratch):
    stored = spark.createDataFrame([booking(ACCOUNT, f"2024-{m:02d}-01", purpose="rent", debit="-1.00", line_no=m) for m in range(1, 13)], S.LEDGER_SCHEMA)
    ledger = LedgerVersions(spark, scratch)
    version = ledger.merge(bookings(spark, ["first"]), start=stored)
    download = stored.filter("line_no = 5").withColumn("purpose", F.explode(F.array(F.lit("rent"), F.lit("new"))))
    lacking = ledger.lacking(download.withColumns({"origin": F.lit(S.ORIGIN_DOWNLOAD), "file_name": F.lit("x.csv")}), version)
    assert purposes(lacking) == ["new"]
    plan = lacking._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning(branch" not in plan and "SortMergeJoin" not in plan


def test_withdrawn_files_stay_out_of_later_merges(spark, scratch):
    ledger = LedgerVersions(spark, scratch)
    first = ledger.merge(bookings(spark, ["good"]).unionByName(bookings(spark, ["bad"], "faulty.csv")))
    files = spark.createDataFrame([("faulty.csv",)], "file_name string")
    ledger.replace(ledger.read().filter("purpose = 'good'"), first, files)
    ledger.merge(bookings(spark, ["bad", "worse"], "faulty.csv").unionByName(bookings(spark, ["new"])))
    assert purposes(ledger.read()) == ["good", "new"]
    with pytest.raises(RuntimeError, match="moved on"):
        ledger.replace(ledger.read(first), first)


def test_monthly_runs_build_on_each_other_and_can_be_resumed(spark, scratch):
    tables, folder = data_dir("sf0.001"), os.path.join(scratch, "ledger")
    rows = runs.monthly_ledger_runs(spark, tables, folder, os.path.join(scratch, "run")).orderBy("version").collect()
    assert [r.version for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.rows_after == b.rows_before and b.rows_after == b.rows_before + b.added_rows for a, b in zip(rows, rows[1:]))
    again = runs.monthly_ledger_runs(spark, tables, folder, os.path.join(scratch, "another run")).orderBy("version").collect()
    assert again == rows and LedgerVersions(spark, folder).latest().number == len(rows)
    ledger = LedgerVersions(spark, folder).read()
    assert ledger.count() == rows[-1].rows_after == ledger.select(*M.SAME_BOOKING).distinct().count()
