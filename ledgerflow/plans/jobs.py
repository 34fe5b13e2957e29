"""End-to-end ledger jobs that write their results.

Every job works in a *run folder* on shared storage. Each stage writes its
result as Parquet into ``<run>/<stage>/attempt-<id>`` and counts as finished
only when the attempt carries Spark's ``_SUCCESS`` marker. A restarted job
with the same run folder reads finished stages back and redoes only the rest,
and a half-written attempt of a stopped run is never read. Reading stage
results back also cuts the lineage, so a lost executor recomputes from the
last finished stage instead of from the raw files.

A new ledger version is published as its own folder; the stored ledger that
was read is never written to, and an output path equal to an input path is
refused before anything is written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import categorize as CAT, merge as M, reports as REP
from ledgerflow.plans import catalog as Q
from ledgerflow.session import new_work_dir
from ledgerflow.sinks import exports as X
from ledgerflow.sources import rules as R, statements as ST, tables as T

A = S.ACCOUNT


class StopAfter(Exception):
    """Raised when a job is asked to stop after a given stage (used to test restarts)."""


# ---------------------------------------------------------------- stage files


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def finished_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The first attempt folder of a stage that carries ``_SUCCESS``, if any."""
    fs, p = _fs(spark, stage_dir)
    if not fs.exists(p):
        return None
    attempts = sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())
    for a in attempts:
        if _exists(spark, a + "/_SUCCESS"):
            return a
    return None


def stage(
    spark: SparkSession,
    run_dir: str,
    name: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Result of one job stage, computed and written only when not finished before."""
    stage_dir = os.path.join(run_dir, name)
    done = finished_attempt(spark, stage_dir)
    # a partitioned result without rows has no file that could tell its columns
    result = build() if done is None or partition_by else None
    if done is None:
        target = os.path.join(stage_dir, f"attempt-{uuid.uuid4().hex[:12]}")
        writer = result.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        done = target
    if stop_after == name:
        raise StopAfter(name)
    return (spark.read.schema(result.schema) if partition_by else spark.read).parquet(done)


# ---------------------------------------------------------------- consolidation


def consolidated_by_day(appended: DataFrame) -> DataFrame:
    """The new ledger in ranges of account and booking day.

    Copies share account and day, so each range has them together: the rows
    move once, and none are sorted before.
    """
    return M.consolidate(appended.repartitionByRange(*A, "booking_date"))


def consolidate(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Fold every history and download export into the stored ledger.

    Stages: ``parsed`` (every data line with its reason), ``rejected_lines``
    and ``rejected_files`` (quarantine), ``ledger`` (the new ledger version),
    ``audit`` (merge arithmetic per account). Raises when the audit fails.
    """
    ledger_path = os.path.join(tables_dir, "ledger.parquet")
    X.refuse_same_path(os.path.join(run_dir, "ledger"), [ledger_path, tables_dir])
    lines = T.read_statement_lines(spark, tables_dir)
    catalog = ST.file_catalog(lines)
    parsed = stage(spark, run_dir, "parsed", lambda: ST.parse_data_lines(lines, catalog), stop_after=stop_after)
    rejected_lines = stage(spark, run_dir, "rejected_lines", lambda: ST.rejected(parsed), stop_after=stop_after)
    rejected_files = stage(
        spark, run_dir, "rejected_files",
        lambda: catalog.filter(~F.col("header_ok")).select("file_name", "kind", *A, "field_count"),
        stop_after=stop_after,
    )
    stored = T.read_ledger(spark, tables_dir)
    appended = M.append_files(stored, ST.file_bookings(parsed))
    new_ledger = stage(spark, run_dir, "ledger", lambda: consolidated_by_day(appended), stop_after=stop_after)
    audit = stage(spark, run_dir, "audit", lambda: M.merge_audit(appended, new_ledger), stop_after=stop_after)
    failed = audit.filter(~F.col("ok")).limit(1).count()
    if failed:
        raise RuntimeError("merge audit failed: kept plus dropped rows differ from the input rows")
    return {
        "parsed": parsed,
        "rejected_lines": rejected_lines,
        "rejected_files": rejected_files,
        "ledger": new_ledger,
        "audit": audit,
        "catalog": catalog,
    }


def consolidate_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a full consolidation into a new run folder; returns the new ledger version."""
    run = new_work_dir(spark, "consolidate")
    return consolidate(spark, tables_dir, run)["ledger"].select(*S.LEDGER_COLUMNS)


def resume_consolidation(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Finish a consolidation in ``run_dir``, reusing every stage an earlier attempt finished.

    Without a run folder, a new run is started, stopped after its first
    stage and resumed, which is the restart path every real failure takes.
    """
    if run_dir is None:
        run_dir = new_work_dir(spark, "consolidate")
        try:
            consolidate(spark, tables_dir, run_dir, stop_after="parsed")
        except StopAfter:
            pass
    return consolidate(spark, tables_dir, run_dir)["ledger"].select(*S.LEDGER_COLUMNS)


def _largest_download(spark: SparkSession, tables_dir: str) -> str:
    cat = ST.header_report(T.read_statement_lines(spark, tables_dir))
    row = (
        cat.filter((F.col("kind") == C.KIND_DOWNLOAD) & F.col("header_ok"))
        .orderBy(F.col("data_lines").desc(), F.col("file_name"))
        .select("file_name")
        .first()
    )
    if row is None:
        raise ValueError("no download with an accepted header")
    return row["file_name"]


def consolidate_one_download(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Fold one download into its account's history; the new history, newest first.

    Writes profiles and daily totals of the stored rows, the download and the
    result, the merge audit and the account's new history version. A file
    with a refused header fails the run.
    """
    file_name = file_name or _largest_download(spark, tables_dir)
    lines = T.read_statement_lines(spark, tables_dir).filter(F.col("file_name") == file_name)
    cat = ST.file_catalog(lines).first()
    if cat is None or cat["kind"] != C.KIND_DOWNLOAD or not cat["header_ok"]:
        raise ValueError(f"{file_name} is not a download with an accepted header")
    run = new_work_dir(spark, "one-download")
    key = [cat[c] for c in A]
    stored = T.read_ledger(spark, tables_dir).filter(
        (F.col("branch") == key[0]) & (F.col("account_no") == key[1]) & (F.col("sub_account") == key[2])
    )
    parsed = stage(spark, run, "parsed", lambda: ST.parse_data_lines(lines))
    download = ST.accepted_bookings(parsed, C.KIND_DOWNLOAD)
    appended = M.append_bookings(stored, None, download)
    history = stage(spark, run, "history", lambda: M.consolidate(appended))
    for name, rows in [("stored", stored), ("download", download), ("result", history)]:
        stage(spark, run, f"profile_{name}", lambda rows=rows: REP.profile(rows))
        stage(spark, run, f"daily_totals_{name}", lambda rows=rows: REP.daily_totals(rows))
    audit = stage(spark, run, "audit", lambda: M.merge_audit(appended, history))
    if audit.filter(~F.col("ok")).limit(1).count():
        raise RuntimeError("merge audit failed")
    return REP.newest_first(history).select(*S.LEDGER_COLUMNS, "position")


def upsert_touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge incoming bookings by rewriting only the account-months they touch.

    The run folder gets the touched account-months and their merged rows; the
    stored ledger's files stay as they are, and :func:`with_rewritten_months`
    reads both together. Returns one row per touched account-month.
    """
    return touched_months(spark, tables_dir, new_work_dir(spark, "touched-months"))["report"]


def touched_months(spark: SparkSession, tables_dir: str, run_dir: str) -> dict[str, DataFrame]:
    """The stages of :func:`upsert_touched_months`: ``touched``, ``slices`` (merged rows) and ``report``."""
    month = [*A, "year_month"]
    parsed = stage(spark, run_dir, "parsed", lambda: ST.parse_data_lines(T.read_statement_lines(spark, tables_dir)))
    incoming = M.append_files(None, ST.file_bookings(parsed)).withColumn("year_month", C.year_month())
    touched = stage(spark, run_dir, "touched", lambda: incoming.select(*month).distinct())
    stored = T.read_ledger(spark, tables_dir).withColumn("year_month", C.year_month())
    stored = M.key_join(stored, touched, month, "left_semi").select(
        *S.LEDGER_COLUMNS, F.lit(S.ORIGIN_LEDGER).alias("origin"), F.lit(None).cast("string").alias("file_name"), "year_month"
    )
    appended = stored.unionByName(incoming)
    slices = stage(spark, run_dir, "slices", lambda: M.deduplicate(appended, M.SAME_BOOKING, M.survivor_order()))
    from_ledger = F.col("origin") == S.ORIGIN_LEDGER
    before = appended.groupBy(*month).agg(F.count_if(from_ledger).alias("stored_rows"), F.count_if(~from_ledger).alias("incoming_rows"))
    after = slices.groupBy(*month).agg(F.count(F.lit(1)).alias("rows_after"), F.count_if(~from_ledger).alias("added"))
    report = stage(spark, run_dir, "report", lambda: M.key_join(before, after, month, "left").select(*month, "stored_rows", "incoming_rows", "rows_after", "added"))
    return {"touched": touched, "slices": slices, "report": report}


def with_rewritten_months(ledger: DataFrame, touched: DataFrame, slices: DataFrame) -> DataFrame:
    """The ledger as it stands after an upsert: stored rows of untouched account-months, merged rows of the others."""
    untouched = M.key_join(ledger.withColumn("year_month", C.year_month()), touched, [*A, "year_month"], "left_anti")
    return untouched.select(*S.LEDGER_COLUMNS).unionByName(slices.select(*S.LEDGER_COLUMNS))


# ---------------------------------------------------------------- categorization and reports


def categorized_by_day(bookings: DataFrame, versions: DataFrame) -> DataFrame:
    """Categorized bookings in ranges of account and booking day; an account with a large share of them spans several tasks.

    The ranges are dealt before the keywords are matched: finding their bounds
    takes a look at all rows, which would otherwise match every booking twice.
    """
    return categorized_in_place(bookings.repartitionByRange(*A, "booking_date"), versions)


def categorized_in_place(dealt: DataFrame, versions: DataFrame) -> DataFrame:
    """As :func:`categorized_by_day`, for bookings stored in such ranges already."""
    return CAT.categorize(C.with_derived_columns(dealt), CAT.RuleConfig.from_files(versions)).sortWithinPartitions(*A, "booking_date")


def recategorize_ledger(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Categorize every stored booking with the current rules and write the result.

    Writes the categorized ledger (sorted by account and day, so each account's
    rows are contiguous and pruned by Parquet statistics) and the list of malformed
    rule files; returns the categorized ledger.
    """
    run_dir = run_dir or new_work_dir(spark, "recategorize")
    stage(spark, run_dir, "malformed_rules", lambda: R.validate(T.read_rule_file_versions(spark, tables_dir)).filter(F.col("status") == R.STATUS_MALFORMED))
    out = stage(
        spark, run_dir, "categorized",
        lambda: categorized_by_day(T.read_ledger(spark, tables_dir, spread_out=False), T.read_rule_file_versions(spark, tables_dir)).select(*Q.CATEGORIZED_COLUMNS),
    )
    return out


def monthly_report(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Monthly totals per account, with the per-account pivot and closing balances written."""
    run_dir = run_dir or new_work_dir(spark, "report")
    totals = stage(spark, run_dir, "monthly_totals", lambda: Q.monthly_report(spark, tables_dir))
    stage(spark, run_dir, "pivot_lines", lambda: X.pivot_lines(totals))
    stage(spark, run_dir, "closing_balances", lambda: Q.closing_balances(spark, tables_dir))
    return totals


def statement_run(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The whole run for all accounts: consolidate, recategorize, report, balances.

    Writes per input file and for the merged ledger the profiles and daily
    totals, the quarantine, the new ledger version, the categorized ledger,
    the per-account pivot lines and the closing balances; returns one row per
    account of the new ledger with its closing balance.
    """
    run_dir = run_dir or new_work_dir(spark, "statement-run")
    merged = consolidate(spark, tables_dir, run_dir)
    ledger = merged["ledger"]
    files = ST.accepted_bookings(merged["parsed"])
    stage(spark, run_dir, "file_profiles", lambda: REP.profile(files, ["file_name"]))
    stage(spark, run_dir, "file_daily_totals", lambda: REP.daily_totals(files, ["file_name"]))
    stage(spark, run_dir, "ledger_profile", lambda: REP.profile(ledger))
    stage(spark, run_dir, "ledger_daily_totals", lambda: REP.daily_totals(ledger))
    versions = T.read_rule_file_versions(spark, tables_dir)
    categorized = stage(
        spark, run_dir, "categorized",
        lambda: categorized_in_place(ledger, versions),
    )
    totals = stage(spark, run_dir, "monthly_totals", lambda: REP.monthly_totals(categorized))
    stage(spark, run_dir, "pivot_lines", lambda: X.pivot_lines(totals))
    balances = stage(
        spark, run_dir, "closing_balances",
        lambda: REP.closing_balances(ledger, T.read_opening_balances(spark, tables_dir)),
    )
    return balances.select(*A, "row_count", "opening_balance", "debit_sum", "credit_sum", "closing_balance")


# ---------------------------------------------------------------- text exports


def _export(spark: SparkSession, lines: DataFrame, by: list[str], purpose: str, inputs: list[str]) -> DataFrame:
    run_dir = new_work_dir(spark, purpose)
    X.refuse_same_path(os.path.join(run_dir, "files"), inputs)
    staged = stage(spark, run_dir, "lines", lambda: lines)
    files = X.write_line_files(staged, os.path.join(run_dir, "files"), by)
    stage(spark, run_dir, "written_files", lambda: files)
    return staged


def _export_categories(spark: SparkSession, rows: DataFrame, to_lines: Callable[[DataFrame], DataFrame], purpose: str, tables_dir: str) -> DataFrame:
    """Exports stored rows with categories, after listing the categories that Latin-1 cannot hold."""
    stage(spark, new_work_dir(spark, purpose), "unwritable_categories", lambda: X.unwritable_categories(rows))
    return _export(spark, to_lines(rows), A, purpose, [tables_dir])


def export_ledger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each account's history as a Latin-1 file in its own folder; returns the lines."""
    lines = X.ledger_lines(T.read_ledger(spark, tables_dir))
    return _export(spark, lines, A, "export-ledger", [tables_dir, os.path.join(tables_dir, "ledger.parquet")])


def export_categorized_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each account's categorized bookings as a Latin-1 file; returns the lines."""
    return _export_categories(spark, recategorize_ledger(spark, tables_dir), X.categorized_lines, "export-categorized", tables_dir)


def export_pivot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each account's category-by-month table as a Latin-1 file; returns the lines."""
    totals = stage(spark, new_work_dir(spark, "report"), "monthly_totals", lambda: Q.monthly_report(spark, tables_dir))
    return _export_categories(spark, totals, X.pivot_lines, "export-pivot", tables_dir)


def export_daily_totals_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily control totals of each accepted input file; returns the lines."""
    parsed = ST.parse_data_lines(T.read_statement_lines(spark, tables_dir))
    totals = REP.daily_totals(ST.accepted_bookings(parsed), ["file_name"])
    files = ST.file_catalog(T.read_statement_lines(spark, tables_dir)).filter(
        (F.col("kind") != C.KIND_UNKNOWN) & F.col("header_ok")
    )
    lines = X.daily_totals_lines(totals, files)
    return _export(spark, lines, ["file_name"], "export-daily-totals", [tables_dir])
