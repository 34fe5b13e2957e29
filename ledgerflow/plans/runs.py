"""Runs that build on each other through a published ledger (see :mod:`ledgerflow.sinks.ledger_versions`).

Without a ledger folder each function starts a ledger of its own below the
session's checkpoint folder. A run that was stopped can be started again with
the same folders: finished stages and published versions are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import categorize as CAT, merge as M, withdrawals as W
from ledgerflow.plans.jobs import stage
from ledgerflow.session import new_work_dir
from ledgerflow.sinks.ledger_versions import LedgerVersions, Version
from ledgerflow.sources import folders, recovery as RE, rules as R, statements as ST, tables as T

A = S.ACCOUNT
GROUP = [*A, "year_month", "direction", "category"]


def _quarantine(spark: SparkSession, run_dir: str, parsed: DataFrame, catalog: DataFrame) -> None:
    """Writes the refused files and lines with their reasons."""
    stage(spark, run_dir, "rejected_lines", lambda: ST.rejected(parsed))
    stage(spark, run_dir, "rejected_files", lambda: catalog.filter(~F.col("header_ok")).select("file_name", "kind", *A, "field_count"))


def _categorized(bookings: DataFrame, versions: DataFrame) -> DataFrame:
    return CAT.categorize(C.with_derived_columns(bookings), CAT.RuleConfig.from_files(versions))


# ---------------------------------------------------------------- a folder of files


def run_export_folder(spark: SparkSession, folder: str, ledger_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Builds or updates a ledger from a folder of export and rule files alone; bookings and totals by month and category.

    Writes the refused files and lines, the malformed rule files and the
    report, and publishes the merged ledger. Running again over the same
    folder and ledger publishes nothing new and gives the same report.
    """
    run_dir = run_dir or new_work_dir(spark, "export-folder")
    ledger = LedgerVersions(spark, ledger_dir or os.path.join(run_dir, "ledger"))
    scanned = stage(spark, run_dir, "scanned", lambda: folders.scan_export_lines(spark, folder))
    lines = folders.number_lines(scanned)
    catalog = stage(spark, run_dir, "files", lambda: ST.file_catalog(lines))
    parsed = stage(spark, run_dir, "parsed", lambda: ST.parse_data_lines(lines, catalog))
    _quarantine(spark, run_dir, parsed, catalog)
    rule_files = stage(spark, run_dir, "rule_files", lambda: folders.read_rule_folder(spark, folder))
    stage(spark, run_dir, "malformed_rules", lambda: R.validate(rule_files).filter(F.col("status") == R.STATUS_MALFORMED))
    version = ledger.merge(ST.file_bookings(parsed))
    totals = _categorized(ledger.read(version), rule_files).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("bookings"), C.money_sum("amount").alias("total"))
    return stage(spark, run_dir, "monthly_totals", lambda: totals)


# ---------------------------------------------------------------- month by month


def _monthly_versions(spark: SparkSession, tables_dir: str, run_dir: str, ledger_dir: str | None) -> tuple[LedgerVersions, list[tuple[Version, int]]]:
    """One published version for each month in which export files arrived, and its number of files."""
    ledger = LedgerVersions(spark, ledger_dir or os.path.join(run_dir, "ledger"))
    lines = T.read_statement_lines(spark, tables_dir)
    arrived = T.read_statement_files(spark, tables_dir).groupBy("file_name").agg(F.date_format(F.min("received_at"), "yyyy/MM").alias("run_month"))
    catalog = stage(spark, run_dir, "files", lambda: ST.file_catalog(lines).filter(F.col("kind") != C.KIND_UNKNOWN).join(arrived, "file_name"))
    parsed = stage(
        spark, run_dir, "parsed",
        lambda: ST.parse_data_lines(lines, catalog.drop("run_month")).join(catalog.select("file_name", "run_month"), "file_name"),
        partition_by=["run_month"],
    )
    _quarantine(spark, run_dir, parsed, catalog)
    months = catalog.groupBy("run_month").count().orderBy("run_month").collect()  # calendar months
    stored = T.read_ledger(spark, tables_dir)
    return ledger, [
        (ledger.merge(ST.file_bookings(parsed.filter(F.col("run_month") == month)), start=stored, label=month), files) for month, files in months
    ]


def monthly_ledger_runs(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Consolidates the export files month by month as they arrived; one row for each run.

    Each run reads the ledger that the run before published, adds the bookings
    that are new and publishes the result.
    """
    _, runs = _monthly_versions(spark, tables_dir, run_dir or new_work_dir(spark, "monthly-runs"), ledger_dir)
    figures = ["incoming_rows", "rows_before", "rows_after", "added_rows"]
    rows = [(v.number, v.label, files, *[v.figures[f] for f in figures]) for v, files in runs]
    return spark.createDataFrame(rows, "version int, run_month string, files long, " + ", ".join(f"{f} long" for f in figures))


def _changes_by_run(categorized: DataFrame) -> DataFrame:
    """What each run changed in each group's total, from bookings with their ``source``: 0 for the stored ledger, else the run."""
    sums = categorized.groupBy(*GROUP, "source").agg(C.money_sum("amount").alias("total"))
    change = F.struct(F.col("source").alias("run"), F.col("total").alias("change"))
    taken_back = F.struct(F.lit(1).alias("run"), (-F.col("total")).alias("change"))
    changes = sums.select(*GROUP, F.inline(F.when(F.col("source") == 0, F.array(change, taken_back)).otherwise(F.array(change))))
    # by month, so that the sums and both running figures need no further move
    return changes.repartition(*A, "year_month").groupBy(*GROUP, "run").agg(C.money_sum("change").alias("change"))


def restated_months(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Figures of months already reported that a later monthly run changed, before and after the run.

    Every booking is categorized once, with the run that added it (the first
    run also takes back what it removed from the stored ledger); running sums
    over the runs of a group give its total before and after each.
    """
    run_dir = run_dir or new_work_dir(spark, "restated-months")
    ledger, runs = _monthly_versions(spark, tables_dir, run_dir, ledger_dir)
    stored = T.read_ledger(spark, tables_dir)
    changes = stored.withColumn("source", F.lit(0))
    for version, _ in runs:
        added = spark.read.schema(S.LEDGER_SCHEMA).parquet(version.added)
        changes = changes.unionByName(added.withColumn("source", F.lit(version.number)))
    sums = _changes_by_run(_categorized(changes, T.read_rule_file_versions(spark, tables_dir)))
    group = Window.partitionBy(*GROUP).orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month = Window.partitionBy(*A, "year_month")
    names = spark.createDataFrame([(v.number, v.label) for v, _ in runs], "run int, run_month string")
    out = sums.withColumns({"after": F.sum("change").over(group), "reported": F.min("run").over(month)})
    return out.filter((F.col("change") != 0) & (F.col("run") > F.col("reported"))).join(names, "run").select(
        F.col("run").alias("version"), "run_month", *GROUP,
        (F.col("after") - F.col("change")).cast(S.MONEY_SUM).alias("total_before"),
        F.col("after").cast(S.MONEY_SUM).alias("total_after"),
    )


# ---------------------------------------------------------------- taking bookings back


def vanished_bookings(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Consolidated bookings that a later download of their day no longer shows."""
    run_dir = run_dir or new_work_dir(spark, "vanished")
    lines = T.read_statement_lines(spark, tables_dir)
    catalog = stage(spark, run_dir, "files", lambda: ST.file_catalog(lines))
    parsed = stage(spark, run_dir, "parsed", lambda: ST.parse_data_lines(lines, catalog))
    ledger = LedgerVersions(spark, os.path.join(run_dir, "ledger"))
    merged = ledger.read(ledger.merge(ST.file_bookings(parsed), start=T.read_ledger(spark, tables_dir)))
    return W.vanished(merged, ST.accepted_bookings(parsed, C.KIND_DOWNLOAD), catalog)


def withdraw_files(spark: SparkSession, tables_dir: str, file_names: DataFrame | None = None, ledger_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Takes the bookings of faulty export files back out of the ledger, unless another source shows them too.

    ``file_names`` has a column file_name; by default it is every file that
    arrived by SFTP. Publishes the corrected ledger, which later merges keep
    free of the withdrawn files; returns the bookings that went or were
    replaced by another copy.
    """
    run_dir = run_dir or new_work_dir(spark, "withdraw")
    if file_names is None:
        file_names = T.read_statement_files(spark, tables_dir).filter(F.col("channel") == "sftp")
    withdrawn = stage(spark, run_dir, "withdrawn_files", lambda: file_names.select("file_name").distinct().select("file_name", *C.file_attributes("file_name")))
    parsed = stage(spark, run_dir, "parsed", lambda: ST.parse_data_lines(T.read_statement_lines(spark, tables_dir)))
    ledger = LedgerVersions(spark, ledger_dir or os.path.join(run_dir, "ledger"))
    read = ledger.latest()
    stored = ledger.read(read) if read else T.read_ledger(spark, tables_dir)
    both = stage(spark, run_dir, "survivors", lambda: W.survivors_without(stored, ST.file_bookings(parsed), withdrawn))
    if read is None:  # the ledger as it was before stays readable as a version too
        read = ledger.replace(both.select(*W.ledger_columns("old")), None, dealt=True)
    ledger.replace(both.filter(F.col("new").isNotNull()).select(*W.ledger_columns("new")), read, withdrawn, dealt=True)
    return W.withdrawal_report(both)


# ---------------------------------------------------------------- bookings of refused files and lines


def recover_rejected_bookings(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Bookings read from refused export files and from broken lines, and whether the consolidated ledger holds them.

    Publishes a ledger version with those it lacks, each once: where one file
    shows a booking whole and another without a column, the whole one is added.
    Also writes the lines that stay rejected, with their reasons.
    """
    run_dir = run_dir or new_work_dir(spark, "recovery")
    ledger = LedgerVersions(spark, ledger_dir or os.path.join(run_dir, "ledger"))
    lines = T.read_statement_lines(spark, tables_dir)
    layouts = stage(spark, run_dir, "files", lambda: RE.header_layouts(lines, ST.file_catalog(lines)))
    parsed = stage(spark, run_dir, "parsed", lambda: ST.accepted_bookings(ST.parse_data_lines(lines, layouts)))
    origin = F.when(F.col("batch_seq") == 0, F.lit(S.ORIGIN_HISTORY)).otherwise(F.lit(S.ORIGIN_DOWNLOAD))
    merged = ledger.read(ledger.merge(parsed.withColumn("origin", origin), start=T.read_ledger(spark, tables_dir)))

    reread = stage(spark, run_dir, "reread", lambda: RE.reread_lines(lines, layouts))
    candidates = stage(spark, run_dir, "joined_lines", lambda: RE.joined_lines(reread))
    joined = stage(spark, run_dir, "joined_bookings", lambda: RE.first_of_overlapping(candidates))
    stage(spark, run_dir, "still_rejected", lambda: RE.still_rejected(reread, joined))
    columns = [*ST.BOOKING_FILE_COLUMNS, "lacks"]
    recovered = reread.filter(F.col("reason").isNull()).select(*columns).unionByName(joined.select(*columns))

    key = [*M.SAME_BOOKING, "lacks"]
    held = RE.held_by(recovered, merged).withColumn("_held", F.lit(True))
    recovered = stage(spark, run_dir, "recovered", lambda: M.key_join(recovered, held, key, "left").withColumn("in_ledger", F.coalesce("_held", F.lit(False))).drop("_held"))
    lacking = recovered.filter(~F.col("in_ledger")).withColumn("origin", origin)
    whole = F.size("lacks") == 0
    parts = lacking.filter(~whole)
    parts = M.key_join(parts, RE.held_by(parts, lacking.filter(whole)), key, "left_anti")
    ledger.merge(lacking.filter(whole).unionByName(parts).drop("lacks", "in_ledger"))
    return recovered.drop("lacks")
