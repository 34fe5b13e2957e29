"""Readers for the stored tables of a ledger installation (Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


# Bytes of stored (compressed) input per task when a scan has to be spread.
SPREAD_BYTES = 1 << 20


def spread(df: DataFrame, bytes_per_task: int = SPREAD_BYTES) -> DataFrame:
    """Spread a scan over more tasks when it has fewer input splits than its size calls for.

    A table that arrives in several splits is left as it is, so a large one is
    never shuffled for this; a table stored as one small file would otherwise run its whole first stage in one task.
    The target is one task per ``bytes_per_task`` of stored input (from the
    plan's size statistics, no job), never more than the cluster's cores, so
    tiny tables stay in one partition.
    """
    if df.rdd.getNumPartitions() > 1:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    wanted = max(1, min(cores, size // bytes_per_task))
    return df.repartition(wanted) if wanted > 1 else df


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread_out: bool = False, bytes_per_task: int = SPREAD_BYTES
) -> DataFrame:
    """Read one stored table ``<tables_dir>/<name>.parquet`` (optionally spread, see :func:`spread`)."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return spread(df, bytes_per_task) if spread_out else df


def read_ledger(spark: SparkSession, tables_dir: str, spread_out: bool = True) -> DataFrame:
    """The stored booking history of all accounts (23 columns)."""
    return read_table(spark, tables_dir, "ledger", spread_out)


def read_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export files, one row per physical line: file_name, line_no, line."""
    # parsing costs far more per stored byte than the ledger's aggregations
    return read_table(spark, tables_dir, "statement_lines", spread_out=True, bytes_per_task=SPREAD_BYTES // 8)


def read_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival log of export files: file_name, received_at, channel."""
    return read_table(spark, tables_dir, "statement_files")


def read_rule_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved versions of the categorization rule files: file_name, saved_at, content."""
    return read_table(spark, tables_dir, "rule_files")


def read_opening_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balance of each account before its first booking."""
    return read_table(spark, tables_dir, "opening_balances")
