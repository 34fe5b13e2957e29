"""Reports without transfers between the sub-accounts of one holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C

HOLDER_DAY = ["branch", "account_no", "booking_date", "moved"]


def internal_transfers(ledger: DataFrame) -> DataFrame:
    """Bookings that are one side of a transfer within a holder, as groups of equal text with their number.

    On one day and for one amount, a sub-account's debits are transfers as far
    as the holder's other sub-accounts have credits, and the other way round;
    where only some are, those with the smallest match text. Equal bookings are
    counted before anything is ordered, so a day with very many of them is
    ordered by its distinct texts only.

    Columns: account key, booking_date, match_text, debit, credit, leaving.
    """
    sent = F.col("debit").isNotNull() & F.col("credit").isNull() & (F.col("debit") < 0)
    received = F.col("credit").isNotNull() & F.col("debit").isNull() & (F.col("credit") > 0)
    sides = ledger.filter(sent | received).withColumns({"moved": F.coalesce(-F.col("debit"), F.col("credit")), "sent": F.col("debit").isNotNull()})
    each = sides.groupBy(*HOLDER_DAY, "sub_account").agg(F.count_if("sent").alias("debits"), F.count_if(~F.col("sent")).alias("credits"))
    holder = Window.partitionBy(*HOLDER_DAY)
    others = each.select(
        *HOLDER_DAY, "sub_account",
        (F.sum("credits").over(holder) - F.col("credits")).alias("debits_matched"),
        (F.sum("debits").over(holder) - F.col("debits")).alias("credits_matched"),
    ).filter("debits_matched > 0 or credits_matched > 0")
    matched = sides.join(others, [*HOLDER_DAY, "sub_account"]).withColumn("quota", F.when(F.col("sent"), F.col("debits_matched")).otherwise(F.col("credits_matched")))
    texts = matched.groupBy(*HOLDER_DAY, "sub_account", "sent", "debit", "credit", "quota", C.match_text().alias("match_text")).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy(*HOLDER_DAY, "sub_account", "sent").orderBy("match_text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("rows").over(order) - F.col("rows")
    return texts.withColumn("leaving", F.least("rows", F.col("quota") - before)).filter("leaving > 0").select(*S.ACCOUNT, "booking_date", "match_text", "debit", "credit", "leaving")


def transfer_free_totals(categorized: DataFrame, transfers: DataFrame) -> DataFrame:
    """Monthly totals of a categorized ledger less its categorized transfers; groups of transfers alone are left out."""
    group = [*S.ACCOUNT, "year_month", "direction", "category"]
    all_rows = categorized.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), C.money_sum("amount").alias("total"))
    leaving = transfers.groupBy(*group).agg((-F.sum("leaving")).alias("rows"), (-C.money_sum(F.col("amount") * F.col("leaving"))).alias("total"))
    left = all_rows.unionByName(leaving).groupBy(*group).agg(F.sum("rows").alias("rows"), C.money_sum("total").alias("total"))
    return left.filter("rows > 0").select(*group, "total")
