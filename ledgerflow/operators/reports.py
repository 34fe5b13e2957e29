"""Reports over stored bookings: profiles, control totals, balances, pivots.

Every report groups by the account key first. Sums are exact decimals; a sum
over no values is 0.00 (a missing amount counts as nothing). Aggregations use
Spark's partial (map-side) aggregation, so a very large account is reduced
before any shuffle. Windows only ever run over already-aggregated rows (one
per account and day or month), never over raw bookings of a whole account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C

A = S.ACCOUNT


def profile(df: DataFrame, by: list[str] = A) -> DataFrame:
    """Row count, debit and credit sums, first and last booking day per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        C.money_sum("debit").alias("debit_sum"),
        C.money_sum("credit").alias("credit_sum"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
    )


def daily_totals(df: DataFrame, by: list[str] = A) -> DataFrame:
    """Debit and credit sums per group and booking day; days without rows are absent."""
    return df.groupBy(*by, "booking_date").agg(
        C.money_sum("debit").alias("debit"),
        C.money_sum("credit").alias("credit"),
    )


def opening_balances(opening: DataFrame) -> DataFrame:
    """One opening balance per account (repeated rows are copies)."""
    return opening.groupBy(*A).agg(F.max("opening_balance").alias("opening_balance"))


def closing_balances(df: DataFrame, opening: DataFrame) -> DataFrame:
    """Opening balance (0.00 when absent) plus all debits and credits per account."""
    sums = df.groupBy(*A).agg(
        F.count(F.lit(1)).alias("row_count"),
        C.money_sum("debit").alias("debit_sum"),
        C.money_sum("credit").alias("credit_sum"),
    )
    out = sums.join(opening_balances(opening), A, "left")
    ob = F.coalesce(F.col("opening_balance"), F.lit(0).cast(S.MONEY)).cast(S.MONEY)
    return out.select(
        *A,
        "row_count",
        ob.alias("opening_balance"),
        "debit_sum",
        "credit_sum",
        (ob + F.col("debit_sum") + F.col("credit_sum")).cast(S.MONEY_SUM).alias("closing_balance"),
    )


def currency_totals(df: DataFrame) -> DataFrame:
    """Rows, debit and credit sums per account and currency (null is its own group)."""
    return df.groupBy(*A, "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        C.money_sum("debit").alias("debit_sum"),
        C.money_sum("credit").alias("credit_sum"),
    )


def yearly_summary(df: DataFrame) -> DataFrame:
    """Income, expense and net flow per account and calendar year."""
    amt = F.coalesce(C.amount(), F.lit(0).cast(S.MONEY))
    is_expense = F.col("debit").isNotNull()
    out = df.groupBy(*A, F.year("booking_date").alias("year")).agg(
        F.count(F.lit(1)).alias("bookings"),
        C.money_sum(F.when(~is_expense, amt)).alias("income"),
        C.money_sum(F.when(is_expense, amt)).alias("expense"),
    )
    return out.select(*A, "year", "bookings", "income", "expense", (F.col("income") + F.col("expense")).cast(S.MONEY_SUM).alias("net"))


def _month_index(date_col: str = "booking_date"):
    return F.year(date_col) * 12 + F.month(date_col) - 1


def _month_text(index_col):
    year = F.floor(index_col / 12).cast("int")
    month = (index_col % 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("/"), F.lpad(month.cast("string"), 2, "0"))


def month_coverage(df: DataFrame) -> DataFrame:
    """First and last month, months with bookings and months without, per account."""
    months = df.select(*A, _month_index().alias("m")).groupBy(*A, "m").agg(F.lit(1).alias("_one"))
    per = months.groupBy(*A).agg(F.min("m").alias("first"), F.max("m").alias("last"), F.count(F.lit(1)).alias("n"))
    return per.select(
        *A,
        _month_text(F.col("first")).alias("first_month"),
        _month_text(F.col("last")).alias("last_month"),
        F.col("n").cast("int").alias("months_with_bookings"),
        (F.col("last") - F.col("first") + 1 - F.col("n")).cast("int").alias("missing_months"),
    )


def top_counterparties(df: DataFrame, k: int = 5) -> DataFrame:
    """The k counterparties each account pays most to (most negative debit sum)."""
    groups = (
        df.filter(F.col("counterparty").isNotNull() & F.col("debit").isNotNull())
        .groupBy(*A, "counterparty")
        .agg(C.money_sum("debit").alias("spend"), F.count(F.lit(1)).alias("bookings"))
    )
    w = Window.partitionBy(*A).orderBy(F.col("spend").asc(), F.col("counterparty").asc())
    ranked = groups.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*A, F.col("rank").cast("int"), "counterparty", "spend", "bookings")


def daily_balance_history(df: DataFrame, opening: DataFrame) -> DataFrame:
    """End-of-day balance of each account on every day it has bookings.

    Bookings are first summed per account and day; the running sum then runs
    over those daily rows only.
    """
    day = F.coalesce(F.col("debit"), F.lit(0).cast(S.MONEY)) + F.coalesce(F.col("credit"), F.lit(0).cast(S.MONEY))
    days = df.groupBy(*A, "booking_date").agg(C.zero_if_null(F.sum(day)).alias("day_change"))
    with_open = days.join(opening_balances(opening), A, "left")
    w = Window.partitionBy(*A).orderBy("booking_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ob = F.coalesce(F.col("opening_balance"), F.lit(0).cast(S.MONEY))
    return with_open.select(
        *A,
        "booking_date",
        "day_change",
        (ob + F.sum("day_change").over(w)).cast(S.MONEY_SUM).alias("balance"),
    )


def overdraft_days(balances: DataFrame) -> DataFrame:
    """Accounts with a negative end-of-day balance: how often, when first, how low."""
    neg = F.col("balance") < 0
    per = balances.groupBy(*A).agg(
        F.count_if(neg).alias("days_negative"),
        F.min(F.when(neg, F.col("booking_date"))).alias("first_negative"),
        F.min("balance").alias("lowest_balance"),
        F.min_by("booking_date", F.struct("balance", "booking_date")).alias("lowest_date"),
    )
    return per.filter(F.col("days_negative") > 0).select(
        *A, F.col("days_negative").cast("bigint"), "first_negative", "lowest_balance", "lowest_date"
    )


# Bookings of one day and source are numbered in stretches of so many source lines.
NUMBERED_LINES = 1 << 16


def newest_first(df: DataFrame) -> DataFrame:
    """Position of every booking in its account, newest booking day first.

    The position is the number of the account's rows on later days, plus the
    day's rows in earlier stretches of source lines, plus the row's place
    within its stretch (by batch_seq, then line_no, then the remaining carried
    columns so that equal positions never depend on the run). Only the counts
    of days and stretches are windowed per account and day, so neither a large
    account nor a very full day is sorted in one task.
    """
    none = F.lit(-(1 << 63)).cast("bigint")  # nulls come first
    stretch = [*A, "booking_date", "_source", "_stretch"]
    rows = df.withColumns({"_source": F.coalesce("batch_seq", none), "_stretch": F.coalesce(F.floor(F.col("line_no") / NUMBERED_LINES), none)})
    counts = rows.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*A).orderBy(F.col("booking_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy(*A, "booking_date").agg(F.sum("_n").alias("_day")).select(*A, "booking_date", F.coalesce(F.sum("_day").over(later), F.lit(0)).alias("_later"))
    earlier = Window.partitionBy(*A, "booking_date").orderBy("_source", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(days, [*A, "booking_date"])
    offsets = offsets.select(*stretch, (F.col("_later") + F.col("_earlier")).alias("_offset"))
    tie_break = [F.col(c).asc_nulls_first() for c in S.ORDER_TIE_BREAK if c in df.columns]
    within = Window.partitionBy(*stretch).orderBy("line_no", *tie_break)
    return rows.withColumn("_within", F.row_number().over(within)).join(offsets, stretch).select(
        *df.columns, (F.col("_offset") + F.col("_within")).cast("bigint").alias("position")
    )


def monthly_totals(categorized: DataFrame, by: list[str] = A) -> DataFrame:
    """Sum of amount per group, month, direction and category (nulls as 0)."""
    return categorized.groupBy(*by, "year_month", "direction", "category").agg(
        C.money_sum(F.coalesce(F.col("amount"), F.lit(0).cast(S.MONEY))).alias("total")
    )


def monthly_pivot(monthly: DataFrame, months: list[str], by: list[str] = A) -> DataFrame:
    """Category-by-month table: one row per direction and category, one column per month.

    ``months`` fixes the columns (sorted ascending), so Spark does not need a
    separate job to find them; cells of groups without a row stay null. A group
    is gathered with the months it has: one value for each column would fill the
    memory of a task with empty cells.
    """
    cells = F.map_from_entries(F.collect_list(F.struct("year_month", "total")))
    groups = monthly.groupBy(*by, "direction", "category").agg(cells.alias("_cells"))
    return groups.select(*by, "direction", "category", *[F.col("_cells")[month].alias(month) for month in sorted(months)])


def category_share(categorized: DataFrame) -> DataFrame:
    """Each category's share of an account's total expenses."""
    exp = categorized.filter(F.col("direction") == S.EXPENSE)
    per = exp.groupBy(*A, "category").agg(C.money_sum(F.coalesce(F.col("amount"), F.lit(0).cast(S.MONEY))).alias("expense"))
    totals = per.groupBy(*A).agg(F.sum("expense").alias("_total"))
    out = per.join(totals, A)
    return out.select(
        *A,
        "category",
        "expense",
        F.when(F.col("_total") != 0, F.col("expense").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def category_month_over_month(categorized: DataFrame) -> DataFrame:
    """Expense per account, category and month, beside the same category's previous month.

    prev_expense is the category's expense in the immediately preceding
    calendar month (null when it had none) and change the difference. The
    window runs over monthly totals, never over bookings.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(S.MONEY))
    monthly = (
        categorized.filter(F.col("direction") == S.EXPENSE)
        .groupBy(*A, "category", _month_index().alias("_m"))
        .agg(C.money_sum(amount).alias("expense"))
    )
    w = Window.partitionBy(*A, "category").orderBy("_m")
    prev_m = F.lag("_m").over(w)
    prev_e = F.lag("expense").over(w)
    with_prev = monthly.select("*", F.when(prev_m == F.col("_m") - 1, prev_e).alias("prev_expense"))
    return with_prev.select(
        *A,
        "category",
        _month_text(F.col("_m")).alias("year_month"),
        "expense",
        "prev_expense",
        (F.col("expense") - F.col("prev_expense")).cast(S.MONEY_SUM).alias("change"),
    )
