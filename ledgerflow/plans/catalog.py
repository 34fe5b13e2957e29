"""Named queries over a folder of ledger tables.

Every function takes a SparkSession and the folder holding the tables
(``ledger``, ``statement_lines``, ``statement_files``, ``rule_files``,
``opening_balances`` as Parquet) and returns a lazy DataFrame. They compose the
operators of :mod:`ledgerflow.operators` and the readers of
:mod:`ledgerflow.sources`; jobs that also write outputs live in
:mod:`ledgerflow.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import analytics, categorize as CAT, merge as M, reports as REP, rule_analysis as RA, transfers as TR
from ledgerflow.sinks import exports as X
from ledgerflow.sources import rules as R, statements as ST, tables as T

A = S.ACCOUNT
CATEGORIZED_COLUMNS = [*S.LEDGER_COLUMNS, "direction", "match_text", "category", "year_month", "amount"]


# ---------------------------------------------------------------- shared inputs


def _ledger(spark: SparkSession, d: str) -> DataFrame:
    return T.read_ledger(spark, d)


def _rules(spark: SparkSession, d: str) -> DataFrame:
    return T.read_rule_file_versions(spark, d)


def _parsed(spark: SparkSession, d: str) -> DataFrame:
    return ST.parse_data_lines(T.read_statement_lines(spark, d))


def categorized_ledger(spark: SparkSession, d: str, method: str = "auto") -> DataFrame:
    """Stored bookings with derived columns, rule_set and category."""
    versions = _rules(spark, d)
    derived = C.with_derived_columns(_ledger(spark, d))
    return CAT.categorize(derived, CAT.RuleConfig.from_files(versions), method=method)


# ---------------------------------------------------------------- ledger reports


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction, match text, month bucket and signed amount of every stored booking."""
    l = _ledger(spark, tables_dir)
    return l.select(
        *A, "batch_seq", "line_no",
        C.direction().alias("direction"),
        C.match_text().alias("match_text"),
        C.year_month().alias("year_month"),
        C.amount().alias("amount"),
    )


def statement_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, debit and credit sums, first and last day of each account."""
    return REP.profile(_ledger(spark, tables_dir))


def daily_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit and credit sums per account and booking day."""
    return REP.daily_totals(_ledger(spark, tables_dir))


def closing_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balance plus all stored debits and credits of each account."""
    out = REP.closing_balances(_ledger(spark, tables_dir), T.read_opening_balances(spark, tables_dir))
    return out.drop("row_count")


def currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits and credits of each account split by currency."""
    return REP.currency_totals(_ledger(spark, tables_dir))


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income, expense and net flow per account and year."""
    return REP.yearly_summary(_ledger(spark, tables_dir))


def month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months each account's history covers and months without bookings."""
    return REP.month_coverage(_ledger(spark, tables_dir))


def top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five counterparties each account pays most to."""
    return REP.top_counterparties(_ledger(spark, tables_dir), 5)


def daily_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day balance of each account on every booking day."""
    return REP.daily_balance_history(_ledger(spark, tables_dir), T.read_opening_balances(spark, tables_dir))


def overdraft_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose end-of-day balance went below zero."""
    return REP.overdraft_days(daily_balance_history(spark, tables_dir))


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each stored booking in its account, newest day first."""
    return REP.newest_first(_ledger(spark, tables_dir)).select(*A, "position", "booking_date", "batch_seq", "line_no")


def deduplicate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger without repeated bookings, earliest stored copy kept."""
    return M.deduplicate(_ledger(spark, tables_dir)).select(*S.LEDGER_COLUMNS)


def export_latin1_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bookings holding characters that Latin-1 exports cannot carry."""
    return X.latin1_violations(_ledger(spark, tables_dir))


# ---------------------------------------------------------------- rules


def read_rule_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rule files flattened to ordered keyword rows."""
    return R.read_rules(_rules(spark, tables_dir))


def validate_rule_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of the current version of every rule file."""
    return R.validate(_rules(spark, tables_dir))


def resolve_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule set used by each sub-account of the ledger: own, default or none."""
    return R.resolve(_ledger(spark, tables_dir).select("sub_account"), _rules(spark, tables_dir))


def categorize_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First matching category of every stored booking, in rule-file order."""
    return categorized_ledger(spark, tables_dir).select(*A, "batch_seq", "line_no", "match_text", "rule_set", "category")


def categorize_with_rule_file(spark: SparkSession, tables_dir: str, file_name: str = "rules_06.json") -> DataFrame:
    """Every stored booking categorized with one chosen rule file."""
    versions = _rules(spark, tables_dir)
    status = R.validate(versions).filter(F.col("file_name") == file_name).select("status").collect()
    if not status or status[0]["status"] == R.STATUS_MALFORMED:
        raise ValueError(f"rule file {file_name} is missing or malformed")
    rule_set = file_name[len("rules_"):-len(".json")]
    derived = _ledger(spark, tables_dir).select(*A, "batch_seq", "line_no", C.match_text().alias("match_text"))
    out = CAT.categorize_with_set(derived, R.read_rules(versions), rule_set)
    return out.select(*A, "batch_seq", "line_no", "category")


def recategorize_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categorized ledger: 23 stored columns plus direction, match text, category, month, amount."""
    return categorized_ledger(spark, tables_dir).select(*CATEGORIZED_COLUMNS)


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount totals per account, month, direction and category."""
    return REP.monthly_totals(categorized_ledger(spark, tables_dir))


def transfer_free_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals without transfers between sub-accounts of one holder."""
    transfers = TR.internal_transfers(_ledger(spark, tables_dir)).withColumns({"direction": C.direction(), "year_month": C.year_month(), "amount": C.amount()})
    categorized = CAT.categorize(transfers, CAT.RuleConfig.from_files(_rules(spark, tables_dir)))
    return TR.transfer_free_totals(categorized_ledger(spark, tables_dir), categorized)


def all_months_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-by-month table per account: one row per account, direction and
    category, one column per month present (ascending), null where a group
    has no booking that month.

    The month list is read first (calendar months, so a bounded list) and
    passed to ``pivot``, which keeps the pivot a single two-phase aggregation.
    """
    monthly = REP.monthly_totals(categorized_ledger(spark, tables_dir))
    months = [r["year_month"] for r in _ledger(spark, tables_dir).select(C.year_month().alias("year_month")).distinct().collect()]
    return REP.monthly_pivot(monthly, months)


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category in an account's expenses."""
    return REP.category_share(categorized_ledger(spark, tables_dir))


def categorization_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each sub-account's ledger the rules categorize."""
    return RA.coverage(categorized_ledger(spark, tables_dir), resolve_rule_sets(spark, tables_dir))


def uncategorized_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncategorized bookings grouped by sub-account and counterparty."""
    return RA.uncategorized_counterparties(categorized_ledger(spark, tables_dir))


def keyword_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent purpose words of uncategorized bookings per sub-account."""
    return RA.keyword_suggestions(categorized_ledger(spark, tables_dir), 20)


def income_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose direction disagrees with their category's income flag."""
    return RA.income_flag_conflicts(categorized_ledger(spark, tables_dir), read_rule_files(spark, tables_dir))


def overlapping_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords one rule file lists under several categories, with the winner."""
    return RA.overlapping_keywords(read_rule_files(spark, tables_dir))


def dead_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that never decide because an earlier category's keyword is inside them."""
    return RA.dead_keywords(read_rule_files(spark, tables_dir))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings each category wins and those it matches but loses."""
    versions = _rules(spark, tables_dir)
    derived = _ledger(spark, tables_dir).select("sub_account", C.match_text().alias("match_text"))
    return RA.rule_hit_counts(derived, CAT.RuleConfig.from_files(versions), R.read_rules(versions))


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings moving between categories from a rule file's previous to current version."""
    return RA.rule_change_impact(_ledger(spark, tables_dir), _rules(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of spending per category."""
    return analytics.amount_quantiles(categorized_ledger(spark, tables_dir))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested categories for bookings the rules leave uncategorized."""
    return analytics.suggest_categories(categorized_ledger(spark, tables_dir))


# ---------------------------------------------------------------- analytics


def approx_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counterparties per month over all accounts."""
    return analytics.distinct_counterparties(_ledger(spark, tables_dir))


def heavy_hitter_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties with at least 0.5% of all bookings, with estimated counts."""
    return analytics.heavy_hitters(_ledger(spark, tables_dir), 0.005)


def amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings far from the account's usual amount for that counterparty."""
    return analytics.amount_anomalies(_ledger(spark, tables_dir))


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same debit to the same counterparty in three or more consecutive months."""
    return analytics.recurring_payments(_ledger(spark, tables_dir), 3)


def transfer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched transfers between sub-accounts of one holder."""
    return analytics.transfer_pairs(_ledger(spark, tables_dir))


def counterparty_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty names linked through shared IBANs (connected components)."""
    return analytics.counterparty_groups(_ledger(spark, tables_dir))


def counterparty_name_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty spellings that normalize to the same name."""
    return analytics.name_matching(_ledger(spark, tables_dir))


def counterparty_iban_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties an account deals with under more than one IBAN, per IBAN."""
    return analytics.counterparty_iban_changes(_ledger(spark, tables_dir))


def category_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly expense per account and category beside the previous month's."""
    return REP.category_month_over_month(categorized_ledger(spark, tables_dir))


def balance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast closing balance of each account for the month after its last booking."""
    return analytics.balance_forecast(_ledger(spark, tables_dir), T.read_opening_balances(spark, tables_dir))


# ---------------------------------------------------------------- export files


def attribute_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account, kind and export time of each export file name, with first arrival."""
    out = ST.attribute_files(T.read_statement_lines(spark, tables_dir), T.read_statement_files(spark, tables_dir))
    return out.select("file_name", "kind", *A, "export_stamp", "exported_at", "first_received_at", "has_lines")


def check_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, header check and data line count of each export file."""
    return ST.header_report(T.read_statement_lines(spark, tables_dir))


def parse_download_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bookings of every accepted download line."""
    return ST.accepted_bookings(_parsed(spark, tables_dir), C.KIND_DOWNLOAD)


def ingest_history_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bookings of every accepted full-history line."""
    return ST.accepted_bookings(_parsed(spark, tables_dir), C.KIND_HISTORY)


def reject_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-framing export line that cannot become a booking, with the reason."""
    return ST.rejected(_parsed(spark, tables_dir))


def _accepted_files(spark: SparkSession, d: str) -> DataFrame:
    cat = ST.file_catalog(T.read_statement_lines(spark, d))
    return cat.filter((F.col("kind") != C.KIND_UNKNOWN) & F.col("header_ok"))


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, sums and first/last day of each accepted export file."""
    bookings = ST.accepted_bookings(_parsed(spark, tables_dir))
    prof = REP.profile(bookings, ["file_name"])
    files = _accepted_files(spark, tables_dir).select("file_name", *A)
    out = files.join(prof, "file_name", "left")
    return out.select(
        "file_name", *A,
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        C.zero_if_null(F.col("debit_sum")).alias("debit_sum"),
        C.zero_if_null(F.col("credit_sum")).alias("credit_sum"),
        "first_date", "last_date",
    )


def file_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit and credit sums per accepted file and booking day."""
    return REP.daily_totals(ST.accepted_bookings(_parsed(spark, tables_dir)), ["file_name"])


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download bookings dated before the window their file claims to cover."""
    lines = T.read_statement_lines(spark, tables_dir)
    return analytics.late_postings(ST.accepted_bookings(ST.parse_data_lines(lines), C.KIND_DOWNLOAD), ST.file_catalog(lines))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date ranges that neither the stored history nor any export covers."""
    lines = T.read_statement_lines(spark, tables_dir)
    return analytics.coverage_gaps(_ledger(spark, tables_dir), ST.parse_data_lines(lines), ST.file_catalog(lines))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files delivered again under a new name with identical content."""
    return analytics.duplicate_deliveries(T.read_statement_lines(spark, tables_dir))


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each logged export file arrived and whether it overtook a later one."""
    return analytics.arrival_lag(T.read_statement_files(spark, tables_dir), T.read_statement_lines(spark, tables_dir))


# ---------------------------------------------------------------- merging


def _appended(spark: SparkSession, d: str, with_ids: bool = False) -> DataFrame:
    """Stored rows and accepted file bookings, with ``row_id`` for stored rows when asked."""
    files = ST.file_bookings(_parsed(spark, d))
    if not with_ids:
        return M.append_files(_ledger(spark, d), files)
    ids = T.spread(M.with_row_id(T.read_ledger(spark, d, spread_out=False)))
    stored = ids.select(*S.LEDGER_COLUMNS, F.lit(S.ORIGIN_LEDGER).alias("origin"), F.lit(None).cast("string").alias("file_name"), "row_id")
    return stored.unionByName(files.withColumn("row_id", F.lit(None).cast("string")))


def append_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows stacked with accepted history and download bookings, by origin."""
    return _appended(spark, tables_dir)


def merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: rows in by origin, rows kept, dropped and new."""
    appended = _appended(spark, tables_dir)
    return M.merge_audit(appended, M.consolidate(appended))


def dropped_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the merge dropped, beside the surviving copy."""
    return M.dropped_bookings(_appended(spark, tables_dir, with_ids=True))


def overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted download: bookings already stored, in earlier files, repeated or new."""
    parsed = _parsed(spark, tables_dir)
    files = _accepted_files(spark, tables_dir).filter(F.col("kind") == C.KIND_DOWNLOAD).select("file_name", *A)
    return M.overlap_report(_ledger(spark, tables_dir), ST.file_bookings(parsed), files)


def possible_twin_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that one single source (ledger or one file) holds more than once."""
    return M.possible_twins(_ledger(spark, tables_dir), ST.accepted_bookings(_parsed(spark, tables_dir)))


def consolidated_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new ledger of one uninterrupted consolidation (no files written)."""
    return M.consolidate(_appended(spark, tables_dir))
