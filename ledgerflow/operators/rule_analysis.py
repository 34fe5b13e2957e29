"""Reports about the rules themselves and what they leave uncategorized."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.functions import text as TX
from ledgerflow.operators import categorize as CAT
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.sources import rules as R

A = S.ACCOUNT
SMALL_TABLE_LIMIT_BYTES = 64 * 1024 * 1024


def coverage(categorized: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per sub-account: bookings categorized, left as `no cat.` and without rules."""
    counts = categorized.groupBy("sub_account").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("category").isNotNull() & (F.col("category") != S.NO_CATEGORY)).alias("categorized"),
        F.count_if(F.col("category") == S.NO_CATEGORY).alias("uncategorized"),
        F.count_if(F.col("category").isNull()).alias("unruled"),
    )
    return counts.join(resolved.select("sub_account", "status"), "sub_account", "left").select(
        "sub_account", "status", "bookings", "categorized", "uncategorized", "unruled",
        (F.col("categorized") / F.col("bookings")).cast("double").alias("share"),
    )


def uncategorized_counterparties(categorized: DataFrame) -> DataFrame:
    """Bookings left as `no cat.` per sub-account and counterparty."""
    rows = categorized.filter(F.col("category") == S.NO_CATEGORY)
    return rows.groupBy("sub_account", "counterparty").agg(
        F.count(F.lit(1)).alias("bookings"),
        C.money_sum("debit").alias("expense"),
        C.money_sum("credit").alias("income"),
    )


def keyword_suggestions(categorized: DataFrame, k: int = 20, min_letters: int = 4) -> DataFrame:
    """The k most frequent purpose words of uncategorized bookings per sub-account.

    Purposes are put in NFC form and lower-cased; words are maximal runs of
    letters with at least ``min_letters`` letters; a booking counts once per
    word. Ranking keeps a bounded top-k per sub-account.

    Equal purposes are counted first. This also ends the tasks that match
    keywords, so that none needs a second Python process for the NFC form.
    """
    rows = categorized.filter((F.col("category") == S.NO_CATEGORY) & F.col("purpose").isNotNull())
    purposes = rows.groupBy("sub_account", "purpose").agg(F.count(F.lit(1)).alias("n"))
    w = F.array_distinct(TX.words(F.lower(TX.nfc(F.col("purpose"))), min_letters))
    per_word = purposes.select("sub_account", "n", F.explode(w).alias("word")).groupBy("sub_account", "word").agg(
        F.sum("n").alias("bookings")
    )
    order = Window.partitionBy("sub_account").orderBy(F.col("bookings").desc(), F.col("word").asc())
    ranked = per_word.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("sub_account", F.col("rank").cast("int"), "word", "bookings")


def income_flag_conflicts(categorized: DataFrame, rules: DataFrame) -> DataFrame:
    """Bookings whose direction disagrees with their category's income flag."""
    flags = rules.select("rule_set", "category", "is_income").distinct()
    flags = broadcast_if_small(flags, F.length("category") + 32, SMALL_TABLE_LIMIT_BYTES)
    ruled = categorized.filter(F.col("category").isNotNull() & (F.col("category") != S.NO_CATEGORY))
    joined = ruled.join(flags, ["rule_set", "category"])
    conflict = ((F.col("direction") == S.INCOME) & ~F.col("is_income")) | ((F.col("direction") == S.EXPENSE) & F.col("is_income"))
    return (
        joined.filter(conflict)
        .groupBy(*A, "category", "direction")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            C.money_sum(F.coalesce(F.col("amount"), F.lit(0).cast(S.MONEY))).alias("amount_sum"),
        )
    )


def overlapping_keywords(rules: DataFrame) -> DataFrame:
    """Keywords a rule set lists under two or more categories, with the winning category."""
    kw = rules.filter(F.col("keyword").isNotNull()).select("rule_set", "keyword", "priority", "category").distinct()
    groups = kw.groupBy("rule_set", "keyword").agg(F.array_sort(F.collect_list(F.struct("priority", "category"))).alias("_c"))
    return groups.filter(F.size("_c") >= 2).select(
        "rule_set",
        "keyword",
        F.transform("_c", lambda x: x["category"]).alias("categories"),
        F.col("_c")[0]["category"].alias("winner"),
    )


def dead_keywords(rules: DataFrame, method: str = "automaton") -> DataFrame:
    """Keywords that never decide because an earlier category's keyword is inside them.

    Each keyword is matched, as a text, against its own rule set (an
    automaton pass, not a comparison of keyword pairs); the smallest matched
    priority below the keyword's own is the blocking category.
    """
    rows = CAT.collect_rules(rules)
    config = CAT.RuleConfig.from_rows({r["rule_set"]: (R.STATUS_OWN, r["rule_set"]) for r in rows}, rows)
    probe = rules.filter(F.col("keyword").isNotNull()).select(
        F.col("rule_set").alias("_set"), "priority", "keyword_pos", "category", "keyword"
    )
    matched = CAT.matched_priorities(probe, config, text_col="keyword", key_col="_set", method=method)
    blocked = matched.select(
        "_set", "priority", "keyword_pos", "category", "keyword",
        F.get(F.filter("matched", lambda p: p < F.col("priority")), 0).alias("_blocking"),
    ).filter(F.col("_blocking").isNotNull())
    names = rules.select(F.col("rule_set").alias("_set"), F.col("priority").alias("_blocking"), F.col("category").alias("blocking_category")).distinct()
    return blocked.join(F.broadcast(names), ["_set", "_blocking"]).select(
        F.col("_set").alias("rule_set"), "priority", "keyword_pos", "category", "keyword", "blocking_category"
    )


def rule_hit_counts(bookings: DataFrame, config: CAT.RuleConfig, rules: DataFrame, method: str = "auto") -> DataFrame:
    """Per rule set and category: bookings won, and bookings matched but lost to an earlier category.

    Every booking is matched once against its rule set; the distinct matched
    priorities (at most the number of categories) are exploded and counted.
    """
    matched = CAT.matched_priorities(bookings, config, method=method).filter(F.col("rule_set").isNotNull())
    hits = matched.select("rule_set", F.col("matched")[0].alias("_won"), F.explode("matched").alias("priority"))
    counts = hits.groupBy("rule_set", "priority").agg(
        F.count_if(F.col("priority") == F.col("_won")).alias("won"),
        F.count_if(F.col("priority") > F.col("_won")).alias("shadowed"),
    )
    cats = rules.select("rule_set", "priority", "category").distinct()
    return cats.join(counts, ["rule_set", "priority"], "left").select(
        "rule_set", "priority", "category",
        F.coalesce(F.col("won"), F.lit(0)).cast("bigint").alias("won"),
        F.coalesce(F.col("shadowed"), F.lit(0)).cast("bigint").alias("shadowed"),
    )


def rule_change_impact(ledger: DataFrame, versions: DataFrame, method: str = "auto") -> DataFrame:
    """Bookings that move between categories from a file's previous to its current version.

    Only files whose two latest versions are both valid count. A file serves
    the sub-account it is named after; the default file serves `00` only when
    `00` has no file of its own. Both versions are loaded as rule sets named
    ``<file>#1`` (current) and ``<file>#2`` (previous).
    """
    ranked = versions.withColumn(
        "_v", F.row_number().over(Window.partitionBy("file_name").orderBy(F.col("saved_at").desc()))
    ).filter(F.col("_v") <= 2)
    status = R._parsed(ranked).select("file_name", "_v", "content", "valid")
    pairs = status.groupBy("file_name").agg(F.count_if("valid").alias("_ok"), F.count(F.lit(1)).alias("_n")).filter(
        (F.col("_n") == 2) & (F.col("_ok") == 2)
    )
    files = [r["file_name"] for r in pairs.collect()]
    if not files:
        schema = "file_name string, old_category string, new_category string, bookings bigint"
        return ledger.sparkSession.createDataFrame([], schema)
    tagged = status.filter(F.col("file_name").isin(files)).select(
        F.concat(F.lit("rules_"), F.col("file_name"), F.lit("#"), F.col("_v").cast("string"), F.lit(".json")).alias("file_name"),
        "content",
    )
    rows = CAT.collect_rules(R.explode_rules(tagged))
    own_names = {r["file_name"] for r in versions.select("file_name").distinct().collect()}
    served = {}
    for f in files:
        rule_set = f[len("rules_"):-len(".json")]
        if rule_set == R.DEFAULT_SET:
            if f"rules_{R.FALLBACK_SUB_ACCOUNT}.json" in own_names:
                continue
            served[f] = R.FALLBACK_SUB_ACCOUNT
        else:
            served[f] = rule_set
    if not served:
        schema = "file_name string, old_category string, new_category string, bookings bigint"
        return ledger.sparkSession.createDataFrame([], schema)
    current = CAT.RuleConfig.from_rows({f: (R.STATUS_OWN, f"{f}#1") for f in served}, rows)
    previous = CAT.RuleConfig.from_rows({f: (R.STATUS_OWN, f"{f}#2") for f in served}, rows)
    serving = ledger.sparkSession.createDataFrame(list(served.items()), "file_name string, sub_account string")
    bookings = ledger.select("sub_account", C.match_text().alias("match_text")).join(F.broadcast(serving), "sub_account")
    new = CAT.categorize(bookings, current, key_col="file_name", method=method).withColumnRenamed("category", "new_category").drop("rule_set")
    both = CAT.categorize(new, previous, key_col="file_name", method=method).withColumnRenamed("category", "old_category")
    return (
        both.filter(F.col("old_category") != F.col("new_category"))
        .groupBy("file_name", "old_category", "new_category")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
