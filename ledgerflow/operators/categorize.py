"""First-match keyword categorization of bookings.

Each booking gets the first category, in rule-file order, that has a keyword
contained in its match text: literal, case-sensitive substring matching of
exact code points, no wildcards, no word boundaries. The empty keyword matches
every text. Where or how long the match is does not matter.

Rules are small configuration data (at most one file per two-digit
sub-account plus a default file). They are loaded once per job with one
bounded collect (:class:`RuleConfig`) and joined to the bookings as a small
table; it is broadcast when its measured size is within the limit, otherwise
Spark plans a shuffle join (with adaptive skew splitting for hot
sub-accounts).

Two matching methods give identical results:

* ``array``: a JVM ``aggregate`` over the packed keyword array that stops
  testing once a category is found; good for rule sets of tens of keywords;
* ``automaton``: an Aho-Corasick automaton per rule set inside an Arrow-batched
  pandas UDF, which is linear in the text length however many keywords there
  are; used for rule sets of hundreds or thousands of keywords.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ledgerflow import schema as S
from ledgerflow.sources import rules as R

# Rule sets with more keywords than this are matched with the automaton.
AUTOMATON_MIN_KEYWORDS = 200
# Largest packed rule table that is broadcast to every task.
RULES_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


@dataclass
class RuleConfig:
    """Rules loaded once per job: which rule set serves which key, and its keywords.

    ``directory`` maps a key value (a sub-account) to (status, rule_set);
    ``rules`` maps a rule set to its (priority, keyword, category) entries
    with non-null keywords. Rule files are configuration, at most one per
    two-digit sub-account plus a default; loading them is one bounded collect.
    """

    directory: dict[str, tuple[str, str | None]]
    rules: dict[str, list[tuple[int, str, str]]]

    @classmethod
    def from_rows(cls, directory: dict[str, tuple[str, str | None]], rule_rows) -> "RuleConfig":
        rules: dict[str, list[tuple[int, str, str]]] = {}
        seen = set()
        for r in rule_rows:
            if r["keyword"] is None:
                continue
            entry = (r["rule_set"], r["priority"], r["keyword"], r["category"])
            if entry in seen:
                continue
            seen.add(entry)
            rules.setdefault(r["rule_set"], []).append((r["priority"], r["keyword"], r["category"]))
        for entries in rules.values():
            entries.sort(key=lambda e: e[0])
        return cls(directory, rules)

    @classmethod
    def from_files(cls, versions: DataFrame) -> "RuleConfig":
        """Directory and keywords of the current rule files.

        A sub-account uses its own file (status own, or malformed without
        rules); `00` falls back to a valid default file when it has no own
        file. Keys without an entry have no rules.
        """
        statuses = R.file_status(versions).filter(F.col("rule_set").isNotNull()).collect()
        own = {r["rule_set"]: r["valid"] for r in statuses if r["rule_set"] != R.DEFAULT_SET}
        directory: dict[str, tuple[str, str | None]] = {
            k: (R.STATUS_OWN, k) if valid else (R.STATUS_MALFORMED, None) for k, valid in own.items()
        }
        default_ok = any(r["rule_set"] == R.DEFAULT_SET and r["valid"] for r in statuses)
        if default_ok and R.FALLBACK_SUB_ACCOUNT not in own:
            directory[R.FALLBACK_SUB_ACCOUNT] = (R.STATUS_DEFAULT, R.DEFAULT_SET)
        return cls.from_rows(directory, collect_rules(R.read_rules(versions)))

    def size_bytes(self) -> int:
        return sum(len(k) + len(c) + 16 for entries in self.rules.values() for _, k, c in entries) + 64 * len(self.directory)

    def largest_set(self) -> int:
        return max((len(v) for v in self.rules.values()), default=0)

    def directory_frame(self, spark, key_col: str, with_rules: bool) -> DataFrame:
        """The directory as a small DataFrame (with packed keywords when asked), broadcast when within the limit."""
        if with_rules:
            schema = f"`{key_col}` string, status string, rule_set string, rules array<struct<priority:int,keyword:string,category:string>>"
            rows = [
                (k, st, rs, [(p, kw, c) for p, kw, c in self.rules.get(rs, [])] if rs is not None else None)
                for k, (st, rs) in self.directory.items()
            ]
        else:
            schema = f"`{key_col}` string, status string, rule_set string"
            rows = [(k, st, rs) for k, (st, rs) in self.directory.items()]
        df = spark.createDataFrame(rows, schema)
        return F.broadcast(df) if self.size_bytes() <= RULES_BROADCAST_LIMIT_BYTES else df


def collect_rules(rules: DataFrame) -> list:
    """Rule rows with a keyword; rules are configuration that people write, one file for each two-digit sub-account."""
    return rules.filter(F.col("keyword").isNotNull()).select("rule_set", "priority", "keyword", "category").collect()


def first_category(text: Column, packed: Column) -> Column:
    """Category of the first rule (in array order) whose keyword is in text; stops testing after a hit."""

    def step(acc, r):
        return F.when(acc.isNotNull(), acc).when(text.contains(r["keyword"]), r["category"])

    return F.aggregate(packed, F.lit(None).cast("string"), step)


def all_priorities(text: Column, packed: Column) -> Column:
    """Distinct priorities of every rule whose keyword is in text, ascending."""
    hits = F.transform(F.filter(packed, lambda r: text.contains(r["keyword"])), lambda r: r["priority"])
    return F.coalesce(F.array_sort(F.array_distinct(hits)), F.array().cast("array<int>"))


def _automaton_udf(spark, config: RuleConfig, all_matches: bool):
    """A pandas UDF (rule_set, text) backed by Aho-Corasick automata of the config's rule sets."""
    shared = spark.sparkContext.broadcast(config.rules)
    if all_matches:

        @pandas_udf(T.ArrayType(T.IntegerType()))
        def match_all(rule_set: pd.Series, text: pd.Series) -> pd.Series:
            from ledgerflow.functions.matching import all_priorities_by_set

            return all_priorities_by_set(shared.value, rule_set, text)

        return match_all

    @pandas_udf(T.StringType())
    def match_first(rule_set: pd.Series, text: pd.Series) -> pd.Series:
        from ledgerflow.functions.matching import first_match_by_set

        return first_match_by_set(shared.value, rule_set, text)

    return match_first


def _large_sets(config: RuleConfig, method: str) -> list[str]:
    """Rule sets matched with automata; both matchers give the same result."""
    least = {"auto": AUTOMATON_MIN_KEYWORDS, "array": float("inf"), "automaton": -1}
    if method not in least:
        raise ValueError(f"unknown method {method!r}")
    return [name for name, entries in config.rules.items() if len(entries) > least[method]]


def _attach(bookings: DataFrame, config: RuleConfig, key_col: str, large: list[str]) -> DataFrame:
    """Bookings with status and rule set, and the packed keywords of the sets that are matched in the JVM."""
    small = RuleConfig(config.directory, {name: entries for name, entries in config.rules.items() if name not in large})
    return bookings.join(small.directory_frame(bookings.sparkSession, key_col, with_rules=True), key_col, "left")


def _found(joined: DataFrame, config: RuleConfig, text_col: str, large: list[str], all_matches: bool) -> Column:
    """Matches of every booking by the matcher of its own rule set; Python sees only the texts of large sets."""
    text = F.col(text_col)
    found = (all_priorities if all_matches else first_category)(text, F.col("rules"))
    if not large:
        return found
    is_large = F.col("rule_set").isin(large)
    by_automaton = _automaton_udf(joined.sparkSession, config, all_matches)(F.when(is_large, F.col("rule_set")), F.when(is_large, text))
    return F.when(is_large, by_automaton).otherwise(found)


def categorize(
    bookings: DataFrame,
    config: RuleConfig,
    text_col: str = "match_text",
    key_col: str = "sub_account",
    method: str = "auto",
) -> DataFrame:
    """Add ``rule_set`` and ``category`` to bookings.

    Bookings whose key has no rule set get `no cat.`; bookings whose own rule
    file is malformed get null. The rule side is a small broadcast table, so
    the bookings are never shuffled.
    """
    large = _large_sets(config, method)
    joined = _attach(bookings, config, key_col, large)
    found = _found(joined, config, text_col, large, all_matches=False)
    category = F.when(F.col("status") == R.STATUS_MALFORMED, F.lit(None).cast("string")).otherwise(
        F.when(F.col("rule_set").isNull(), F.lit(S.NO_CATEGORY)).otherwise(F.coalesce(found, F.lit(S.NO_CATEGORY)))
    )
    return joined.select(*bookings.columns, "rule_set", category.alias("category"))


def matched_priorities(
    bookings: DataFrame,
    config: RuleConfig,
    text_col: str = "match_text",
    key_col: str = "sub_account",
    method: str = "auto",
) -> DataFrame:
    """Add ``status``, ``rule_set`` and ``matched``: every priority whose keyword occurs in the text."""
    large = _large_sets(config, method)
    joined = _attach(bookings, config, key_col, large)
    found = _found(joined, config, text_col, large, all_matches=True)
    return joined.select(*bookings.columns, "status", "rule_set", found.alias("matched"))


def categorize_with_set(bookings: DataFrame, rules: DataFrame, rule_set: str, text_col: str = "match_text", method: str = "auto") -> DataFrame:
    """Categorize every booking with one rule set, whatever its sub-account."""
    config = RuleConfig.from_rows({"*": (R.STATUS_OWN, rule_set)}, collect_rules(rules.filter(F.col("rule_set") == rule_set)))
    keyed = bookings.withColumn("_all", F.lit("*"))
    return categorize(keyed, config, text_col=text_col, key_col="_all", method=method).drop("_all")
