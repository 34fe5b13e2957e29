"""Categorization rule files: reading, validation and rule-set selection.

A rule file ``rules_<set>.json`` holds one JSON object ``{category: {"Einnahme":
bool, "Stichworte": [keyword, ...]}}``. The order of the categories in the text
is their priority (first is highest), so it is read with
``json_object_keys``, which keeps the written order, and never through an
inferred struct, which would sort the names. Each saved version is a row of
``rule_files``; the latest ``saved_at`` of a name is its current version.

Rule sets are selected by sub-account: a sub-account uses its own file, the
sub-account ``00`` falls back to ``rules_default.json`` when it has none, and
every other sub-account without a file has no rules. A malformed own file
never falls back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_JSON_SCHEMA = "map<string, struct<Einnahme: boolean, Stichworte: array<string>>>"
RULE_FILE_NAME = r"\Arules_(.+)\.json\z"
DEFAULT_SET = "default"
FALLBACK_SUB_ACCOUNT = "00"

# Types of the two members that every category has; others may hold anything.
INCOME_TYPES = ["BOOLEAN"]
KEYWORD_TYPES = ["ARRAY<STRING>", "ARRAY<VOID>"]

STATUS_OWN = "own"
STATUS_DEFAULT = "default"
STATUS_MALFORMED = "malformed"
STATUS_NONE = "none"


def current_versions(versions: DataFrame) -> DataFrame:
    """The current version of each rule file, with its number of saved versions."""
    return versions.groupBy("file_name").agg(
        F.max_by("content", "saved_at").alias("content"),
        F.max("saved_at").alias("saved_at"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )


def _parsed(df: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``_keys`` (categories in written order), ``_map`` and ``valid``."""
    keys = F.json_object_keys(F.col(content))
    unique_keys = keys.isNotNull() & (F.size(F.array_distinct(keys)) == F.size(keys))
    parsed = F.when(unique_keys, F.from_json(F.col(content), RULE_JSON_SCHEMA))
    with_cols = df.select("*", keys.alias("_keys"), parsed.alias("_map"))
    values = F.map_values(F.col("_map"))
    well_typed = F.forall(
        values,
        lambda v: v.isNotNull()
        & v["Einnahme"].isNotNull()
        & v["Stichworte"].isNotNull()
        & F.forall(v["Stichworte"], lambda k: k.isNotNull()),
    )
    # text after the object would be passed over: only one value can stand both in a list and as a member
    alone = F.try_parse_json(F.concat(F.lit("["), content, F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"file":'), content, F.lit("}"))).isNotNull()
    members = F.map_values(F.try_variant_get(F.try_parse_json(content), "$", "map<string, variant>"))

    def of_type(member: str, types: list[str]):
        return lambda v: F.schema_of_variant(F.try_variant_get(v, f"$.{member}", "variant")).isin(types)

    strict = alone & F.forall(members, of_type("Einnahme", INCOME_TYPES)) & F.forall(members, of_type("Stichworte", KEYWORD_TYPES))
    valid = (
        strict
        & F.col("_keys").isNotNull()
        & F.col("_map").isNotNull()
        & (F.size(F.map_keys(F.col("_map"))) == F.size(F.col("_keys")))
        & well_typed
    )
    return with_cols.select("*", F.coalesce(valid, F.lit(False)).alias("valid"))


def rule_set_name(file_name: str = "file_name"):
    """`default` or the sub-account of a `rules_<set>.json` name."""
    return F.when(
        F.col(file_name).rlike(RULE_FILE_NAME), F.regexp_extract(F.col(file_name), RULE_FILE_NAME, 1)
    )


def explode_rules(files: DataFrame) -> DataFrame:
    """Flatten valid rule files into one row per keyword.

    Input: rows with file_name and content. Output: rule_set, priority
    (0-based position of the category as written), category, is_income,
    keyword and keyword_pos. A category with an empty list gives one row with
    null keyword and keyword_pos; `{}` and malformed files give no rows.
    """
    parsed = _parsed(files).filter("valid")
    cats = parsed.select(
        rule_set_name().alias("rule_set"),
        "_map",
        F.posexplode("_keys").alias("priority", "category"),
    )
    entry = F.element_at(F.col("_map"), F.col("category"))
    with_entry = cats.select(
        "rule_set",
        F.col("priority").cast("int").alias("priority"),
        "category",
        entry["Einnahme"].alias("is_income"),
        entry["Stichworte"].alias("_keywords"),
    )
    return with_entry.select(
        "rule_set",
        "priority",
        "category",
        "is_income",
        F.posexplode_outer("_keywords").alias("keyword_pos", "keyword"),
    ).select(
        "rule_set",
        "priority",
        "category",
        "is_income",
        "keyword",
        F.col("keyword_pos").cast("int").alias("keyword_pos"),
    )


def read_rules(versions: DataFrame) -> DataFrame:
    """Rows of the current version of every valid rule file."""
    return explode_rules(current_versions(versions))


def validate(versions: DataFrame) -> DataFrame:
    """One row per rule file about its current version.

    status is `malformed`, `empty` (valid without any keyword) or `ok`;
    categories and keywords count entries; repeated_keywords counts distinct
    keywords listed under two or more categories; empty_keyword tells whether
    the empty string is a keyword; versions counts saved versions.
    """
    current = _parsed(current_versions(versions))
    kw_lists = F.transform(F.map_values("_map"), lambda v: v["Stichworte"])
    all_keywords = F.flatten(kw_lists)
    per_category_distinct = F.flatten(F.transform(kw_lists, lambda ks: F.array_distinct(ks)))
    n_keywords = F.size(all_keywords)
    # A keyword listed under two or more categories appears more than once
    # after de-duplicating within each category.
    repeated = F.size(
        F.array_distinct(
            F.filter(
                per_category_distinct,
                lambda k: F.size(F.filter(per_category_distinct, lambda j: j == k)) > 1,
            )
        )
    )
    valid = F.col("valid")
    return current.select(
        "file_name",
        F.when(~valid, F.lit(STATUS_MALFORMED))
        .when(n_keywords == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.when(valid, F.size("_keys")).cast("int").alias("categories"),
        F.when(valid, n_keywords).cast("int").alias("keywords"),
        F.when(valid, repeated).cast("int").alias("repeated_keywords"),
        F.when(valid, F.array_contains(all_keywords, F.lit(""))).alias("empty_keyword"),
        "versions",
    )


def file_status(versions: DataFrame) -> DataFrame:
    """rule_set and validity of the current version of every rule file."""
    current = _parsed(current_versions(versions))
    return current.select("file_name", rule_set_name().alias("rule_set"), "valid")


def resolve(sub_accounts: DataFrame, versions: DataFrame) -> DataFrame:
    """Which rule set categorizes the bookings of each sub-account.

    Input: a DataFrame with a ``sub_account`` column (distinct values are
    taken). Output: sub_account, status (own, default, malformed, none) and
    rule_set (null unless own or default).
    """
    files = file_status(versions).filter(F.col("rule_set").isNotNull())
    own = files.select(F.col("rule_set").alias("sub_account"), F.col("valid").alias("_own_valid"))
    # The default file only ever serves the fallback sub-account, so its
    # validity is keyed by that sub-account.
    default_valid = files.filter(F.col("rule_set") == DEFAULT_SET).select(
        F.lit(FALLBACK_SUB_ACCOUNT).alias("sub_account"), F.col("valid").alias("_default_valid")
    )
    subs = sub_accounts.select("sub_account").distinct()
    joined = subs.join(own, "sub_account", "left").join(default_valid, "sub_account", "left")
    status = (
        F.when(F.col("_own_valid"), F.lit(STATUS_OWN))
        .when(F.col("_own_valid").isNotNull(), F.lit(STATUS_MALFORMED))
        .when(
            (F.col("sub_account") == FALLBACK_SUB_ACCOUNT) & F.coalesce(F.col("_default_valid"), F.lit(False)),
            F.lit(STATUS_DEFAULT),
        )
        .otherwise(F.lit(STATUS_NONE))
    )
    return joined.select("sub_account", status.alias("status")).select(
        "sub_account",
        "status",
        F.when(F.col("status") == STATUS_OWN, F.col("sub_account"))
        .when(F.col("status") == STATUS_DEFAULT, F.lit(DEFAULT_SET))
        .alias("rule_set"),
    )
