"""Property tests: random fields and keywords (made up for the test) against plain-Python expectations."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import categorize as CAT
from ledgerflow.plans import catalog
from tests.conftest import data_dir

TEXT = st.text(alphabet=st.sampled_from(list('ab ;"|äX€')), max_size=8)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def quote(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in ';"') else value


@SETTINGS
@given(st.lists(st.lists(TEXT, min_size=18, max_size=18), min_size=1, max_size=20))
def test_split_and_unquote_invert_export_quoting(spark, rows):
    lines = [(i, ";".join(quote(v) for v in r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    raw = C.split_fields(F.col("line"))
    out = df.select(
        "i",
        F.col("line").rlike(C.LINE_PATTERN).alias("ok"),
        F.size(raw).alias("n"),
        F.array(*[C.unquote(F.get(raw, k)) for k in range(18)]).alias("v"),
    ).orderBy("i").collect()
    for r, fields in zip(out, rows):
        assert r.ok and r.n == 18
        assert list(r.v) == [f if f != "" else None for f in fields]


KEYWORDS = st.lists(st.lists(st.text(alphabet=st.sampled_from(list("ab |n")), max_size=3), max_size=3), min_size=1, max_size=4)
TEXTS = st.lists(st.text(alphabet=st.sampled_from(list("ab |nc")), max_size=10), min_size=1, max_size=15)


def first_match(text, categories):
    for name, kws in categories:
        if any(k in text for k in kws):
            return name
    return S.NO_CATEGORY


@SETTINGS
@given(KEYWORDS, TEXTS)
def test_both_matchers_agree_with_first_match(spark, keyword_lists, texts):
    categories = [(f"c{i}", kws) for i, kws in enumerate(keyword_lists)]
    rules = [("s", i, name, False, k, j) for i, (name, kws) in enumerate(categories) for j, k in enumerate(kws)]
    rows = CAT.collect_rules(spark.createDataFrame(rules, S.RULES_SCHEMA)) if rules else []
    config = CAT.RuleConfig.from_rows({"k": ("own", "s")}, rows)
    df = spark.createDataFrame([(i, "k", t) for i, t in enumerate(texts)], "id int, key string, match_text string")
    expected = [first_match(t, categories) for t in texts]
    for method in ["array", "automaton"]:
        got = [r.category for r in CAT.categorize(df, config, key_col="key", method=method).orderBy("id").collect()]
        assert got == expected, method


def test_merge_does_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = catalog.consolidated_ledger(spark, d).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = catalog.consolidated_ledger(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
