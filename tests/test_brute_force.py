"""Queries without reference SQL, checked against plain-Python brute force on the odd tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import analytics as AN
from ledgerflow.plans import catalog, jobs
from tests.conftest import data_dir

ODD = "odd"


@pytest.fixture(scope="module")
def ledger_rows(spark):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir(ODD)}/ledger.parquet").collect()]


def acct(r):
    return (r["branch"], r["account_no"], r["sub_account"])


def test_distinct_counterparties_within_two_percent(spark, ledger_rows):
    exact = defaultdict(set)
    for r in ledger_rows:
        ym = r["booking_date"].strftime("%Y/%m")
        exact.setdefault(ym, set())
        if r["counterparty"] is not None:
            exact[ym].add(r["counterparty"])
    est = {r.year_month: r.distinct_counterparties for r in catalog.approx_distinct_counterparties(spark, data_dir(ODD)).collect()}
    assert set(est) == set(exact)
    for ym, names in exact.items():
        assert abs(est[ym] - len(names)) <= 0.02 * len(names), ym


def test_amount_quantiles_within_rank_error(spark):
    cat = catalog.categorized_ledger(spark, data_dir(ODD)).filter("debit is not null and debit < 0")
    groups = defaultdict(list)
    for r in cat.select("category", "debit").collect():
        groups[r.category].append(float(-r.debit))
    got = {r.category: r for r in catalog.approx_amount_quantiles(spark, data_dir(ODD)).collect()}
    assert set(got) == set(groups)
    for c, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[c].bookings == n
        for q, est in [(0.5, got[c].p50), (0.9, got[c].p90)]:
            lo = vals[max(0, int((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((q + 0.01) * n))]
            assert lo <= est <= hi, (c, q)


def test_heavy_hitters(spark, ledger_rows):
    counts = Counter(r["counterparty"] for r in ledger_rows if r["counterparty"] is not None)
    n = sum(counts.values())
    got = {r.counterparty: r.est_bookings for r in catalog.heavy_hitter_counterparties(spark, data_dir(ODD)).collect()}
    for name, c in counts.items():
        if c >= 0.005 * n:
            assert abs(got[name] - c) <= 0.01 * c
        if c < 0.004 * n:
            assert name not in got


def test_amount_anomalies(spark, ledger_rows):
    groups = defaultdict(list)
    for r in ledger_rows:
        amount = r["debit"] if r["debit"] is not None else r["credit"]
        if r["counterparty"] is None or amount is None:
            continue
        direction = "Ausgabe" if r["debit"] is not None else "Einnahme"
        groups[(*acct(r), r["counterparty"], direction)].append((r, float(amount)))
    expected = Counter()
    for rows in groups.values():
        if len(rows) < 6:
            continue
        m = float(pd.Series([a for _, a in rows]).median())
        mad = float(pd.Series([abs(a - m) for _, a in rows]).median())
        for r, a in rows:
            if mad > 0 and abs(a - m) > 5 * mad:
                expected[(*acct(r), r["batch_seq"], r["line_no"])] += 1
    got = Counter((*acct(r), r.batch_seq, r.line_no) for r in catalog.amount_anomalies(spark, data_dir(ODD)).collect())
    assert got == expected


def test_counterparty_groups_match_union_find(spark, ledger_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in ledger_rows:
        if r["counterparty"] is not None:
            find(("c", r["counterparty"]))
            if r["iban"] is not None:
                parent[find(("c", r["counterparty"]))] = find(("i", r["iban"]))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        names = [n for k, n in nodes if k == "c"]
        ibans = [n for k, n in nodes if k == "i"]
        for name in names:
            expected[name] = (min(names), len(names), len(ibans))
    got = {r.counterparty: (r.group_id, r.names, r.ibans) for r in catalog.counterparty_groups(spark, data_dir(ODD)).collect()}
    assert got == expected


def test_coverage_gaps(spark, ledger_rows):
    lines = spark.read.parquet(f"{data_dir(ODD)}/statement_lines.parquet")
    parsed = catalog._parsed(spark, data_dir(ODD)).filter("reason is null").collect()
    from ledgerflow.sources import statements as ST
    cat = {r.file_name: r for r in ST.file_catalog(lines).collect()}
    intervals = defaultdict(list)
    per_acct = defaultdict(list)
    for r in ledger_rows:
        per_acct[acct(r)].append(r["booking_date"])
    for a, ds in per_acct.items():
        intervals[a].append((min(ds), max(ds)))
    hist = defaultdict(list)
    for r in parsed:
        if r.kind == "history":
            hist[(r.file_name, r.branch, r.account_no, r.sub_account)].append(r.booking_date)
    for (f, *a), ds in hist.items():
        intervals[tuple(a)].append((min(ds), max(ds)))
    for c in cat.values():
        if c.kind == "download" and c.header_ok and c.window_start and c.window_end and c.window_start <= c.window_end:
            intervals[(c.branch, c.account_no, c.sub_account)].append((c.window_start, c.window_end))
    expected = set()
    for a, ivs in intervals.items():
        covered = set()
        for s, e in ivs:
            covered.update(s + dt.timedelta(days=i) for i in range((e - s).days + 1))
        day, last = min(covered), max(covered)
        gap = None
        while day <= last:
            if day not in covered:
                gap = gap or day
            elif gap:
                expected.add((*a, gap, day - dt.timedelta(days=1), (day - gap).days))
                gap = None
            day += dt.timedelta(days=1)
    got = {tuple(r) for r in catalog.coverage_gaps(spark, data_dir(ODD)).collect()}
    assert got == expected


def test_duplicate_deliveries(spark):
    lines = spark.read.parquet(f"{data_dir(ODD)}/statement_lines.parquet").collect()
    files = defaultdict(dict)
    for r in lines:
        files[r.file_name][r.line_no] = r.line
    pat = re.compile(r"^[^_/]+_(\d{3})_(\d{7})(\d{2})_(?:(\d{8})_(\d{6})|Alle)\.csv$")
    groups = defaultdict(list)
    for f, content in files.items():
        m = pat.match(f)
        if m:
            stamp = int(m.group(4) + m.group(5)) if m.group(4) else 0
            groups[(m.group(1), m.group(2), m.group(3), tuple(sorted(content.items())))].append((stamp, f))
    expected = set()
    for (b, a, s, _), members in groups.items():
        if len(members) > 1:
            original = min(members)[1]
            expected |= {(f, original, b, a, s) for _, f in members if f != original}
    got = {tuple(r) for r in catalog.duplicate_deliveries(spark, data_dir(ODD)).collect()}
    assert got == expected


def test_keyword_suggestions(spark):
    rows = catalog.categorized_ledger(spark, data_dir(ODD)).filter("category = 'no cat.' and purpose is not null")
    counts = defaultdict(Counter)
    for r in rows.select("sub_account", "purpose").collect():
        words = set(re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", r.purpose).lower()))
        counts[r.sub_account].update(w for w in words if len(w) >= 4)
    expected = set()
    for sub, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        expected |= {(sub, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {tuple(r) for r in catalog.keyword_suggestions(spark, data_dir(ODD)).collect()}
    assert got == expected


def test_arrival_lag(spark):
    arrivals = spark.read.parquet(f"{data_dir(ODD)}/statement_files.parquet").collect()
    names = {r.file_name for r in spark.read.parquet(f"{data_dir(ODD)}/statement_lines.parquet").select("file_name").distinct().collect()}
    first, times = {}, Counter()
    for r in arrivals:
        times[r.file_name] += 1
        first[r.file_name] = min(first.get(r.file_name, r.received_at), r.received_at)
    pat = re.compile(r"^[^_/]+_(\d{3})_(\d{9})_(\d{8})_(\d{6})\.csv$")
    exported = {}
    for f in first:
        m = pat.match(f)
        if m:
            exported[f] = (m.group(1) + m.group(2), dt.datetime.strptime(m.group(3) + m.group(4), "%Y%m%d%H%M%S"))
    got = {r.file_name: r for r in catalog.arrival_lag_report(spark, data_dir(ODD)).collect()}
    assert set(got) == set(first)
    for f, r in got.items():
        assert r.times_logged == times[f] and r.first_received_at == first[f] and r.has_lines == (f in names)
        if f in exported:
            lag = int((first[f] - exported[f][1]).total_seconds())
            ooo = any(a == exported[f][0] and t > exported[f][1] and first[g] < first[f] for g, (a, t) in exported.items())
            assert (r.lag_seconds, r.late, r.out_of_order) == (lag, lag > 86400, ooo), f
        else:
            assert r.lag_seconds is None and r.late is None and r.out_of_order is False


def test_newest_first_laws(spark, ledger_rows):
    rows = catalog.newest_first(spark, data_dir(ODD)).collect()
    per = defaultdict(list)
    for r in rows:
        per[(r.branch, r.account_no, r.sub_account)].append((r.position, r.booking_date))
    assert len(rows) == len(ledger_rows)
    for items in per.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        dates = [d for _, d in items]
        assert dates == sorted(dates, reverse=True)


def test_dropped_rows_match_the_audit(spark):
    dropped = catalog.dropped_bookings(spark, data_dir(ODD))
    audit = catalog.merge_audit(spark, data_dir(ODD))
    assert dropped.count() == audit.agg(F.sum("dropped_rows")).first()[0]
    assert audit.filter(~F.col("ok")).count() == 0


def test_restart_and_touched_months_equal_one_run(spark):
    one = jobs.consolidate_downloads(spark, data_dir(ODD))
    resumed = jobs.resume_consolidation(spark, data_dir(ODD))
    assert one.exceptAll(resumed).count() == 0 and resumed.exceptAll(one).count() == 0
    report = jobs.upsert_touched_months(spark, data_dir(ODD))
    assert report.filter(F.col("stored_rows") + F.col("incoming_rows") < F.col("rows_after")).count() == 0
    # every survivor that came from a file lies in a touched slice and is counted there once
    from_files = catalog.merge_audit(spark, data_dir(ODD)).agg(F.sum("new_rows")).first()[0]
    assert report.agg(F.sum("added")).first()[0] == from_files


def test_classifier_held_out_accuracy(spark):
    cat = catalog.categorized_ledger(spark, data_dir(ODD)).filter(F.col("rule_set").isNotNull())
    docs = AN._documents(cat).filter(F.col("category").isNotNull() & (F.col("category") != S.NO_CATEGORY))
    docs = docs.withColumn("_fold", F.pmod(F.xxhash64("branch", "account_no", "sub_account", "batch_seq", "line_no"), F.lit(10)))
    model = AN.train_category_model(docs.filter("_fold != 0").select("rule_set", "category", "tokens"))
    held = docs.filter("_fold = 0")
    pred = AN.predict_categories(model, held.select("rule_set", "doc_key", "tokens").dropDuplicates(["rule_set", "doc_key"]))
    scored = held.join(pred, ["rule_set", "doc_key"], "left")
    n, ok = scored.agg(F.count(F.lit(1)), F.count_if(F.col("category") == F.col("suggested_category"))).first()
    assert n > 100 and ok / n >= 0.9
    out = catalog.category_classifier(spark, data_dir(ODD))
    assert out.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def _py_category(text, rules):
    for name, spec in rules.items():
        if any(k in text for k in spec["Stichworte"]):
            return name
    return S.NO_CATEGORY


def test_rule_change_impact(spark, ledger_rows):
    import json

    versions = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir(ODD)}/rule_files.parquet").collect():
        versions[r.file_name].append((r.saved_at, r.content))
    expected = Counter()
    names = set(versions)
    for f, vs in versions.items():
        vs.sort(reverse=True)
        if len(vs) < 2:
            continue
        try:
            cur, prev = json.loads(vs[0][1]), json.loads(vs[1][1])
        except ValueError:
            continue
        rule_set = f[len("rules_"):-len(".json")]
        sub = "00" if rule_set == "default" else rule_set
        if rule_set == "default" and "rules_00.json" in names:
            continue
        for r in ledger_rows:
            if r["sub_account"] != sub:
                continue
            text = " | ".join(r[c] if r[c] is not None else "nan" for c in ["booking_type", "counterparty", "purpose"])
            old, new = _py_category(text, prev), _py_category(text, cur)
            if old != new:
                expected[(f, old, new)] += 1
    got = Counter({(r.file_name, r.old_category, r.new_category): r.bookings for r in catalog.rule_change_impact(spark, data_dir(ODD)).collect()})
    assert got == expected and expected


def test_consolidate_one_download(spark):
    out = jobs.consolidate_one_download(spark, data_dir(ODD)).collect()
    accounts = {(r.branch, r.account_no, r.sub_account) for r in out}
    assert len(accounts) == 1
    positions = sorted((r.position, r.booking_date) for r in out)
    assert [p for p, _ in positions] == list(range(1, len(out) + 1))
    assert [d for _, d in positions] == sorted((d for _, d in positions), reverse=True)
    keys = [tuple(r[k] for k in S.ACCOUNT + S.BOOKING_KEY) for r in out]
    assert len(keys) == len(set(keys))
    stored = spark.read.parquet(f"{data_dir(ODD)}/ledger.parquet").filter(
        (F.col("branch") == out[0].branch) & (F.col("account_no") == out[0].account_no) & (F.col("sub_account") == out[0].sub_account)
    )
    stored_rows = defaultdict(set)
    for r in stored.collect():
        stored_rows[tuple(r[k] for k in S.ACCOUNT + S.BOOKING_KEY)].add((r.batch_seq, r.line_no))
    assert set(stored_rows) <= set(keys)
    # every stored group keeps one of its stored rows, never the file's copy
    for r in out:
        key = tuple(r[k] for k in S.ACCOUNT + S.BOOKING_KEY)
        if key in stored_rows:
            assert (r.batch_seq, r.line_no) in stored_rows[key]


def test_balance_forecast(spark, ledger_rows):
    opening = {}
    for r in spark.read.parquet(f"{data_dir(ODD)}/opening_balances.parquet").collect():
        opening[(r.branch, r.account_no, r.sub_account)] = r.opening_balance
    monthly = defaultdict(lambda: defaultdict(Decimal))
    closing = defaultdict(Decimal)
    for r in ledger_rows:
        flow = (r["debit"] or Decimal(0)) + (r["credit"] or Decimal(0))
        m = r["booking_date"].year * 12 + r["booking_date"].month - 1
        monthly[acct(r)][m] += flow
        closing[acct(r)] += flow
    got = {(r.branch, r.account_no, r.sub_account): r for r in catalog.balance_forecast(spark, data_dir(ODD)).collect()}
    assert set(got) == set(monthly)
    for a, months in monthly.items():
        last, first = max(months), min(months)
        n = min(12, last - first + 1)
        recent = sum(v for m, v in months.items() if m > last - 12)
        change = (recent / n).quantize(Decimal("0.01"))
        close = opening.get(a, Decimal(0)) + closing[a]
        r = got[a]
        assert r.closing_balance == close
        assert abs(r.avg_monthly_change - change) <= Decimal("0.01")
        assert r.forecast_balance == r.closing_balance + r.avg_monthly_change
        assert r.forecast_month == f"{(last + 1) // 12:04d}/{(last + 1) % 12 + 1:02d}"


def test_pivot_has_one_cell_for_each_month_of_a_group(spark, ledger_rows):
    totals = defaultdict(Decimal)
    for r in catalog.categorized_ledger(spark, data_dir(ODD)).collect():
        totals[acct(r), r.direction, r.category, r.year_month] += r.amount or 0
    months = sorted({r["booking_date"].strftime("%Y/%m") for r in ledger_rows})
    pivot = catalog.all_months_pivot(spark, data_dir(ODD))
    assert pivot.columns == [*S.ACCOUNT, "direction", "category", *months]
    cells = {(acct(r), r.direction, r.category, m): r[m] for r in pivot.collect() for m in months if r[m] is not None}
    assert cells == totals
