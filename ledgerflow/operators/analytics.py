"""Analytics over stored bookings and export files.

All operators are grouped aggregations, equi-joins on aggregated rows and
windows over already-aggregated rows (months of one series, files of one
account). None of them pairs up raw bookings or gathers a whole account in
one task. Iterative graph work (connected components) cuts its lineage with
checkpoints in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import columns as C
from ledgerflow.functions import text as TX
from ledgerflow.operators.components import connected_components
from ledgerflow.session import stored

A = S.ACCOUNT


# ---------------------------------------------------------------- estimates


def distinct_counterparties(ledger: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct counterparty texts per month.

    With a relative standard deviation of 0.5% an error of 2% is four
    standard deviations; each month's sketch is a fixed-size buffer.
    """
    return (
        ledger.filter(F.col("counterparty").isNotNull())
        .groupBy(C.year_month().alias("year_month"))
        .agg(F.approx_count_distinct("counterparty", rsd).cast("double").alias("distinct_counterparties"))
        .unionByName(
            # months whose rows all lack a counterparty still get a row
            ledger.groupBy(C.year_month().alias("year_month"))
            .agg(F.lit(0.0).alias("distinct_counterparties"))
        )
        .groupBy("year_month")
        .agg(F.max("distinct_counterparties").alias("distinct_counterparties"))
    )


def amount_quantiles(categorized: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile of spend (-debit) per category.

    ``percentile_approx`` keeps a bounded summary per group; an accuracy of
    1000 bounds the rank error by 0.1% of the group's rows.
    """
    spend = (-F.col("debit")).cast("double")
    rows = categorized.filter(F.col("debit").isNotNull() & (F.col("debit") < 0))
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx(spend, [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("category", "bookings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitters(ledger: DataFrame, share: float = 0.005) -> DataFrame:
    """Counterparties holding at least ``share`` of all bookings with a counterparty.

    Counts are exact (a map-side combined aggregation), so every reported
    count is within any error bound; the total is one scalar aggregate.
    """
    rows = ledger.filter(F.col("counterparty").isNotNull())
    counts = rows.groupBy("counterparty").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).first()[0]
    return counts.filter(F.col("n") >= F.lit(share * total)).select(
        "counterparty", F.col("n").cast("double").alias("est_bookings")
    )


# ---------------------------------------------------------------- patterns


def amount_anomalies(ledger: DataFrame, min_rows: int = 6, factor: float = 5.0) -> DataFrame:
    """Bookings far from the median amount of their account, counterparty and direction.

    m is the exact median of the group (mean of the two middle values when
    even), mad the median absolute deviation; a row is flagged when
    |amount - m| > factor * mad > 0. Exact percentiles keep one counter per
    distinct amount of a group, never the rows themselves.
    """
    g = A + ["counterparty", "direction"]
    rows = ledger.filter(F.col("counterparty").isNotNull()).select(
        *A, "counterparty", "batch_seq", "line_no", "booking_date",
        C.direction().alias("direction"), C.amount().alias("amount"),
    ).filter(F.col("amount").isNotNull())
    med = rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile(F.col("amount").cast("double"), 0.5).alias("group_median")
    ).filter(F.col("_n") >= min_rows)
    with_med = rows.join(med, g).withColumn("_dev", F.abs(F.col("amount").cast("double") - F.col("group_median")))
    mad = with_med.groupBy(*g).agg(F.percentile("_dev", 0.5).alias("_mad"))
    flagged = with_med.join(mad, g).filter((F.col("_mad") > 0) & (F.col("_dev") > factor * F.col("_mad")))
    return flagged.select(
        *A, "counterparty", "batch_seq", "line_no", "booking_date", "amount", "group_median",
        (F.col("_dev") / F.col("_mad")).alias("deviation"),
    )


def recurring_payments(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Series (account, counterparty, debit) paid in ``min_months``+ consecutive months.

    Distinct months of each series are numbered; consecutive months share
    ``month - row_number``, which identifies each run. Months carry the number
    of their bookings, so the series are gathered once.
    """
    series = A + ["counterparty", "debit"]
    rows = ledger.filter(F.col("debit").isNotNull() & F.col("counterparty").isNotNull())
    month = F.year("booking_date") * 12 + F.month("booking_date") - 1
    months = rows.groupBy(*series, month.alias("m")).agg(F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy(*series).orderBy("m")
    runs = (
        months.withColumn("_run", F.col("m") - F.row_number().over(w))
        .groupBy(*series, "_run")
        .agg(F.count(F.lit(1)).alias("len"), F.min("m").alias("first"), F.max("m").alias("last"), F.sum("bookings").alias("bookings"))
    )
    best = runs.groupBy(*series).agg(
        F.max_by(F.struct("len", "first", "last"), F.struct(F.col("len"), -F.col("first"))).alias("_b"), F.sum("bookings").alias("bookings")
    ).filter(F.col("_b.len") >= min_months)

    def month_text(c):
        return F.concat(F.lpad(F.floor(c / 12).cast("string"), 4, "0"), F.lit("/"), F.lpad((c % 12 + 1).cast("string"), 2, "0"))

    return best.select(
        *series,
        F.col("_b.len").cast("int").alias("run_months"),
        month_text(F.col("_b.first")).alias("first_month"),
        month_text(F.col("_b.last")).alias("last_month"),
        F.col("bookings").cast("bigint"),
    )


def transfer_pairs(ledger: DataFrame) -> DataFrame:
    """Transfers between sub-accounts of one holder, matched per day and amount.

    Debit rows and credit rows are counted per sub-account, day and amount
    first; the join then pairs these counts, so no booking is paired with
    another booking.
    """
    holder = ["branch", "account_no", "booking_date", "amount"]
    debits = (
        ledger.filter(F.col("debit") < 0)
        .groupBy("branch", "account_no", F.col("sub_account").alias("from_sub"), "booking_date", (-F.col("debit")).cast(S.MONEY).alias("amount"))
        .agg(F.count(F.lit(1)).alias("debits"))
    )
    credits = (
        ledger.filter(F.col("credit") > 0)
        .groupBy("branch", "account_no", F.col("sub_account").alias("to_sub"), "booking_date", F.col("credit").alias("amount"))
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    pairs = debits.join(credits, holder).filter(F.col("from_sub") != F.col("to_sub"))
    return pairs.select(
        "branch", "account_no", "from_sub", "to_sub", "booking_date", "amount",
        F.least("debits", "credits").cast("bigint").alias("pairs"),
    ).filter(F.col("pairs") > 0)


# ---------------------------------------------------------------- graphs


def counterparty_groups(ledger: DataFrame) -> DataFrame:
    """Counterparty texts linked through shared IBANs, over any number of hops.

    group_id is the smallest counterparty text (code point order) of the
    component; names and ibans count its distinct counterparties and IBANs.
    Counterparties never seen with an IBAN form groups of their own.
    """
    edges = ledger.filter(F.col("counterparty").isNotNull() & F.col("iban").isNotNull()).select("counterparty", "iban").distinct()
    # names and IBANs are the nodes; their first letter keeps them apart and sorts names first
    linked = edges.select(F.concat(F.lit("a"), "counterparty").alias("a"), F.concat(F.lit("b"), "iban").alias("b"))
    labels = connected_components(linked).filter("node < 'b'").select(F.expr("substring(node, 2)").alias("node"), F.expr("substring(component, 2)").alias("label"))
    names = ledger.filter(F.col("counterparty").isNotNull()).select("counterparty").distinct()
    named = names.join(labels.withColumnRenamed("node", "counterparty"), "counterparty", "left").select(
        "counterparty", F.coalesce(F.col("label"), F.col("counterparty")).alias("group_id")
    )
    ibans = edges.join(named, "counterparty").groupBy("group_id").agg(F.count_distinct("iban").alias("ibans"))
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("names"))
    return named.join(sizes, "group_id").join(ibans, "group_id", "left").select(
        "counterparty", "group_id", F.col("names").cast("bigint"), F.coalesce(F.col("ibans"), F.lit(0)).cast("bigint").alias("ibans")
    )


def name_matching(ledger: DataFrame) -> DataFrame:
    """Spellings of one counterparty name that differ in case, blanks, umlauts or punctuation.

    The match key is the NFC form, lower-cased, with umlauts transliterated
    (ä→ae, ö→oe, ü→ue, ß→ss), punctuation removed and blanks collapsed. One row
    per spelling of a key with two or more spellings: its bookings, the key,
    the most frequent spelling as canonical name, and the number of spellings.
    """
    spellings = ledger.filter(F.col("counterparty").isNotNull()).groupBy("counterparty").agg(F.count(F.lit(1)).alias("bookings"))
    key = TX.name_key(F.col("counterparty"))
    for src, dst in [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")]:
        key = F.replace(key, F.lit(src), F.lit(dst))
    key = F.trim(F.regexp_replace(F.regexp_replace(key, r"[^\p{L}\p{N} ]", ""), " +", " "))
    keyed = spellings.withColumn("match_key", key).filter(F.col("match_key") != "")
    groups = keyed.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.max_by("counterparty", F.struct(F.col("bookings"), F.lit(0) - F.length("counterparty"), "counterparty")).alias("canonical_name"),
    ).filter(F.col("variants") >= 2)
    return keyed.join(groups, "match_key").select(
        "counterparty", "match_key", "canonical_name", F.col("variants").cast("bigint"), F.col("bookings").cast("bigint")
    )


# ---------------------------------------------------------------- forecasting


def balance_forecast(ledger: DataFrame, opening: DataFrame, months: int = 12) -> DataFrame:
    """Closing balance forecast for the month after each account's last booking.

    forecast = closing balance + average monthly net flow over the last
    ``months`` calendar months up to the last booking month (months without
    bookings count as zero, accounts younger than that average over their
    own months).
    """
    from ledgerflow.operators import reports as REP

    m_idx = F.year("booking_date") * 12 + F.month("booking_date") - 1
    flow = F.coalesce(F.col("debit"), F.lit(0).cast(S.MONEY)) + F.coalesce(F.col("credit"), F.lit(0).cast(S.MONEY))
    monthly = ledger.groupBy(*A, m_idx.alias("m")).agg(F.sum(flow).alias("net"))
    span = monthly.groupBy(*A).agg(F.max("m").alias("last"), F.min("m").alias("first"))
    recent = monthly.join(span, A).filter(F.col("m") > F.col("last") - months)
    trend = recent.groupBy(*A, "last", "first").agg(F.sum("net").alias("_recent"))
    balances = REP.closing_balances(ledger, opening).select(*A, "closing_balance")
    n_months = F.least(F.lit(months), F.col("last") - F.col("first") + 1)
    change = (F.col("_recent") / n_months).cast(S.MONEY_SUM)

    def month_text(c):
        return F.concat(F.lpad(F.floor(c / 12).cast("string"), 4, "0"), F.lit("/"), F.lpad((c % 12 + 1).cast("string"), 2, "0"))

    return trend.join(balances, A).select(
        *A,
        month_text(F.col("last")).alias("last_month"),
        month_text(F.col("last") + 1).alias("forecast_month"),
        "closing_balance",
        change.alias("avg_monthly_change"),
        (F.col("closing_balance") + change).cast(S.MONEY_SUM).alias("forecast_balance"),
    )


# ---------------------------------------------------------------- export files


def late_postings(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Download bookings dated before the start of their file's window."""
    windows = catalog.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()).select(
        "file_name", "window_start", "window_end"
    )
    out = downloads.join(windows, "file_name").filter(F.col("booking_date") < F.col("window_start"))
    return out.select(
        "file_name", "line_no", *A, "booking_date", "window_start", "window_end",
        F.datediff("window_start", "booking_date").cast("int").alias("days_early"),
    )


def coverage_gaps(ledger: DataFrame, parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Maximal runs of days that neither the ledger nor an accepted export covers.

    Covered intervals per account: the ledger's first to last day, each
    accepted history file's first to last booking day, and each accepted
    download's stated window. Intervals are ordered per account; a gap opens
    wherever an interval starts after every earlier one has ended.
    """
    stored = ledger.groupBy(*A).agg(F.min("booking_date").alias("s"), F.max("booking_date").alias("e"))
    hist = (
        parsed.filter((F.col("kind") == C.KIND_HISTORY) & F.col("reason").isNull())
        .groupBy("file_name", *A)
        .agg(F.min("booking_date").alias("s"), F.max("booking_date").alias("e"))
        .drop("file_name")
    )
    win = catalog.filter(
        (F.col("kind") == C.KIND_DOWNLOAD) & F.col("header_ok") & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    ).select(*A, F.col("window_start").alias("s"), F.col("window_end").alias("e"))
    intervals = stored.unionByName(hist).unionByName(win).filter(F.col("s") <= F.col("e"))
    w = Window.partitionBy(*A).orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = intervals.withColumn("_reach", F.max("e").over(w))
    gaps = with_prev.filter(F.col("_reach").isNotNull() & (F.col("s") > F.date_add("_reach", 1)))
    return gaps.select(
        *A,
        F.date_add("_reach", 1).alias("gap_start"),
        F.date_sub("s", 1).alias("gap_end"),
        F.datediff(F.date_sub("s", 1), F.date_add("_reach", 1)).cast("int").alias("_d"),
    ).select(*A, "gap_start", "gap_end", (F.col("_d") + 1).alias("gap_days"))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Export files delivered again with identical lines, with their original.

    Each file gets a fingerprint of its line count and two order-aware
    XOR-combined hashes of (line_no, line); files of one account sharing a
    fingerprint are candidates, and every candidate is verified line by line
    against the group's original with an equi-join on line_no.
    """
    named = lines.select("file_name", "line_no", "line").join(
        lines.select("file_name").distinct().select("file_name", *C.file_attributes("file_name")).filter(F.col("kind") != C.KIND_UNKNOWN),
        "file_name",
    )
    prints = named.groupBy("file_name", *A, "export_stamp").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.hash(F.col("line"), F.col("line_no"))).alias("_h2"),
    )
    fp = A + ["_n", "_h1", "_h2"]
    groups = prints.groupBy(*fp).agg(
        F.min_by("file_name", F.struct("export_stamp", "file_name")).alias("original_file"),
        F.count(F.lit(1)).alias("_members"),
    ).filter(F.col("_members") > 1)
    candidates = prints.join(groups, fp).filter(F.col("file_name") != F.col("original_file")).select(
        "file_name", "original_file", *A, "_n"
    )
    cand_lines = candidates.join(lines.select("file_name", "line_no", "line"), "file_name")
    orig_lines = lines.select(F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("_orig"))
    equal = (
        cand_lines.join(orig_lines, ["original_file", "line_no"])
        .filter(F.col("line") == F.col("_orig"))
        .groupBy("file_name", "original_file", *A, "_n")
        .agg(F.count(F.lit(1)).alias("_equal"))
    )
    return equal.filter(F.col("_equal") == F.col("_n")).select("file_name", "original_file", *A)


def arrival_lag(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Lateness, repeats and overtaking of every logged export file."""
    logged = arrivals.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("times_logged"), F.min("received_at").alias("first_received_at")
    )
    has = lines.select("file_name").distinct().select("file_name", F.lit(True).alias("_has"))
    files = logged.join(has, "file_name", "left").select("*", *C.file_attributes("file_name"))
    lag = F.timestamp_diff("SECOND", F.col("exported_at"), F.col("first_received_at"))
    files = files.withColumn("lag_seconds", lag.cast("bigint"))
    later = (
        Window.partitionBy(*A)
        .orderBy(F.col("export_stamp"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    downloads = files.filter(F.col("exported_at").isNotNull())
    overtaken = downloads.withColumn("_min_later", F.min("first_received_at").over(later)).select(
        "file_name", (F.col("_min_later") < F.col("first_received_at")).alias("_ooo")
    )
    out = files.join(overtaken, "file_name", "left")
    return out.select(
        "file_name",
        F.col("times_logged").cast("bigint"),
        "first_received_at",
        "exported_at",
        "lag_seconds",
        F.when(F.col("lag_seconds").isNotNull(), F.col("lag_seconds") > 86400).alias("late"),
        F.coalesce(F.col("_ooo"), F.lit(False)).alias("out_of_order"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_lines"),
    )


# ---------------------------------------------------------------- category suggestions


# A token is common when one in so many categorized bookings has it; a booking has some tens of tokens, so
# there are never more common ones than some tens of times this number.
COMMON_TOKEN = 20_000


def booking_tokens(df: DataFrame, ngram: int = 4) -> F.Column:
    """Features of a booking: lower-cased words and character n-grams of its
    type, counterparty and purpose, plus the exact counterparty and IBAN."""
    text = F.lower(F.concat_ws(" ", F.coalesce("booking_type", F.lit("")), F.coalesce("counterparty", F.lit("")), F.coalesce("purpose", F.lit(""))))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]{2,}"), 0)
    grams = F.flatten(
        F.transform(
            words,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(w) - ngram + 1, F.lit(1))),
                lambda i: F.concat(F.lit("#"), F.substring(w, i, ngram)),
            ),
        )
    )
    extras = F.array_compact(
        F.array(F.concat(F.lit("cp="), F.col("counterparty")), F.concat(F.lit("iban="), F.col("iban")))
    )
    return F.array_sort(F.array_distinct(F.concat(words, grams, extras)))


def train_category_model(labeled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes per rule set from (rule_set, category, tokens) rows.

    Returns token counts per (rule_set, token, category) and per-category
    statistics (documents, token total, vocabulary size, documents of the set).
    Both are plain aggregations with map-side combining.
    """
    token_stats = (
        labeled.select("rule_set", "category", F.explode("tokens").alias("token"))
        .groupBy("rule_set", "token", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    token_stats = stored(token_stats, "token-counts")
    docs = labeled.groupBy("rule_set", "category").agg(F.count(F.lit(1)).alias("docs"))
    totals = token_stats.groupBy("rule_set", "category").agg(F.sum("n").alias("tokens"))
    vocab = token_stats.groupBy("rule_set").agg(F.count_distinct("token").alias("vocab"))
    set_docs = docs.groupBy("rule_set").agg(F.sum("docs").alias("set_docs"))
    cat_stats = docs.join(totals, ["rule_set", "category"]).join(vocab, "rule_set").join(set_docs, "rule_set")
    return token_stats, cat_stats


def predict_categories(model: tuple[DataFrame, DataFrame], docs: DataFrame) -> DataFrame:
    """Most likely category and its posterior share for (rule_set, doc_key, tokens) rows.

    Only categories sharing a token with the document are scored (the others
    keep their prior); a document sharing none gets its set's most frequent
    category with that category's share of documents as confidence.
    """
    token_stats, cat_stats = model
    exploded = docs.select("rule_set", "doc_key", F.size("tokens").alias("_t"), F.explode("tokens").alias("token"))
    weights = token_stats.groupBy("rule_set", "token").agg(
        F.sum("n").alias("_n"), F.collect_list(F.struct("category", F.log1p(F.col("n").cast("double")).alias("_w"))).alias("_weights")
    )
    labeled = cat_stats.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    common = F.broadcast(weights.filter(F.col("_n") * COMMON_TOKEN >= labeled))
    rare = weights.filter(F.col("_n") * COMMON_TOKEN < labeled)
    token = ["rule_set", "token"]
    # a document's common tokens are summed where it is read; only its rare ones move to their weights
    hits = exploded.join(common, token).unionByName(exploded.join(common, token, "left_anti").join(rare, token))
    scored = (
        hits.select("rule_set", "doc_key", "_t", F.inline("_weights"))
        .groupBy("rule_set", "doc_key", "_t", "category")
        .agg(F.sum("_w").alias("_s"))
        .join(cat_stats, ["rule_set", "category"])
        .select(
            "rule_set", "doc_key", "category",
            (F.log(F.col("docs") / F.col("set_docs")) + F.col("_s") - F.col("_t") * F.log(F.col("tokens") + F.col("vocab"))).alias("score"),
        )
    )
    best = scored.groupBy("rule_set", "doc_key").agg(
        F.max_by("category", F.struct("score", F.lit(0) - F.length("category"))).alias("suggested_category"),
        F.max("score").alias("_m"),
        F.collect_list("score").alias("_all"),
    )
    confident = best.select(
        "rule_set", "doc_key", "suggested_category",
        (F.lit(1.0) / F.aggregate("_all", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_m")))).alias("confidence"),
    )
    top_prior = cat_stats.groupBy("rule_set").agg(
        F.max_by("category", F.struct("docs", F.lit(0) - F.length("category"))).alias("_prior_cat"),
        (F.max("docs") / F.max("set_docs")).alias("_prior_conf"),
    )
    out = docs.select("rule_set", "doc_key").join(confident, ["rule_set", "doc_key"], "left").join(top_prior, "rule_set", "left")
    return out.select(
        "rule_set", "doc_key",
        F.coalesce("suggested_category", "_prior_cat").alias("suggested_category"),
        F.coalesce("confidence", "_prior_conf").cast("double").alias("confidence"),
    ).filter(F.col("suggested_category").isNotNull())


FEATURE_COLUMNS = ["booking_type", "counterparty", "purpose", "iban"]


def _documents(rows: DataFrame) -> DataFrame:
    tokens = booking_tokens(rows)
    return rows.withColumn("tokens", tokens).withColumn("doc_key", F.unhex(F.sha2(F.concat_ws("\u0001", "tokens"), 256)))


def suggest_categories(categorized: DataFrame) -> DataFrame:
    """A suggested category for every `no cat.` booking of a sub-account with rules.

    Trained on the rule-categorized bookings of the same rule set; identical
    feature sets are scored once and joined back to their bookings. Rule sets
    without any categorized booking have nothing to suggest: null.
    """
    rows = categorized.filter(F.col("rule_set").isNotNull()).select(*A, "batch_seq", "line_no", "rule_set", "category", *FEATURE_COLUMNS)
    rows = stored(rows, "categorized")
    labeled = _documents(rows.filter(F.col("category").isNotNull() & (F.col("category") != S.NO_CATEGORY))).select("rule_set", "category", "tokens")
    targets = _documents(rows.filter(F.col("category") == S.NO_CATEGORY))
    # the texts move, which are shorter than their tokens
    texts = targets.select("rule_set", "doc_key", *FEATURE_COLUMNS).dropDuplicates(["rule_set", "doc_key"])
    docs = texts.select("rule_set", "doc_key", booking_tokens(texts).alias("tokens"))
    predicted = predict_categories(train_category_model(labeled), docs)
    return targets.join(predicted, ["rule_set", "doc_key"], "left").select(
        *A, "batch_seq", "line_no", "suggested_category", "confidence"
    )


# ---------------------------------------------------------------- changed bank details


def counterparty_iban_changes(ledger: DataFrame) -> DataFrame:
    """Counterparties an account has paid or been paid by under more than one IBAN.

    Counterparties normally keep their IBAN, so a second IBAN for the same
    name is worth a look (changed bank details, or a payment to a look-alike
    account). One row per account, counterparty and IBAN: first and last
    booking day, bookings, and how many IBANs the counterparty has in that
    account. Rows are aggregated per IBAN before the per-counterparty count.
    """
    per_iban = (
        ledger.filter(F.col("counterparty").isNotNull() & F.col("iban").isNotNull())
        .groupBy(*A, "counterparty", "iban")
        .agg(
            F.min("booking_date").alias("first_date"),
            F.max("booking_date").alias("last_date"),
            F.count(F.lit(1)).alias("bookings"),
        )
    )
    counts = per_iban.groupBy(*A, "counterparty").agg(F.count(F.lit(1)).alias("ibans"))
    return (
        per_iban.join(counts.filter(F.col("ibans") >= 2), A + ["counterparty"])
        .select(*A, "counterparty", "iban", "first_date", "last_date", "bookings", "ibans")
    )
