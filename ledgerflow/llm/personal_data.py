"""Finds personal data in texts: by form, and by the company it keeps.

E-mail addresses, IP addresses, card numbers and phone numbers are recognised
by their form. These seeds then teach the lexical patterns in front of them
("mail: ", "card ", ...). Patterns and the identifiers that follow them form a
graph, in which trust spreads from the seeds: a pattern is trusted when most of
its identifiers are known, and all identifiers behind a trusted pattern become
known, which may earn further patterns trust, until nothing changes. Identifiers
found so are reported too, whole and whatever their form (kind ``context``).

Positions count code points from 0, ends are exclusive. Null and empty texts
hold nothing. Repeated rows are reported alike. Matches of one kind never
overlap; those of different kinds may. The documents' own columns stay, but for
``found`` and names that begin with ``_pd_``, which are taken here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers and starts only at the head of a run keep the search
# linear on long runs; \G lets a match start where the last one ended.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# what a text must hold for a kind to be worth searching for
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"(?:[0-9][ -]?+){14}", "phone": r"\+[0-9]"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
LEAD = r"\p{L}++[ :=\"']{1,5}+"
MENTION = rf"(?<!\p{{L}}){LEAD}(?=[^\s\"']*[0-9])[^\s\"']{{6,}}+"
SPAN = "array<struct<start:int,end:int,value:string>>"
# A pattern is trusted with so many known identifiers, and so large a share of its identifiers plus one.
LEAST_KNOWN = 3
CREDIBLE = 0.6


def located(text: Column, form: str) -> Column:
    """Non-overlapping matches of a pattern with their places.

    Places are running sums over the lengths of the matches and of the text
    between them, taken in strides so that texts with very many matches stay cheap.
    """
    between, found = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))

    def strides(both: Column) -> Column:
        size, stride = F.size(both), 256
        cut = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), size - 1), F.lit(stride)), lambda a: F.slice(both, a + 1, stride))
        inside = F.transform(cut, lambda part: F.aggregate(part, _start(F.lit(0)), _advance))
        joined = F.aggregate(
            inside,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda acc, part: F.struct((acc["at"] + part["at"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"])).alias("starts")),
        )
        shifted = F.zip_with(inside, joined["starts"], lambda part, at: F.transform(part["out"], lambda m: F.struct((m["start"] + at).alias("start"), (m["end"] + at).alias("end"), m["value"].alias("value"))))
        return F.flatten(shifted)

    zipped = F.filter(F.arrays_zip(between.alias("gap"), found.alias("match")), lambda m: m["match"].isNotNull())
    return F.transform(F.array(zipped), strides)[0]


def _start(at: Column) -> Column:
    return F.struct(at.alias("at"), F.array().cast(SPAN).alias("out"))


def _advance(acc: Column, m: Column) -> Column:
    start = acc["at"] + F.length(m["gap"])
    end = start + F.length(m["match"])
    span = F.struct(start.alias("start"), end.alias("end"), m["match"].alias("value"))
    return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""

    def weighted(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * (F.lit(2) - place % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + weighted(place)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The checks that a match of each form has to pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def by_form(text: Column) -> dict[str, Column]:
    """Valid matches of every kind, in the order of the text."""

    def search(kind: str) -> Column:
        matches = F.filter(located(text, FORMS[kind]), lambda m: valid(kind, m["value"]))
        return F.when(text.rlike(HINTS[kind]), matches).otherwise(F.array().cast(SPAN))

    return {kind: search(kind) for kind in KINDS}


def _ranked(spans: str, rank: int) -> Column:
    """Spans as they are sorted: by start, then by the rank of their kind."""
    return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value")))


def credible_patterns(seen: DataFrame) -> DataFrame:
    """Patterns whose identifiers are personal data for the most part; ``seen`` has (pattern, value, seed)."""
    edges = stored(seen.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    totals = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
    seeds = edges.filter("seed").select("value")
    known, trusted, before = seeds, None, 0
    while True:
        counts = edges.join(known.distinct(), "value", "left_semi").groupBy("pattern").agg(F.count(F.lit(1)).alias("known"))
        trusted = stored(counts.filter(F.col("known") >= LEAST_KNOWN).join(totals, "pattern").filter(F.col("known") / (F.col("values") + 1) >= CREDIBLE).select("pattern"), "trusted-patterns")
        now = trusted.count()
        if now == before:  # what is trusted once stays so, hence nothing has changed
            return trusted
        known, before = seeds.union(edges.join(trusted, "pattern", "left_semi").select("value")), now


def personal_data(docs: DataFrame) -> DataFrame:
    """The documents with ``found``, an array of (start, end, kind, value) ordered by start and kind."""
    text = F.coalesce("text", F.lit(""))
    own = [c for c in docs.columns if c != "found" and not c.startswith("_pd_")]
    rows = docs.select(*own, F.xxhash64(text).alias("_pd_row"), *[spans.alias(f"_pd_{kind}") for kind, spans in by_form(text).items()])
    base = F.flatten(F.array(*[_ranked(f"_pd_{kind}", rank) for rank, kind in enumerate(KINDS)]))
    mentions = F.when(text.rlike("[0-9]"), located(text, MENTION)).otherwise(F.array().cast(SPAN))
    rows = rows.select(*own, "_pd_row", F.array_sort(base).alias("found"), mentions.alias("_pd_mentions"))
    rows = stored(rows, "personal-data")

    lead = F.lower(F.regexp_extract("m.value", rf"^{LEAD}", 0))
    begins = F.col("m.start") + F.length(lead)
    seeds = rows.select(F.col("text"), F.explode("found").alias("m")).select(
        F.lower(F.regexp_extract(F.substring(F.col("text"), F.greatest(F.lit(1), F.col("m.start") - 39), F.least(F.lit(40), F.col("m.start"))), rf"{LEAD}$", 0)).alias("pattern"),
        F.col("m.value").alias("value"), F.lit(True).alias("seed"),
    )
    others = rows.select("_pd_row", "found", F.explode("_pd_mentions").alias("m")).select(
        "_pd_row", "found", lead.alias("pattern"), begins.alias("start"), F.col("m.end").alias("end"), F.substring("m.value", F.length(lead) + 1, F.length("m.value")).alias("value")
    ).filter(~F.exists("found", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))))
    trusted = credible_patterns(seeds.filter("pattern <> ''").union(others.select("pattern", "value", F.lit(False))))
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", "value")
    more = stored(others.join(trusted, "pattern").groupBy("_pd_row").agg(F.collect_set(span).alias("_pd_more")), "context-spans")
    kinds = F.array(*map(F.lit, [*KINDS, "context"]))
    every = F.array_sort(F.concat("found", F.coalesce("_pd_more", F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>"))))
    named = F.transform(every, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.get(kinds, m["rank"]).alias("kind"), m["value"].alias("value")))
    return rows.join(more, "_pd_row", "left").select(*own, named.alias("found"))


def masked(text: Column, found: Column) -> Column:
    """The text with every finding replaced by its kind in brackets; overlapping findings become one."""
    apart = F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda acc, m: F.when(m["start"] < acc["at"], F.struct(F.greatest(acc["at"], m["end"]).alias("at"), acc["out"].alias("out"))).otherwise(
            F.struct(m["end"].alias("at"), F.concat(acc["out"], F.array(F.substring(text, acc["at"] + 1, m["start"] - acc["at"]), F.concat(F.lit("["), m["kind"], F.lit("]")))).alias("out"))
        ),
    )
    rest = F.transform(F.array(apart), lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text))))[0]
    return F.when(F.size(found) > 0, rest).otherwise(text)
