"""Finds benchmark items inside documents, word for word or with other numbers, names and units.

Texts are reduced to templates: numbers, capitalised words and units of measure
after a number become typed placeholders. A second template, made from the words
in lower case, keeps the names, so that copies in capitals or without any are
found as well. Windows of five template words are hashed and joined with those of the benchmark. A document leaks an item when a
stretch of it holds at least 0.8 of the item's windows and its placeholders are
filled consistently: each value of the item stands for one value in the stretch.
``reworded`` tells items asked with new values from plain copies.

Null and empty texts match nothing. Items of fewer than five words match only
documents that consist of the same few words. Repeated items or documents are
reported once for each pair of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.session import stored

WORDS = 5
SHARE = 0.8
MIXED_SLOTS = 0.1  # share of placeholder values that may stand for two values
BROADCAST_BYTES = 32 << 20
NUMBER, NAME, UNIT = "#", "^", "%"
# units of measure that count as a placeholder when they follow a number
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "tons", "pounds", "ml", "l", "liters",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent", "degrees",
]


def words(text: Column) -> Column:
    """Runs of letters and digits of a text, separated by single blanks."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def template(plain: Column) -> Column:
    """The words of :func:`words` in lower case, with placeholders for numbers, names and units."""
    typed = F.regexp_replace(plain, r"(?<![^ ])\p{N}[^ ]*", NUMBER)
    typed = F.regexp_replace(typed, rf"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?![^ ])", UNIT)
    return F.lower(F.regexp_replace(typed, r"(?<![^ ])\p{Lu}[^ ]*", NAME.replace("^", r"\^")))


def windows(df: DataFrame, key: str) -> DataFrame:
    """(key, at, window): each run of five template words by its 0-based place, with and without placeholders for names."""

    def hashes(forms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(forms["names"]) - (WORDS - 1)))
        return F.transform(starts, lambda i: F.array_distinct(F.array(*[F.xxhash64(F.slice(forms[form], i, WORDS)) for form in ("names", "plain")])))

    # the split words are bound once as a lambda variable instead of being split again for every window
    plain = words(F.col("text"))
    forms = F.struct(F.split(template(plain), " ").alias("names"), F.split(template(F.lower(plain)), " ").alias("plain"))
    once = F.transform(F.array(forms), hashes)[0]
    places = df.filter(F.col("text").rlike(r"[\p{L}\p{N}]")).select(key, F.posexplode(once).alias("at", "both"))
    return places.select(key, "at", F.explode("both").alias("window"))


def slots(pairs: Column, item: Column, form: Column, doc: Column) -> Column:
    """Distinct (item value, document value) of the placeholders in matching windows."""
    places = F.flatten(F.transform(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.lit(WORDS)), lambda k: F.struct((p["a"] + k).alias("a"), (p["b"] + k).alias("b")))))
    filled = F.filter(F.array_distinct(places), lambda p: F.get(form, p["a"] - 1).isin(NUMBER, NAME, UNIT))
    return F.array_distinct(F.transform(filled, lambda p: F.struct(F.get(item, p["a"] - 1).alias("a"), F.get(doc, p["b"] - 1).alias("b"))))


def stretches(met: DataFrame, share: float) -> DataFrame:
    """(doc_id, item_id, size, n, pairs) for every stretch of a document that holds enough windows of an item.

    ``met`` has (doc_id, item_id, size, a, b) for every place b of the item's
    window a. Windows belong together when they are shifted alike, or nearly so
    (words were added or left out); the first places of all windows count as a
    stretch too, for items with longer insertions. Where a window has several
    places in a stretch, that of the shift with the most windows is taken.
    """
    pair = ["doc_id", "item_id", "size"]
    shifted = met.groupBy(*pair, (F.col("b") - F.col("a")).cast("long").alias("shift")).agg(F.collect_set("a").alias("places"))
    cell = F.floor(F.col("shift") / F.ceil(F.greatest(F.lit(1.0), (1 - share) * F.col("size"))))
    kinds = [("alike", F.col("shift")), ("nearly", cell), ("nearly", cell + 1), ("first", F.lit(0).cast("long"))]
    labels = F.array(*[F.struct(F.lit(kind).alias("kind"), at.alias("at")) for kind, at in kinds])
    every = shifted.withColumn("stretch", F.explode(labels)).withColumn("a", F.explode("places")).withColumn("b", (F.col("a") + F.col("shift")).cast("int"))
    support = F.when(F.col("stretch.kind") == "first", 0).otherwise(F.size("places"))
    single = every.groupBy(*pair, "stretch", "a").agg(F.max_by("b", F.struct(support.alias("support"), (-F.col("b")).alias("early"))).alias("b"))
    held = single.groupBy(*pair, "stretch").agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("a", "b")).alias("pairs"))
    return held.filter(F.col("n") >= share * F.col("size")).drop("stretch")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, share, reworded) for every benchmark item that a document gives away."""
    known = stored(windows(benchmark, "item_id").withColumnRenamed("at", "a"), "benchmark-windows")
    sizes = known.groupBy("item_id").agg(F.count_distinct("a").alias("size"))
    probe = broadcast_if_small(known, F.lit(24), BROADCAST_BYTES)
    met = windows(docs, "doc_id").join(probe, "window").select("doc_id", "item_id", "a").distinct()
    likely = met.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n")).join(sizes, "item_id").filter(F.col("n") >= share * F.col("size"))
    likely = broadcast_if_small(stored(likely.select("doc_id", "item_id", "size"), "likely-leaks"), F.lit(32), BROADCAST_BYTES)
    # all places are looked up only in the few documents that hold enough of an item
    places = windows(docs.join(likely.select("doc_id"), "doc_id", "left_semi"), "doc_id").join(probe, "window")
    found = stored(stretches(places.withColumnRenamed("at", "b").join(likely, ["doc_id", "item_id"]), share), "candidates")

    plain = words(F.col("text"))
    items = benchmark.filter("text is not null").dropDuplicates(["item_id"]).select("item_id", F.split(F.lower(plain), " ").alias("item"), F.split(template(plain), " ").alias("form"))
    # only the texts of these documents are moved
    suspects = broadcast_if_small(stored(found.select("doc_id").distinct(), "suspects"), F.lit(16), BROADCAST_BYTES)
    texts = docs.join(suspects, "doc_id", "left_semi").select("doc_id", F.split(F.lower(plain), " ").alias("doc"))
    checked = found.join(items, "item_id").join(texts, "doc_id").withColumn("_slots", slots(F.col("pairs"), F.col("item"), F.col("form"), F.col("doc")))
    values = F.size(F.array_distinct(F.transform("_slots", lambda s: s["a"])))
    consistent = F.size("_slots") - values <= MIXED_SLOTS * values
    changed = F.exists("_slots", lambda s: s["a"] != s["b"])
    return checked.filter(consistent).groupBy("doc_id", "item_id").agg(
        F.max(F.col("n") / F.col("size")).alias("share"), F.min(changed).alias("reworded")
    )
