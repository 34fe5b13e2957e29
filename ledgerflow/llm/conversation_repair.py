"""Repairing conversations whose turns are blank, doubled, cut short or out of order.

A sound conversation has one opening system turn at most, then pairs of a user
turn and an assistant turn. Every conversation gets the cheapest list of edits
that makes it sound: keep a turn (K, free), give it the role that is due (R,
1), delete it (D, 2; blank and repeated turns must go) or insert an empty turn
(I, 5). A turn that ends without a full stop, question or exclamation mark
costs 5 more unless it is deleted. Of equally cheap lists the first in the
alphabet counts.

The lists are found by a depth-first search with bounds over one letter per
turn; the texts themselves are moved once, to be edited. Repeated turns are
found by digests dealt over all tasks, and the letters are put together in
stretches of turn numbers first, so that a very long conversation is the work
of many tasks until only its letters are left.

Edge cases: a null or empty text is blank; a null or empty role fits nowhere,
so such a turn gets a role or goes; turns without a number come first; turns
with the same number go by role, then by the digest of their text; rows
without ``conv_id`` form one conversation; of an empty table nothing is left.
Only ``conv_id``, ``turn``, ``role`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.merge import key_join
from ledgerflow.session import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_SHORT = 5
# faults of a turn; the first that applies counts
SOUND, BLANK, DUPLICATE, TRUNCATED = "-", "b", "d", "t"
NOT_BLANK = r"[^\x20\x09-\x0D]"
UNFINISHED = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*+\z"
# turn numbers in one stretch
STRETCH_BITS = 10
# what may follow: nothing said yet, after the system turn, after a user turn, after an assistant turn
START, OPENED, ASKED, ANSWERED = range(4)
NEVER = float("inf")


def _next(state: int, initial: str) -> int | None:
    """The state after a turn with this role, or None where it may not stand."""
    if initial == "s":
        return OPENED if state == START else None
    if initial == "u":
        return None if state == ASKED else ASKED
    return ANSWERED if initial == "a" and state == ASKED else None


def _moves(state: int, initial: str, fault: str) -> list[tuple[str, int, int, int]]:
    """Edits open at a turn, in the order of their letters: letter, cost, turns used up, next state."""
    due = ANSWERED if state == ASKED else ASKED
    moves = [(INSERT, COSTS[INSERT], 0, due)]
    if initial:
        moves.insert(0, (DELETE, COSTS[DELETE], 1, state))
        if fault in (SOUND, TRUNCATED):
            more = CUT_SHORT * (fault == TRUNCATED)
            if (after := _next(state, initial)) is not None:
                moves.append((KEEP, more, 1, after))
            moves.append((REROLE, COSTS[REROLE] + more, 1, due))
    return moves


_OPEN_MOVES = {(s, i, f): _moves(s, i, f) for s in range(4) for i in ("", *"suao") for f in "-bdt"}


def _bounds(initials: str, faults: str) -> list[list[float]]:
    """For every turn and state, the least that the turns from there on can cost."""
    bounds = [[0, NEVER, NEVER, 0]]
    for initial, fault in zip(("", *reversed(initials)), ("-", *reversed(faults))):
        later = bounds[-1]
        here = [min((cost + later[after] for _, cost, used, after in _OPEN_MOVES[state, initial, fault] if used), default=later[state]) for state in range(4)]
        for _ in range(2):  # up to two turns are inserted in one place
            here = [min(here[state], COSTS[INSERT] + here[ANSWERED if state == ASKED else ASKED]) for state in range(4)]
        if initial:
            bounds.append(here)
        else:
            bounds[0] = here
    return bounds[::-1]


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones those first in the alphabet.

    ``initials`` has the first letter of each turn's role (``o`` for any
    other), ``faults`` its fault. Prefixes are visited in the order of the
    alphabet. One is given up if its cost and the bound of the turns left
    exceed the best repair known, or if another prefix reached the same turn
    in the same state as cheaply before.
    """
    bounds, n = _bounds(initials, faults), len(initials)
    best, found = bounds[0][START], None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]
    while stack:
        at, state, cost, path = stack.pop()
        if cost + bounds[at][state] > best or reached.get((at, state), NEVER) <= cost:
            continue
        reached[at, state] = cost
        if at == n and state in (START, ANSWERED):
            if found is None or cost < best:
                best, found = cost, path
            continue
        initial, fault = (initials[at], faults[at]) if at < n else ("", SOUND)
        for letter, price, used, after in reversed(_OPEN_MOVES[state, initial, fault]):
            stack.append((at + used, after, cost + price, (letter, path)))
    letters = []
    while found:
        letter, found = found
        letters.append(letter)
    return int(best), "".join(reversed(letters))


def _initial(role: str | Column = "role") -> Column:
    first = F.left(role, F.lit(1))
    return F.when(first.isin("s", "u", "a"), first).otherwise("o")


def _order(*more: str) -> list[Column]:
    return [F.asc_nulls_first(c) for c in (*more, "turn", "role", "digest")]


def _with_digest(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    Columns: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated (turns by their first fault), illegal
    (neighbouring turns whose roles may not follow each other), cost and audit
    (one letter for each edit).
    """
    own = F.when(~F.col("text").rlike(NOT_BLANK), BLANK).when(F.col("text").rlike(UNFINISHED), TRUNCATED).otherwise(SOUND)
    rows = _with_digest(turns).select("conv_id", "turn", "role", "digest", own.alias("own"))
    # equal turns with equal numbers stand side by side: one row with their number
    said = rows.groupBy("conv_id", "turn", "role", "digest", "own").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    same = ["conv_id", "role", "digest"]
    first = said.groupBy(*same).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    repeated = ~F.col("first.turn").eqNullSafe(F.col("turn"))
    fault = F.when((F.col("own") == BLANK) | ~repeated, F.col("own")).otherwise(DUPLICATE)
    later = F.when(F.col("own") == BLANK, BLANK).otherwise(DUPLICATE)
    letters = F.struct(
        "turn", "role", "digest",
        F.expr("repeat(initial, copies)").alias("initials"),
        F.concat("fault", F.expr("repeat(later, copies - 1)")).alias("faults"),
    )
    marked = key_join(said, first, same).select("*", _initial().alias("initial"), fault.alias("fault"), later.alias("later"))
    stretch = F.shiftright("turn", STRETCH_BITS)
    pieces = marked.groupBy("conv_id", stretch.alias("stretch")).agg(F.sort_array(F.collect_list(letters)).alias("said"), F.min("turn").alias("low"), F.max("turn").alias("high"))

    def joined(items: str, field: str) -> Column:
        return F.array_join(F.transform(items, lambda t: t[field]), "")

    numbers = F.size(F.array_distinct(F.filter(F.transform("said", lambda t: t["turn"]), lambda t: t.isNotNull())))
    pieces = pieces.select("conv_id", "low", "high", numbers.alias("numbers"), F.struct("stretch", joined("said", "initials").alias("initials"), joined("said", "faults").alias("faults")).alias("piece"))
    whole = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        (F.max("high").cast("decimal(20,0)") - F.min("low") + 1 - F.sum("numbers")).alias("gaps"),
    )
    whole = whole.select("conv_id", "gaps", joined("pieces", "initials").alias("initials"), joined("pieces", "faults").alias("faults"))

    @F.pandas_udf("cost long, audit string")
    def search(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(cheapest_edits, initials, faults)), columns=["cost", "audit"])

    def number(column: str, letter: str) -> Column:
        return F.regexp_count(column, F.lit(letter)).cast("long")

    return whole.withColumn("edits", search("initials", "faults")).select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        number("faults", BLANK).alias("blank"),
        number("faults", DUPLICATE).alias("duplicate"),
        number("faults", TRUNCATED).alias("truncated"),
        (F.length("initials") - 1 - number("initials", "(?=su|ua|au)")).alias("illegal"),
        "edits.cost",
        "edits.audit",
    )


REPAIRED = T.StructType(
    [T.StructField("position", T.LongType()), T.StructField("turn", T.LongType()), T.StructField("role", T.StringType())]
    + [T.StructField("text", T.StringType()), T.StructField("edit", T.StringType()), T.StructField("sha256_so_far", T.StringType())]
)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of its plan (see :func:`repair_plans`).

    Columns: conv_id, position (from 0), turn (null for an inserted turn),
    role, text, edit, and sha256_so_far: the digest of the conversation up to
    here as lines ``role:text``, by which conversations with a common
    beginning can be found. Each task reads its conversations turn by turn and
    keeps none of them whole.
    """
    rows = _with_digest(turns).withColumns({"turn": F.col("turn").cast("long"), "audit": F.lit(None).cast("string")})
    heads = plans.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")], "audit")
    ordered = heads.unionByName(rows).withColumn("is_turn", F.col("audit").isNull()).repartition("conv_id").sortWithinPartitions(*_order("conv_id", "is_turn"))
    ordered = ordered.select("conv_id", "turn", "role", "text", "audit")
    schema = T.StructType([ordered.schema["conv_id"], *REPAIRED])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = None
        for batch in batches:
            out: list[tuple] = []
            for conv_id, turn, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    conversation = _Edited(conv_id, audit, out)
                else:
                    conversation.say(turn, role, text, out)
            columns = zip(*out) if out else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(edit, schema)


class _Edited:
    """One conversation while its turns pass by."""

    def __init__(self, conv_id, audit: str, out: list[tuple]):
        self.conv_id, self.audit, self.at = conv_id, audit, 0
        self.position, self.last, self.digest = 0, "", hashlib.sha256()
        self._insert(out)

    def _add(self, turn, role: str, text: str, edit: str, out: list[tuple]) -> None:
        self.digest.update(("\n" * (self.position > 0) + f"{role}:{text}").encode())
        out.append((self.conv_id, self.position, turn, role, text, edit, self.digest.hexdigest()))
        self.position, self.last = self.position + 1, role[0]

    def _due(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def _insert(self, out: list[tuple]) -> None:
        while self.audit[self.at : self.at + 1] == INSERT:
            self._add(None, self._due(), "", INSERT, out)
            self.at += 1

    def say(self, turn, role: str, text: str, out: list[tuple]) -> None:
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            self._add(turn, role if edit == KEEP else self._due(), text, edit, out)
        self._insert(out)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans of all conversations, stored once, and the turns repaired by them."""
    plans = stored(repair_plans(turns), "conversation-plans")
    return plans, repaired_turns(turns, plans)
