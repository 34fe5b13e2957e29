"""Sentence pieces against the library, whitening against exact algebra, repairs against an exhaustive search.

All texts, vectors and conversations here are made up for the tests.
"""

from __future__ import annotations

import heapq
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from ledgerflow.llm import conversation_repair, sentence_pieces, whitening

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SIGNS = " ▁\n\tabcdeinrst1ß.,/ﬁ①　é中😀́​"


def strings(n: int, longest: int, seed: int = 1) -> list[str]:
    signs = random.Random(seed)
    return ["".join(signs.choices(SIGNS, k=signs.randint(0, longest))) for _ in range(n)]


# ---------------------------------------------------------------- sentence pieces


def test_pieces_equal_those_of_the_library(spark):
    texts = [None, "", " ", "</s> <unk>", "same", "same", "a" * 5000, " " * 700 + "b", "word " * 40_000, *strings(2000, 50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"decoded": F.lit(1), "piece_ids": F.lit(2)})
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = sentence_pieces.decode(sentence_pieces.encode(df, MODEL), MODEL).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(r.piece_ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert r.decoded == library.decode(ids)
        starts, data = np.frombuffer(r.piece_starts, "<u4").tolist(), text.encode()
        assert len(starts) == len(ids) + 1 and b"".join(data[a:b] for a, b in zip(starts, starts[1:])) == data


def test_pieces_of_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.decode(sentence_pieces.encode(df, MODEL), MODEL).count() == 0


@pytest.mark.parametrize("trim", [True, False])
def test_compiled_character_map_normalises_as_the_library_does(trim):
    with open(MODEL, "rb") as file:
        model = ModelProto.FromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    spec = NormalizerSpec(precompiled_charsmap=ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap, add_dummy_prefix=True, remove_extra_whitespaces=trim)
    model.normalizer_spec.CopyFrom(spec)
    pieces, library = sentence_pieces.Pieces(model.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["", "   ", " ﬁ  x ", *strings(1500, 25, seed=2)]
    for text, (ids, starts) in zip(texts, pieces.encode(texts)):
        own = np.frombuffer(ids, "<u4").tolist()
        assert own == library.encode(text)
        assert pieces.decode(ids) == library.decode(own)
        places = np.frombuffer(starts, "<u4")
        assert len(places) == len(own) + 1 and (np.diff(places.astype(int)) >= 0).all() and places[-1] <= len(text.encode())


# ---------------------------------------------------------------- whitening


def whitened(spark, vectors, **more):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("n", F.lit("own"))
    return {r.vec_id: r for r in whitening.whiten(df, **more).collect()}


def test_whitened_components_equal_those_of_a_numeric_solver(spark):
    values = np.random.default_rng(7).normal(size=(600, 12)) @ np.diag(np.arange(1, 13)) + 5
    got = whitened(spark, [*values.tolist(), None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12], scale=64, most=5)
    assert set(got) == set(range(600))
    steps = np.floor(64 * values)
    away = steps - steps.mean(0)
    variances, directions = np.linalg.eigh(away.T @ away / 600)
    want = away @ directions[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    found = np.array([got[i].whitened for i in range(600)])
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(got[0].explained, variances[::-1][:5] / variances.sum())
    assert got[0].n == 600 and got[0].identity_error < 1e-9
    sums = steps.sum(0).astype(int).tolist()
    assert int(got[3].deviation) == sum((600 * int(x) - s) ** 2 for x, s in zip(steps[3], sums))


def test_whitening_of_odd_populations(spark):
    square = [[1.0, 1.0, 0.0], [1.0, -1.0, 0.0], [-1.0, 1.0, 0.0], [-1.0, -1.0, 0.0]]  # two equal variances, one direction without any
    got = whitened(spark, [*square, [2.0], [2.0], [], [1e300, 0.0], [-1e300, 1.0]])
    found = np.array([got[i].whitened for i in range(4)])
    assert np.allclose(found.T @ found / 4, np.eye(2)) and np.allclose(got[0].explained, [0.5, 0.5])
    assert got[4].whitened == got[5].whitened == got[6].whitened == [] and got[4].deviation == 0
    assert np.allclose(np.abs(got[7].whitened), 1)
    assert whitened(spark, []) == {}


def test_characteristic_polynomial_is_exact(spark):
    rows = [[random.Random(9).randint(-(10**12), 10**12) * (i + j + 1) % 999_983 for j in range(6)] for i in range(9)]
    matrix = [[sum(r[i] * r[j] for r in rows) for j in range(6)] for i in range(6)]
    found = whitening.characteristic_polynomial(spark, matrix)
    total, power = [[0] * 6 for _ in range(6)], [[int(i == j) for j in range(6)] for i in range(6)]
    for c in found:  # a matrix is a root of its own polynomial
        total = [[t + c * p for t, p in zip(a, b)] for a, b in zip(total, power)]
        power = [[sum(p * m for p, m in zip(row, column)) for column in zip(*matrix)] for row in power]
    assert found[6] == 1 and found[5] == -sum(matrix[i][i] for i in range(6)) and not any(map(any, total))


# ---------------------------------------------------------------- conversations


def every_repair(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest edits by trying all of them in the order of cost and letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        options = [(5, "I", at, r) for r in "ua"]
        if at < len(initials):
            options.append((2, "D", at + 1, ""))
            if faults[at] in "-t":
                more = 5 * (faults[at] == "t")
                options += [(more, "K", at + 1, initials[at]), *((1 + more, "R", at + 1, r) for r in "ua")]
        for price, letter, after, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + letter, after, roles + role))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    pick = random.Random(3)
    for _ in range(1500):
        n = pick.randint(0, 6)
        initials, faults = "".join(pick.choices("suao", [1, 4, 4, 1], k=n)), "".join(pick.choices("-bdt", [6, 1, 1, 2], k=n))
        assert conversation_repair.cheapest_edits(initials, faults) == every_repair(initials, faults)


def test_very_long_conversations_are_searched_in_proportion():
    pick = random.Random(4)
    initials = "".join(pick.choices("ua", k=50_000))
    cost, audit = conversation_repair.cheapest_edits(initials, "-" * 50_000)
    assert sum({"D": 2, "R": 1, "I": 5, "K": 0}[e] for e in audit) == cost and len(audit.replace("I", "")) == 50_000


def test_conversations_are_repaired_turn_by_turn(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."),
        (2, None, "user", "Hello."), (2, 5, None, "Good day."), (2, 7, "user", None), (2, 5000, "assistant", "cut of"),
        (3, 1, "tool", " \t"), (None, 1, "user", "Alone."), (4, 2, "user", "Long. " * 50_000), (4, 3, "assistant", "Yes!"),
    ]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").withColumns({"digest": F.lit(1), "audit": F.lit("own")})
    plans, repaired = conversation_repair.repair_conversations(df)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (1, 0, 1, 0, 1, 2, "KKDK"),
        2: (4993, 1, 0, 1, 2, 5, "KRDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    rows = sorted((r.conv_id, r.position, r.role, r.text, r.turn) for r in repaired.filter("conv_id < 4").collect())
    assert rows == [
        (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Why?", 1), (1, 2, "assistant", "So.", 3),
        (2, 0, "user", "Hello.", None), (2, 1, "assistant", "Good day.", 5),
    ]
    assert conversation_repair.repair_conversations(df.limit(0))[1].count() == 0
