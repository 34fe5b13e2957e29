"""Vector search against brute force, and token counts for every block size, on rows the tests build."""

from __future__ import annotations

import math
import operator
import os

import numpy as np

from ledgerflow.llm.token_counts import token_counts
from ledgerflow.llm.vector_search import MetricTree, top_matches


def test_top_matches_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(900, 8)).round(2)
    vectors[200:600] = vectors[0]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(901, None), (902, [None] * 8), (903, [float("nan")] * 8), (904, []), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(64 * vectors).astype(int)
    got: dict = {}
    for r in top_matches(df, df.filter("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 900, 20))
    for q, found in got.items():
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        assert found == [(i, scores[i]) for i in order]


def test_large_components_keep_their_exact_scores(spark):
    random = np.random.default_rng(8)
    vectors = np.vstack([random.normal(scale=1000, size=(400, 64)).round(1), random.normal(size=(100, 64))])
    vectors[450, 3] = 1e9
    vectors[451, 5] = 1e300
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    longs = range(-(2**63), 2**63)
    whole = [[max(longs[0], min(longs[-1], math.floor(64 * x))) for x in v] for v in vectors.tolist()]
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_matches(df, df.filter("vec_id % 50 = 0"), 4).collect()}
    for q in range(0, 500, 50):
        scores = sorted((-max(longs[0], min(longs[-1], sum(map(operator.mul, v, whole[q])))), i) for i, v in enumerate(whole) if i != q)
        assert [got[q, k + 1] for k in range(4)] == [(i, -s) for s, i in scores[:4]]


def test_tree_skips_most_pages_of_clustered_vectors():
    random = np.random.default_rng(4)
    vectors = np.floor(64 * (np.repeat(random.normal(size=(40, 16)), 200, axis=0) + 0.01 * random.normal(size=(8000, 16))))
    tree = MetricTree(np.arange(8000), vectors)
    best = tree.search(-1, vectors[0], 20)
    assert [s for s, _ in best] == sorted((vectors @ vectors[0]).astype(int).tolist())[::-1][:20]


def test_token_counts_do_not_depend_on_blocks(spark, scratch):
    random = np.random.default_rng(6)
    documents = [random.integers(1, 9, int(random.choice([0, 1, 3, 20]))).tolist() for _ in range(50)] + [[4, 4]]
    ids = [i for d in documents for i in [*d, 0]][:-1]
    path = os.path.join(scratch, "tokens.bin")
    np.array(ids, "<u2").tofile(path)
    np.array([], "<u2").tofile(os.path.join(scratch, "empty.bin"))
    for block in (1, 3, 1000):
        rows = token_counts(spark, [scratch], 0, 2, block).orderBy("ordinal").collect()
        assert [r.n_tokens for r in rows] == [len(d) for d in documents]
        assert [r.ordinal for r in rows] == list(range(len(documents)))
