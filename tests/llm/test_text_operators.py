"""Text operators against brute force, exact round trips and held-out labels, on rows the tests build.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, decontamination, html_text, jaccard_join, paragraph_dedup, personal_data, repeated_passages, sharding, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANDOM = np.random.default_rng(5)
VOCABULARY = [f"word{i}" for i in range(300)]


def prose(words: int) -> list[str]:
    return RANDOM.choice(VOCABULARY, words).tolist()


def documents(spark, texts, extra=False):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumn("score", F.lit("own")).withColumn("nodes", F.lit(1)) if extra else df


@pytest.fixture(scope="module")
def near_copies():
    texts = [None, "", "", "one two", "one two", " ".join(prose(3000))]
    for _ in range(25):
        base = prose(int(RANDOM.integers(5, 120)))
        texts.append(" ".join(base))
        for _ in range(int(RANDOM.integers(0, 6))):
            edited = list(base)
            for _ in range(int(RANDOM.integers(0, 4))):
                edited[int(RANDOM.integers(len(edited)))] = "changed"
            texts.append(" ".join(edited))
    return texts


def test_similar_documents_match_all_pairs(spark, near_copies):
    words = [(t or "").split() for t in near_copies]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [sum(i != j and bool(a & b) and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in jaccard_join.similar_documents(documents(spark, near_copies, extra=True)).collect()}
    assert [got[i].links for i in range(len(near_copies))] == links
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a & b and len(a & b) / len(a | b) >= 0.8:
                assert got[i].class_id == got[j].class_id
    assert all(got[i].class_id == i for i, n in enumerate(links) if n == 0)


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard_join.similar_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_repeated_paragraphs_keep_the_first_occurrence(spark):
    passage, other = " ".join(prose(60)), " ".join(prose(60))
    docs = documents(spark, [f"short line\n{passage}\nend", f"{other}\n{passage}", None, "", "short line", passage])
    found = paragraph_dedup.repeated_paragraphs(docs)
    assert {(r.doc_id, r.place, r.removed) for r in found.collect()} == {(0, 1, False), (1, 1, True), (5, 0, True)}
    texts = dict(paragraph_dedup.without_repeats(docs, found).select("doc_id", "text").collect())
    assert texts[0] == f"short line\n{passage}\nend" and texts[1] == other and texts[2] is None and texts[5] == ""


def test_passages_inside_longer_lines_and_over_line_ends_are_found_whole(spark):
    shared, common = prose(67), prose(50)
    texts = [" ".join(prose(90) + shared + prose(80)), " ".join(prose(7) + shared[:30]) + "\n" + " ".join(shared[30:] + prose(200)), " ".join(prose(60) + shared[:49])]
    texts += [" ".join(prose(int(RANDOM.integers(0, 90))) + common + prose(20)) for _ in range(6)] + ["again and " * 60, " ".join(prose(70)), None, "", "short"]
    texts += [texts[10], " ".join(shared[20:] + common + shared[:50])]
    words = [(text or "").split() for text in texts]
    places = {}
    for i, own in enumerate(words):
        for at in range(len(own) - 49):
            places.setdefault(tuple(own[at : at + 50]), []).append((i, at))
    expected = {(i, k) for found in places.values() if len(found) > 1 for i, at in found for k in range(at, at + 50)}
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, k) for r in rows for k in range(r.place, r.until)} == expected
    for r in rows:
        assert words[r.doc_id][r.place : r.until] == words[r.first_doc][r.first_place :][: r.until - r.place]
        assert r.removed == ((r.doc_id, r.place) != (r.first_doc, r.first_place)) and r.occurrences > 1
    assert [(r.place, r.until, r.first_place) for r in rows if r.doc_id == 1] == [(7, 74, 90)]


def test_encoding_equals_the_tokenizer_library_and_decodes_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    letters = list("a'strevmdlA 1\n\t é!?²中😀\r\x1c")
    texts = ["".join(RANDOM.choice(letters, int(RANDOM.integers(0, 60)))) for _ in range(400)] + [None, "", "'s's'll''re", "x" * 5000, " " * 900, "<|endoftext|>"]
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.Vocabulary(path).ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts, extra=True), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_shards_are_contiguous_gapless_and_balanced(spark):
    texts = ["x" * int(n) for n in RANDOM.integers(0, 400, 600)] + ["the same text" * 3] * 500 + [None, ""]
    rows = sharding.shards(documents(spark, texts), 8).collect()
    assert len(rows) == len(texts)
    size = [0] * 8
    for k in range(8):
        own = [r for r in rows if r.shard == k]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        size[k] = sum(r["size"] for r in own)
    assert max(size) - min(size) < 0.05 * sum(size) / 8 + 400
    assert sharding.shards(documents(spark, ["a"]).limit(0)).count() == 0


def test_benchmark_questions_with_new_values_are_found(spark):
    item = "If Anna buys 3 apples and 5 pears for 12 dollars, how many fruits does Anna have in total?"
    other = item.replace("Anna", "Peter").replace("3", "7").replace("12 dollars", "40 euros")
    mixed = "If Peter buys 7 apples and 9 pears for 40 euros, how many fruits does Maria have in total?"
    docs = documents(spark, [f"Quiz. {item} Good luck.", other, mixed, "Anna buys apples.", None, "", " ".join(prose(500))])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert got == {(0, 1): False, (1, 1): True}


def test_benchmark_questions_are_found_behind_similar_sentences(spark):
    item = "If Anna buys 3 apples and 5 pears for 12 dollars, how many fruits does Anna have in total?"
    similar = "If Peter buys 7 apples and eats one, he is glad."
    longer = item.replace("how many fruits", "how many sweet fruits")
    docs = documents(spark, [f"{similar} {item}", f"{similar} {' '.join(prose(300))} {longer}", similar])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    leaks = decontamination.benchmark_leaks(docs, benchmark, share=0.7).collect()
    assert {(r.doc_id, r.reworded) for r in leaks} == {(0, False), (1, False)}


def test_benchmark_questions_are_found_in_capitals_and_in_lower_case(spark):
    item = "If Anna buys 3 apples and Peter sells 5 pears for 12 dollars, how many fruits does Maria have?"
    docs = documents(spark, [item.upper(), f"so {item.lower()} well", " ".join(prose(90)).upper()])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {(r.doc_id, r.reworded) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {(0, False), (1, False)}


def test_personal_data_by_form_and_by_context(spark):
    people = [f"mail u{i}@ex{i}.org or card 4111 1111 1111 1111 or 999.1.1.1 or ip 10.0.0.{i} or call +49 (30) 12345{i:02d}, ok 😀" for i in range(20)]
    docs = documents(spark, people + ["mail hidden-77 now", "version 2.0.17 came", None, "", "4111 1111 1111 1112"], extra=True)
    rows = {r.doc_id: r for r in personal_data.personal_data(docs).withColumn("masked", personal_data.masked(F.col("text"), F.col("found"))).collect()}
    for i, text in enumerate(people):
        assert [s.kind for s in rows[i].found] == ["email", "card", "ip", "phone"]
        assert all(text[s.start : s.end] == s.value for s in rows[i].found)
        assert rows[i].masked == "mail [email] or card [card] or 999.1.1.1 or ip [ip] or call [phone], ok 😀"
    assert [(s.kind, s.value) for s in rows[20].found] == [("context", "hidden-77")]
    assert all(rows[i].found == [] for i in (21, 22, 23, 24)) and rows[22].masked is None


def test_found_identifiers_teach_further_patterns(spark):
    # all addresses and numbers are made up for the test
    long = "x" * 80 + "1234567890"
    texts = [f"mail u{i}@ex{i}.org now" for i in range(20)] + [f"mail hidden-{i} now" for i in range(4)] + [f'member = "hidden-{i}" joined' for i in range(4)]
    texts += [f'member = "{long}" joined', "version 2.0.17-beta came", "y" * 30000 + " member 1"]
    docs = documents(spark, texts).withColumns({"phone": F.lit("own"), "email": F.lit(7)})
    found = personal_data.personal_data(docs).withColumn("masked", personal_data.masked(F.col("text"), F.col("found")))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[28].masked == 'member = "[context]" joined' and rows[28].found[0].value == long
    assert all([s.value for s in rows[24 + i].found] == [f"hidden-{i}"] for i in range(4))
    assert rows[29].found == rows[30].found == [] and {(r.phone, r.email) for r in rows.values()} == {("own", 7)}
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_nearest_examples_score_held_out_texts(spark):
    def text(bad: bool) -> str:
        words = prose(int(RANDOM.integers(5, 80)))
        return " ".join(words + RANDOM.choice(["vilest", "rotten", "cursed"], 2).tolist() if bad else words)

    labels = [bool(i % 4 == 0) for i in range(400)]
    docs = documents(spark, [text(y) for y in labels] + [None, ""])
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels) if i < 300] + [(5, None), (None, 1)], "doc_id long, toxic int")
    rows = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.labelled_examples(docs, known, "toxic")).collect()}
    assert np.mean([(rows[i] >= 0.5) == labels[i] for i in range(300, 400)]) >= 0.97
    assert rows[400] == rows[401] < 0.5
    unlabelled = toxicity.labelled_examples(docs, known.limit(0), "toxic")
    assert {r.score for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {0.0}


def test_block_bounds_never_lose_a_neighbour():
    examples = [{"doc_id": i, "label": i % 2, "vector": {"terms": (t := sorted({*RANDOM.integers(0, 30, 4).tolist()})), "counts": [1 + i % 3] * len(t)}} for i in range(700)]
    index = toxicity.ExampleIndex.build(RANDOM.random(30) + 0.5, examples).open()
    dense = np.zeros((700, 30))
    for i, (at, weights) in enumerate(index.rows):
        dense[i, at] = weights
    for i in range(0, 700, 50):
        _, cosines = index.nearest(*index.rows[i], 20)
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][:20])


def test_main_text_of_pages_not_seen_in_training():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>
    <article><h1>Title &amp; more</h1><p><b>First&nbsp;part<br>goes on<p>Second.</p></article><div class="comments"><p>I liked this text very much.</p></div><footer>&copy; Us</footer>"""
    model = html_text.default_model()
    assert model.main_text(page) == "Title & more\nFirst part goes on\nSecond."
    assert model.main_text(None) == model.main_text("") == model.main_text("<p></p>") == ""
    assert re.search("end$", model.main_text("<article>" + "<p>word " * 3000 + "end"))
