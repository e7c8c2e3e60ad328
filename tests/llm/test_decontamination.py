"""Planted benchmark passages are found, also reworded; other documents are left alone."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ledgerlens.llm.decontamination import benchmark_leaks, common_in_order, gram_product, plain_words, telling_terms
from tests.llm.conftest import made_up_text


def test_common_in_order_matches_the_table_method():
    rng = random.Random(2)
    for _ in range(100):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(1, 15))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_in_order(a, b) == table[-1][-1]


def test_leaks_are_found_and_clean_documents_are_not(spark, odd_docs, no_docs):
    rng = random.Random(9)
    items = [(i, made_up_text(300 + i, rng.randint(15, 60))) for i in range(30)] + [(98, None), (99, " ")]
    rows, expected = [], set()
    for i in range(120):
        words = made_up_text(4000 + i, 150).split()
        if i % 3 == 0:
            item, text = items[i % 30]
            leak = text.split()
            if i % 2:  # reworded: some words are others, and case and punctuation differ
                for at in rng.sample(range(len(leak)), len(leak) // 8):
                    leak[at] = "other"
                leak = [w.capitalize() + "," for w in leak]
            at = rng.randrange(150)
            words[at:at] = leak
            expected.add((100 + i, item))
        rows.append((100 + i, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got <= expected
    assert len(got) >= 0.9 * len(expected)
    assert benchmark_leaks(no_docs, benchmark).collect() == []
    assert benchmark_leaks(docs, benchmark.limit(0)).collect() == []
    in_parts = [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark, items_at_once=3).collect()]
    assert sorted(in_parts) == sorted(got)


def test_a_given_answer_must_be_there(spark):
    text = made_up_text(5, 40)
    benchmark = spark.createDataFrame([(1, text, " ".join(text.split()[-2:])), (2, text, "unheard of")], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(7, f"{made_up_text(6, 50)} {text} {made_up_text(7, 50)}"), (8, made_up_text(8, 90))], "doc_id long, text string")
    got = benchmark_leaks(docs, benchmark, answer_col="answer").collect()
    assert [(r["doc_id"], r["item_id"]) for r in got] == [(7, 1)]


def test_an_answer_outside_the_items_text_is_looked_for(spark):
    text, answer = made_up_text(5, 40), "zylophant quorbix"
    benchmark = spark.createDataFrame([(1, text, answer)], "item_id long, text string, answer string")
    around = made_up_text(6, 50), made_up_text(7, 50)
    docs = spark.createDataFrame([(7, f"{around[0]} {text} {answer} {around[1]}"), (8, f"{around[0]} {text} {around[1]}"),
                                  (9, f"{around[0]} {answer} {around[1]}")], "doc_id long, text string")
    got = benchmark_leaks(docs, benchmark, answer_col="answer").collect()
    assert [(r["doc_id"], r["item_id"]) for r in got] == [(7, 1)]


def test_an_item_in_a_third_of_all_documents_is_found(spark):
    items = [made_up_text(700 + i, 20) for i in range(30)]
    rare = " ".join(items[1:]).split()
    rows = []
    for i in range(3000):
        words = made_up_text(9000 + i, 12).split()
        if i % 3 == 0:  # some beside words of other items, which are rarer and weigh more
            words[6:6] = items[0].split() + rare[2 * i:2 * i + 6]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got == {(i, 0) for i in range(0, 3000, 3)}


def test_every_passage_counts_in_the_latent_space(spark):
    rng = np.random.default_rng(4)
    texts = [rng.integers(-1, 50, n).tolist() for n in (0, 1, 32, 33, 9000, *[40] * 6000)]
    weights, basis = rng.random(50), rng.standard_normal((50, 6))
    passages = np.array([np.bincount(np.array(t[a:a + 32]) + 1, minlength=51)[1:] for t in texts for a in range(0, len(t), 32)]) * weights
    docs = spark.createDataFrame([(t,) for t in texts], "terms array<int>").repartition(5)
    assert np.allclose(gram_product(docs, 32, weights, basis), passages.T @ (passages @ basis), rtol=1e-3, atol=1e-2)


def test_every_leak_holds_a_telling_term():
    rng = random.Random(6)
    for _ in range(300):
        item = [rng.randrange(12) for _ in range(rng.randint(1, 12))]
        answer, uses, share = set(rng.sample(range(14), rng.randint(1, 5))), [rng.randrange(50) for _ in range(14)], rng.choice([0, 0.5, 0.75, 1])
        telling = telling_terms(item, answer, uses, share)
        for _ in range(30):
            words = [rng.randrange(14) for _ in range(rng.randint(0, 20))]
            if 2 * len(answer & set(words)) > len(answer) and common_in_order(item, words) >= share * len(item):
                assert telling & set(words)
    assert telling_terms([], set(), [], 0.75) == set()


def test_leaks_match_a_search_without_index_or_vectors(spark):
    """All passages against all items, by order and answer alone."""
    rng = random.Random(12)
    items = {i: made_up_text(50 + i, rng.randint(8, 50)) for i in range(12)}
    docs = {}
    for i in range(150):
        words = made_up_text(7000 + i, rng.randint(0, 120)).split()
        for _ in range(rng.randint(0, 2)):
            leak = rng.choice(items).split()
            for at in rng.sample(range(len(leak)), int(len(leak) * rng.choice([0, 0.1, 0.2, 0.4]))):
                leak[at] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = leak
        docs[i] = " ".join(words)
    texts = {i: plain_words(t) for i, t in docs.items()}
    used = Counter(w for t in texts.values() for w in set(t))
    expected = set()
    for item, text in items.items():
        wanted = plain_words(text)
        answer = sorted({w for w in wanted if used[w]}, key=lambda w: (used[w], w))[:5]
        for i, words in texts.items():
            for at in range(0, len(words), 16):
                near = words[max(0, at - len(wanted)):at + 32 + len(wanted)]
                if 2 * len(set(answer) & set(near)) > len(answer) and common_in_order(wanted, near) >= 0.75 * len(wanted):
                    expected.add((i, item))
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4)
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(rows, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert len(expected) > 50
    assert got <= expected
    assert len(got) >= 0.9 * len(expected)
