"""Quality selection: held-out accuracy, the exact number of documents, and odd rows. Bad words are made up."""

from __future__ import annotations

import random
from collections import Counter
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.quality import kth_greatest, select_quality, shape_of


def made_up_corpus(spark, n=1500):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        text, toxic = rng.choices(words, k=80), i % 6 == 0
        if toxic:
            text[10:10] = rng.sample(["zork", "blarg", "snuz", "vrek"], 3)
        docs.append((i, " ".join(text)))
        labels.append((i, 1, int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), labels


def test_held_out_documents_are_judged_right(spark, odd_docs):
    docs, labels = made_up_corpus(spark)
    known = spark.createDataFrame(labels[:900] + [(None, 1, 0), (5, None, None), (99_999, 0, 1)], "doc_id long, quality int, toxic int")
    got = select_quality(docs.union(odd_docs.select("doc_id", "text").where("doc_id is null or doc_id < 0")), known).collect()
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert len(got) == 1503
    held_out = labels[900:]
    assert sum(kept[i] for i, _, toxic in held_out if toxic) <= 5
    assert sum(kept[i] for i, _, toxic in held_out if not toxic) >= 0.98 * sum(not toxic for *_, toxic in held_out)


def test_weights_equal_a_plain_count(spark):
    docs, labels = made_up_corpus(spark)
    texts = {r["doc_id"]: r["text"].split() for r in docs.collect()}
    grams = {}
    for i, words in texts.items():  # all words are small letters, so their shape is a, or = where a word repeats the last
        shapes = ["=" if a == b else "a" for a, b in zip(["", *words], words)]
        grams[i] = {*words, *zip(shapes, shapes[1:])}
    target = {i for i, quality, toxic in labels if quality and not toxic}
    raw, wanted = Counter(g for i in grams for g in grams[i]), Counter(g for i in target for g in grams[i])
    share, weights = wanted.total() / raw.total(), {}
    for g, n in raw.items():
        if abs(2 * (sqrt(wanted[g] + 0.4) - sqrt(n * share + 0.4))) >= 4 and abs(weight := log((wanted[g] + 1) / (n * share + 1))) >= 0.7:
            weights[g] = weight
    assert weights
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for r in select_quality(docs, known).collect():
        assert r["log_weight"] == pytest.approx(sum(weights.get(g, 0) for g in grams[r["doc_id"]]))


def test_documents_are_drawn_by_weight(spark):
    """Of texts with one word that is half as frequent in the target, the draw takes some; which ones depends on the seed."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(4000):  # good texts hold the made-up word 'meh' a fifth as often as bad ones
        good = i % 2
        docs.append((i, " ".join(rng.sample("abcdefgh", 5)) + " meh" * (rng.random() < (0.1 if good else 0.5))))
        labels.append((i, good, 0))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    draws = []
    for seed in (1, 2):
        got = select_quality(rows, known, seed=seed).collect()
        wanted = sum(r["kept"] for r in got)
        best = sorted((r["sample_key"] for r in got), reverse=True)[:wanted]
        assert all(r["kept"] == (r["sample_key"] >= best[-1]) for r in got)
        noise = [r["sample_key"] - r["log_weight"] for r in got]
        assert 0.5 < sum(noise) / len(noise) < 0.65  # the mean of Gumbel noise is 0.577
        light = {r["doc_id"] for r in got if r["log_weight"] < 0}
        taken = {r["doc_id"] for r in got if r["kept"]}
        assert 0 < len(light & taken) / len(light) < len(taken - light) / (len(got) - len(light)) < 1
        draws.append(taken)
    assert draws[0] != draws[1]


def test_without_labels_or_documents(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert all(r["kept"] for r in select_quality(odd_docs, none).collect())
    assert select_quality(no_docs, none).collect() == []


@pytest.mark.parametrize("at_once", [10, 100_000])
def test_kth_greatest(spark, at_once):
    values = [float(x) for x in [5, 5, 5, -3, 0, *range(100, 400)]] + [1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double").withColumn("v", F.col("v") / 7)
    for k in (1, 2, 50, 300, 303, 306):
        assert kth_greatest(rows, "v", k, at_once) == sorted(values, reverse=True)[k - 1] / 7


def test_shapes_collapse_runs_alike_in_any_alphabet():
    shapes = {"word": "a", "Word,": "Aa,", "NASA": "A", "iPhone15": "a0", "A1b22C": "A0a0A", "ABc_D": "Aa_A", "": "", "--": "--"}
    assert {w: shape_of(w) for w in shapes} == shapes
    assert {w: shape_of(w + "\u20ac") for w in shapes} == {w: s + "\u20ac" for w, s in shapes.items()}
