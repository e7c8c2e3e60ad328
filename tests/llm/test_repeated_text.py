"""Repeated passages against a count of every string of the length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerlens.llm.repeated_text import Anchors, common_prefixes, cut_repeats, repeated_starts, suffix_order
from tests.llm.conftest import made_up_text


def by_hand(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    """Per text: number of removed runs and the bytes left."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        results.append((gone.count(b"\0\1") + gone.startswith(b"\1"), bytes(c for c, g in zip(d, gone) if not g)))
    return results


def passages() -> list[str]:
    """Texts that share passages of many lengths, in different surroundings."""
    rng, shared = random.Random(3), [made_up_text(s, 12) for s in range(8)]
    texts = []
    for i in range(150):
        parts = [made_up_text(1000 + i, rng.randint(0, 12))]
        for _ in range(rng.randint(0, 3)):
            whole = rng.choice(shared)
            a = rng.randint(0, 20)
            parts += [whole[a:a + rng.randint(20, 60)], made_up_text(rng.random(), rng.randint(0, 5))]
        texts.append("".join(parts))
    return texts + ["a" * 500, "é" * 100, "ab" * 90, "a" * 31, "a" * 30]


@pytest.mark.parametrize("length, crowd", [(32, 500), (32, 2), (41, 500)])
def test_equals_counting_every_string(spark, odd_docs, length, crowd):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.select("doc_id", "text").collect() if r["doc_id"] != 10]
    rows += [(100 + i, t) for i, t in enumerate(passages())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    result = Counter((r["doc_id"], r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in cut_repeats(docs, length, crowd=crowd).collect())
    assert result == Counter((i, len((t or "").encode()), *x) for (i, t), x in zip(rows, by_hand([t for _, t in rows], length)))


def test_clashing_columns_long_texts_and_empty_tables(spark, odd_docs, no_docs):
    result = cut_repeats(odd_docs, 100)
    long = result.where("doc_id = 10").first()
    assert len(long["kept"]) == long["n_bytes"] and result.count() == odd_docs.count()
    assert cut_repeats(no_docs).count() == 0


def test_equal_stretches_fall_under_equal_anchors():
    text, finder = made_up_text(4, 300).encode(), Anchors(64)
    inner = text[200:900]
    anchors = {text[f + i:f + i + 64]: h for f, n, h in finder.runs(text) for i in range(n)}
    assert len(anchors) == len(text) - 63
    assert all(anchors[inner[f + i:f + i + 64]] == h for f, n, h in finder.runs(inner) for i in range(n))


@pytest.mark.parametrize("letters", [b"ab", b"\x00\xff", b"abcdefgh"])
def test_suffixes_are_in_order(letters):
    rng = random.Random(len(letters))
    for _ in range(100):
        parts = [bytes(rng.choice(letters) for _ in range(rng.randint(8, 60))) for _ in range(rng.randint(1, 6))]
        wanted = [rng.randint(1, len(p) - 7) for p in parts]
        text, order, is_wanted = suffix_order(parts, wanted, 8)
        order = order[is_wanted]
        found = [bytes((text[i:i + 8] - 1).astype("uint8")) for i in order]
        assert found == sorted(p[i:i + 8] for p, n in zip(parts, wanted) for i in range(n))
        pairs = [next((i for i in range(8) if a[i] != b[i]), 8) for a, b in zip(found, found[1:])]
        assert common_prefixes(text, order, 8).tolist() == [0, *pairs]
        seen = Counter(found)
        assert [s.tolist() for s in repeated_starts(parts, wanted, 8)] == [[i for i in range(n) if seen[p[i:i + 8]] > 1] for p, n in zip(parts, wanted)]
