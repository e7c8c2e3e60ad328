"""The filter audit against applying every order of filters to every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from ledgerlens.llm.filter_audit import COUNTS, audit_filters, packed_outcomes, unpacked
from tests.llm.conftest import made_up_text

LONG = " ".join(f"word{i}" for i in range(120))


def fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 100 else set()
    found |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
    return found | ({"D"} if re.search(r"[#$%&*|]", text) else set())


def by_hand(docs: list[tuple], labels: dict[int, tuple]) -> Counter:
    """Each order applied filter by filter."""
    faults = {}
    for i, text, _ in docs:
        copy = any((j is None, j or 0) < (i is None, i or 0) for j, t, _ in docs if (t or "") == (text or ""))
        faults[i] = fails(text or "") | ({"E"} if copy else set())
    rows = {}
    for part in {p or "" for *_, p in docs}:
        inside = [i for i, _, p in docs if (p or "") == part]
        for order in permutations("ABCDE"):
            left = list(inside)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in faults[i]]
                left = [i for i in left if f not in faults[i]]
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in faults[i] for i in inside) - len(gone), sum(faults[i] == {f} for i in inside),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    shapley = Counter()
    for (part, order, step), counts in rows.items():
        shapley[part, order[step - 1]] += counts[1]
    return Counter((*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in rows.items())


def test_equals_applying_every_order(spark):
    texts = [LONG, LONG, LONG.upper(), LONG + " #", "short", "short", "SHORT & LOUD", None, "", "a " * 150, LONG.upper() + " $", made_up_text(1, 5000), " \t"]
    docs = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)] + [(None, LONG, "en")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(9)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(3)
    marks = spark.createDataFrame([(i, *q) for i, q in labels.items()] + [(None, 1, 1), (0, None, None)], "doc_id long, quality int, toxic int")
    result = audit_filters(table, marks)
    assert result.columns == ["part", "filter_order", "step", *COUNTS]
    assert Counter(tuple(r) for r in result.collect()) == by_hand(docs, labels)


def test_repeated_rows_have_one_first(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = audit_filters(odd_docs, labels, part_col="size").where("filter_order = 'EABCD' and step = 1").first()
    texts = odd_docs.fillna("", ["text"]).select("text").distinct().count()
    assert (last["part"], last["kept"], last["removed"]) == ("x", texts, odd_docs.count() - texts)


def test_fields_hold_the_greatest_count():
    packed = packed_outcomes("AB")
    assert unpacked(packed[0b11] * (2**63 - 1), "AB").tolist() == [[2**63 - 1, 0], [2**63 - 1, 0]]
    assert unpacked(packed[0b10] * 5, "AB").tolist() == [[0, 5], [5, 0]]


def test_empty_table(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(no_docs, labels, part_col="run").count() == 0
