"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from ledgerlens.llm.exact_dedup import exact_duplicates


def check(rows, docs):
    groups = defaultdict(list)
    for r in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "")].append((-len(r["text"] or ""), r["doc_id"] is not None, r["doc_id"] or 0))
    expected, kept = [], []
    for text, members in groups.items():
        _, known, best = min(members)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i if k else None, best if known else None, len(members), sha) for _, k, i in members]
        kept.append((best if known else None, sha))
    assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in rows)
    assert sorted(map(str, kept)) == sorted(str((r["doc_id"], r["text_sha256"])) for r in rows if r["kept"])


@pytest.mark.parametrize("fan_in", [2, 16])
def test_odd_rows(odd_docs, no_docs, fan_in):
    check(exact_duplicates(odd_docs, fan_in=fan_in).collect(), odd_docs.collect())
    assert exact_duplicates(no_docs).collect() == []


def test_one_text_in_many_runs(spark):
    docs = spark.createDataFrame([(i, "a b" if i % 3 else f"text {i}") for i in range(500)], "doc_id long, text string").repartition(40)
    check(exact_duplicates(docs, fan_in=3).collect(), docs.collect())
