"""SimHash groups against all pairs, and the link search on crowded groups."""

from __future__ import annotations

import random
from collections import Counter
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.llm.simhash import near_duplicates, near_links
from tests.llm.conftest import made_up_text


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    """By trying all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_copies_and_odd_rows(spark, odd_docs, no_docs):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        words = made_up_text(100 + i % 8, 200).split()
        words[rng.randrange(200)] = "changed"
        rows.append((100 + i, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(rows, "doc_id long, text string"))
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    label = components(prints)
    assert len(set(label.values())) < len(label)
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}
    assert near_duplicates(no_docs).collect() == []


def test_null_ids_join_groups_but_do_not_name_them(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "alone in the world"), (3, "x")], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), str(r["component_id"])) for r in near_duplicates(docs).collect())
    assert got == [("3", "3"), ("7", "7"), ("None", "7"), ("None", "None")]


def test_null_ids_link_others(spark):
    rows = []
    for i in range(90):
        words = made_up_text(100 + i % 3, 120).split()
        words[i] = "changed"
        rows.append((None if i % 3 else i, " ".join(words)) if i % 2 else (None, " ".join(words)))
    group = components({i: plain_fingerprint(t) for i, (_, t) in enumerate(rows)})
    least = {g: min((rows[i][0] for i in group if group[i] == g and rows[i][0] is not None), default=None) for g in group.values()}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(group.values())) < len(set(t for _, t in rows))
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter((d, least[group[i]]) for i, (d, _) in enumerate(rows))


def test_links_join_what_all_pairs_join_in_a_crowded_group(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(3)]
    found = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(250)}
    found |= {rng.getrandbits(64) for _ in range(100)}
    prints = dict(enumerate(sorted(found)))
    rows = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()], "id long, fingerprint long")
    links = near_links(rows.repartition(5), 3).cache()
    assert all((prints[r["a"]] ^ prints[r["b"]]).bit_count() <= 3 for r in links.collect())
    assert links.count() < 35 * len(prints)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in prints} == components(prints)


def test_fingerprints_that_crowd_a_key_are_linked_by_finer_keys(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    found = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(500)} | {rng.getrandbits(64) for _ in range(50)}
    prints = dict(enumerate(sorted(found)))
    rows = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()], "id long, fingerprint long")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        links = near_links(rows, 3, crowd=20).cache()
        pairs = {(r["a"], r["b"]) for r in links.collect()}
    finally:
        spark.conf.set(setting, before)
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in pairs)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in prints} == components(prints)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, None), (5, 4), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 160), 100)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert connected_components(spark.range(5).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0
