"""Jump consistent hashing against a plain version of the published loop."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.sharding import jump_shard, shard_documents


def plain_jump(key: int, shards: int) -> int:
    key %= 2**64
    at, to = -1, 0
    while to < shards:
        at = to
        key = (key * 2862933555777941757 + 1) % 2**64
        to = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


@pytest.mark.parametrize("shards", [1, 2, 16, 1000])
def test_jump_shard_matches_the_plain_loop(spark, shards):
    keys = [0, 1, -1, 2**63 - 1, -2**63, *(x * 7919**4 % 2**62 for x in range(300))]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", jump_shard(F.col("k"), shards).alias("s"))
    for r in rows.collect():
        assert (r["s"]["shard"], r["s"]["grown"]) == (plain_jump(r["k"], shards), plain_jump(r["k"], shards + 1))


def test_documents_get_balanced_shards_and_gapless_slots(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    rows = shard_documents(docs, shards=8, buckets=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) and 400 < len(s) < 600 for s in slots.values())


def test_odd_rows(odd_docs, no_docs):
    rows = shard_documents(odd_docs, shards=3).collect()
    texts = sorted((t or "").encode() for t, in odd_docs.select("text").collect())
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == sorted((len(t) + 1, zlib.crc32(t)) for t in texts)
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    assert shard_documents(no_docs).collect() == []
