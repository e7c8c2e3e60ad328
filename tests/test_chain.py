"""The main chain on small made-up ledgers: forks, gaps, circles and long chains."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import chain
from ledgerlens.sources.tables import read_blocks, read_transactions
from tests.conftest import data_dir


def followed(parents: dict[str, str | None]) -> set[tuple]:
    """Walks every block to its root, one link at a time."""
    ways, best = {}, {}
    for block in parents:
        way, at = [], block
        while at in parents and at not in way:
            way.append(at)
            at = parents[at]
        ways[block] = None if at in way else way
        if ways[block]:
            best[way[-1]] = min(best.get(way[-1], (1, "")), (-len(way), block))
    chosen = {x for _, tip in best.values() for x in ways[tip]}
    return {(b, i, len(ways[b]) - 1 if ways[b] else None, b in chosen) for i, b in enumerate(parents)}


def made_up_blocks(seed: int) -> dict[str, str | None]:
    rng, parents = random.Random(seed), {"b0": None}
    for i in range(1, 120):
        back = rng.choice([1, 1, 1, 1, 2, 5])  # forks of several blocks
        parents[f"b{i}"] = rng.choice(["missing", f"b{i}"]) if rng.random() < 0.03 else f"b{max(0, i - back)}"
    return parents | {"x": "z", "y": "x", "z": "y", "after a circle": "x"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_following_every_link(spark, seed):
    parents = made_up_blocks(seed)
    rows = [(b, i, p) for i, (b, p) in enumerate(parents.items())] * 2
    result = chain.canonical_blocks(spark.createDataFrame(rows, "hash string, number long, parent_hash string").repartition(3)).collect()
    assert len(result) == len(parents) and {tuple(r) for r in result} == followed(parents)


def test_long_chain_takes_few_rounds(spark):
    blocks = spark.range(20_000).select(F.col("id").cast("string").alias("hash"), F.col("id").alias("number"), (F.col("id") - 1).cast("string").alias("parent_hash"))
    result = chain.canonical_blocks(blocks)
    assert result.where("canonical and depth = number").count() == 20_000


def test_empty_ledger(spark):
    none = spark.createDataFrame([], "hash string, number long, parent_hash string")
    assert chain.canonical_blocks(none).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_settling_a_settled_ledger_drops_nothing(spark, tables, tmp_path):
    tx, blocks = read_transactions(spark, data_dir(tables)), read_blocks(spark, data_dir(tables))
    first = chain.settled_ledger_job(tx, blocks, str(tmp_path)).collect()
    assert sum(r["tx_kept"] + r["tx_dropped"] for r in first) == tx.count() and sum(r["blocks_dropped"] for r in first) > 0
    folder = str(next((tmp_path / "settled_ledger_job").iterdir()))
    kept_tx, kept_blocks = read_transactions(spark, folder), read_blocks(spark, folder)
    assert (kept_tx.columns, kept_blocks.columns) == (tx.columns, blocks.columns)
    again = chain.settled_ledger_job(kept_tx, kept_blocks, str(tmp_path)).collect()
    assert {r["month"]: (r["blocks_kept"], 0, r["tx_kept"], 0) for r in first if r["blocks_kept"] + r["tx_kept"]} == {r["month"]: tuple(r)[1:] for r in again}


def test_the_highest_block_keeps_a_transaction(spark):
    canonical = spark.createDataFrame([("orphan", False), ("b", True)], "hash string, canonical boolean")
    rows = [("t", 5, "a", 1), ("t", 7, "c", 2), ("t", 7, "b", 3), ("t", 9, "orphan", 4), ("u", 1, "orphan", 5), ("v", None, "b", 6)]
    tx = spark.createDataFrame(rows, "hash string, block_number long, block_hash string, nonce long")
    assert {tuple(r) for r in chain.settled_transactions(tx, canonical).collect()} == {("t", 7, "b", 3), ("v", None, "b", 6)}
