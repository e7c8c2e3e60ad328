"""Money trails and rings on made-up transfers, against plain searches."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from ledgerlens.plans.flows import scam_fund_flow, transfer_triangles

SCHEMA = "from_address string, to_address string, value string, block_timestamp long"


def made_up_transfers(seed: int, n: int = 400) -> list[tuple]:
    """One address, the hub, takes part in about a third of all transfers."""
    rng = random.Random(seed)
    names = ["hub"] * 12 + [f"a{i}" for i in range(24)]
    rows = [(rng.choice(names), rng.choice([*names, "", None]), rng.choice(["5", "17", " 3", "0", "x", "9" * 38]), rng.choice([None, *range(200)])) for _ in range(n)]
    return rows


def counted(rows: list[tuple]) -> list[tuple]:
    return [(a, b, int(v), t) for a, b, v, t in rows if b and t is not None and v.strip().isdigit() and int(v)]


def fits(total: int) -> int | None:
    return total if total < 10**38 else None


@pytest.mark.parametrize("seed", [1, 2])
def test_trails_equal_a_search_over_transfers(spark, seed):
    rows, scams = made_up_transfers(seed, 150), {"a1", "a2", "nobody"}
    moves = counted(rows)
    hops = {i: 1 for i, m in enumerate(moves) if m[0] in scams}  # per transfer, the length of its shortest trail
    while True:
        more = {j: 1 + min(hops[i] for i in before) for j, n in enumerate(moves)
                if n[0] not in scams and (before := [i for i in hops if moves[i][1] == n[0] and moves[i][3] < n[3]])}
        if hops == (hops := {**{i: 1 for i in hops if moves[i][0] in scams}, **more}):
            break
    expected = {(a, min(hops[i] for i in ends), min(moves[i][3] for i in ends), fits(sum(moves[i][2] for i in ends)))
                for a in {moves[i][1] for i in hops} for ends in [[i for i in hops if moves[i][1] == a]]}
    listed = spark.createDataFrame([(a,) for a in [*scams, "a1", None]], "address string")
    result = scam_fund_flow(spark.createDataFrame(rows, SCHEMA), listed).collect()
    assert len(result) == len(expected) and {tuple(r) for r in result} == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_equal_trying_all_addresses(spark, seed):
    rows, paid = made_up_transfers(seed), {}
    for a, b, v, _ in counted(rows):
        paid[a, b] = paid.get((a, b), 0) + v
    expected = {(a, b, c, fits(min(paid[a, b], paid[b, c], paid[c, a]))) for a, b, c in permutations({x for p in paid for x in p}, 3)
                if a < min(b, c) and (a, b) in paid and (b, c) in paid and (c, a) in paid}
    result = transfer_triangles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert expected and len(result) == len(expected) and {tuple(r) for r in result} == expected


def test_nothing_moved(spark):
    none, scams = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a",)], "address string")
    assert scam_fund_flow(none, scams).count() == 0 and transfer_triangles(none).count() == 0
