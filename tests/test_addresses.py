"""Ranks, balances, scores and forecasts of addresses on made-up payments and the test tables."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens import reports
from ledgerlens.plans import addresses, forecast, resemblance
from ledgerlens.sources.tables import read_scams, read_transactions
from tests.conftest import data_dir


def plain_ranks(links: set[tuple], nodes: set[str]) -> dict[str, float]:
    """The rank equation applied until nothing moves."""
    paid, n = defaultdict(list), len(nodes)
    for a, b in links:
        paid[a].append(b)
    ranks = dict.fromkeys(nodes, 1 / n)
    for _ in range(400):
        idle = sum(r for a, r in ranks.items() if a not in paid)
        new = dict.fromkeys(nodes, 0.15 / n + 0.85 * idle / n)
        for a, others in paid.items():
            for b in others:
                new[b] += 0.85 * ranks[a] / len(others)
        ranks = new
    return ranks


def test_ranks_solve_the_rank_equation(spark):
    rng = random.Random(4)
    rows = [(f"a{rng.randint(0, 40)}", rng.choice([f"a{rng.randint(0, 20)}", "hub", "", None]), rng.choice([1, 2, None])) for _ in range(150)]
    rows = [r for r in rows if r[0] != "a7"] + [("a1", "a1", 5)]
    result = {r["address"]: r for r in addresses.address_rank(spark.createDataFrame(rows * 2, "from_address string, to_address string, block_timestamp long")).collect()}
    known = [(a, b) for a, b, t in rows if t]
    links = {(a, b) for a, b in known if b}
    expected = plain_ranks(links, {x for pair in known for x in pair if x})
    assert {a: r["rank"] for a, r in result.items()} == pytest.approx(expected, rel=1e-6)
    assert all(r["payers"] == sum(b == a for _, b in links) and r["payees"] == sum(b == a for b, _ in links) for a, r in result.items())


def test_balances_may_pass_38_digits_and_return(spark):
    most, day = str(10**38 - 1), 86400
    rows = [("x", "a", most, 0), ("y", "a", "5", day), ("a", "z", "7", 2 * day), ("a", "a", "3", 3 * day), ("a", None, "1", 4 * day), ("", "a", "bad", 5 * day)]
    table = spark.createDataFrame(rows, "from_address string, to_address string, value string, block_timestamp long")
    result = sorted((r for r in addresses.address_daily_balance(table).collect() if r["address"] == "a"), key=lambda r: r["day"])
    assert [r["net_wei"] for r in result] == [Decimal(most), 5, -7, 0, -1]
    assert [r["balance_wei"] for r in result] == [Decimal(most), None, Decimal(10**38 - 3), Decimal(10**38 - 3), Decimal(10**38 - 4)]


def test_scores_find_addresses_that_were_never_learned(spark):
    folder = data_dir("sf0.1")
    rows = [r for r in reports.scam_like_recipients(spark, folder).collect() if r["held_out"]]
    listed, others = ([r["score"] for r in rows if r["listed"] is kind] for kind in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in listed for b in others)
    assert len(listed) >= 20 and right >= 0.9 * len(listed) * len(others)


def test_scores_ignore_the_letters_of_addresses(spark):
    tx = read_transactions(spark, data_dir("sf0.01"))
    renamed = tx.replace({r["to_address"]: f"other {i}" for i, r in enumerate(tx.select("to_address").where("to_address != ''").distinct().limit(300).collect())}, subset=["to_address"])
    def traits(rows):
        return sorted(tuple(round(x, 6) for x in r[1:]) for r in resemblance.payment_traits(rows).collect())
    assert traits(tx) == traits(renamed)


def test_nothing_to_learn_from(spark):
    tx = read_transactions(spark, data_dir("sf0.001"))
    scams = read_scams(spark, data_dir("sf0.001")).limit(0)
    assert {r["score"] for r in resemblance.scam_like_recipients(tx, scams).collect()} == {0.0}


def test_forecasts_beat_the_day_before_and_know_no_later_days(spark):
    tx = read_transactions(spark, data_dir("sf0.1"))
    days = sorted(forecast.gas_price_forecast(tx).collect(), key=lambda r: r["day"])
    assert days[0]["forecast_price"] is None and len(days) >= 100
    error = sum(abs(r["forecast_price"] - r["actual_price"]) for r in days[1:])
    assert error <= 0.95 * sum(abs(a["actual_price"] - b["actual_price"]) for a, b in zip(days, days[1:]))
    cut = days[60]["day"]
    until = tx.where(addresses.utc_day("block_timestamp") < cut)
    assert {r["day"]: r["forecast_price"] for r in forecast.gas_price_forecast(until).collect()} == {r["day"]: r["forecast_price"] for r in days[:60]}


def test_median_is_the_lower_middle_price(spark):
    rows = [(p, 10) for p in (5, 1, 9, 5)] + [(7, 86400 + 1), (None, 5), (3, None), (0, 86400 * 2), (8, 86400 * 2)]
    days = forecast.daily_gas_price(spark.createDataFrame(rows, "gas_price long, block_timestamp long")).collect()
    assert sorted(r["actual_price"] for r in days) == [0, 5, 7]
