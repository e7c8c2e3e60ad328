"""Approximate queries against brute-force answers on the test tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ledgerlens import reports
from tests.conftest import data_dir, duckdb_over

MONTH = "strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m')"


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_distinct_recipient_estimates(spark, tables):
    folder = data_dir(tables)
    truth = {m: (n, d) for m, n, d in duckdb_over(folder).execute(
        f"SELECT {MONTH}, count(*), count(DISTINCT to_address) FROM transactions "
        "WHERE block_timestamp IS NOT NULL GROUP BY 1").fetchall()}
    got = reports.approx_monthly_distinct_recipients(spark, folder).collect()
    assert {r["month"] for r in got} == set(truth)
    for r in got:
        n, d = truth[r["month"]]
        assert r["tx_count"] == n
        assert r["est_recipients"] == d if d <= 100 else abs(r["est_recipients"] - d) <= 0.05 * d


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_gas_price_quantile_ranks(spark, tables):
    folder = data_dir(tables)
    prices = defaultdict(list)
    for month, price in duckdb_over(folder).execute(
            f"SELECT {MONTH}, gas_price FROM transactions WHERE block_timestamp IS NOT NULL "
            "AND gas_price IS NOT NULL").fetchall():
        prices[month].append(price)
    for r in reports.monthly_gas_price_quantiles(spark, folder).collect():
        ps = sorted(prices[r["month"]])
        n = len(ps)
        assert r["tx_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            first, last = ps.index(v) + 1, n - ps[::-1].index(v)
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_heavy_recipients(spark, tables):
    folder = data_dir(tables)
    counts = Counter(dict(duckdb_over(folder).execute(
        "SELECT to_address, count(*) FROM transactions WHERE block_timestamp IS NOT NULL "
        "AND to_address IS NOT NULL GROUP BY 1").fetchall()))
    n = sum(counts.values())
    got = {r["to_address"]: r["est_count"] for r in reports.approx_heavy_recipients(spark, folder).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {a for a, c in counts.items() if c < 0.009 * n} & set(got)
    for address, est in got.items():
        assert counts[address] - 0.001 * n <= est <= counts[address]
