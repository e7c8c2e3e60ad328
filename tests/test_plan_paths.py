"""Both join strategies give the same rows, and plans have the intended shape.

`broadcast_limit=0` forces the path used for listings too big to broadcast:
transactions are aggregated per recipient first and then shuffle-joined.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import contracts, jobs, quality, scams
from ledgerlens.sources.tables import read_contracts, read_scams, read_transactions, read_export_lines
from ledgerlens.sources import parse_contract_lines, parse_transaction_lines
from tests.compare import assert_same_rows, plan_text
from tests.conftest import data_dir

CONTRACT_QUERIES = [
    contracts.top_contracts_by_value, contracts.top_contracts_by_value_distinct,
    contracts.monthly_contract_gas, contracts.monthly_contract_gas_distinct,
    contracts.monthly_contract_share, contracts.top_contracts_by_gas, contracts.top_contracts_by_tx_count,
    contracts.top_contracts_by_value_per_month, contracts.idle_contracts, contracts.monthly_ledger_summary,
    contracts.token_contract_monthly, contracts.bytecode_clone_families,
]
SCAM_QUERIES = [
    scams.scam_transactions, scams.scam_monthly_by_category, scams.scam_totals_by_id,
    scams.top_scams_by_average, scams.most_lucrative_scam, scams.scam_categories,
    scams.scam_category_series, scams.scam_address_totals, scams.scam_activity_span,
    scams.scam_category_totals, scams.unpaid_scams, scams.scam_victim_counts, scams.monthly_scam_share,
    scams.scam_category_pivot, scams.scam_status_receipts,
]


@pytest.mark.parametrize("query", CONTRACT_QUERIES, ids=lambda q: q.__name__)
def test_contract_paths_agree(spark, query):
    root = data_dir("odd")
    tx, c = read_transactions(spark, root), read_contracts(spark, root)
    broadcast = query(tx, c)
    shuffled = query(tx, c, broadcast_limit=0)
    assert "BroadcastHashJoin" in plan_text(broadcast)
    assert_same_rows(shuffled.collect(), broadcast.collect())


@pytest.mark.parametrize("query", SCAM_QUERIES, ids=lambda q: q.__name__)
def test_scam_paths_agree(spark, query):
    root = data_dir("odd")
    tx, s = read_transactions(spark, root), read_scams(spark, root)
    assert_same_rows(query(tx, s, broadcast_limit=0).collect(), query(tx, s).collect())


def test_gas_trends_paths_agree(spark):
    lines = read_export_lines(spark, data_dir("odd"))
    tx, c = parse_transaction_lines(lines), parse_contract_lines(lines)
    assert_same_rows(jobs.gas_trends(tx, c, broadcast_limit=0).collect(), jobs.gas_trends(tx, c).collect())


def test_case_variant_paths_agree(spark):
    tx = read_transactions(spark, data_dir("odd"))
    assert_same_rows(quality.address_case_variants(tx, broadcast_limit=0).collect(),
                     quality.address_case_variants(tx).collect())


def test_top_k_is_a_take_ordered_plan(spark):
    root = data_dir("sf0.01")
    plan = plan_text(contracts.top_contracts_by_value(read_transactions(spark, root), read_contracts(spark, root)))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    root = data_dir("sf0.01")
    plan = plan_text(contracts.monthly_contract_gas(read_transactions(spark, root), read_contracts(spark, root)))
    assert "ReadSchema: struct<to_address:string,gas:bigint,gas_price:bigint,block_timestamp:bigint>" in plan
    assert "PushedFilters: [IsNotNull(block_timestamp), IsNotNull(gas), IsNotNull(gas_price), IsNotNull(to_address)]" in plan


def test_per_month_top_k_limits_before_the_shuffle(spark):
    root = data_dir("sf0.01")
    df = contracts.top_contracts_by_value_per_month(read_transactions(spark, root), read_contracts(spark, root))
    assert "WindowGroupLimit" in plan_text(df)
