"""Queries stay exact, and keep map-side aggregation, when one group holds a third of all rows.

The skewed table is the odd transactions table plus enough exact copies of
one transaction to a contract address to make that group the largest third.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import miners, quality
from ledgerlens.sources.tables import read_blocks, read_transactions
from tests.compare import assert_same_rows, plan_text
from tests.conftest import LEDGER_TABLES, data_dir

SKEW_QUERIES = ["duplicate_transactions", "value_by_recipient", "top_contracts_by_value",
                "monthly_contract_gas", "address_case_variants", "monthly_active_addresses",
                "reciprocal_pairs", "scam_victim_counts", "competing_blocks", "contract_function_calls", "nonce_gaps",
                "export_coverage_monthly", "address_daily_balance", "scam_campaigns"]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    src = data_dir("odd")
    folder = tmp_path_factory.mktemp("skewed")
    tx = read_transactions(spark, src)
    n = tx.count()
    contract = spark.read.parquet(f"{src}/contracts.parquet").select("address").first()[0]
    hot = (tx.where(F.col("block_timestamp").isNotNull() & F.col("value").rlike("^[0-9]+$")).limit(1)
           .withColumn("to_address", F.lit(contract))
           .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2 + 1)))).drop("_copy"))
    tx.unionByName(hot).write.parquet(f"{folder}/transactions.parquet")
    blocks = read_blocks(spark, src)
    hot_block = blocks.limit(1).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("_copy")
    blocks.unionByName(hot_block).write.parquet(f"{folder}/blocks.parquet")
    for name in LEDGER_TABLES:
        if name not in ("transactions", "blocks"):
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_duplicates_aggregate_before_the_shuffle(spark, skewed):
    plan = plan_text(quality.duplicate_transactions(read_transactions(spark, skewed)))
    assert "partial_count(" in plan and "REPARTITION_BY_COL" not in plan and "SortAggregate" not in plan


def test_competing_blocks_aggregate_before_the_shuffle(spark, skewed):
    plan = plan_text(miners.competing_blocks(read_blocks(spark, skewed)))
    assert "partial_count(" in plan and "REPARTITION_BY_COL" not in plan


def test_skew_safe_paths_agree(spark, skewed):
    tx, blocks = read_transactions(spark, skewed), read_blocks(spark, skewed)
    assert_same_rows(miners.competing_blocks(blocks, broadcast_limit=0).collect(),
                     miners.competing_blocks(blocks).collect())
