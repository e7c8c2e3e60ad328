"""Miner rankings and monthly block statistics over the blocks table.

Miners are compared exactly (case kept). Every block row counts, repeated
and orphaned ones included, unless a query needs its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, ratio, row_count
from ledgerlens.operators import DEFAULT_BROADCAST_ROWS, fits_broadcast, top_k
from ledgerlens.plans.common import MONTH, dated, labelled
from ledgerlens.session import materialize


def total_size():
    """Sum of the non-NULL sizes, 0 when there are none."""
    return F.coalesce(F.sum("size"), F.lit(0)).cast("bigint")


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """`miner, total_size` of the `k` miners with the largest summed block size, ties by miner."""
    totals = (blocks.where(F.col("size").isNotNull())
              .groupBy("miner").agg(F.sum("size").alias("total_size")))
    return top_k(totals, k, F.col("total_size").desc(), F.col("miner").asc())


def miner_totals(blocks: DataFrame) -> DataFrame:
    """`miner, block_count, total_size` over all block rows."""
    return blocks.groupBy("miner").agg(row_count().alias("block_count"), total_size().alias("total_size"))


def top_miners_by_block_count(blocks: DataFrame, k: int = 10) -> DataFrame:
    """`miner, block_count, total_size` of the `k` miners with the most block rows, ties by miner."""
    return top_k(miner_totals(blocks), k, F.col("block_count").desc(), F.col("miner").asc())


def miner_monthly_blocks(blocks: DataFrame) -> DataFrame:
    """`miner, month, block_count, total_size, block_share` with the share of the month's rows.

    Month totals come from the per-miner aggregate itself (its shuffle is
    reused) and are joined back; adaptive execution broadcasts them once their
    measured size is known to be small, which it is for any real time span.
    """
    per_miner = (dated(blocks, "timestamp").groupBy("miner", MONTH)
                 .agg(row_count().alias("block_count"), total_size().alias("total_size")))
    per_month = per_miner.groupBy(MONTH).agg(F.sum("block_count").alias("_month_blocks"))
    joined = per_miner.join(per_month, MONTH)
    return joined.select("miner", month_label(MONTH).alias("month"), "block_count", "total_size",
                         ratio("block_count", "_month_blocks").alias("block_share"))


def monthly_block_stats(blocks: DataFrame) -> DataFrame:
    """Per month: blocks, total and mean size, on-chain transactions and mean gas used."""
    agg = (dated(blocks, "timestamp").groupBy(MONTH)
           .agg(row_count().alias("block_count"),
                total_size().alias("total_size"),
                ratio(F.sum("size"), F.count("size")).alias("avg_size"),
                F.sum("transaction_count").alias("chain_tx_count"),
                ratio(F.sum(F.col("gas_used").cast("decimal(38,0)")), F.count("gas_used"))
                .alias("avg_gas_used")))
    return labelled(agg, "block_count", "total_size", "avg_size", "chain_tx_count", "avg_gas_used")


def competing_blocks(blocks: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`number, hash_count, miner_count` for block numbers exported with two or more hashes.

    Distinct (number, hash) pairs are a keys-only hash aggregate whose
    map-side partial aggregate collapses repeated rows of one block, however
    many; counting them per number gives the exact hash count. Only the rows
    of the competing numbers, a small share, are read again for their
    distinct miners.
    """
    hashes = (blocks.where(F.col("hash").isNotNull()).select("number", "hash").distinct()
              .groupBy("number").agg(row_count().alias("hash_count"))
              .where(F.col("hash_count") >= 2))
    competing = materialize(hashes)
    keys = competing.select("number")
    if fits_broadcast(keys, broadcast_limit):
        keys = F.broadcast(keys)
    rows = blocks.select("number", "miner")
    miners = (rows.join(keys, rows["number"].eqNullSafe(keys["number"]), "left_semi")
              .groupBy("number").agg(F.count_distinct("miner").alias("miner_count")))
    return (competing.join(miners, competing["number"].eqNullSafe(miners["number"]), "left")
            .select(competing["number"], "hash_count",
                    F.coalesce(F.col("miner_count"), F.lit(0)).cast("bigint").alias("miner_count")))


def miner_concentration(blocks: DataFrame) -> DataFrame:
    """`month, miners, top_share, hhi`: how concentrated block production is per UTC month.

    Shares are each miner's block rows over the month's rows; `hhi` is the
    Herfindahl-Hirschman index, the sum of squared shares (1.0 for a single
    miner). Built on the per-miner monthly counts, so a month is one small
    aggregate over at most one row per miner.
    """
    shares = miner_monthly_blocks(blocks)
    return (shares.groupBy("month")
            .agg(row_count().alias("miners"), F.max("block_share").alias("top_share"),
                 F.sum(F.col("block_share") * F.col("block_share")).alias("hhi")))


def block_fullness_monthly(blocks: DataFrame) -> DataFrame:
    """`month, block_count, avg_fullness`: mean share of the gas limit that blocks used, per UTC month.

    Fullness is gas_used / gas_limit per block row (rows with a zero limit are
    left out of the mean); repeated and orphaned rows count each time.
    """
    fullness = F.try_divide(F.col("gas_used").cast("double"), F.col("gas_limit").cast("double"))
    agg = (dated(blocks, "timestamp").groupBy(MONTH)
           .agg(row_count().alias("block_count"), F.avg(fullness).alias("avg_fullness")))
    return labelled(agg, "block_count", "avg_fullness")
