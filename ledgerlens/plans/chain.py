"""Which exported blocks and transactions belong to the main chain, and how complete the export is.

Blocks are linked by `parent_hash`. An export also holds orphaned blocks, which
lost against a competitor, and transactions that were included again later.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_label, ratio, row_count, utc_month_start
from ledgerlens.operators.ancestors import ancestor_jumps
from ledgerlens.plans.common import MONTH
from ledgerlens.session import materialize
from ledgerlens.sinks import run_folder, write_parquet


def canonical_blocks(blocks: DataFrame) -> DataFrame:
    """`hash, number, depth, canonical` of every distinct block hash.

    `depth` counts the parent links to the block's root, the first block whose
    parent was not exported. Of the blocks with one root, the deepest (then the
    smallest hash) and all its ancestors are canonical. Blocks whose links run
    in a circle have no depth and are not canonical.
    """
    named = materialize(blocks.groupBy("hash").agg(F.min("number").alias("number"), F.min("parent_hash").alias("parent_hash")))
    known = named.select(F.col("hash").alias("parent"))
    links = named.select(F.col("hash").alias("node"), "parent_hash").join(known, F.col("parent_hash") == F.col("parent"), "left").select("node", "parent")
    jumps = ancestor_jumps(links)
    rooted = jumps[-1].where("rooted")
    # A block alone at its depth must lie on the way to the tip; only competitors need to be told apart.
    levels = materialize(rooted.groupBy("up", "depth").agg(row_count().alias("n"), F.min("node").alias("node")))
    tips = rooted.groupBy("up").agg(F.min(F.struct(-F.col("depth"), F.col("node").alias("node")))["node"].alias("node"))
    chosen = levels.where("n = 1").select("node").union(tips.select("node"))
    contested = levels.where("n > 1").groupBy("up").count().agg(F.max("count")).first()[0] or 0
    # Jumps of falling length from chosen blocks reach all their ancestors within a contested stretch.
    for jump in reversed(jumps[:contested.bit_length()]):
        chosen = chosen.union(jump.join(chosen, "node", "left_semi").select(F.col("up").alias("node"))).distinct()
    chosen = chosen.distinct().select(F.col("node").alias("hash"), F.lit(True).alias("chosen"))
    depths = rooted.select(F.col("node").alias("hash"), "depth")
    return (named.join(depths, "hash", "left").join(chosen, "hash", "left")
            .select("hash", "number", "depth", F.coalesce("chosen", F.lit(False)).alias("canonical")))


def settled_blocks(blocks: DataFrame, canonical: DataFrame) -> DataFrame:
    """One row, with all columns, of every canonical block."""
    return (blocks.dropDuplicates(["hash"])
            .join(canonical.where("canonical").select("hash"), "hash", "left_semi").select(*blocks.columns))


def settled_transactions(tx: DataFrame, canonical: DataFrame) -> DataFrame:
    """One row, with all columns, of every transaction hash outside orphaned blocks.

    The row of the highest block stays, then that of the smallest block hash. Each
    task first picks the best of its own rows, so a hash with very many copies
    leaves one row per task.
    """
    orphans = canonical.where("not canonical").select(F.col("hash").alias("block_hash"))
    rest = [c for c in tx.columns if c not in ("hash", "block_number", "block_hash")]
    rank = F.struct(F.col("block_number").isNull().alias("unplaced"), (-F.col("block_number")).alias("later"), "block_hash", "block_number", *rest)
    best = tx.join(orphans, "block_hash", "left_anti").groupBy("hash").agg(F.min(rank).alias("best"))
    return best.select(*(F.col("hash") if c == "hash" else F.col(f"best.{c}") for c in tx.columns))


def _per_month(rows: DataFrame, timestamp: str, name: str) -> DataFrame:
    """Rows per month as `month_start, name, n`; rows without a timestamp share a NULL month."""
    return rows.groupBy(utc_month_start(timestamp).alias(MONTH)).agg(row_count().alias("n")).select(MONTH, F.lit(name).alias("name"), "n")


def settled_ledger_job(tx: DataFrame, blocks: DataFrame, out_root: str, started: datetime | None = None) -> DataFrame:
    """Writes a clean ledger: canonical blocks once each, and one row per transaction.

    The new run folder holds `blocks.parquet` and `transactions.parquet`, so it can
    be read like any ledger folder; settling it again drops nothing. Returns
    `month, blocks_kept, blocks_dropped, tx_kept, tx_dropped`.
    """
    folder = run_folder(out_root, "settled_ledger_job", started or datetime.now(timezone.utc))
    canonical = materialize(canonical_blocks(blocks))
    write_parquet(settled_blocks(blocks, canonical), f"{folder}/blocks.parquet")
    write_parquet(settled_transactions(tx, canonical), f"{folder}/transactions.parquet")
    read = tx.sparkSession.read
    counts = (_per_month(blocks, "timestamp", "blocks").union(_per_month(read.parquet(f"{folder}/blocks.parquet"), "timestamp", "blocks_kept"))
              .union(_per_month(tx, "block_timestamp", "tx")).union(_per_month(read.parquet(f"{folder}/transactions.parquet"), "block_timestamp", "tx_kept")))

    def total(name: str):
        return F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).cast("long")

    return (counts.groupBy(MONTH).agg(total("blocks_kept").alias("blocks_kept"), (total("blocks") - total("blocks_kept")).alias("blocks_dropped"),
                                      total("tx_kept").alias("tx_kept"), (total("tx") - total("tx_kept")).alias("tx_dropped"))
            .select(month_label(MONTH).alias("month"), "blocks_kept", "blocks_dropped", "tx_kept", "tx_dropped"))


def export_coverage_monthly(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """`month, block_count, chain_tx_count, exported_tx_count, coverage, complete_blocks` per UTC month of blocks.

    Compares how many transactions each block had on chain with how many distinct
    ones were exported for it; repeated rows of either table change nothing.
    """
    named = blocks.groupBy("hash").agg(F.min("timestamp").alias("timestamp"), F.min("transaction_count").alias("transaction_count"))
    exported = tx.select("block_hash", "hash").distinct().groupBy(F.col("block_hash").alias("hash")).agg(row_count().alias("exported"))
    matched = named.join(exported, "hash", "left").withColumn("exported", F.coalesce("exported", F.lit(0)))
    return (matched.groupBy(utc_month_start("timestamp").alias(MONTH))
            .agg(row_count().alias("block_count"), F.sum("transaction_count").alias("chain_tx_count"), F.sum("exported").alias("exported_tx_count"),
                 F.count_if(F.col("exported") == F.col("transaction_count")).alias("complete_blocks"))
            .select(month_label(MONTH).alias("month"), "block_count", "chain_tx_count", "exported_tx_count",
                    ratio("exported_tx_count", "chain_tx_count").alias("coverage"), "complete_blocks"))
