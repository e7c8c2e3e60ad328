"""Data-quality reports: repeated transactions, case variants, malformed hex and competing blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import ascii_lower, row_count
from ledgerlens.operators import DEFAULT_BROADCAST_ROWS, fits_broadcast
from ledgerlens.session import materialize


# Expected form of each checked block field: `0x` and this many lower-case hex digits.
HEX_WIDTHS = {
    "sha3_uncles": 64,
    "logs_bloom": 512,
    "transactions_root": 64,
    "state_root": 64,
    "receipts_root": 64,
    "miner": 40,
}


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """`hash, row_count, block_count` for hashes in two or more rows (NULL hashes included).

    Two hash aggregations: first per (hash, block hash), whose map-side
    partial aggregate collapses any group of exact copies to one row per
    task, then per hash over those pairs. Both are exact and keep a
    fixed-width buffer, so they run as hash aggregates rather than sorts.
    """
    pairs = tx.groupBy("hash", "block_hash").agg(row_count().alias("n"))
    return (pairs.groupBy("hash")
            .agg(F.sum("n").alias("row_count"), F.count("block_hash").alias("block_count"))
            .where(F.col("row_count") >= 2))


def address_case_variants(tx: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`lower_address, spellings, tx_count` for recipients spelt in two or more letter cases.

    A lower-case form with two spellings has at least one spelling with an
    upper-case letter, so the candidates come from those rows alone. When the
    candidates are few they are broadcast and only their rows are aggregated;
    otherwise every recipient is aggregated by spelling and then by form.
    """
    rows = (tx.where(F.col("to_address").isNotNull())
            .select("to_address", ascii_lower("to_address").alias("lower_address")))
    candidates = materialize(rows.where(F.col("to_address") != F.col("lower_address"))
                             .select("lower_address").distinct())
    if fits_broadcast(candidates, broadcast_limit):
        rows = rows.join(F.broadcast(candidates), "lower_address", "left_semi")
    spellings = rows.groupBy("lower_address", "to_address").agg(row_count().alias("n"))
    return (spellings.groupBy("lower_address")
            .agg(row_count().alias("spellings"), F.sum("n").alias("tx_count"))
            .where(F.col("spellings") >= 2))


def block_hex_anomalies(blocks: DataFrame) -> DataFrame:
    """`hash, number, column_name, length`: one row per block hash and field not of its expected form."""
    checks = [
        F.struct(F.lit(name).alias("column_name"), F.length(name).alias("length"),
                 F.coalesce(F.col(name).rlike(rf"^0x[0-9a-f]{{{width}}}\z"), F.lit(False)).alias("ok"))
        for name, width in HEX_WIDTHS.items()
    ]
    failing = blocks.select("hash", "number",
                            F.explode(F.filter(F.array(*checks), lambda c: ~c["ok"])).alias("c"))
    return (failing.select("hash", "number", "c.column_name", "c.length")
            .dropDuplicates(["hash", "column_name"]))
