"""What single addresses did: balances over time, profiles, and their rank in the payment network."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum, row_count
from ledgerlens.functions.columns import SECONDS_PER_DAY, WEI_TYPE
from ledgerlens.plans.common import dated, usable, with_wei
from ledgerlens.session import materialize
from ledgerlens.sinks import run_folder, write_parquet

# Signed sums of wei are kept in two parts, of this many digits and above, so that they may pass 38 digits and return.
LOW_DIGITS = 20


def low_unit() -> Column:
    return F.lit("1" + "0" * LOW_DIGITS).cast("decimal(21,0)")


def utc_day(timestamp: str) -> Column:
    return F.date_from_unix_date(F.floor(F.col(timestamp) / F.lit(SECONDS_PER_DAY)).try_cast("int"))


def joined_parts(high: Column, low: Column) -> Column:
    """high * 10^20 + low as exact wei, or NULL beyond 38 digits."""
    unit = low_unit()
    rest = low % unit
    high = high + ((low - rest) / unit).cast("decimal(19,0)")
    # With one sign in both parts, the product never exceeds the sum.
    borrow = F.when((high > 0) & (rest < 0), 1).when((high < 0) & (rest > 0), -1).otherwise(0)
    return F.try_add(F.try_multiply((high - borrow).cast("decimal(38,0)"), unit), (rest + borrow * unit).cast("decimal(38,0)")).cast(WEI_TYPE)


def address_daily_balance(tx: DataFrame) -> DataFrame:
    """`address, day, net_wei, balance_wei`: what each address gained on a day, and all it had gained by then.

    Balances start from 0 and may be negative, as fees and mining rewards aren't
    transactions. The running sum sees one row per address and day.
    """
    unit = low_unit()
    low = F.col("wei") % unit
    parts = usable(tx).select("from_address", "to_address", utc_day("block_timestamp").alias("day"), low.cast("decimal(20,0)").alias("low"),
                              ((F.col("wei") - low) / unit).cast("decimal(18,0)").alias("high"))
    sides = parts.select("day", F.explode(F.array(F.struct(F.col("from_address").alias("address"), (-F.col("high")).alias("high"), (-F.col("low")).alias("low")),
                                                  F.struct(F.col("to_address").alias("address"), "high", "low"))).alias("side"))
    daily = sides.select("day", "side.*").where("address != ''").groupBy("address", "day").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    until = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("all_high", F.sum("high").over(until)).withColumn("all_low", F.sum("low").over(until))
            .select("address", "day", joined_parts(F.col("high"), F.col("low")).alias("net_wei"),
                    joined_parts(F.col("all_high"), F.col("all_low")).alias("balance_wei")))


def address_profiles(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """One row per address of any table: its roles, traffic, money in and out, partners and active dates.

    Transactions are first summed per pair of addresses, so the partners of a busy
    address are counted by many tasks and only pairs are dealt out.
    """
    zero = F.lit(0).cast(WEI_TYPE)
    pairs = with_wei(tx).groupBy("from_address", "to_address").agg(
        row_count().alias("n"), F.when(F.count("wei") > 0, F.try_sum("wei")).otherwise(zero).alias("wei"),
        F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last"))

    def side(address: str, other: str, sent: bool) -> Column:
        none = F.lit(0).cast("long")
        return F.struct(F.col(address).alias("address"), F.col(other).alias("other"), F.col("n").alias("sent_count") if sent else none.alias("sent_count"),
                        none.alias("received_count") if sent else F.col("n").alias("received_count"),
                        (F.col("wei") if sent else zero).alias("sent_wei"), (zero if sent else F.col("wei")).alias("received_wei"), "first", "last")

    sums = [F.sum("sent_count").alias("sent_count"), F.sum("received_count").alias("received_count"), exact_sum("sent_wei").alias("sent_wei"),
            exact_sum("received_wei").alias("received_wei"), F.min("first").alias("first"), F.max("last").alias("last")]
    traffic = (pairs.select(F.explode(F.array(side("from_address", "to_address", True), side("to_address", "from_address", False))).alias("side"))
               .select("side.*").where("address != ''").groupBy("address", "other").agg(*sums)
               .groupBy("address").agg(*sums, F.count_if((F.col("other") != "") & (F.col("other") != F.col("address"))).alias("partners")))
    roles = (contracts.select("address", F.lit("contract").alias("role")).union(scams.select("address", F.lit("scam")))
             .union(blocks.select("miner", F.lit("miner"))).where("address != ''"))
    roles = roles.groupBy("address").agg(*(F.max(F.col("role") == r).alias(f"is_{r}") for r in ("contract", "scam", "miner")))
    both = roles.join(traffic, "address", "full")
    known = F.col("partners").isNotNull()
    return both.select("address", *(F.coalesce(f"is_{r}", F.lit(False)).alias(f"is_{r}") for r in ("contract", "scam", "miner")),
                       *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sent_count", "received_count")),
                       *(F.when(known, F.col(c)).otherwise(zero).alias(c) for c in ("sent_wei", "received_wei")),
                       F.coalesce("partners", F.lit(0)).cast("long").alias("partners"), utc_day("first").alias("first_seen"), utc_day("last").alias("last_seen"))


def address_profile_job(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame, out_root: str,
                        started: datetime | None = None) -> DataFrame:
    """Publishes the profiles of all addresses as a Parquet table in a new run folder and returns what it holds."""
    folder = run_folder(out_root, "address_profile_job", started or datetime.now(timezone.utc))
    return tx.sparkSession.read.parquet(write_parquet(address_profiles(tx, blocks, contracts, scams), f"{folder}/profiles"))


def address_rank(tx: DataFrame, damping: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """`address, payers, payees, rank`: PageRank over who paid whom, each pair counted once.

    Every address starts with one unit of importance and passes a share on to those
    it pays; each round follows what the last one passed on. Addresses that pay
    nobody spread theirs evenly over all, which only scales every rank alike, so
    the sums are brought to 1 at the end. The rounds stop when all that is still
    to come can't change any rank by more than `precision` of itself.
    """
    links = materialize(dated(tx).where("from_address != '' and to_address != ''").select(F.col("from_address").alias("payer"), F.col("to_address").alias("payee")).distinct())
    sides = dated(tx).select(F.explode(F.array("from_address", "to_address")).alias("address")).where("address != ''").distinct()
    payees = links.groupBy(F.col("payer").alias("address")).agg(row_count().alias("payees"))
    payers = links.groupBy(F.col("payee").alias("address")).agg(row_count().alias("payers"))
    nodes = materialize(sides.join(payers, "address", "left").join(payees, "address", "left").fillna(0))
    passed = materialize(nodes.select("address", F.lit(1.0).alias("rank"), "payees"))
    gained = passed.select("address", "rank")
    while True:
        shares = passed.where("payees > 0").select(F.col("address").alias("payer"), (damping * F.col("rank") / F.col("payees")).alias("share"))
        fresh = links.join(shares, "payer").groupBy(F.col("payee").alias("address")).agg(F.sum("share").alias("rank"))
        passed = materialize(fresh.join(nodes.select("address", "payees"), "address"))
        gained = gained.union(passed.select("address", "rank"))
        moving = passed.where("payees > 0").agg(F.sum("rank")).first()[0] or 0.0
        if moving * damping / (1 - damping) <= precision:  # every rank is at least 1 before scaling
            break
    ranks = materialize(gained.groupBy("address").agg(F.sum("rank").alias("rank")))
    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return nodes.join(ranks, "address").select("address", "payers", "payees", (F.col("rank") / total).alias("rank"))
