"""Where money goes on after it was paid: trails from scams, and rings of three addresses.

Transfers are rows with `from_address`, `to_address`, `value` and
`block_timestamp`, such as transactions. Only those that move money between two
known addresses count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import row_count
from ledgerlens.plans.common import usable
from ledgerlens.session import materialize

ALWAYS = -(2**63)


def moved(transfers: DataFrame) -> DataFrame:
    """`sender, recipient, at, wei` of the transfers that move money to an address."""
    return usable(transfers).where("wei > 0 and to_address != ''").select(
        F.col("from_address").alias("sender"), F.col("to_address").alias("recipient"), F.col("block_timestamp").alias("at"), "wei")


def scam_fund_flow(transfers: DataFrame, scams: DataFrame) -> DataFrame:
    """`address, hops, first_time, total_wei` of every address that money from listed scam addresses reached.

    Money moves on from an address only in transfers later than its earliest
    arrival there. Each round follows it one transfer further from the addresses
    that it reached sooner than known before, until none is left: `hops` is the
    round of the first arrival. `total_wei` sums all transfers that carried such
    money to the address, NULL beyond 38 digits.
    """
    rows = materialize(moved(transfers))
    sources = materialize(scams.where(F.col("address").isNotNull()).select("address").distinct())
    start = sources.select("address", F.lit(ALWAYS).alias("since"))
    frontier, reached, hop = start, None, 0
    while True:
        hop += 1
        found = (rows.join(frontier, (F.col("sender") == F.col("address")) & (F.col("at") > F.col("since")))
                 .groupBy(F.col("recipient").alias("address")).agg(F.min("at").alias("first_time"))
                 .select("address", F.lit(hop).cast("long").alias("hops"), "first_time", F.lit(hop).alias("changed")))
        if reached is not None:
            # The earliest arrival counts; `changed` is the round that brought it.
            found = (reached.union(found).groupBy("address")
                     .agg(F.min("hops").alias("hops"), F.min(F.struct("first_time", "changed")).alias("best"))
                     .select("address", "hops", "best.first_time", "best.changed"))
        reached = materialize(found)
        later = reached.join(sources, "address", "left_anti").select("address", F.col("first_time").alias("since"), "changed")
        frontier = later.where(F.col("changed") == hop).drop("changed")
        if frontier.isEmpty():
            break
    carried = rows.join(start.union(later.drop("changed")), (F.col("sender") == F.col("address")) & (F.col("at") > F.col("since")))
    totals = carried.groupBy("recipient").agg(F.try_sum("wei").alias("total_wei"))
    return reached.join(totals, reached["address"] == totals["recipient"]).select("address", "hops", "first_time", "total_wei")


def transfer_triangles(transfers: DataFrame) -> DataFrame:
    """`address_a, address_b, address_c, circled_wei` of addresses that paid each other round in a ring.

    `address_a` is the smallest of the three and paid `address_b`; `circled_wei` is
    the least of the three totals, NULL beyond 38 digits. A ring is found from its
    address with the fewest partners, looking only at partners with more. No
    address has many of those (at most the root of twice the number of pairs),
    so an exchange that trades with everyone never yields all pairs of its partners.
    """
    paid = materialize(moved(transfers).where("sender != recipient").groupBy("sender", "recipient").agg(F.try_sum("wei").alias("wei")))
    pairs = paid.select(F.explode(F.array(F.struct(F.col("sender").alias("one"), F.col("recipient").alias("other")),
                                          F.struct(F.col("recipient").alias("one"), F.col("sender").alias("other")))).alias("pair")).select("pair.*").distinct()
    partners = materialize(pairs.groupBy("one").agg(row_count().alias("partners")))

    def ranked(side: str):
        return partners.select(F.col("one").alias(side), F.struct("partners", "one").alias(f"{side}_rank"))

    edges = materialize(paid.join(ranked("sender"), "sender").join(ranked("recipient"), "recipient")
                        .select("sender", "recipient", "wei", (F.col("sender_rank") < F.col("recipient_rank")).alias("upward")))
    out = edges.where("upward").select(F.col("sender").alias("x"), F.col("recipient").alias("y"), F.col("wei").alias("xy"))
    back = edges.where("not upward").select(F.col("recipient").alias("x"), F.col("sender").alias("z"), F.col("wei").alias("zx"))
    across = edges.select(F.col("sender").alias("y"), F.col("recipient").alias("z"), F.col("wei").alias("yz"))
    rings = out.join(back, "x").where("y != z").join(across, ["y", "z"])
    first = F.least("x", "y", "z")

    def turned(a: str, b: str, c: str):
        return F.when(F.col("x") == first, F.col(a)).when(F.col("y") == first, F.col(b)).otherwise(F.col(c))

    return rings.select(first.alias("address_a"), turned("y", "z", "x").alias("address_b"), turned("z", "x", "y").alias("address_c"),
                        F.least("xy", "yz", "zx").alias("circled_wei"))
