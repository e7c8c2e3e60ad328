"""Scam receipts: transactions matched to the scam register by recipient address.

A match pairs a dated transaction with a usable value and each register row
whose address equals its recipient exactly, so an address listed under two
scams, or a repeated register row, matches each time. Amounts are summed
exactly and scaled by 10^20 wei (`SCAM_UNIT`, not ether) only after the sum.

The register is a curated list that does not grow with the ledger, so it is
normally broadcast and every match is found map-side. Its size is still
checked; beyond `broadcast_limit` rows, transactions are first aggregated per
recipient and month and then shuffle-joined, which keeps a hot address from
overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import SCAM_UNIT, double_total, exact_sum, month_label, ratio, row_count, scaled
from ledgerlens.operators import DEFAULT_BROADCAST_ROWS, connected_components, fits_broadcast, maybe_broadcast, top_k
from ledgerlens.plans.common import MONTH, dated, labelled, usable

STANDARD_CATEGORIES = ("Phishing", "Scamming", "Fake ICO")


def register(scams: DataFrame) -> DataFrame:
    """`scam_id, category, address` of every register row with an address."""
    return (scams.where(F.col("address").isNotNull())
            .select(F.col("id").alias("scam_id"), "category", "address"))


def _register(scams: DataFrame, broadcast_limit: int) -> tuple[DataFrame, bool]:
    reg = register(scams)
    small = fits_broadcast(reg, broadcast_limit)
    return (F.broadcast(reg) if small else reg), small


def scam_transactions(tx: DataFrame, scams: DataFrame,
                      broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`scam_id, category, address, month, value`: one row per match (a multiset)."""
    reg, _ = _register(scams, broadcast_limit)
    rows = usable(tx)
    matched = rows.join(reg, rows["to_address"] == reg["address"])
    return matched.select("scam_id", "category", "address", month_label(MONTH).alias("month"),
                          F.col("wei").alias("value"))


def receipts(tx: DataFrame, scams: DataFrame,
             broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Matches as `scam_id, category, address, month_start, wei_sum, wei_double, n`, ready to be summed.

    With a broadcast register each row is one match (`n` = 1); otherwise a row
    is the pre-aggregate of one recipient and month. `wei_sum` is exact, and
    NULL beyond 38 digits; `wei_double` stands in for it then.
    """
    reg, small = _register(scams, broadcast_limit)
    rows = usable(tx).where(F.col("to_address").isNotNull())
    if small:
        part = rows.select("to_address", MONTH, F.col("wei").alias("wei_sum"), F.col("wei").cast("double").alias("wei_double"),
                           F.lit(1).cast("bigint").alias("n"))
    else:
        part = rows.groupBy("to_address", MONTH).agg(*wei_sums(), row_count().alias("n"))
    return (part.join(reg, part["to_address"] == reg["address"])
            .select("scam_id", "category", "address", MONTH, "wei_sum", "wei_double", "n"))


def wei_sums() -> tuple[F.Column, F.Column]:
    """`wei_sum` and `wei_double` of a group of usable rows."""
    return F.try_sum("wei").alias("wei_sum"), F.sum(F.col("wei").cast("double")).alias("wei_double")


def scaled_total(unit: float) -> F.Column:
    """Scaled sum of receipts, whatever their number of digits."""
    return scaled(double_total("wei_sum", "wei_double"), unit)


def _scaled_totals(df: DataFrame, keys: list[str], unit: float) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(exact_sum("wei_sum").alias("total_wei"), scaled_total(unit).alias("value_scaled"),
                 F.sum("n").alias("tx_count"))
            .withColumn("avg_scaled", F.col("value_scaled") / F.col("tx_count")))


def scam_monthly_by_category(tx: DataFrame, scams: DataFrame, unit: float = SCAM_UNIT,
                             broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, category, value_scaled, tx_count, avg_scaled`; a NULL category is its own group."""
    totals = _scaled_totals(receipts(tx, scams, broadcast_limit), [MONTH, "category"], unit)
    return labelled(totals, "category", "value_scaled", "tx_count", "avg_scaled")


def scam_totals(tx: DataFrame, scams: DataFrame, unit: float = SCAM_UNIT,
                broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per scam id: `scam_id, total_wei, value_scaled, tx_count, avg_scaled`."""
    return _scaled_totals(receipts(tx, scams, broadcast_limit), ["scam_id"], unit)


def scam_totals_by_id(tx: DataFrame, scams: DataFrame, unit: float = SCAM_UNIT,
                      broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`scam_id, value_scaled, tx_count, avg_scaled` for every scam with a match."""
    return scam_totals(tx, scams, unit, broadcast_limit).select(
        "scam_id", "value_scaled", "tx_count", "avg_scaled")


def top_scams_by_average(tx: DataFrame, scams: DataFrame, k: int = 5, unit: float = SCAM_UNIT,
                         broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The `k` scams with the highest mean receipt per match, ties by smaller id."""
    return top_k(scam_totals_by_id(tx, scams, unit, broadcast_limit), k,
                 F.col("avg_scaled").desc(), F.col("scam_id").asc())


def most_lucrative_scam(tx: DataFrame, scams: DataFrame, by: str = "average", unit: float = SCAM_UNIT,
                        broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The single best scam: highest mean receipt (`by='average'`) or largest exact total (`by='total'`)."""
    totals = scam_totals(tx, scams, unit, broadcast_limit)
    if by == "average":
        order = F.col("avg_scaled").desc()
    elif by == "total":
        order = F.col("total_wei").desc_nulls_first()  # NULL: a total of over 38 digits
    else:
        raise ValueError(f"by must be 'average' or 'total', not {by!r}")
    return top_k(totals, 1, order, F.col("scam_id").asc()).select(
        "scam_id", "value_scaled", "tx_count", "avg_scaled")


def scam_categories(tx: DataFrame, scams: DataFrame,
                    broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`category`: the exact categories (NULL included) that received at least one match."""
    return receipts(tx, scams, broadcast_limit).select("category").distinct()


def scam_category_series(tx: DataFrame, scams: DataFrame, category: str = "Phishing",
                         unit: float = SCAM_UNIT,
                         broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month_start, avg_scaled` of one exact category, dated by the first day of the month."""
    reg = scams.where(F.col("category") == category)
    totals = _scaled_totals(receipts(tx, reg, broadcast_limit), [MONTH], unit)
    return totals.select(F.col(MONTH).alias("month_start"), "avg_scaled")


def scam_address_totals(tx: DataFrame, scams: DataFrame,
                        broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`address, total_wei, tx_count, scam_count`; each transaction counts once per address."""
    per_address = (register(scams).groupBy("address")
                   .agg(F.count_distinct("scam_id").alias("scam_count")))
    small = fits_broadcast(scams.select("address"), broadcast_limit)
    rows = usable(tx).where(F.col("to_address").isNotNull())
    if small:
        matched = rows.join(F.broadcast(per_address), rows["to_address"] == per_address["address"])
        return matched.groupBy("address", "scam_count").agg(
            F.sum("wei").alias("total_wei"), row_count().alias("tx_count")).select(
            "address", "total_wei", "tx_count", "scam_count")
    pre = rows.groupBy("to_address").agg(F.sum("wei").alias("total_wei"), row_count().alias("tx_count"))
    return pre.join(per_address, pre["to_address"] == per_address["address"]).select(
        "address", "total_wei", "tx_count", "scam_count")


def scam_activity_span(tx: DataFrame, scams: DataFrame,
                       broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`scam_id, first_month, last_month, active_months` over each scam's matches."""
    agg = (receipts(tx, scams, broadcast_limit).groupBy("scam_id")
           .agg(F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last"),
                F.count_distinct(MONTH).alias("active_months")))
    return agg.select("scam_id", month_label("_first").alias("first_month"),
                      month_label("_last").alias("last_month"), "active_months")


def scam_category_totals(tx: DataFrame, scams: DataFrame, unit: float = SCAM_UNIT,
                         broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`category, value_scaled, tx_count, scam_count` over the whole span."""
    agg = (receipts(tx, scams, broadcast_limit).groupBy("category")
           .agg(scaled_total(unit).alias("value_scaled"), F.sum("n").alias("tx_count"),
                F.count_distinct("scam_id").alias("scam_count")))
    return agg.select("category", "value_scaled", "tx_count", "scam_count")


def unpaid_scams(tx: DataFrame, scams: DataFrame,
                 broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`scam_id, address_count`: scams none of whose addresses received a dated transaction."""
    reg = register(scams)
    addresses = reg.select("address").distinct()
    small = fits_broadcast(reg, broadcast_limit)
    received = dated(tx).where(F.col("to_address").isNotNull()).select("to_address")
    if small:
        # Only the listed addresses that received something leave the map side.
        hit = received.join(F.broadcast(addresses), received["to_address"] == addresses["address"],
                            "left_semi").distinct()
    else:
        # Distinct recipients first, so a hot address is one row per task before the join.
        recipients = received.distinct()
        hit = recipients.join(addresses, recipients["to_address"] == addresses["address"], "left_semi")
    paid = reg.join(hit, reg["address"] == hit["to_address"], "left_semi").select("scam_id").distinct()
    listed = reg.groupBy("scam_id").agg(F.count_distinct("address").alias("address_count"))
    return listed.join(paid, "scam_id", "left_anti")


def scam_victim_counts(tx: DataFrame, scams: DataFrame,
                       broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`scam_id, victims, tx_count`: distinct paying senders and matches per scam."""
    reg, small = _register(scams, broadcast_limit)
    rows = usable(tx).where(F.col("to_address").isNotNull())
    if small:
        part = rows.select("to_address", "from_address", F.lit(1).cast("bigint").alias("n"))
    else:
        part = rows.groupBy("to_address", "from_address").agg(row_count().alias("n"))
    matched = part.join(reg, part["to_address"] == reg["address"])
    return matched.groupBy("scam_id").agg(F.count_distinct("from_address").alias("victims"),
                                          F.sum("n").alias("tx_count"))


def monthly_scam_share(tx: DataFrame, scams: DataFrame,
                       broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, total_wei, scam_wei, scam_share`: share of each month's wei paid to listed addresses."""
    reg = register(scams)
    small = fits_broadcast(reg, broadcast_limit)
    addresses = reg.select(F.col("address").alias("_scam")).distinct()
    rows = usable(tx)
    if small:
        base = rows.join(F.broadcast(addresses), rows["to_address"] == addresses["_scam"], "left")
    else:
        base = (rows.groupBy("to_address", MONTH).agg(F.sum("wei").alias("wei"))
                .join(addresses, F.col("to_address") == addresses["_scam"], "left"))
    wei = F.col("wei")
    agg = base.groupBy(MONTH).agg(
        F.sum(wei).alias("total_wei"),
        F.coalesce(F.sum(F.when(F.col("_scam").isNotNull(), wei)), F.lit(0).cast("decimal(38,0)"))
        .alias("scam_wei"))
    return labelled(agg.withColumn("scam_share", ratio("scam_wei", "total_wei")),
                    "total_wei", "scam_wei", "scam_share")


def scam_category_pivot(tx: DataFrame, scams: DataFrame, unit: float = SCAM_UNIT,
                        broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, phishing, scamming, fake_ico`: scaled receipts of the three standard categories."""
    reg = scams.where(F.col("category").isin(*STANDARD_CATEGORIES))
    pivoted = (receipts(tx, reg, broadcast_limit).groupBy(MONTH)
               .pivot("category", list(STANDARD_CATEGORIES)).agg(scaled_total(unit)))
    names = {"Phishing": "phishing", "Scamming": "scamming", "Fake ICO": "fake_ico"}
    return labelled(pivoted, *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(n)
                               for c, n in names.items()])


def scam_status_receipts(tx: DataFrame, scams: DataFrame, unit: float = SCAM_UNIT,
                         broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`status, value_scaled, tx_count, scam_count`: receipts by the register's status of each scam row.

    Shows whether scams listed as offline or suspended still collect funds;
    a NULL status is its own group.
    """
    reg = scams.where(F.col("address").isNotNull()).select(
        F.col("id").alias("scam_id"), "status", "address")
    small = fits_broadcast(reg, broadcast_limit)
    rows = usable(tx).where(F.col("to_address").isNotNull())
    if small:
        part = rows.select("to_address", F.col("wei").alias("wei_sum"), F.col("wei").cast("double").alias("wei_double"), F.lit(1).cast("bigint").alias("n"))
        reg = F.broadcast(reg)
    else:
        part = rows.groupBy("to_address").agg(*wei_sums(), row_count().alias("n"))
    matched = part.join(reg, part["to_address"] == reg["address"])
    agg = matched.groupBy("status").agg(scaled_total(unit).alias("value_scaled"), F.sum("n").alias("tx_count"),
                                        F.count_distinct("scam_id").alias("scam_count"))
    return agg.select("status", "value_scaled", "tx_count", "scam_count")


def scam_campaigns(tx: DataFrame, scams: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`campaign_id, scam_count, address_count, tx_count, total_wei` of scams that share collecting addresses.

    Scams belong together when a chain of shared addresses links them, and the
    smallest id names the campaign. A transaction counts once, however often its
    address is listed. Every address links its scams to the smallest of them, so an
    address listed under very many scams adds no more links than listings.
    """
    listed = scams.select(F.col("id").alias("scam_id"), "address").distinct()
    first = listed.where(F.col("address").isNotNull()).groupBy("address").agg(F.min("scam_id").alias("first_id"))
    joined = connected_components(listed.join(first, "address"), "scam_id", "first_id")
    members = listed.join(joined, listed["scam_id"] == joined["node"], "left").select(
        F.coalesce("component", "scam_id").alias("campaign_id"), "scam_id", "address")
    campaigns = members.groupBy("campaign_id").agg(F.count_distinct("scam_id").alias("scam_count"), F.count_distinct("address").alias("address_count"))
    collecting = members.where(F.col("address").isNotNull()).select("campaign_id", F.col("address").alias("to_address")).distinct()
    small = fits_broadcast(scams, broadcast_limit)
    rows = usable(tx).select("to_address", F.col("wei").alias("wei_sum"), F.lit(1).cast("long").alias("n"))
    if not small:  # one row per recipient and task, so a hot address doesn't weigh on the join
        rows = rows.groupBy("to_address").agg(F.try_sum("wei_sum").alias("wei_sum"), F.sum("n").alias("n"))
    paid = (rows.join(maybe_broadcast(collecting, small), "to_address").groupBy("campaign_id")
            .agg(F.sum("n").alias("tx_count"), exact_sum("wei_sum").alias("total_wei")))
    return campaigns.join(paid, "campaign_id", "left").select(
        "campaign_id", "scam_count", "address_count", F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
        F.when(F.col("tx_count").isNull(), F.lit(0).cast("decimal(38,0)")).otherwise(F.col("total_wei")).alias("total_wei"))
