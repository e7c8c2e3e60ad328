"""Monthly activity, value and gas queries over transactions.

Every query here is one scan and one aggregation: a partial aggregate in each
task and a final one after a shuffle of at most one row per key and task, so
a hot recipient or a busy month never lands whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import double_sum, month_label, ratio, row_count
from ledgerlens.functions.columns import SECONDS_PER_DAY
from ledgerlens.operators import top_k
from ledgerlens.plans.common import MONTH, dated, labelled, usable, with_wei
from ledgerlens.session import materialize


def monthly_tx_count(tx: DataFrame) -> DataFrame:
    """`month, tx_count`: transactions per UTC month, repeats included."""
    return labelled(dated(tx).groupBy(MONTH).agg(row_count().alias("tx_count")), "tx_count")


def monthly_avg_value(tx: DataFrame) -> DataFrame:
    """`month, avg_value_wei`: exact wei sum over usable rows divided by their number, as double."""
    agg = usable(tx).groupBy(MONTH).agg(ratio(double_sum("wei"), row_count()).alias("avg_value_wei"))
    return labelled(agg, "avg_value_wei")


def monthly_total_value(tx: DataFrame) -> DataFrame:
    """`month, total_wei, value_rows`: exact wei moved per month and the rows that moved it."""
    agg = usable(tx).groupBy(MONTH).agg(F.sum("wei").alias("total_wei"), row_count().alias("value_rows"))
    return labelled(agg, "total_wei", "value_rows")


def monthly_gas_price(tx: DataFrame) -> DataFrame:
    """`month, total_gas_price, tx_count, avg_gas_price`: exact sum and unweighted mean of gas price."""
    rows = dated(tx).where(F.col("gas_price").isNotNull())
    agg = (rows.groupBy(MONTH)
           .agg(F.sum(F.col("gas_price").cast("decimal(38,0)")).alias("total_gas_price"),
                row_count().alias("tx_count"))
           .withColumn("avg_gas_price", ratio("total_gas_price", "tx_count")))
    return labelled(agg, "total_gas_price", "tx_count", "avg_gas_price")


def value_by_recipient(tx: DataFrame) -> DataFrame:
    """`to_address, total_wei`: exact wei received per recipient (exact text; creations left out)."""
    return (usable(tx).where(F.col("to_address").isNotNull())
            .groupBy("to_address").agg(F.sum("wei").alias("total_wei")))


def gas_by_recipient_month(tx: DataFrame) -> DataFrame:
    """`to_address, month, total_gas, tx_count` over rows with timestamp, gas and gas price."""
    rows = dated(tx).where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull()
                           & F.col("to_address").isNotNull())
    agg = rows.groupBy("to_address", MONTH).agg(F.sum("gas").alias("total_gas"), row_count().alias("tx_count"))
    return agg.select("to_address", month_label(MONTH).alias("month"), "total_gas", "tx_count")


def first_months(tx: DataFrame, k: int = 12) -> DataFrame:
    """The `k` earliest rows of `monthly_tx_count`, in time order."""
    counts = dated(tx).groupBy(MONTH).agg(row_count().alias("tx_count"))
    return labelled(top_k(counts, k, F.col(MONTH).asc()), "tx_count")


def top_recipients_by_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """`to_address, total_wei, tx_count` of the `k` recipients of most wei, ties by address."""
    totals = (usable(tx).where(F.col("to_address").isNotNull())
              .groupBy("to_address").agg(F.sum("wei").alias("total_wei"), row_count().alias("tx_count")))
    return top_k(totals, k, F.col("total_wei").desc(), F.col("to_address").asc())


def creation_tx_monthly(tx: DataFrame) -> DataFrame:
    """`month, creation_count, total_gas`: contract creations (NULL recipient, not '') per month."""
    agg = (dated(tx).where(F.col("to_address").isNull())
           .groupBy(MONTH).agg(row_count().alias("creation_count"), F.sum("gas").alias("total_gas")))
    return labelled(agg, "creation_count", "total_gas")


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """`month, senders, recipients`: exact distinct senders and non-NULL recipients per month."""
    agg = (dated(tx).groupBy(MONTH)
           .agg(F.count_distinct("from_address").alias("senders"),
                F.count_distinct("to_address").alias("recipients")))
    return labelled(agg, "senders", "recipients")


# DataSketches HLL with 2^14 buckets: relative standard error about 0.8%.
HLL_LG_K = 14
# Months whose estimate is at most this many recipients are recounted exactly.
EXACT_BELOW = 1000


def approx_monthly_distinct_recipients(tx: DataFrame, lg_config_k: int = HLL_LG_K,
                                       exact_below: int = EXACT_BELOW) -> DataFrame:
    """`month, tx_count, est_recipients`: exact rows and a mergeable HLL estimate of distinct recipients.

    Sketches are merged across tasks, so only one sketch per month and task is
    shuffled. The sketch skips empty strings, so every address is prefixed
    with one character first: '' still counts as a recipient, NULL does not.
    Small months are recounted exactly (a sketch is exact for them only with
    high probability): their epoch-second ranges are pushed into the scan, so
    the second pass reads only their row groups when rows are stored in time
    order.
    """
    keyed = F.concat(F.lit("@"), F.col("to_address"))
    estimates = materialize(
        dated(tx).groupBy(MONTH)
        .agg(row_count().alias("tx_count"),
             F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_config_k)).alias("est_recipients")))
    small = [r[MONTH] for r in estimates.where(F.col("est_recipients") <= exact_below).select(MONTH).collect()]
    if small:
        in_small_month = None
        for month in small:
            start = _epoch(month)
            end = _epoch(date(month.year + month.month // 12, month.month % 12 + 1, 1))
            cond = (F.col("block_timestamp") >= start) & (F.col("block_timestamp") < end)
            in_small_month = cond if in_small_month is None else in_small_month | cond
        exact = (dated(tx.where(in_small_month)).where(F.col("to_address").isNotNull())
                 .select(MONTH, "to_address").distinct()
                 .groupBy(MONTH).agg(row_count().alias("_exact")))
        estimates = (estimates.join(exact, MONTH, "left")
                     .withColumn("est_recipients", F.coalesce("_exact", "est_recipients")))
    return labelled(estimates, "tx_count", "est_recipients")


# Greenwald-Khanna accuracy: rank error at most tx_count / 10000.
QUANTILE_ACCURACY = 10_000


def monthly_gas_price_quantiles(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """`month, tx_count, p50, p90, p99` of gas price; each is a price that occurs in the month."""
    rows = dated(tx).where(F.col("gas_price").isNotNull())
    agg = (rows.groupBy(MONTH)
           .agg(row_count().alias("tx_count"),
                F.percentile_approx("gas_price", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return labelled(agg, "tx_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_heavy_recipients(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """`to_address, est_count`: recipients with at least `share` of dated rows.

    Exact counts: tasks send one row per recipient, however often it was paid.
    """
    rows = dated(tx).where(F.col("to_address").isNotNull())
    counts = rows.groupBy("to_address").agg(row_count().alias("est_count"))
    return counts.where(F.col("est_count") >= share * rows.count())


def top_senders_by_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """`from_address, total_wei, tx_count` of the `k` senders that moved the most wei, ties by address."""
    totals = (usable(tx).groupBy("from_address")
              .agg(F.sum("wei").alias("total_wei"), row_count().alias("tx_count")))
    return top_k(totals, k, F.col("total_wei").desc(), F.col("from_address").asc())


def reciprocal_pairs(tx: DataFrame) -> DataFrame:
    """Address pairs with transfers in both directions, a first signal of wash trading.

    One row per unordered pair `address_a < address_b` of dated transactions
    (recipient not NULL, sender and recipient different) with at least one
    transfer each way: counts and exact wei (usable values only, 0 if none)
    per direction. Each pair is keyed once, so one shuffle with map-side
    partial sums serves both directions.
    """
    rows = (with_wei(tx).where(F.col("to_address").isNotNull()
                               & (F.col("from_address") != F.col("to_address")))
            .select(F.least("from_address", "to_address").alias("address_a"),
                    F.greatest("from_address", "to_address").alias("address_b"),
                    (F.col("from_address") < F.col("to_address")).alias("a_to_b"), "wei"))
    zero = F.lit(0).cast("decimal(38,0)")
    pairs = rows.groupBy("address_a", "address_b").agg(
        F.count_if(F.col("a_to_b")).alias("a_to_b_count"),
        F.count_if(~F.col("a_to_b")).alias("b_to_a_count"),
        F.coalesce(F.sum(F.when(F.col("a_to_b"), F.col("wei"))), zero).alias("a_to_b_wei"),
        F.coalesce(F.sum(F.when(~F.col("a_to_b"), F.col("wei"))), zero).alias("b_to_a_wei"))
    return pairs.where((F.col("a_to_b_count") > 0) & (F.col("b_to_a_count") > 0))


def daily_activity(tx: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """`day, tx_count, total_wei, avg_gas_price` per UTC day of dated transactions.

    `total_wei` sums usable values (0 when none, NULL beyond 38 digits); `avg_gas_price` is the exact
    mean over rows with a gas price. `first_day` and `last_day` (inclusive)
    restrict the result to a window, for example around a chain fork; they
    are turned into epoch-second bounds on `block_timestamp`, so the range is
    pushed into the Parquet scan and skips row groups outside it.
    """
    rows = tx
    if first_day is not None:
        rows = rows.where(F.col("block_timestamp") >= _epoch(first_day))
    if last_day is not None:
        rows = rows.where(F.col("block_timestamp") < _epoch(last_day) + SECONDS_PER_DAY)
    rows = with_wei(rows).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("block_timestamp") / F.lit(SECONDS_PER_DAY)).try_cast("int")))
    return rows.groupBy("day").agg(
        row_count().alias("tx_count"),
        F.when(F.count("wei") > 0, F.try_sum("wei")).otherwise(F.lit(0).cast("decimal(38,0)")).alias("total_wei"),
        ratio(F.sum(F.col("gas_price").cast("decimal(38,0)")), F.count("gas_price")).alias("avg_gas_price"))


def _epoch(day: date) -> int:
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def top_deployers(tx: DataFrame, k: int = 10) -> DataFrame:
    """`from_address, creation_count, total_gas` of the `k` senders that created the most contracts.

    A creation is a dated row with a NULL recipient; ties go to the smaller address.
    """
    creations = (dated(tx).where(F.col("to_address").isNull())
                 .groupBy("from_address").agg(row_count().alias("creation_count"),
                                              F.sum("gas").alias("total_gas")))
    return top_k(creations, k, F.col("creation_count").desc(), F.col("from_address").asc())


def daily_value_window(tx: DataFrame, event_day: date, days: int = 30) -> DataFrame:
    """`day, day_offset, in_window, tx_count, total_wei, avg_gas_price` around an event such as a chain fork.

    All days are returned; `in_window` marks those at most `days` from the event.
    """
    offset = F.date_diff("day", F.lit(event_day))
    return daily_activity(tx).select("day", offset.alias("day_offset"), F.abs(offset).between(0, days).alias("in_window"),
                                     "tx_count", "total_wei", "avg_gas_price")


NONCES_PER_RANGE = 1 << 16


def nonce_gaps(tx: DataFrame) -> DataFrame:
    """`from_address, first_missing, last_missing, missing_count`: the runs of nonces that no row of a sender has.

    A sender numbers its transactions from 0, so a gap shows transactions that
    were not exported. Sequences are cut into ranges: gaps within a range are found
    by one task each, gaps between ranges from the ranges' ends, so a sender with a
    large share of all rows is spread over many tasks.
    """
    seen = (tx.where("nonce >= 0").select("from_address", "nonce").distinct()
            .withColumn("range", F.floor(F.col("nonce") / NONCES_PER_RANGE)))
    within = Window.partitionBy("from_address", "range").orderBy("nonce")
    inner = seen.select("from_address", F.lag("nonce").over(within).alias("before"), F.col("nonce").alias("after")).where(F.col("before").isNotNull())
    ends = seen.groupBy("from_address", "range").agg(F.min("nonce").alias("after"), F.max("nonce").alias("last"))
    between = ends.select("from_address", F.coalesce(F.lag("last").over(Window.partitionBy("from_address").orderBy("range")), F.lit(-1)).alias("before"), "after")
    return (inner.union(between).where("after - before > 1")
            .select("from_address", (F.col("before") + 1).alias("first_missing"), (F.col("after") - 1).alias("last_missing"),
                    (F.col("after") - F.col("before") - 1).alias("missing_count")))
