"""Forecasts of daily gas prices, each from the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import row_count
from ledgerlens.plans.addresses import utc_day

# Days that a forecast may average over; which of them is learned from how well each did so far.
SPANS = (1, 3, 7, 14, 30)


def daily_gas_price(tx: DataFrame) -> DataFrame:
    """`day, actual_price`: the median gas price per UTC day, of an even number the lower middle one.

    Equal prices are counted before the sort, so a day has one row per price.
    """
    prices = (tx.where("gas_price is not null and block_timestamp is not null")
              .groupBy(utc_day("block_timestamp").alias("day"), "gas_price").agg(row_count().alias("n")))
    whole_day = Window.partitionBy("day")
    upto = whole_day.orderBy("gas_price").rowsBetween(Window.unboundedPreceding, 0)
    return (prices.withColumn("upto", F.sum("n").over(upto)).withColumn("all", F.sum("n").over(whole_day))
            .where(2 * F.col("upto") >= F.col("all")).groupBy("day").agg(F.min("gas_price").alias("actual_price")))


def gas_price_forecast(tx: DataFrame) -> DataFrame:
    """`day, actual_price, forecast_price`: the forecast is NULL on the first day.

    For each day, means of the last few days' prices compete, over several spans;
    the span with the smallest error over all earlier days is used. The series has
    one row per day, which one task can sort.
    """
    days = Window.orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    series = daily_gas_price(tx).select("*", *(F.avg("actual_price").over(days.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in SPANS))
    errors = series.select("*", *(F.coalesce(F.sum(F.abs(F.col(f"mean_{n}") - F.col("actual_price"))).over(earlier), F.lit(0.0)).alias(f"error_{n}") for n in SPANS))
    best = F.array_min(F.array(*(F.struct(F.col(f"error_{n}").alias("error"), F.col(f"mean_{n}").alias("mean")) for n in SPANS)))["mean"]
    return errors.select("day", "actual_price", best.alias("forecast_price"))
