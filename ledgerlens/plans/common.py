"""Row preparation shared by the transaction queries.

A transaction counts only when it has a block timestamp; its month is the
UTC calendar month of that timestamp. Queries group by the month's first day
(a 4-byte date) and turn it into `yyyy-MM` text only after aggregating, so
the formatter runs once per month instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import month_label, usable_wei, utc_month_start

MONTH = "month_start"


def dated(tx: DataFrame, timestamp: str = "block_timestamp") -> DataFrame:
    """Rows with a timestamp, with their month's first day in `month_start`."""
    return tx.where(F.col(timestamp).isNotNull()).withColumn(MONTH, utc_month_start(timestamp))


def wei_column(tx: DataFrame) -> F.Column:
    """Exact wei of `value`: exported text is validated, an already-typed decimal is kept."""
    if isinstance(tx.schema["value"].dataType, DecimalType):
        return F.col("value").cast("decimal(38,0)")
    return usable_wei("value")


def with_wei(tx: DataFrame) -> DataFrame:
    """Dated rows with `wei`, the exact amount, or NULL when the value text is unusable."""
    return dated(tx).withColumn("wei", wei_column(tx))


def usable(tx: DataFrame) -> DataFrame:
    """Dated rows whose value is 1 to 38 digits of wei, with the amount in `wei`.

    The amount is produced by a one-element generator so that the validation
    runs once per row; a plain column would be inlined into the filter as well.
    """
    rows = dated(tx)
    return (rows.select("*", F.explode(F.array(wei_column(tx))).alias("wei"))
            .where(F.col("wei").isNotNull()))


def labelled(df: DataFrame, *columns: str) -> DataFrame:
    """Replaces `month_start` by its `yyyy-MM` label `month` and selects `columns` after it."""
    return df.select(month_label(MONTH).alias("month"), *columns)
