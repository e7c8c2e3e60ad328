"""Storage taken by the five hash columns of the blocks table.

A hex digit is 4 bits of payload, so dropping a column that holds `h` hex
digits saves `4 * h` bits, `h / 2` bytes of binary data (or `h` bytes as
text). The `0x` prefix is subtracted without being checked, so '' counts -2
and NULL counts nothing. One global aggregate computes all five sums; the
result rows are unpivoted from that single row, so no shuffle beyond the
aggregate's own is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import hex_digits
from ledgerlens.schemas import HEX_COLUMNS

TOTAL_LABEL = "TOTAL"


def hex_sums(blocks: DataFrame, columns: tuple[str, ...] = HEX_COLUMNS) -> DataFrame:
    """One row with the summed hex digits of each column over blocks that have a size (0 when empty)."""
    rows = blocks.where(F.col("size").isNotNull())
    return rows.agg(*[F.coalesce(F.sum(hex_digits(c)), F.lit(0)).cast("bigint").alias(c)
                      for c in columns])


def _unpivot(row: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, hex_chars)")


def block_hex_lengths(blocks: DataFrame, columns: tuple[str, ...] = HEX_COLUMNS) -> DataFrame:
    """`column_name, hex_chars`: exactly one row per column, whatever the input."""
    return _unpivot(hex_sums(blocks, columns), list(columns))


def storage_savings(sums: DataFrame, columns: tuple[str, ...] = HEX_COLUMNS) -> DataFrame:
    """`column_name, hex_chars, bits, bytes` per column plus a `TOTAL` row, from a row of `hex_sums`."""
    with_total = sums.withColumn(TOTAL_LABEL, sum((F.col(c) for c in columns), F.lit(0)).cast("bigint"))
    lengths = _unpivot(with_total, [*columns, TOTAL_LABEL])
    return lengths.select("column_name", "hex_chars",
                          (F.col("hex_chars") * 4).alias("bits"),
                          (F.col("hex_chars") / 2).cast("double").alias("bytes"))


def block_storage_savings(blocks: DataFrame, columns: tuple[str, ...] = HEX_COLUMNS) -> DataFrame:
    """Space saved by dropping the five hash columns, per column and in total."""
    return storage_savings(hex_sums(blocks, columns), columns)
