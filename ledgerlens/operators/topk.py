"""Deterministic rankings.

A global top-k is `orderBy(...).limit(k)`, which Spark plans as
`TakeOrderedAndProject`: every task keeps its own k best rows and only those
reach the final merge, so no full sort happens. Ties are always broken by
ascending key so the result never depends on partitioning.

A top-k per group uses `row_number() <= k`; Spark inserts a partial
`WindowGroupLimit` before the shuffle, so each task forwards at most k rows
per group and a large group is never sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The `k` first rows of `df` in `order`."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, *order: Column,
                    rank_col: str = "rank") -> DataFrame:
    """Per value of `group`, the `k` first rows in `order`, numbered 1..k in `rank_col`."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
