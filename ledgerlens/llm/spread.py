"""Ranks and lookups that stay balanced when one group or key holds much of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(*cols: str | Column, buckets: int) -> Column:
    """A stable bucket from 0 to `buckets` - 1 of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def gapless_rank(rows: DataFrame, groups: list[str], order: list[str], name: str, buckets: int = 256) -> DataFrame:
    """Adds `name`: a rank from 0 without gaps within each group, of any size.

    A group is dealt into hash buckets, ranked within each bucket, and shifted
    by the sizes of the buckets before it, so no task sees a whole group. Ranks
    follow (bucket, order), not the order columns alone. `rows` is read twice:
    pass a stored table. The shifts, one row per group and bucket, must be few
    enough to broadcast; both numbers are bounds that the caller knows.
    """
    dealt = rows.withColumn("_bucket", bucket_of(*order, buckets=buckets))
    sizes = dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (dealt.withColumn("_rank", F.row_number().over(within) - 1)
            .join(F.broadcast(shifts), [*groups, "_bucket"])
            .withColumn(name, F.col("_rank") + F.col("_shift"))
            .drop("_bucket", "_rank", "_shift"))


def spread_lookup(rows: DataFrame, table: DataFrame, keys: list[str], run: str) -> DataFrame:
    """Joins `rows` to the one row per key of `table`, however many rows share a key.

    `run` deals the rows of a key into parts. The table is first joined to the
    distinct (key, run) pairs, where a hot key has one row per run, and then to
    the rows by key and run, where it has one run's share. Keys are never null.
    """
    parts = rows.select(*keys, run).distinct().join(table, keys)
    return rows.join(parts, [*keys, run])


def keep_only(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose id is in the one column of `ids`; a null id matches a null id."""
    wanted = ids.toDF("_wanted")
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["_wanted"]), "left_semi")


def sample_rows(rows: DataFrame, most: int, id_col: str) -> list:
    """At most `most` rows, picked by a hash of their id, so a row's place or neighbours don't matter.

    Only about as many rows as asked for leave the tasks, whatever the table's size.
    """
    share = min(1.0, 1.2 * most / max(rows.count(), 1) + 1e-9)
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(2**40))
    return rows.where(draw <= int(share * 2**40)).orderBy(draw, *rows.columns).limit(most).collect()
