"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node u of links (u, v): every v and u itself now point to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u").select("u", "v", "m")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node` and `component` (its smallest reachable node) for every node with a link to another.

    Kiveris et al., 2014: large stars and small stars take turns until each
    component is one star around its smallest node; the rounds grow with the
    logarithm of the graph. Every round is stored in the shared folder, so a
    lost executor costs one round at most. Repeated links and links from a node
    to itself change nothing; links with a null end are ignored.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars, before = materialize(ends.distinct()), None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        stars = materialize(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(small.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        # A star forest stays as it is, so its fingerprint does too.
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.countDistinct("u")).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
