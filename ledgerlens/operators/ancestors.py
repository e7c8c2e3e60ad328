"""Roots, depths and ancestors in forests given as parent links, by pointer doubling.

Every node starts with a jump to its parent. Each round joins the jumps to
themselves, so they reach twice as far, and a chain of any length is followed
in as many rounds as its length has binary digits. Every round is stored in the
shared folder: a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def ancestor_jumps(links: DataFrame) -> list[DataFrame]:
    """Tables of `node, up, depth, rooted`, one per round, from `links` of `node` (unique) and `parent`.

    A node whose parent is null is a root; every other parent is a node itself.
    In table k, `up` is the ancestor 2^k links away, or the root where that is
    nearer, and `depth` the links to it. In the last table `rooted` nodes have
    their root in `up`; the others never reach one, as their links run in a circle.
    """
    is_root = F.col("parent").isNull()
    jumps = [materialize(links.select("node", F.coalesce("parent", "node").alias("up"), F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
                                      is_root.alias("rooted")))]
    open_nodes = jumps[-1].where("not rooted").count()
    while open_nodes:
        last = jumps[-1]
        above = last.select(F.col("node").alias("up"), F.col("up").alias("far"), F.col("depth").alias("more"), F.col("rooted").alias("ends"))
        moved = last.where("not rooted").join(above, "up").select("node", F.col("far").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
                                                                  F.col("ends").alias("rooted"))
        jumps.append(materialize(last.where("rooted").union(moved)))
        # Round k settles all nodes of depth 2^(k-1) to 2^k - 1. A forest has none of them only if it has no deeper ones.
        before, open_nodes = open_nodes, jumps[-1].where("not rooted").count()
        if open_nodes == before:
            break
    return jumps
