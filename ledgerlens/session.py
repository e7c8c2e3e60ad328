"""Session settings and the shared working folder.

Anything a job writes for itself (checkpoints, published results, streaming
state) goes below the cluster's shared checkpoint folder, read from the
session: first the SparkContext's checkpoint directory, then the
`spark.checkpoint.dir` setting. Only when neither is set does the library
choose one, below the session's warehouse folder, which a cluster also keeps
on shared storage. It never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these workloads at any size: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and splits a
# partition that one hot address makes far larger than the rest.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, set on the session if it was unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_ledgerlens_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder below the shared checkpoint folder, unique to this call."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    leaf = f"{stamp}-{uuid.uuid4().hex[:8]}"
    return "/".join([checkpoint_root(spark), *parts, leaf])


def materialize(df: DataFrame) -> DataFrame:
    """Computes `df` once into a Parquet table below the shared folder and reads it back.

    Used for small results that are published several ways, so the input is
    scanned once. The written table cuts the lineage and survives executor
    loss; unlike `checkpoint()` on an uncached plan, it does not compute the
    plan a second time while saving it.
    """
    path = work_folder(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
