"""Scores addresses by how much their incoming payments resemble those of listed scams."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import row_count
from ledgerlens.functions.columns import SECONDS_PER_DAY
from ledgerlens.plans.common import with_wei
from ledgerlens.session import materialize

# Addresses that end in one of these are never learned from, so that their scores can be checked against the register.
HELD_OUT_ENDINGS = ["0", "1", "2", "3"]
TREES, DEPTH = 60, 6


def payment_traits(tx: DataFrame) -> DataFrame:
    """Per recipient of dated transactions, how it was paid: `address` and numeric traits, none of them null.

    Call data counts by its length and kind alone, since it may spell addresses.
    """
    wei = F.log1p(F.coalesce(F.col("wei").cast("double"), F.lit(0.0)))
    gas, price = F.log1p(F.coalesce("gas", F.lit(0))), F.log1p(F.greatest(F.coalesce("gas_price", F.lit(0)), F.lit(0)))
    size = F.char_length("input")
    day = F.col("block_timestamp") / SECONDS_PER_DAY
    return (with_wei(tx).where("to_address != ''").groupBy(F.col("to_address").alias("address"))
            .agg(F.log1p(row_count()).alias("payments"), (F.approx_count_distinct("from_address") / row_count()).alias("payers"),
                 F.avg(wei).alias("value"), F.stddev_pop(wei).alias("value_spread"), F.avg((F.col("wei") == 0).cast("double")).alias("nothing_paid"),
                 F.avg(gas).alias("gas"), F.stddev_pop(gas).alias("gas_spread"), F.avg(price).alias("gas_price"),
                 F.avg(F.log1p(size)).alias("call_size"), F.min(size).alias("least_call_size"), F.max(size).alias("most_call_size"),
                 F.avg((size <= 2).cast("double")).alias("plain"), F.min(day).alias("first_day"), F.log1p(F.max(day) - F.min(day)).alias("days"))
            .fillna(0.0))


def scam_like_recipients(tx: DataFrame, scams: DataFrame, seed: int = 7) -> DataFrame:
    """`address, listed, held_out, score` of every address that received a dated transaction.

    A random forest learns from all addresses but the held-out ones which traits go
    with being listed; `score`, from 0 to 1, is the share of its votes. With no
    listed address to learn from, or no other, every score is 0.
    """
    listed = scams.select("address", F.lit(True).alias("listed")).distinct()
    traits = payment_traits(tx)
    names = traits.columns[1:]
    rows = materialize(traits.join(listed, "address", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
                       .withColumn("held_out", F.substring("address", -1, 1).isin(HELD_OUT_ENDINGS)))
    known = rows.where("not held_out").withColumn("label", F.col("listed").cast("double"))
    kinds = {r["listed"]: r["count"] for r in known.groupBy("listed").count().collect()}
    if len(kinds) < 2:
        return rows.select("address", "listed", "held_out", F.lit(0.0).alias("score"))
    # Both kinds weigh the same, however rare scams are.
    known = known.withColumn("weight", F.when(F.col("listed"), kinds[False] / kinds[True]).otherwise(1.0))
    forest = RandomForestClassifier(featuresCol="traits", labelCol="label", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="traits"), forest]).fit(known)
    return model.transform(rows).select("address", "listed", "held_out", vector_to_array("probability")[1].alias("score"))
