"""Turns a folder of documents into packed training sequences.

Five stages follow one another. Each is written as Parquet in the shared
folder and read back as the next one's documents, so a stage is never computed
twice and a lost executor costs no more than its own tasks. Stages keep or drop
single rows by a stored key, since ids may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import benchmark_leaks
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import select_quality
from ledgerlens.llm.reports import documents, word_tokenizer
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.spread import keep_only
from ledgerlens.session import materialize

# The column that tells rows apart from the first stage on; the name is this pipeline's own.
KEY = "_pipeline_row"


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a unique `KEY`, stored once so that it stays the same."""
    return docs if KEY in docs.columns else materialize(docs.withColumn(KEY, F.monotonically_increasing_id()))


def with_place(docs: DataFrame) -> DataFrame:
    """Adds `place`, unique per row, which sorts by id with null ids last."""
    return docs.withColumn("place", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", KEY))


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling keeps."""
    docs = keyed(docs)
    chosen = select_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), row_col=KEY)
    return keep_only(docs, chosen.where("kept").select(KEY), KEY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = keyed(docs)
    return keep_only(docs, exact_duplicates(with_place(docs), "place").where("kept").select(F.col("place")[KEY]), KEY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    docs = keyed(docs)
    groups = near_duplicates(with_place(docs), words=3, bits=3, id_col="place")
    return keep_only(docs, groups.where(F.col("place")[KEY] == F.col("component_id")[KEY]).select(F.col("place")[KEY]), KEY)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    docs = keyed(docs)
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=KEY)
    return docs.join(materialize(leaks.select(KEY).distinct()), KEY, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 4096 tokens, as places of document pieces."""
    return pack_documents(docs, word_tokenizer(), capacity=4096, end_id=1)


STAGES = [
    ("quality", select_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of `sf_dir`; returns the packing."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
