"""The corpus operators over a folder of tables, as functions of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import benchmark_leaks
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.filter_audit import audit_filters
from ledgerlens.llm.html_text import extract_text
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import select_quality
from ledgerlens.llm.repeated_text import cut_repeats
from ledgerlens.llm.secret_scan import find_secrets, joined_spans
from ledgerlens.llm.sharding import shard_documents
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.token_store import read_token_store, write_token_store
from ledgerlens.session import work_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def word_tokenizer() -> str:
    """The tokenizer file of the corpus queries, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards."""
    return shard_documents(documents(spark, root), shards=16)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one, white space aside, and which of them stays."""
    return exact_duplicates(documents(spark, root))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents to a new store and digests what is read back from it."""
    store = work_folder(spark, "token_store")
    write_token_store(documents(spark, root), store, word_tokenizer(), end_id=2)
    return read_token_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of 3-word shingles at up to 3 differing bits."""
    return near_duplicates(documents(spark, root), words=3, bits=3)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens."""
    return pack_documents(documents(spark, root), word_tokenizer(), capacity=4096, end_id=1)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents importance resampling keeps, with their weights."""
    return select_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language in each of their 120 orders."""
    return audit_filters(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is covered by strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    cut = cut_repeats(documents(spark, root), length=400)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(documents(spark, root))
    base = F.filter("spans", lambda s: s["kind"] != "tagged")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined_spans(base).cast("binary"), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
