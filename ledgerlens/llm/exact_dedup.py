"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition gives one run of digests with the best document of each.
Runs are merged in rounds, several neighbours at a time, until one is left; at
every level a digest keeps only its best document and a count. The winners then
travel back down to the rows, run by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spread import spread_lookup
from ledgerlens.session import materialize

# The characters that do not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Two texts are equal when the SHA-256 and the independent 64-bit hash both agree.
DIGEST = ["sha", "check"]


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = 16) -> DataFrame:
    """Merges runs of (sha, check, run, best, n) until each digest has one row.

    Each round joins up to `fan_in` neighbouring runs, so a digest that occurs
    everywhere never has more than `fan_in` rows to merge in one place.
    """
    while n_runs > 1:
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .groupBy(*DIGEST, "run").agg(F.min("best").alias("best"), F.sum("n").alias("n")))
        n_runs = -(-n_runs // fan_in)
    return runs


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """Finds the documents with equal texts, white space aside, and the one of each group that stays.

    The longest original text stays, then the smallest id. Returns one row per
    input row: `id_col`, keep_id, group_size, kept, text_sha256 (of the text
    without white space).

    A null text counts as empty, and empty texts are equal. A null id sorts
    before all others. Of rows that repeat an id and a text, one is kept. An
    empty table gives an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("chars"),
                    F.regexp_replace(text, WHITE_SPACE, "").alias("bare"))
        .select("id", "chars", F.unhex(F.sha2("bare", 256)).alias("sha"), F.xxhash64("bare").alias("check"),
                F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    first = F.min(F.struct((-F.col("chars")).alias("order"), "id", "row")).alias("best")
    leaves = rows.groupBy(*DIGEST, "run").agg(first, F.count(F.lit(1)).alias("n"))
    winners = merge_runs(leaves, n_runs, fan_in).select(*DIGEST, "best", F.col("n").alias("group_size"))
    return spread_lookup(rows, winners, DIGEST, "run").select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("group_size").cast("long").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
