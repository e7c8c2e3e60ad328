"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard follows from the key and the number of shards alone, without a
table of shards. One more shard takes its share of keys from all others and
moves no other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spread import gapless_rank
from ledgerlens.session import materialize

# The multiplier of the generator that the method prescribes: state * MULTIPLIER + 1, modulo 2^64.
MULTIPLIER = 2862933555777941757
MASK = 0xFFFFFFFF
# A key jumps ln(shards) times on average; beyond this many jumps a second loop goes on to the end.
USUAL_JUMPS = 64


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """The generator's next state in two 32-bit halves; no product here exceeds a signed 64-bit integer."""
    top, mid, bottom = MULTIPLIER >> 32, (MULTIPLIER >> 16) & 0xFFFF, MULTIPLIER & 0xFFFF

    def times_low_half(x: Column) -> Column:
        return x * bottom + F.shiftleft((x * mid).bitwiseAND(F.lit(0xFFFF)), 16)

    total = times_low_half(low) + 1
    carry = F.shiftright(total, 32) + F.shiftright(low * mid, 16)
    new_high = carry + (low * top).bitwiseAND(F.lit(MASK)) + times_low_half(high)
    return new_high.bitwiseAND(F.lit(MASK)), total.bitwiseAND(F.lit(MASK))


def _jumps(start: Column, shards: int, most: int) -> Column:
    """Follows at most `most` jumps; field `at` is the shard reached, `to` the target of the next jump."""
    def jump(s: Column, _: Column) -> Column:
        high, low = _next_state(s["high"], s["low"])
        to = F.floor((s["to"] + 1) * (F.lit(2.0**31) / (F.shiftright(high, 1) + 1))).cast("long")
        moved = F.struct(high.alias("high"), low.alias("low"), s["to"].alias("at"), to.alias("to"))
        return F.when(s["to"] < shards, moved).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """Struct of `shard` (0 to `shards` - 1) and `grown` (the shard once there is one more) for a 64-bit key.

    A null key is taken as 0.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    zero = F.lit(0).cast("long")
    start = F.struct(F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(F.lit(MASK)).alias("low"),
                     zero.alias("at"), zero.alias("to"))
    end = _jumps(start, shards, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        end = F.when(end["to"] >= shards, end).otherwise(_jumps(end, shards, shards - USUAL_JUMPS))
    return F.struct(end["at"].cast("int").alias("shard"),
                    F.when(end["to"] == shards, F.lit(shards)).otherwise(end["at"]).cast("int").alias("grown"))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    buckets: int = 1024) -> DataFrame:
    """Puts every document into a shard by its id.

    Returns `id_col`, size (UTF-8 bytes of the text plus 1), text_crc32, law
    ('key'), shard, slot (place within the shard, from 0 without gaps) and
    grown_shard (the shard if there were one more).

    Ids of any type are hashed first. Rows that repeat an id go to one shard,
    each with its own slot; a null id is an id like any other. A null text
    counts as empty. An empty table gives an empty result.
    """
    digests = materialize(docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        jump_shard(F.xxhash64(id_col), shards).alias("to"),
    ).select("id", "size", "text_crc32", F.lit("key").alias("law"), "to.shard", F.col("to.grown").alias("grown_shard")))
    placed = gapless_rank(digests, ["shard"], ["id", "size", "text_crc32"], "slot", buckets)
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "law", "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")
