"""What a set of text filters removes in every order they could run in, from wide packed counters.

A document is described by its mask: which filters it fails. In each of the
orders one step removes it, or none does. A mask's outcomes over all steps of
all orders are packed into one big integer, a field per step; adding the
integers of all documents adds all fields at once. A field is 64 bits wide, as
wide as a count of rows, so none can run over into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# The filter that fails repeated texts; it looks at the whole table, the others at one text.
REPEATS = "E"
FIELD_BYTES = 8
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_faults(text: Column, words: Column) -> dict[str, Column]:
    """Per filter on single texts, whether a text fails it.

    A: under 100 words. B: under 80% distinct words. C: over 10% capitals A-Z.
    D: holds a character that is rare in prose but common in code and tables.
    """
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.char_length(text), "D": text.rlike("[#$%&*|]")}


def packed_outcomes(letters: str) -> list[int]:
    """Per mask, an integer with a 1 in the field of every step that removes such a document.

    Bit i of a mask stands for letter i. Fields lie in the order of `permutations`, step by step.
    """
    packed = [0] * (1 << len(letters))
    for i, order in enumerate(permutations(range(len(letters)))):
        for mask in range(1, len(packed)):
            step = next(s for s, f in enumerate(order) if mask >> f & 1)
            packed[mask] |= 1 << 8 * FIELD_BYTES * (i * len(letters) + step)
    return packed


def unpacked(total: int, letters: str) -> np.ndarray:
    """The fields of a sum of packed outcomes: a row per order, a column per step."""
    orders = list(permutations(letters))
    raw = total.to_bytes(FIELD_BYTES * len(letters) * len(orders), "little")
    return np.frombuffer(raw, "<i8").reshape(len(orders), len(letters))


def step_counts(masks: list[tuple[int, bool, bool, int]], letters: str, packed: list[int]) -> dict[str, np.ndarray]:
    """All counts per order and step of one part, given as (mask, good, toxic, documents)."""
    removed, good, toxic = (unpacked(sum(packed[m] * n for m, *of, n in masks if of_kind(of)), letters)
                            for of_kind in (lambda of: True, lambda of: of[0], lambda of: of[1]))
    orders = np.array(list(permutations(range(len(letters)))))
    each = range(len(letters))
    # The first step removes all that fail its filter, the last one those that fail no other.
    fails = np.array([removed[orders[:, 0] == f, 0][0] for f in each])
    alone = np.array([removed[orders[:, -1] == f, -1][0] for f in each])
    anywhere = np.array([removed[orders == f].sum() for f in each])
    return {"kept": sum(n for *_, n in masks) - removed.cumsum(axis=1), "removed": removed, "redundant": fails[orders] - removed,
            "unique_fails": alone[orders], "good_lost": good, "toxic_lost": toxic, "shapley": anywhere[orders]}


def failed_masks(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """part, mask, good, toxic, n: how many documents of each part fail the same filters."""
    id_type = docs.schema[id_col].dataType
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), words.alias("words"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    alone = text_faults(F.col("text"), F.col("words"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(alone.values())), F.lit(0))
    rows = rows.select("id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast(id_type).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = rows.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    # Copies fall together before and after the shuffle; the first of each text is found on the way.
    place = F.struct(F.isnull("id").alias("unnamed"), "id")
    texts = rows.groupBy("digest", *kind).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    first = F.min(F.struct("place", *kind)).alias("first")
    # Every document counts as a repeat, and the first of each text is then moved over.
    per_text = texts.groupBy("digest").agg(first, F.collect_list(F.struct(*kind, "n")).alias("copies"))
    repeat = 1 << len(alone)
    moves = F.array(*(F.struct(F.col("first.part").alias("part"), (F.col("first.mask") + add).alias("mask"), F.col("first.good").alias("good"),
                               F.col("first.toxic").alias("toxic"), F.lit(n).cast("long").alias("n")) for add, n in ((0, 1), (repeat, -1))))
    copies = F.transform("copies", lambda c: F.struct(c["part"].alias("part"), (c["mask"] + repeat).alias("mask"), c["good"].alias("good"),
                                                      c["toxic"].alias("toxic"), c["n"].alias("n")))
    return (per_text.select(F.inline(F.concat(copies, moves)))
            .groupBy(*kind).agg(F.sum("n").alias("n")).where("n > 0"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """How five filters act on each part of a table in each of their 120 orders.

    The filters are those of `text_faults`, and E, which fails a text that a
    smaller id has too, anywhere in the table. `labels` has quality and toxic
    (0 or 1) for some ids.

    Returns a row per part, filter_order and step (1 to 5): kept (documents left
    after it), removed (by it), redundant (fail its filter but went earlier),
    unique_fails (fail no other filter), good_lost and toxic_lost (removed ones of
    quality 1, of toxic 1), shapley (what its filter removes, over all orders).

    A null text counts as empty, a null part as ''. A null id is greater than all
    others and has no label. Of rows that repeat an id and a text, one counts as
    first. A label given twice holds if either row has it. Parts must be few
    enough for a text to occur in all of them. An empty table gives an empty result.
    """
    letters = "ABCD" + REPEATS

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, orders = packed_outcomes(letters), ["".join(o) for o in permutations(letters)]
        for batch in batches:
            for row in batch.to_pylist():
                counts = step_counts([(m["mask"], m["good"], m["toxic"], m["n"]) for m in row["masks"]], letters, packed)
                n = len(orders) * len(letters)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n), pa.array(np.repeat(orders, len(letters))), pa.array(np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders))),
                     *(pa.array(counts[c].ravel().astype(np.int64)) for c in COUNTS)], names=["part", "filter_order", "step", *COUNTS])

    masks = failed_masks(docs, labels, id_col, text_col, part_col)
    # At most 128 rows a part: one per mask and pair of labels.
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("masks"))
    return parts.mapInArrow(audited, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
