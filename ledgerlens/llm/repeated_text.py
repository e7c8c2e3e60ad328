"""Removes long passages that occur more than once, found in suffix arrays.

Which texts could share a passage is settled first. Every stretch of `length`
bytes has an anchor: the place in it whose next bytes have the smallest hash.
Equal stretches have equal anchors, so a text falls into runs of neighbouring
stretches with one anchor, and only runs of equal anchors need to meet. Runs
that are equal from end to end are alike in all their stretches. What is left,
runs that share an anchor but differ somewhere, is sorted in suffix arrays.

The arrays are sorted in two stages. Suffixes smaller than their successors are
sorted directly; the places of all others follow from their successors in one
scan over the buckets of first bytes. A stretch is repeated where the common
prefix with a neighbour in this order is at least as long as a stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spread import bucket_of, spread_lookup
from ledgerlens.session import materialize

# Bytes hashed at an anchor, as a share of a stretch: longer ones bring fewer chance meetings, but more runs.
ANCHOR_SHARE = 0.375
PLACE_BITS = 24
PART_BYTES = 1 << PLACE_BITS - 1  # a longer text is searched for anchors in overlapping parts
SORTED_AT_ONCE = 1_500_000
# Runs with one anchor that may meet in one suffix array; those of a more common anchor are cut into single stretches.
CROWD = 500
BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Anchors:
    """Finds the runs of stretches with one anchor in a text."""

    def __init__(self, length: int):
        self.length, self.width = length, max(1, int(length * ANCHOR_SHARE))
        self.bytes = np.random.default_rng(12).integers(0, 2**64, 256, np.uint64)
        self.up = self.down = np.empty(0, np.uint64)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """A hash of the `width` bytes from each place on."""
        if len(data) > len(self.up):
            n = max(1 << 16, 2 * len(data))
            self.up, self.down = _powers(int(BASE), n), _powers(pow(int(BASE), -1, 2**64), n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[data] * self.up[:len(data)])])
        found = (sums[self.width:] - sums[:-self.width]) * self.down[:len(data) - self.width + 1]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(32)

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(first stretch, number of stretches, hash at their anchor) of all runs of `text`."""
        for at in range(0, max(len(text) - self.length + 1, 0), PART_BYTES):
            yield from self._runs(np.frombuffer(text, np.uint8)[at:at + PART_BYTES + self.length - 1], at)

    def _runs(self, data: np.ndarray, offset: int) -> Iterator[tuple[int, int, int]]:
        hashes = self.hashes(data)
        places = np.uint64((1 << PLACE_BITS) - 1)
        keyed = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        wide, n = self.length - self.width + 1, len(data) - self.length + 1
        # The least value of each window, from the least of what it covers of two neighbouring blocks.
        blocks = np.concatenate([keyed, np.full(-len(keyed) % wide, 2**64 - 1, np.uint64)]).reshape(-1, wide)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(after[:n], before[wide - 1:wide - 1 + n]) & places).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, n))
        return zip((first + offset).tolist(), count.tolist(), hashes[anchor[first]].view(np.int64).tolist())


def suffix_order(parts: list[bytes], wanted: list[int], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts the first `wanted` suffixes of each part by their first `depth` bytes, in two stages.

    Returns the joined parts (bytes raised by one, a zero after each part), the
    sorted places in it, and for each whether it is one of the wanted.
    """
    joined = b"\0".join(parts) + b"\0"
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = ends - [len(p) + 1 for p in parts]
    text = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    text[ends - 1] = 0
    # A suffix is smaller than its successor if the next different byte is greater. A part's end is smaller than all.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    direct = np.repeat(np.append(text[change[:-1]] < text[change[1:]], True), np.diff(np.concatenate([[-1], change])))
    direct[ends - 1] = True
    # A suffix that is induced needs its successor, so each part goes on to the next one that is sorted directly.
    stops = np.flatnonzero(direct)
    last = stops[np.searchsorted(stops, starts + np.array(wanted) - 1)]
    inside = np.zeros(len(text) + 1, np.int32)
    np.add.at(inside, starts, 1)
    np.add.at(inside, last + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    part_end = np.repeat(ends - 1, ends - starts)
    sorted_first = np.flatnonzero(inside & direct)
    limits = np.minimum(sorted_first + depth, part_end[sorted_first])
    keys = [joined[a:b] for a, b in zip(sorted_first.tolist(), limits.tolist())]
    sorted_first = sorted_first[sorted(range(len(keys)), key=keys.__getitem__)]

    # Buckets by first byte: induced suffixes come first, as they are smaller than those that go up.
    n_induced = np.bincount(text[inside & ~direct], minlength=257)
    n_direct = np.bincount(text[sorted_first], minlength=257)
    bucket = np.concatenate([[0], np.cumsum(n_induced + n_direct)])
    order = np.empty(bucket[-1], np.int64)
    firsts = text[sorted_first]
    direct_at = np.concatenate([[0], np.cumsum(n_direct)])
    order[np.arange(len(firsts)) - direct_at[firsts] + bucket[firsts] + n_induced[firsts]] = sorted_first
    filled = bucket[:-1].copy()
    can_induce = np.concatenate([[False], inside[:-1] & ~direct[:-1]])  # whether the place before is induced from here
    for byte in np.flatnonzero(np.diff(bucket)).tolist():
        fresh = order[bucket[byte]:filled[byte]]
        while len(fresh):  # runs of one byte induce into their own bucket
            fresh = fresh[can_induce[fresh]] - 1
            fresh = fresh[text[fresh] == byte]
            order[filled[byte]:filled[byte] + len(fresh)] = fresh
            filled[byte] += len(fresh)
        here = order[bucket[byte]:bucket[byte + 1]]
        before = here[can_induce[here]] - 1
        before = before[text[before] > byte]
        to = text[before]
        by_byte = np.argsort(to, kind="stable")
        before, to = before[by_byte], to[by_byte]
        count = np.bincount(to, minlength=257)
        order[filled[to] + np.arange(len(to)) - (np.cumsum(count) - count)[to]] = before
        filled += count
    return text, order, order < (starts + np.array(wanted))[np.searchsorted(ends, order, side="right")]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of each sorted suffix with the one before it, counted up to `most`.

    Every suffix has that many bytes. Four are compared at a time, and the last few one by one.
    """
    padded = np.concatenate([text, np.zeros(4, text.dtype)]).view(np.uint16).astype(np.uint64)
    fours = padded[:-3] | padded[1:-2] << np.uint64(16) | padded[2:-1] << np.uint64(32) | padded[3:] << np.uint64(48)
    found, open_pairs = np.zeros(len(order), np.int64), np.arange(1, len(order))
    a, b = order[1:], order[:-1]
    for i in range(0, most - 3, 4):
        equal = fours[a + i] == fours[b + i]
        if not equal.all():
            open_pairs, a, b = open_pairs[equal], a[equal], b[equal]
        found[open_pairs] += 4
    a, b = order[1:], order[:-1]
    for _ in range(3):
        at = found[1:]
        found[1:] += (at < most) & (text[np.minimum(a + at, len(text) - 1)] == text[np.minimum(b + at, len(text) - 1)])
    return found


def repeated_starts(parts: list[bytes], wanted: list[int], length: int) -> list[np.ndarray]:
    """Per part, which of its first `wanted` places start a stretch that starts anywhere else among the wanted."""
    text, order, is_wanted = suffix_order(parts, wanted, length)
    order = order[is_wanted]
    twin = common_prefixes(text, order, length) >= length
    places = np.sort(order[twin | np.append(twin[1:], False)])
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = ends - [len(p) + 1 for p in parts]
    return [places[a:b] - s for a, b, s in zip(np.searchsorted(places, starts), np.searchsorted(places, ends), starts)]


RUN = "doc binary, first int, count int, anchor long, run binary, times int"
RUN_ARROW = pa.schema([("doc", pa.binary()), ("first", pa.int32()), ("count", pa.int32()), ("anchor", pa.int64()), ("run", pa.binary()), ("times", pa.int32())])
RANGE = "doc binary, first int, count int"
RANGE_ARROW = pa.schema([("doc", pa.binary()), ("first", pa.int32()), ("count", pa.int32())])
ROWS_AT_ONCE = 50_000


def text_runs(finder: Anchors, text: bytes) -> list[tuple]:
    """(first, count, anchor, run, times) of the runs of a text; `run` digests all bytes of its stretches.

    A run that comes again in the same text is repeated for certain: its later
    places are given without an anchor, joined where they touch.
    """
    known: dict[bytes, list] = {}
    again: list[list] = []
    for first, count, anchor in finder.runs(text):
        run = xxhash.xxh3_128_digest(text[first:first + count + finder.length - 1])
        if run not in known:
            known[run] = [first, count, anchor, run, 1]
        else:
            known[run][4] = 2
            if again and sum(again[-1][:2]) == first:
                again[-1][1] += count
            else:
                again.append([first, count, None, None, 1])
    return [*known.values(), *again]


def _ranges(doc: bytes, first: int, starts: np.ndarray) -> Iterator[tuple]:
    """Places in a row as (doc, first, count)."""
    edge = np.flatnonzero(np.diff(starts) != 1) + 1
    for part in np.split(starts, edge) if len(starts) else ():
        yield doc, first + int(part[0]), len(part)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


def sort_runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of (anchor, doc, first, count, alone, bytes), sorted, by suffix arrays of whole anchors.

    Only runs that are `alone` are reported: all others are known to be repeated.
    """
    def found(rows: list[dict]) -> pa.RecordBatch:
        starts = repeated_starts([r["bytes"] for r in rows], [r["count"] for r in rows], length)
        return _batch([x for r, s in zip(rows, starts) if r["alone"] for x in _ranges(r["doc"], r["first"], s)], RANGE_ARROW)

    held: list[dict] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if held and size > SORTED_AT_ONCE and row["anchor"] != held[-1]["anchor"]:
                yield found(held)
                held, size = [], 0
            if not held or (row["doc"], row["first"]) != (held[-1]["doc"], held[-1]["first"]):  # rows that repeat an id and a text are one
                held.append(row)
                size += len(row["bytes"])
    if held:
        yield found(held)


def repeated_stretches(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """doc, first, count: all places of `texts` (doc, bytes) where a stretch starts that starts anywhere else too."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, rows = Anchors(length), []
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["bytes"]):
                rows += [(doc.as_py(), *run) for run in text_runs(finder, text.as_py())]
                if len(rows) > ROWS_AT_ONCE:
                    yield _batch(rows, RUN_ARROW)
                    rows = []
        yield _batch(rows, RUN_ARROW)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("doc", pa.binary()), ("first", pa.int32()), ("count", pa.int32()),
                            ("alone", pa.bool_()), ("crowded", pa.bool_()), ("bytes", pa.binary())])
        for batch in batches:
            for doc, text, spots in zip(*(batch[c].to_pylist() for c in ("doc", "bytes", "spots"))):
                yield _batch([(s["anchor"], doc, s["first"], s["count"], s["alone"], s["crowded"], text[s["first"]:s["first"] + s["count"] + length - 1])
                              for s in spots], schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sort_runs(batches, length)

    found = materialize(texts.where(F.octet_length("bytes") >= length).mapInArrow(find, RUN))
    anchored = found.where(F.col("anchor").isNotNull())
    runs = materialize(anchored.groupBy("anchor", "run").agg(F.sum("times").alias("n"), F.min(F.struct("doc", "first", "count")).alias("place")))
    # The many rows of one run or anchor are on the left, where adaptive execution splits them.
    alike = anchored.select("run", "doc", "first", "count").join(runs.where("n > 1").select("run"), "run", "left_semi")
    # Runs with one anchor that differ somewhere: one of each kind is cut out of its text.
    met = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    spots = runs.select("anchor", "n", "place").join(met, "anchor").select(
        "place.doc", F.struct("anchor", "place.first", "place.count", (F.col("n") == 1).alias("alone"), (F.col("kinds") > crowd).alias("crowded")).alias("spot"))
    pieces = materialize(texts.join(spots.groupBy("doc").agg(F.collect_list("spot").alias("spots")), "doc").select("doc", "bytes", "spots").mapInArrow(
        cut, "anchor long, doc binary, first int, count int, alone boolean, crowded boolean, bytes binary"))
    few = (pieces.where("not crowded").select("anchor", "doc", "first", "count", "alone", "bytes")
           .repartition("anchor").sortWithinPartitions("anchor", "doc", "first").mapInArrow(sort, RANGE))
    # Stretches of a crowded anchor meet by their own content instead.
    single = (pieces.where("crowded").dropDuplicates(["anchor", "doc", "first"])
              .select("doc", "first", "alone", "bytes", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("at"))
              .withColumn("stretch", F.substring("bytes", F.col("at") + 1, F.lit(length)))
              .select("doc", (F.col("first") + F.col("at")).alias("first"), "alone", F.xxhash64("stretch").alias("h"),
                      F.xxhash64(F.lit(1), "stretch").alias("h2"), bucket_of("doc", buckets=256).alias("part")))
    many = spread_lookup(single, single.groupBy("h", "h2").count().where("count > 1").select("h", "h2"), ["h", "h2"], "part").where("alone")
    return (alike.select("doc", "first", "count").union(found.where(F.col("anchor").isNull()).select("doc", "first", "count"))
            .union(few).union(many.select("doc", "first", F.lit(1).alias("count"))))


def cut_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Removes every byte covered by a string of `length` bytes that also starts anywhere else in the table.

    Texts are taken as UTF-8 bytes; strings never cross documents, but may
    repeat or overlap within one. All are judged on the table as it is, so no
    copy stays. Returns per row: `id_col`, n_bytes, spans (start and end of the
    removed bytes, in order, none touching another) and kept (the bytes left,
    which may begin or end inside a character).

    A null text counts as empty. Rows may repeat ids or have none; of rows that
    repeat an id and a text, each is a copy of the other. An empty table gives an
    empty result.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # Equal ids and texts give equal results, so this key need not tell them apart.
    key = F.unhex(F.md5(F.concat(F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).cast("binary"), F.lit(b"\0"), text)))
    texts = docs.select(F.col(id_col).alias("id"), key.alias("doc"), text.alias("bytes"))
    found = repeated_stretches(texts.select("doc", "bytes"), length, crowd)
    ranges = found.distinct().groupBy("doc").agg(F.collect_list(F.struct("first", "count")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, spans, kept = [], [], []
            for text, ranges in zip(batch["bytes"], batch["ranges"].to_pylist()):
                text, removed = text.as_py(), []
                for first, end in sorted((r["first"], r["first"] + r["count"] + length - 1) for r in ranges or ()):
                    if removed and first <= removed[-1]["end"]:
                        removed[-1]["end"] = max(end, removed[-1]["end"])
                    else:
                        removed.append({"start": first, "end": end})
                edges = [0, *(x for s in removed for x in (s["start"], s["end"])), len(text)]
                n_bytes.append(len(text))
                spans.append(removed)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_bytes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (texts.join(ranges, "doc", "left").select("id", "bytes", "ranges")
            .mapInArrow(remove, f"id {id_type}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary").withColumnRenamed("id", id_col))
