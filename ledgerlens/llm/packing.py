"""Packs tokenized documents into as few fixed-length sequences as it can.

Only the number of pieces of each length decides a packing, so the plan is
made over at most `capacity` counts, whatever the number of documents: first
the Martello-Toth reduction fixes sets of lengths that no other set can beat,
then best fit, longest first, packs the rest. Every document then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spread import gapless_rank
from ledgerlens.llm.tokens import shared_encoder
from ledgerlens.session import materialize

# A pattern: how many sequences share it, and their content as (length, pieces of it) in order.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def _fix(counts: dict[int, int], lengths: list[int], group: list[int]) -> Pattern:
    """Takes as many copies of `group` out of `counts` as it holds; the copies fill sequences of their own."""
    content = tuple((x, group.count(x)) for x in sorted(set(group), reverse=True))
    times = min(counts[x] // n for x, n in content)
    for x, n in content:
        counts[x] -= n * times
        if not counts[x]:
            del counts[x]
            lengths.pop(bisect_left(lengths, x))
    return times, content


def dominant_sets(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Martello-Toth reduction: takes sets out of `counts` that some optimal packing contains.

    For a length x, longest first, with room r beside it and y the longest piece that fits there:
    - nothing fits: x stays alone;
    - y fills r, or no two pieces fit into r: {x, y} dominates;
    - at most two pieces fit, and y is as long as any two that do: {x, y} dominates;
    - at most two fit, z is the longest that fits beside x and y, and no two pieces longer
      than z fit into r: {x, y, z} dominates.
    A set dominates when every other set with x splits into parts that its
    members can stand in for, so fixing it loses no optimal packing.
    """
    fixed, lengths = [], sorted(counts)

    def largest(room: int, without: list[int]) -> int | None:
        """The longest piece of at most `room` besides those in `without`."""
        at = bisect_left(lengths, room + 1) - 1
        while at >= 0 and counts[lengths[at]] <= without.count(lengths[at]):
            at -= 1
        return lengths[at] if at >= 0 else None

    def smallest(n: int, without: list[int], over: int = 0) -> int:
        """The total of the `n` shortest pieces longer than `over`, besides those in `without`; too much to fit if fewer."""
        total = 0
        for x in lengths[bisect_left(lengths, over + 1):]:
            take = min(n, counts[x] - without.count(x))
            total, n = total + take * x, n - take
            if not n:
                return total
        return capacity + 1

    def longest_pair(room: int, x: int) -> int:
        """The greatest total of two pieces besides x that is at most `room`."""
        pairs = ((a, largest(room - a, [x, a])) for a in lengths[:bisect_left(lengths, room)] if counts[a] > (a == x))
        return max((a + b for a, b in pairs if b), default=0)

    for x in sorted(counts, reverse=True):
        while counts.get(x):
            room = capacity - x
            y = largest(room, [x])
            if y is None:
                group = [x]
            elif y == room or smallest(2, [x]) > room:
                group = [x, y]
            elif smallest(3, [x]) <= room:
                break
            elif y >= longest_pair(room, x):
                group = [x, y]
            elif (z := largest(room - y, [x, y])) and smallest(2, [x], over=z) > room:
                group = [x, y, z]
            else:
                break
            fixed.append(_fix(counts, lengths, group))
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Packs the pieces longest first, each into the fullest sequence with room for it.

    Sequences with equal content are handled as one class. A length splits at
    most one class and opens at most two, so there are never more than
    4 * `capacity` of them, each with under sqrt(2 * `capacity`) lengths.
    """
    classes: list[tuple[int, int, int, tuple]] = []  # (room, serial, sequences, content), least room first
    serial = 0

    def put(room: int, times: int, content: tuple) -> None:
        nonlocal serial
        if times:
            serial += 1
            insort(classes, (room, serial, times, content))

    for x in sorted(counts, reverse=True):
        left = counts[x]
        while left:
            at = bisect_left(classes, (x,))
            room, _, times, content = classes.pop(at) if at < len(classes) else (capacity, 0, -(-left // (capacity // x)), ())
            each = room // x
            full, rest = (times, 0) if left >= each * times else divmod(left, each)
            put(room - each * x, full, (*content, (x, each)))
            put(room - rest * x, int(rest > 0), (*content, (x, rest)))
            if content:
                put(room, times - full - (rest > 0), content)
            left -= full * each + rest
    return [(times, content) for _, _, times, content in classes]


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, pieces a sequence, first sequence, offset).

    Sorted by length and first rank: a piece belongs to the last row at or before its own (length, rank).
    """
    left = dict(counts)
    rows, rank, sequence = [], dict.fromkeys(counts, 0), 0
    for times, content in dominant_sets(left, capacity) + best_fit(left, capacity):
        offset = 0
        for x, n in content:
            rows.append((x, rank[x], n, sequence, offset))
            rank[x] += n * times
            offset += n * x
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token counts of every whole text, cut only beyond `capacity`: doc_id, piece, start, length, ids_crc32."""
    kind = pa.schema([("row", pa.int32()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            found = []
            for row, ids in enumerate(encoder.encode(t.as_py() for t in batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                found += [(row, i, a, min(capacity, len(ids) - a), zlib.crc32(ids[a:a + capacity]))
                          for i, a in enumerate(range(0, len(ids), capacity))]
            out = [pa.array(c, f.type) for c, f in zip(zip(*found), kind)] if found else [pa.array([], f.type) for f in kind]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(out[0]), *out[1:]], names=["doc_id", *kind.names[1:]])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length int, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", buckets: int = 64) -> DataFrame:
    """Packs all documents into sequences of at most `capacity` tokens.

    A document is its token ids and `end_id`; only one longer than `capacity`
    is cut. Returns per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.

    A null text counts as empty and takes one token. Rows that repeat an id
    are packed one by one, null ids too. An empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = plan_packing(counts, capacity)
    keys = plan[:, 0] << 40 | plan[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("rank").to_numpy()
            _, first, each, sequence, offset = plan[np.searchsorted(keys, length << 40 | rank, "right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = gapless_rank(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank", buckets)
    ranked = ranked.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", F.col("rank").cast("long"))
    id_type = ranked.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long").withColumnRenamed("doc_id", id_col)
