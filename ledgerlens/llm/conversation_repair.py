"""Repairs the turn structure of conversations with as few edits as possible.

A turn is a symbol: its role's initial and its fault. What a turn can do to a
conversation is a min-plus matrix over the states of the wanted order (nothing
yet, after a system turn, after a user turn, after an assistant turn), with the
cheapest edits as a rope beside each cost. Re-Pair replaces the most frequent
pairs of symbols by rules until no pair repeats; each rule's matrix is the
product of its two parts, computed once and shared by all conversations.

Long conversations are cut into blocks of turns. Blocks are multiplied apart and
only their matrices meet, so no task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
RULES_FROM = 0x10000  # rules are characters beyond those of the turns' symbols
MOST_RULES = 0x10FFFF - RULES_FROM
BLOCK_TURNS = 1000
ROLES = {"u": "user", "a": "assistant"}
# States: nothing yet, after a system turn, after a user turn, after an assistant turn. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5


class Rope:
    """A text joined from two others, spelt out only when it is read."""

    __slots__ = ("parts", "spelt")

    def __init__(self, *parts: Rope, spelt: str | None = None):
        self.parts, self.spelt = parts, spelt

    def __str__(self) -> str:
        if self.spelt is None:
            found, open_ropes = [], [self]
            while open_ropes:
                rope = open_ropes.pop()
                if rope.spelt is None:
                    open_ropes.extend(reversed(rope.parts))
                else:
                    found.append(rope.spelt)
            self.spelt, self.parts = "".join(found), ()
        return self.spelt


# (state before, state after) -> (cost, edits); missing pairs can't be reached.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope]) -> tuple[int, Rope]:
    """The lower cost, then the least edits by ASCII.

    Equally cheap edits of the same turns never begin with one another, as the
    longer ones would hold more inserts, so the choice holds whatever follows.
    """
    if a is None or b[0] < a[0]:
        return b
    return b if b[0] == a[0] and a[1] is not b[1] and str(b[1]) < str(a[1]) else a


def product(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = {}
    for (i, j), (cost, edits) in a.items():
        for k in range(4):
            if (after := b.get((j, k))) is not None:
                total = cost + after[0]
                if (best := out.get((i, k))) is None or total <= best[0]:
                    out[i, k] = cheaper(best, (total, Rope(edits, after[1])))
    return out


def _inserts() -> Matrix:
    """Up to two inserted turns; more would only come round to the same state again."""
    none = {(i, i): (0, Rope(spelt="")) for i in range(4)}
    one = {(i, j): (COST["I"], Rope(spelt="I")) for (i, r), j in NEXT.items() if r in ROLES}
    return product(none | one, none | one)


INSERTS = _inserts()


def symbol(initial: str, fault: str) -> str:
    """The character of a turn: turns that allow the same edits share one."""
    if fault in (BLANK, DUPLICATE):
        return "D"
    kept = initial if initial in "sua" and initial else "x"
    return kept.upper() if fault == TRUNCATED else kept


def turn_matrix(turn: str) -> Matrix:
    """All that can be done with one turn, inserts before it included."""
    edits: Matrix = {(i, i): (COST["D"], Rope(spelt="D")) for i in range(4)}
    if turn != "D":
        extra = TRUNCATED_COST if turn.isupper() else 0
        for (i, role), j in NEXT.items():
            kind = "K" if role == turn.lower() else "R"
            if kind == "K" or role in ROLES:
                edits[i, j] = cheaper(edits.get((i, j)), (COST[kind] + extra, Rope(spelt=kind)))
    return product(INSERTS, edits)


def grammar(texts: Iterable[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Re-Pair over the distinct texts: each text in rules, and the pair behind each rule.

    A round replaces the most frequent pairs that share no symbol with each other.
    """
    distinct, rules = list(dict.fromkeys(texts)), {}
    joined = "\n".join(distinct)
    while True:
        used: set[str] = set()
        pairs = Counter(a + b for a, b in zip(joined, joined[1:]) if a != "\n" != b)
        for pair, n in pairs.most_common():
            if n < 2 or len(rules) >= MOST_RULES:
                break
            if used.isdisjoint(pair) and joined.count(pair) > 1:  # a run of one symbol has fewer pairs than places
                used.update(pair)
                rules[rule := chr(RULES_FROM + len(rules))] = pair
                joined = joined.replace(pair, rule)
        if not used:
            return dict(zip(distinct, joined.split("\n"))), rules


def text_matrices(texts: Iterable[str]) -> dict[str, Matrix]:
    """The matrix of each distinct text of symbols, by way of the matrices of its rules."""
    shortened, rules = grammar(texts)
    known = {turn: turn_matrix(turn) for turn in "suaxSUAXD"}
    for rule, (left, right) in rules.items():  # a rule is made of earlier ones
        known[rule] = product(known[left], known[right])
    found = {}
    for text, short in shortened.items():
        whole = known[short[0]]
        for part in short[1:]:
            whole = product(whole, known[part])
        found[text] = whole
    return found


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def batches_of(rows: Iterable[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def illegal(initials: str) -> int:
    """Neighbours that never stand side by side in a sound conversation."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


FAULTS = [BLANK, DUPLICATE, TRUNCATED]
BLOCK = "key string, block long, initials string, symbols string, roles array<string>, texts array<string>, blank long, duplicate long, truncated long"
BLOCK_ARROW = pa.schema([("key", pa.string()), ("block", pa.int64()), ("initials", pa.string()), ("symbols", pa.string()),
                         ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), *((f, pa.int64()) for f in FAULTS)])


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as blocks of one conversation each, numbered in order over all tasks."""
    def blocks() -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for key, turns in groupby(batch.to_pylist(), lambda r: r["key"]):
                turns = list(turns)
                for at in range(0, len(turns), BLOCK_TURNS):
                    part = turns[at:at + BLOCK_TURNS]
                    number += 1
                    initials = [r["role"][:1] or " " for r in part]
                    yield {"key": key, "block": number, "initials": "".join(initials), "symbols": "".join(symbol(i, r["fault"]) for i, r in zip(initials, part)),
                           "roles": [r["role"] for r in part], "texts": [r["text"] for r in part],
                           **{f: sum(r["fault"] == f for r in part) for f in FAULTS}}

    return batches_of(blocks(), BLOCK_ARROW, 50)


MOVES = "key string, block long, initials string, moves array<struct<before: int, after: int, cost: long, edits: string>>"


def solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block can do, from one grammar for all blocks of a batch."""
    schema = pa.schema([("key", pa.string()), ("block", pa.int64()), ("initials", pa.string()), ("moves", pa.list_(pa.struct(
        [("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))])
    for batch in batches:
        rows = batch.to_pylist()
        moves = {text: [{"before": i, "after": j, "cost": cost, "edits": str(edits)} for (i, j), (cost, edits) in matrix.items()]
                 for text, matrix in text_matrices(r["symbols"] for r in rows).items()}
        yield from batches_of(({**r, "moves": moves[r["symbols"]]} for r in rows), schema)


CHOICE = "key string, block long, before int, edits string, audit string, cost long, illegal long"
CHOICE_ARROW = pa.schema([("key", pa.string()), ("block", pa.int64()), ("before", pa.int32()), ("edits", pa.string()),
                          ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])


def choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest way through the blocks of each conversation; its last block carries the whole result."""
    def choices() -> Iterator[dict]:
        for key, blocks in groupby(rows_of(batches), lambda r: r["key"]):
            # Per state: cost and edits so far, and the steps that led there as (earlier steps, state before, edits of the block).
            ways = {START: (0, Rope(spelt=""), None)}
            numbers, wrong, last = [], 0, ""
            for block in blocks:
                numbers.append(block["block"])
                wrong, last = wrong + illegal(last + block["initials"]), block["initials"][-1]
                ways = _onward(ways, [(m["before"], m["after"], m["cost"], m["edits"]) for m in block["moves"]])
            closed = _onward(ways, [(i, j, cost, str(edits)) for (i, j), (cost, edits) in INSERTS.items() if j in (START, ASSISTANT)])
            cost, audit, (steps, _, added) = min(closed.values(), key=lambda way: (way[0], str(way[1])))
            for number in reversed(numbers):
                steps, before, edits = steps
                end = number == numbers[-1]
                yield {"key": key, "block": number, "before": before, "edits": edits + added if end else edits,
                       "audit": str(audit) if end else None, "cost": cost if end else None, "illegal": wrong if end else None}

    return batches_of(choices(), CHOICE_ARROW)


def _onward(ways: dict, moves: list[tuple[int, int, int, str]]) -> dict:
    out: dict = {}
    for i, j, cost, edits in moves:
        if i in ways:
            way = (ways[i][0] + cost, Rope(ways[i][1], Rope(spelt=edits)), (ways[i][2], i, edits))
            if j not in out or cheaper(out[j][:2], way[:2])[1] is way[1]:
                out[j] = way
    return out


def edited(roles: list[str], texts: list[str], state: int, edits: str) -> list[str]:
    """The turns left after the edits, as `role:text`; `state` is where the conversation stood before them."""
    lines, at = [], 0
    for edit in edits:
        if edit != "D":
            new = "a" if state == USER else "u"
            initial = roles[at][:1] if edit == "K" else new
            state = NEXT[state, initial]
            lines.append(f"{ROLES[new]}:" if edit == "I" else f"{roles[at] if edit == 'K' else ROLES[new]}:{texts[at]}")
        at += edit != "I"
    return lines


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired text of each block that has any turn left."""
    schema = pa.schema([("key", pa.string()), ("block", pa.int64()), ("repaired", pa.string())])
    return batches_of(({"key": r["key"], "block": r["block"], "repaired": "\n".join(lines)} for r in rows_of(batches)
                       if (lines := edited(r["roles"], r["texts"], r["before"], r["edits"]))), schema, 50)


def hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the repaired blocks of each conversation, joined by line feeds; one block is held at a time."""
    def hashes() -> Iterator[dict]:
        for key, blocks in groupby(rows_of(batches), lambda r: r["key"]):
            sha = hashlib.sha256()
            for i, block in enumerate(blocks):
                sha.update((b"\n" if i else b"") + block["repaired"].encode())
            yield {"key": key, "repaired_sha256": sha.hexdigest()}

    return batches_of(hashes(), pa.schema([("key", pa.string()), ("repaired_sha256", pa.string())]))


def fault_of(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: nothing but white space, said before by the same role, or no end of sentence."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(repeated, DUPLICATE)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and the cheapest edits that give it a sound order.

    `turns` has conv_id, turn, role and text. A sound order is an optional system
    turn and then user and assistant in turns, or nothing at all. Keeping a turn
    costs 0, changing its role to user or assistant 1, deleting it 2, inserting an
    empty turn 5, and a truncated turn that stays 5 more. Blank and repeated turns
    must go. Of equally cheap edits the least by ASCII are taken.

    Returns per conversation: conv_id, gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbours of wrong roles), cost, audit (a
    letter per edit: Keep, Rerole, Delete, Insert) and repaired_sha256 (of the
    repaired `role:text` lines). `conversations` may name ids, in a column
    conv_id, that are to have a row even without turns: zeros and empty texts.

    Turns are taken by number, null first, then by role and text. A null role or
    text counts as one space, a null conv_id as a conversation of its own. Copies
    of a turn are duplicates of its first. An empty table gives an empty result.
    """
    def key(table: DataFrame) -> Column:
        return F.coalesce(F.concat(F.lit("="), table["conv_id"].cast("string")), F.lit("")).alias("key")

    order = ["key", "turn", "role", "text", "row"]
    rows = materialize(turns.select(key(turns), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                    F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row")))
    first = rows.groupBy("key", "role", F.sha2("text", 256)).agg(F.min(F.struct("turn", "row"))["row"].alias("row")).select("row", F.lit(True).alias("first"))
    faulty = rows.join(first, "row", "left").withColumn("fault", fault_of(F.col("text"), F.col("first").isNull()))
    blocks = materialize(faulty.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "role", "text", "fault").mapInArrow(cut_blocks, BLOCK))
    moves = blocks.select("key", "block", "initials", "symbols").mapInArrow(solve_blocks, MOVES)
    choices = materialize(moves.repartition("key").sortWithinPartitions("key", "block").mapInArrow(choose_edits, CHOICE))
    repaired = blocks.select("key", "block", "roles", "texts").join(choices.select("block", "before", "edits"), "block").mapInArrow(
        apply_edits, "key string, block long, repaired string")
    hashes = repaired.repartition("key").sortWithinPartitions("key", "block").mapInArrow(hash_conversations, "key string, repaired_sha256 string")
    gaps = rows.groupBy("key").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    faults = blocks.groupBy("key").agg(*(F.sum(f).alias(f) for f in FAULTS))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.distinct()
    found = ids.select("conv_id", key(ids))
    for table in (gaps, faults, choices.where(F.col("audit").isNotNull()).select("key", "illegal", "cost", "audit"), hashes):
        found = found.join(table, "key", "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *FAULTS, "illegal", "cost")]
    return found.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
