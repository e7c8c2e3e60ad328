"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from ledgerlens.llm import conversation_repair as repair

SPACE = "\x20\t\n\x0b\x0c\r"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "sound" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Best (cost, edits, lines) over all edits, by going through every turn in every state."""
    ways = {"": (0, "", [])}  # the roles so far, cut to what matters: '', 's', 'u' or 'a'
    follow = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def insert(ways):
        for _ in range(3):
            new = dict(ways)
            for state, (cost, edits, lines) in ways.items():
                for role in "ua":
                    if (state, role) in follow:
                        name = {"u": "user:", "a": "assistant:"}[role]
                        new[role] = min(new.get(role, (10**9,)), (cost + 5, edits + "I", [*lines, name]))
            ways = new
        return ways

    for (role, text), fault in zip(turns, faults(turns)):
        new = {}
        for state, (cost, edits, lines) in insert(ways).items():
            options = [(state, 2, "D", None)]
            if fault in ("sound", "truncated"):
                extra = 5 * (fault == "truncated")
                options += [(role[0], extra, "K", role)] + [(r[0], 1 + extra, "R", r) for r in ("user", "assistant") if r != role]
            for after, more, edit, name in options:
                if edit == "D" or (state, after) in follow:
                    way = (cost + more, edits + edit, lines if name is None else [*lines, f"{name}:{text}"])
                    new[after] = min(new.get(after, (10**9,)), way)
        ways = new
    return min(way for state, way in insert(ways).items() if state in ("", "a"))


def made_up_turns(conv: int) -> list[tuple]:
    """Turns invented for the test, many of them faulty, with gaps, null numbers and repeated rows."""
    rng, rows = random.Random(conv), []
    for turn in range(rng.randint(1, 14)):
        text = rng.choice(["Yes.", "No", " ", "", "Why? ", "One two", None, "Go!\n", "Well.", f"Line {turn}."])
        role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
        rows += [(conv, rng.choice([turn, turn, turn, turn + 1, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def expected(rows: list[tuple]) -> tuple:
    numbers = {r[1] for r in rows} - {None}
    turns = [(r[2], r[3]) for r in sorted(((r[0], r[1], r[2] or " ", " " if r[3] is None else r[3]) for r in rows), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))]
    found = faults(turns)
    cost, edits, lines = cheapest(turns)
    wrong = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (rows[0][0], max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            wrong, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("batch", [10_000, 3])
def test_equals_a_search_over_all_edits(spark, batch):
    """Blocks end with the batches that tasks read, so small ones cut conversations into many blocks."""
    rows = [r for conv in range(300) for r in made_up_turns(conv)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        result = {tuple(r) for r in repair.repair_conversations(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == {expected(list(turns)) for _, turns in groupby(rows, lambda r: r[0])}


def test_rules_give_the_matrix_of_the_plain_product():
    rng = random.Random(5)
    texts = ["".join(rng.choice("suaxUAD") for _ in range(rng.randint(1, 40))) for _ in range(60)] + ["u" * 33, "D" * 9]
    short, rules = repair.grammar(texts)
    assert rules and sum(map(len, short.values())) < sum(map(len, texts)) / 2
    for text, matrix in repair.text_matrices(texts).items():
        plain = repair.turn_matrix(text[0])
        for turn in text[1:]:
            plain = repair.product(plain, repair.turn_matrix(turn))
        assert {k: (c, str(e)) for k, (c, e) in matrix.items()} == {k: (c, str(e)) for k, (c, e) in plain.items()}


def test_conversations_without_turns_and_null_ids(spark):
    schema = "conv_id long, turn long, role string, text string, key string, block string"
    turns = spark.createDataFrame([(None, 1, "user", "Hi.", "x", "x"), (None, 2, "assistant", "Hello.", "x", "x")], schema)
    ids = spark.createDataFrame([(7,), (None,)], "conv_id long")
    nothing = hashlib.sha256(b"").hexdigest()
    rows = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_conversations(turns, ids).collect()}
    assert rows[7] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert rows[None] == (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest())
    assert repair.repair_conversations(turns.limit(0)).count() == 0
