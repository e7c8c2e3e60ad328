"""Packing: places that fit, whole documents, and sequence counts against an exhaustive search."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.packing import best_fit, dominant_sets, pack_documents, plan_packing


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying all sets beside the longest piece."""
    @cache
    def search(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        best = len(left)

        def extend(room: int, at: int, rest: tuple[int, ...]):
            nonlocal best
            best = min(best, 1 + search(rest))
            for i in range(at, len(rest)):
                if rest[i] <= room:
                    extend(room - rest[i], i, rest[:i] + rest[i + 1:])

        extend(capacity - left[0], 0, left[1:])
        return best

    return search(tuple(sorted(lengths, reverse=True)))


def test_the_reduction_loses_no_optimal_packing():
    rng, fixed = random.Random(5), 0
    for _ in range(400):
        capacity = rng.choice([10, 20, 37])
        lengths = tuple(rng.randint(1 if rng.random() < 0.5 else capacity // 4, capacity) for _ in range(rng.randint(1, 8)))
        left = dict(Counter(lengths))
        sets = dominant_sets(left, capacity)
        assert all(sum(x * n for x, n in content) <= capacity for _, content in sets)
        rest = tuple(x for x, n in left.items() for _ in range(n))
        assert sum(t for t, _ in sets) + fewest(rest, capacity) == fewest(lengths, capacity), (capacity, lengths)
        fixed += bool(sets)
    assert fixed > 200


def test_best_fit_matches_piece_by_piece_best_fit():
    rng = random.Random(6)
    for _ in range(200):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 120))]
        rooms: list[int] = []
        for x in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= x]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 50) - x)
        patterns = best_fit(dict(Counter(lengths)), 50)
        got = [50 - sum(x * n for x, n in content) for times, content in patterns for _ in range(times)]
        assert sorted(got) == sorted(rooms)
        assert sum((Counter({x: n * t for x, n in c}) for t, c in patterns), Counter()) == Counter(lengths)


def test_plan_covers_every_rank_once():
    counts = {7: 5, 3: 9, 2: 1, 10: 2, 1: 30}
    plan = plan_packing(counts, 10)
    used = defaultdict(int)
    for x, n in counts.items():
        rows = plan[plan[:, 0] == x]
        for rank in range(n):
            _, first, each, sequence, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
            used[sequence + (rank - first) // each] += x
            assert offset + (rank - first) % each * x + x <= 10
    assert max(used.values()) <= 10 and sorted(used) == list(range(len(used)))


def check_places(rows, docs, tokenizer_path, capacity):
    plain = Tokenizer.from_file(tokenizer_path)
    expected = []
    for r in docs.collect():
        ids = np.array([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(r["doc_id"], i, a, len(ids[a:a + capacity]), zlib.crc32(ids[a:a + capacity])) for i, a in enumerate(range(0, len(ids), capacity))]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(r["length"] for r in rows)


def test_odd_rows(odd_docs, no_docs, tokenizer_path):
    for capacity in (4096, 50):
        n, total = check_places(pack_documents(odd_docs, tokenizer_path, capacity).collect(), odd_docs, tokenizer_path, capacity)
        assert n <= total / capacity + 2
    assert pack_documents(no_docs, tokenizer_path).collect() == []
