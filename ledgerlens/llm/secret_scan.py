"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that finds more of their kind.

The field tags each word as the begin of a secret, inside one, or outside. Its
features are the word's shape, its neighbours' shapes and the kind of text
around it. It is trained on the spans that the patterns find and on private key blocks, and decoded
with the Viterbi algorithm. Most words are so surely outside that no path could
differ; only the stretches between them are decoded, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----", re.S)
KINDS = ("assign", "access", "hex", "tagged")
BEGIN, INSIDE, OUTSIDE = 0, 1, 2
# The bits of a shape that belong together; each value of each group is a feature.
SHAPE_FIELDS = ((0, 4), (4, 3), (7, 2), (9, 1), (10, 1), (11, 1), (12, 1))
SHAPES = 1 << 13
FEATURES = np.hstack([np.eye(1 << bits)[np.arange(SHAPES) >> first & (1 << bits) - 1] for first, bits in SHAPE_FIELDS])
TEXT_KINDS = 8
MAX_CACHED = 500_000


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets that the fixed patterns find, in order."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Shapes(dict):
    """The shape of a word as a number: its length, kinds of characters, changes between them, and marks of names, addresses and paths."""

    def __missing__(self, word: str) -> int:
        core = word.strip("\"'`,;.()[]{}<>|")
        digits = sum(c.isdigit() for c in core)
        kinds = re.sub(r"(.)\1+", r"\1", "".join("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-" for c in core))
        shape = min(len(core), 47) // 4  # 0 to 11, under 16
        shape |= min(len(kinds) // 3, 7) << 4
        shape |= (0 if not digits else 1 if 3 * digits < len(core) else 2 if digits < len(core) else 3) << 7
        shape |= ("=" in word or ":" in word) << 9
        shape |= bool(re.search("pass|secret|token|key|pwd|auth|cred", core, re.I)) << 10
        shape |= (core.isalpha() and core.islower() or core.istitle()) << 11
        shape |= any(c in core for c in "@/\\") << 12
        if len(self) < MAX_CACHED:
            self[word] = shape
        return shape


def text_kind(shapes: np.ndarray) -> int:
    """The kind of text: how many of its words hold digits or signs of assignment."""
    odd = np.count_nonzero(shapes & (3 << 7 | 1 << 9))
    return min(int(odd * 64 / max(len(shapes), 1)).bit_length(), TEXT_KINDS - 1)


class Field:
    """Scores per tag of a word's own and neighbouring shapes and of the kind of text, and of one tag after another."""

    def __init__(self):
        self.own, self.before, self.after = (np.zeros((SHAPES, 3)) for _ in range(3))
        self.text, self.turn = np.zeros((TEXT_KINDS, 3)), np.zeros((3, 3))

    def scores(self, shapes: np.ndarray, kind: int) -> np.ndarray:
        """Words x tags. At the ends of a text a neighbour counts as an empty word."""
        around = np.concatenate([[0], shapes, [0]])
        return self.own[shapes] + self.before[around[:-2]] + self.after[around[2:]] + self.text[kind]

    def learn(self, samples: list[tuple[np.ndarray, int, np.ndarray]], rounds: int = 120, rate: float = 0.5, decay: float = 1e-5) -> None:
        """Fits the weights to (shapes, text kind, tags) by gradient ascent on the conditional likelihood (AdaGrad)."""
        if not samples:
            return
        length = max(len(s) for s, _, _ in samples)
        shapes, tags, real = (np.zeros((len(samples), length + 2), np.int64) for _ in range(3))
        kinds = np.array([k for _, k, _ in samples])
        for i, (s, _, t) in enumerate(samples):
            shapes[i, 1:len(s) + 1], tags[i, 1:len(s) + 1], real[i, 1:len(s) + 1] = s, t, 1
        own, before, after, tags, real = shapes[:, 1:-1], shapes[:, :-2], shapes[:, 2:], tags[:, 1:-1], real[:, 1:-1, None]
        truth = np.eye(3)[tags] * real
        both = (real[:, 1:] * real[:, :-1])[..., None]
        true_turns = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        weights = [np.zeros((FEATURES.shape[1], 3)) for _ in range(3)]
        parts = [*weights, self.text, self.turn]
        seen = [np.full_like(p, 1e-6) for p in parts]
        for _ in range(rounds):
            self.own, self.before, self.after = (FEATURES @ w for w in weights)
            score = self.own.take(own, 0) + self.before.take(before, 0) + self.after.take(after, 0) + self.text[kinds][:, None]
            likely, turn = np.exp(score - np.maximum(np.maximum(score[..., :1], score[..., 1:2]), score[..., 2:])), np.exp(self.turn - self.turn.max())
            # Each place is scaled to sum one: only ratios between tags matter, and nothing underflows.
            forward, backward = np.ones_like(score), np.ones_like(score)
            forward[:, 0] = likely[:, 0] / likely[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                step = np.where(real[:, t], forward[:, t - 1] @ turn * likely[:, t], forward[:, t - 1])
                forward[:, t] = step / step.sum(axis=1, keepdims=True)
            for t in range(length - 2, -1, -1):
                step = np.where(real[:, t + 1], (likely[:, t + 1] * backward[:, t + 1]) @ turn.T, backward[:, t + 1])
                backward[:, t] = step / step.sum(axis=1, keepdims=True)
            chance = forward * backward
            off = truth - chance * (real / (chance @ np.ones((3, 1))))
            left, right = forward[:, :-1], (likely * backward)[:, 1:]
            share = both[..., 0] / (left @ turn * right @ np.ones((3, 1)))
            turns = true_turns - turn * np.einsum("nta,ntb->ab", left * share, right, optimize=True)
            by_shape = [np.stack([np.bincount(place.ravel(), off[..., tag].ravel(), SHAPES) for tag in range(3)], axis=1)
                        for place in (own, before, after)]
            steps = [*(FEATURES.T @ s for s in by_shape), np.zeros_like(self.text), turns]
            np.add.at(steps[3], kinds, off.sum(axis=1))
            for part, step, so_far in zip(parts, steps, seen):
                step -= decay * part * len(samples)
                so_far += step**2
                part += rate * step / np.sqrt(so_far)
        self.own, self.before, self.after = (FEATURES @ w for w in weights)

    def best_tags(self, scores: np.ndarray, first: int, last: int) -> list[int]:
        """Viterbi over words `first` to `last`; the words around them are outside, or the text ends."""
        best = scores[first] + (self.turn[OUTSIDE] if first else 0)
        back = []
        for t in range(first + 1, last + 1):
            ways = best[:, None] + self.turn
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + scores[t]
        tags = [int((best + (self.turn[:, OUTSIDE] if last + 1 < len(scores) else 0)).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def tag(self, shapes: np.ndarray, kind: int) -> list[tuple[int, int]]:
        """First and last word of each secret on the best path."""
        scores = self.scores(shapes, kind)
        # Making a word outside changes two transitions at most; beyond that gain, it is outside on the best path.
        unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :2].max(axis=1, initial=-np.inf) <= 2 * np.ptp(self.turn))
        found, open_at = [], None
        for part in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else []:
            for at, tag in enumerate(self.best_tags(scores, int(part[0]), int(part[-1])), int(part[0])):
                if tag == BEGIN or tag == INSIDE and open_at is None:
                    found.append([at, at])
                    open_at = at
                elif tag == INSIDE:
                    found[-1][1] = at
                else:
                    open_at = None
            open_at = None
        return [(a, b) for a, b in found]


def words_of(text: str) -> list[str]:
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def training_samples(text: str, shapes: Shapes, around: int = 12, stretches: int = 30, odd_words: int = 10) -> list[tuple[np.ndarray, int, np.ndarray]]:
    """Stretches of `around` words on both sides of known secrets, of other words with digits, and of the middle, with their tags.

    A text gives at most `stretches`, of which `odd_words` are around other words with digits.
    """
    words = words_of(text)
    found = np.fromiter(map(shapes.__getitem__, words), np.int64, len(words))
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    tags, centres = np.full(len(words), OUTSIDE), [len(words) // 2]
    for block in KEY_BLOCK.finditer(text):
        a, b = np.searchsorted(starts, [block.start(), block.end() - 1], "right") - 1
        tags[a], tags[a + 1:b + 1] = BEGIN, INSIDE
        centres += [int(a), int(b)]
    for start, end, _ in pattern_spans(text):
        a, b = np.searchsorted(starts, [start, end - 1], "right") - 1
        # Only the word with the value is a secret; its name and the sign before it are context.
        if tags[b] == OUTSIDE:
            tags[b] = BEGIN
        centres.append(int(b))
    odd = (found & 3 << 7 > 0) & (tags == OUTSIDE)
    # Odd words beside the name of a secret may be secrets that no pattern knows: they are no counterexamples.
    named = np.convolve(found & 1 << 10 > 0, [1, 1, 1])[:len(found)] > 0
    centres += np.flatnonzero(odd & ~named)[:odd_words].tolist()
    kind = text_kind(found)
    parts = [slice(max(0, c - around), c + around) for c in centres[:stretches]]
    return [(found[p], kind, tags[p]) for p in parts if not (odd & named)[p].any()]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_docs: int = 3000,
                 train_stretches: int = 12_000, stretches: int = 30, odd_words: int = 10) -> DataFrame:
    """All secrets in every whole text.

    Returns per row: `id_col` and `spans`, an array of (start, end, kind) by
    start, in code points with the end exclusive. Kinds are assign (a named
    value), access (a cloud access key), hex (a long hexadecimal number) and
    tagged: a word, or several in a row such as a key block, that only the field
    finds. Words that another kind covers are left out of it.

    The field is trained on about `train_docs` texts, picked by a hash of the
    text: half of them hold a name or sign of a secret, if there are so many.
    Each gives at most `stretches` stretches of words, `odd_words` of them
    around words with digits that are no secrets, and all give at most
    `train_stretches`. These bounds hold for training alone: every whole text is searched.
    A null text counts as empty. Rows that repeat are alike.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    likely = F.col("text").rlike("AKIA[A-Z0-9]{16}|PRIVATE KEY-----|(?:password|passwd|secret|token|api_?key)[\"']? *[:=]")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))

    def samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in batches:
            for draw, text in zip(batch.column(0), batch.column(1)):
                found = training_samples(text.as_py(), shapes, stretches=stretches, odd_words=odd_words)
                yield pa.RecordBatch.from_arrays([pa.array([draw.as_py()] * len(found), pa.int64()), pa.array([s.tolist() for s, _, _ in found], pa.list_(pa.int64())),
                                                  pa.array([k for _, k, _ in found], pa.int32()), pa.array([t.tolist() for _, _, t in found], pa.list_(pa.int64()))],
                                                 names=["draw", "shapes", "kind", "tags"])

    total = max(docs.count(), 1)
    picked = rows.where("text is not null").select(draw.alias("draw"), "text").where(
        (F.col("draw") < int(min(1.0, train_docs / 2 / total) * 1_000_000))
        | (F.col("draw") < int(min(1.0, 25 * train_docs / total) * 1_000_000)) & likely)
    drawn = picked.mapInArrow(samples, "draw long, shapes array<long>, kind int, tags array<long>")
    field = Field()
    field.learn([(np.array(r["shapes"]), r["kind"], np.array(r["tags"])) for r in drawn.orderBy("draw", "shapes", "tags").limit(train_stretches).collect()])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

        def spans(text: str) -> list[dict]:
            words = words_of(text)
            found = pattern_spans(text)
            own = np.fromiter(map(shapes.__getitem__, words), np.int64, len(words))
            tagged = field.tag(own, text_kind(own))
            if tagged:
                starts = np.cumsum([0, *(len(w) + 1 for w in words)])
                covered = np.zeros(len(words), bool)
                for start, end, _ in found:
                    a, b = np.searchsorted(starts, [start, end - 1], "right") - 1
                    covered[a:b + 1] = True
                for a, b in tagged:
                    free = np.flatnonzero(~covered[a:b + 1]) + a
                    for run in np.split(free, np.flatnonzero(np.diff(free) > 1) + 1):
                        if len(run) and starts[run[0]] < starts[run[-1] + 1] - 1:
                            found.append((int(starts[run[0]]), int(starts[run[-1] + 1]) - 1, "tagged"))
            return [{"start": s, "end": e, "kind": k} for s, e, k in sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))]

        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([spans(t.as_py() or "") for t in batch.column(1)], kind)], names=["id", "spans"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {id_type}, spans array<struct<start: long, end: long, kind: string>>").withColumnRenamed("id", id_col)


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
