"""Quality selection by importance resampling (after DSIR, Xie et al., 2023).

Two generative models over hashed n-grams, one of the target documents and one
of all raw text, give each document a log importance weight: how much likelier
the target model makes it. Documents are then drawn without replacement by
those weights, with the Gumbel top-k trick.

An n-gram is a word or a pair of neighbouring word shapes, and counts once per
document, so repeated text doesn't drown the rest. N-grams whose two rates
differ no more than chance allows say nothing about a document and weigh zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import fsum
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spread import sample_rows
from ledgerlens.session import materialize

NGRAM_BITS = 40
MAX_COUNTED = 500_000

_ASCII_KINDS = str.maketrans(ascii_lowercase + ascii_uppercase + digits, "a" * 26 + "A" * 26 + "0" * 10)
_SMALL_FIRST, _CAPITALS, _DIGITS = re.compile("a[aA]+"), re.compile("AA+"), re.compile("00+")


class _Shapes(dict):
    """The shape of a word: each run of small letters becomes a, capitals A, digits 0; other characters stay."""

    def __missing__(self, word: str) -> str:
        if len(self) > MAX_COUNTED:
            self.clear()
        self[word] = shape = shape_of(word)
        return shape


def shape_of(word: str) -> str:
    # The first two cases only save time: the last gives the same shapes.
    if word.isalpha():
        return "A" if word.isupper() else "Aa" if word[0].isupper() else "a"
    if word.isascii():
        return _DIGITS.sub("0", _CAPITALS.sub("A", _SMALL_FIRST.sub("a", word.translate(_ASCII_KINDS))))
    shape = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "Aa" if m[0][0].isupper() else "a", word)
    return re.sub(r"\d+", "0", shape)


def ngrams(text: str | None, shapes: _Shapes) -> set:
    """The distinct words and pairs of shapes of a text; the shape of a repeated word is '='."""
    words = (text or "").split()
    found = ["=" if a == b else shapes[b] for a, b in zip(["", *words], words)]
    return {*words, *zip(found, found[1:])}


def hashed(ngram: str | tuple[str, str]) -> int:
    text = ngram if isinstance(ngram, str) else " ".join(ngram)
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> (64 - NGRAM_BITS)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Per hashed n-gram, the documents that hold it: `raw` of all rows, `target` of those with column target true."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target, shapes = Counter(), Counter(), _Shapes()

        def counts() -> pa.RecordBatch:
            out = pa.array([hashed(g) for g in raw], pa.int64()), pa.array(raw.values(), pa.int64()), pa.array([target[g] for g in raw], pa.int64())
            raw.clear()
            target.clear()
            return pa.RecordBatch.from_arrays(list(out), names=["ngram", "raw", "target"])

        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("target")):
                found = ngrams(text.as_py(), shapes)
                raw.update(found)
                if wanted.as_py():
                    target.update(found)
                if len(raw) > MAX_COUNTED:
                    yield counts()
        yield counts()

    return (docs.select("text", "target").mapInArrow(counted, "ngram long, raw long, target long")
            .groupBy("ngram").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def ngram_weights(counts: DataFrame, deviations: float = 4.0, least: float = 0.7) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams, ascending, where the rates truly differ, and log(target rate / raw rate) of each.

    An n-gram counts if its target documents are over `deviations` standard
    deviations off the number that the raw rate makes likely, and the ratio's
    logarithm is `least` or more. With 4 deviations either number is over 6, so
    there is at most one such n-gram per three that the target documents hold,
    and the model's size depends on them, not on the corpus.
    """
    total = counts.agg(F.sum("raw"), F.sum("target")).first()
    if not total[0] or not total[1]:
        return np.empty(0, np.int64), np.empty(0)
    expected = F.col("raw") * F.lit(total[1] / total[0])
    rated = counts.select("ngram", F.log((F.col("target") + 1) / (expected + 1)).alias("weight"),
                          F.abs(2 * (F.sqrt(F.col("target") + 0.4) - F.sqrt(expected + 0.4))).alias("off"))
    sure = rated.where((F.col("off") >= deviations) & (F.abs("weight") >= least))
    found = sure.select("ngram", "weight").toArrow()
    order = np.argsort(found["ngram"].to_numpy())
    return found["ngram"].to_numpy()[order], found["weight"].to_numpy()[order]


def importance(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Adds `log_weight`, the log importance weight of the column text, and drops that column."""
    rest = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, known = _Shapes(), {}
        ngram, weight = (np.append(column, 0) for column in shared.value)  # the last place is that of greater n-grams
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                found = ngrams(text.as_py(), shapes)
                if new := [*found.difference(known)]:
                    ids = np.fromiter(map(hashed, new), np.int64, len(new))
                    at = np.searchsorted(ngram[:-1], ids)
                    known.update(zip(new, np.where(ngram[at] == ids, weight[at], 0.0).tolist()))
                scores.append(fsum(known[g] for g in found))
                if len(known) > MAX_COUNTED:
                    known.clear()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(scores, pa.float64())], names=[*rest, "log_weight"])

    kept = docs.select(*rest, "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(scored, f"{schema}, log_weight double")


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on documents are taken: the one that parts good and other labelled documents best."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    lost, caught = np.cumsum(good) / good.sum(), np.cumsum(~good) / (~good).sum()
    ends = np.flatnonzero(np.append(weights[1:] != weights[:-1], True))
    gain = (caught - lost)[ends]
    best = int(np.argmax(gain))
    if gain[best] <= 0 or ends[best] + 1 == len(weights):
        return -np.inf
    return float(weights[ends[best] + 1])


def select_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_labels: int = 50_000, temperature: float = 1.0, seed: int = 7, row_col: str | None = None) -> DataFrame:
    """Draws the documents that resemble the target: those labelled quality 1 and not toxic.

    Returns per row: `id_col`, `row_col` if given (a key that tells rows with equal ids apart), log_weight, sample_key (log weight over
    `temperature`, plus Gumbel noise from a hash of id and `seed`) and kept. As
    many documents are kept, by greatest key, as have a weight above the cut
    that parts the labelled documents best. At temperature 1 that is a draw
    without replacement by importance weight; a lower one prefers the heavier
    documents more surely, until it is a plain cut.

    The target model and the cut use at most `sample_labels` labelled rows,
    picked by a hash of their id; the raw model counts every document. A null
    text counts as empty and has weight zero. Rows that repeat an id and a text
    stand or fall together. Labels that are null, or of unknown documents, are
    ignored. Without both kinds of label every document is kept.
    """
    usable = labels.select(F.col("doc_id").alias("label_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("target"))
    chosen = sample_rows(usable.where("label_id is not null and target is not null"), sample_labels, "label_id")
    known = docs.sparkSession.createDataFrame(chosen, "label_id long, target boolean").groupBy("label_id").agg(F.min("target").alias("target"))
    key = [F.col(row_col).alias("row")] if row_col else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *key)
    rows = rows.join(F.broadcast(known), F.col("id") == F.col("label_id"), "left").drop("label_id")

    weights = ngram_weights(materialize(ngram_counts(rows)))
    noise = -F.log(-F.log((F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**40)) + 0.5) / float(2**40)))
    scored = materialize(importance(rows, weights).withColumn("sample_key", F.col("log_weight") / temperature + noise))

    labelled = scored.where("target is not null").select("log_weight", "target").collect()  # at most `sample_labels` ids
    cut = best_cut(np.array([r[0] for r in labelled]), np.array([r[1] for r in labelled], bool))
    wanted = scored.where(F.col("log_weight") >= cut).count()
    return scored.select(F.col("id").alias(id_col), *([F.col("row").alias(row_col)] if row_col else []), "log_weight", "sample_key",
                         (F.col("sample_key") >= kth_greatest(scored, "sample_key", wanted)).alias("kept"))


def kth_greatest(rows: DataFrame, column: str, k: int, at_once: int = 100_000) -> float:
    """The k-th greatest value of a column of doubles, exactly.

    Counts per equal-width slice narrow the range until few enough values are
    left to fetch, so nothing is sorted and no task or driver holds the column.
    """
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not n:
        return float("inf")
    if k >= n:
        return low
    while n > at_once and low < high:
        width = (high - low) / 1000
        inside = rows.where(F.col(column).between(low, high))
        slice_of = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        slices = inside.groupBy(slice_of.alias("slice")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for r in sorted(slices.collect(), key=lambda r: -r["slice"]):
            if k <= r["n"]:
                low, high, n = r["low"], r["high"], r["n"]
                break
            k -= r["n"]
    if low == high:
        return low
    return rows.where(F.col(column).between(low, high)).select(column).orderBy(F.desc(column)).limit(k).collect()[-1][0]
