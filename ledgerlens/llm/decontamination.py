"""Benchmark passages in a corpus, found by latent semantic retrieval and then checked word by word.

Passages of the corpus and benchmark items become TF-IDF vectors over the
benchmark's words. A randomised singular value decomposition, computed where
the passages are, turns them into short latent vectors, in which a reworded
passage stays close to its source. Passages with a high cosine to an item, or
with much of its weight, are candidates; one is a leak if it holds most of the
item's words in order and the item's answer too.

A leak therefore holds at least one of a few rare words of its item. An index of
these words leads from a text to the items it may hold, and cosines are computed
for those alone. This misses no leak, and the work doesn't grow with passages
times items.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Passages have this many words; each starts half a passage after the last.
PASSAGE = 32
# A block size that no text reaches.
WHOLE = 2**31 - 1
# A passage with this share of an item's weight is a candidate, however heavy the words beside it are.
HELD_WEIGHT = 0.5
# So many blocks of words are summed at once: their few distinct words make one small, fast matrix product.
BLOCKS_AT_ONCE = 256
# About so many pairs of passage and item are compared at once.
PAIRS_AT_ONCE = 50_000

_PUNCTUATION = re.compile(r"[^\w\s]+")


def plain_words(text: str | None) -> list[str]:
    """The words between spaces, without case and punctuation."""
    return _PUNCTUATION.sub("", text or "").lower().split()


def distinct_words(texts: DataFrame) -> DataFrame:
    """The column `word`: each plain word of the column `text` once."""
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array({w for text in batch.column(0) for w in plain_words(text.as_py())}, pa.string())], names=["word"])

    return texts.select("text").mapInArrow(found, "word string").distinct()


def numbered_words(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """The column `id` and `terms`: all words of the column `text` as numbers, -1 for those the vocabulary lacks."""
    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (plain_words(text.as_py()) for text in batch.column("text"))
            found = [np.fromiter(map(vocabulary.get, one, repeat(-1)), np.int32, len(one)) for one in words]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "terms"])

    return docs.select("id", "text").mapInArrow(numbered, f"id {docs.schema['id'].dataType.simpleString()}, terms array<int>")


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of lists in one array, and where each list starts, with the end of the last."""
    starts = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), starts - starts[0]


def term_counts(numbered: DataFrame, n_terms: int) -> tuple[np.ndarray, np.ndarray, int]:
    """In how many texts each term occurs, how often in all, and the number of texts."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, uses, n = np.zeros(n_terms + 1, np.int64), np.zeros(n_terms + 1, np.int64), 0
        for batch in batches:
            terms, starts = flat(batch.column(0))
            for a, b in zip(starts, starts[1:]):
                texts[np.unique(terms[a:b])] += 1
            uses += np.bincount(terms % (n_terms + 1), minlength=n_terms + 1)
            n += batch.num_rows
        texts[-1] = n  # the last place is that of -1, the unknown words
        at = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(texts[at]), pa.array(uses[at])], names=["term", "texts", "uses"])

    counts = numbered.select("terms").mapInArrow(counted, "term long, texts long, uses long").groupBy("term").agg(F.sum("texts"), F.sum("uses"))
    found = np.zeros((2, n_terms + 1), np.int64)
    for term, texts, uses in counts.collect():  # one row per term of the benchmark
        found[:, term] = texts, uses
    return found[0, :-1], found[1, :-1], int(found[0, -1])


def counts_by(block: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of blocks 0 to n - 1, and how often each block has each of them (blocks x terms)."""
    used, at = np.unique(terms, return_inverse=True)
    return used, np.bincount(block * len(used) + at, minlength=n * len(used)).reshape(n, len(used)).astype(np.float32)


class Blocks:
    """The texts of a batch cut into blocks of `size` words; a block never spans two texts."""

    def __init__(self, terms: np.ndarray, starts: np.ndarray, size: int, weighted: np.ndarray):
        lengths = np.diff(starts)
        self.size, counts = size, -(-lengths // size)
        self.first = np.append(0, np.cumsum(counts))
        self.row = np.repeat(np.arange(len(lengths)), counts)
        used = np.flatnonzero(weighted[terms])  # -1, the unknown words, is the last place
        row = np.searchsorted(starts, used, "right") - 1
        self.terms, self.block = terms[used], self.first[row] + (used - starts[row]) // size

    def slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The blocks (from 0) and terms of the weighted words, `BLOCKS_AT_ONCE` blocks at a time."""
        for a in range(0, len(self.row), BLOCKS_AT_ONCE):
            low, high = np.searchsorted(self.block, [a, a + BLOCKS_AT_ONCE])
            yield self.block[low:high] - a, self.terms[low:high]

    def sums(self, wanted: np.ndarray, table: np.ndarray) -> np.ndarray:
        """The sum of the table's rows over the words of each wanted block, given in order."""
        total = np.zeros((len(wanted), table.shape[1]), np.float32)
        for a in range(0, len(wanted), BLOCKS_AT_ONCE):
            some = wanted[a:a + BLOCKS_AT_ONCE]
            low, high = np.searchsorted(self.block, [some[0], some[-1] + 1])
            place = np.searchsorted(some, self.block[low:high])
            there = some[place] == self.block[low:high]
            known, counts = counts_by(place[there], self.terms[low:high][there], len(some))
            total[a:a + len(some)] = counts @ table[known]
        return total


class Places:
    """Finds whether a term occurs in a range of words, without reading the range."""

    def __init__(self, terms: np.ndarray):
        known = np.flatnonzero(terms >= 0)
        self.width = len(terms) + 1
        self.keys = np.append(np.sort(terms[known] * np.int64(self.width) + known), np.iinfo(np.int64).max)

    def count(self, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Per row of `wanted`, how many of its terms occur in words `low` to `high` - 1; negative terms never do."""
        found = np.zeros(len(wanted), np.int64)
        for term in wanted.T.astype(np.int64):
            next_key = self.keys[np.searchsorted(self.keys, term * self.width + low)]
            found += (term >= 0) & (next_key < term * self.width + high)
        return found


def gram_product(texts: DataFrame, size: int, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A^T A times the basis, with A the weighted terms of each block of `size` words in all texts.

    Each task multiplies its own blocks. The sums are added term by term in
    Spark, so one row per term comes back, however many tasks there are.
    """
    rows = (basis * weights[:, None]).astype(np.float32)

    def multiplied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(rows.shape), np.zeros(len(rows), bool)
        for batch in batches:
            for block, terms in Blocks(*flat(batch.column(0)), size, np.append(weights > 0, False)).slices():
                used, counts = counts_by(block, terms, BLOCKS_AT_ONCE)
                total[used] += counts.T @ (counts @ rows[used])
                seen[used] = True
        at = np.flatnonzero(seen)
        for some in np.array_split(at, len(at) // 10_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([total[t].tobytes() for t in some], pa.binary())], names=["term", "total"])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, total in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[term] = sums.get(term, 0) + np.frombuffer(total)
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["term", "total"])

    schema, product = "term long, total binary", np.zeros(basis.shape)
    for term, total in texts.select("terms").mapInArrow(multiplied, schema).repartition("term").mapInArrow(added, schema).collect():
        product[term] = np.frombuffer(total)
    return product * weights[:, None]


def latent_terms(passages: DataFrame, items: DataFrame, share: float, weights: np.ndarray, rank: int) -> np.ndarray:
    """The latent vector of each term, by randomised SVD (Halko et al., 2011) of all passages and items.

    The items count `share` times: as much as the passages together, so that
    the few directions kept are those that tell items apart. The directions are
    not turned to the singular vectors, as no cosine depends on that.
    """
    basis = np.random.default_rng(11).standard_normal((len(weights), min(rank, len(weights))))
    for _ in range(2):
        basis = np.linalg.qr(gram_product(passages, PASSAGE, weights, basis) + share * gram_product(items, WHOLE, weights, basis))[0]
    return basis


def common_in_order(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        if match := places.get(w, 0):
            hit = row & match
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def telling_terms(item: list[int], answer: set[int], uses: np.ndarray, least_common: float) -> set[int]:
    """Terms of which every leak of the item holds at least one, chosen to occur as seldom as they can.

    A leak has over half of the answer's terms and `least_common` of the item's
    words. What it lacks is fewer than the terms returned, so it can't lack them all.
    """
    def rarest(terms: Iterable[int], n: int) -> list[int]:
        return sorted(terms, key=lambda t: (uses[t], t))[:n]

    by_answer = rarest(answer, len(answer) - len(answer) // 2)
    needed = int(np.ceil(least_common * len(item) - 1e-6))
    by_text = rarest(item, len(item) - needed + 1) if needed > 0 else []
    return set(min((x for x in (by_answer, by_text) if x), key=lambda x: sum(uses[t] for t in set(x)), default=[]))


class TermIndex:
    """Leads from the terms of texts to the passages and items that may be leaks."""

    def __init__(self, telling: list[set[int]], item_lengths: np.ndarray, n_terms: int):
        pairs = np.array(sorted((t, i) for i, terms in enumerate(telling) for t in terms), np.int64).reshape(-1, 2)
        self.items, self.lengths = pairs[:, 1], item_lengths
        self.count = np.bincount(pairs[:, 0], minlength=n_terms + 1)  # the last place is that of -1, the unknown words
        self.first = np.cumsum(self.count) - self.count

    def candidates(self, terms: np.ndarray, starts: np.ndarray, blocks: Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of passage (its first block) and item, by passage; the passage or the words near it hold a telling term."""
        at = np.flatnonzero(self.count[terms])
        ends = np.cumsum(self.count[terms[at]])
        for some in np.split(at, np.flatnonzero(np.diff(ends // (PAIRS_AT_ONCE // 8))) + 1) if len(at) else []:
            n = self.count[terms[some]]
            item = self.items[np.repeat(self.first[terms[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            row = np.repeat(np.searchsorted(starts, some, "right") - 1, n)
            word, around = np.repeat(some, n) - starts[row], self.lengths[item]
            low = np.maximum(-(-(word - PASSAGE + 1 - around) // blocks.size), 0)
            high = np.minimum((word + around) // blocks.size, blocks.first[row + 1] - blocks.first[row] - 1)
            n = high - low + 1
            passage = np.repeat(blocks.first[row] + low - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield np.divmod(np.unique(passage * len(self.lengths) + np.repeat(item, n)), len(self.lengths))


def leak_search(items: list[Row], vocabulary: dict[str, int], weights: np.ndarray, uses: np.ndarray, table: Broadcast, least_cosine: float,
                least_common: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the given items (item, text, answer) in batches of numbered texts.

    `table` has the weighted latent vectors of the terms, `uses` how often the corpus has them.
    """
    numbers = pa.array([r["item"] for r in items], pa.int64())
    item_terms = [[vocabulary[w] for w in plain_words(r["text"])] for r in items]
    targets = np.array([table.value[item].sum(axis=0) for item in item_terms])
    target_lengths = np.linalg.norm(targets, axis=1).clip(1e-9)
    targets, held = targets / target_lengths[:, None], HELD_WEIGHT * target_lengths
    answers = [{vocabulary[w] for w in plain_words(r["answer"])} if r["answer"] else set(sorted(set(item), key=lambda t: (-weights[t], t))[:5])
               for r, item in zip(items, item_terms)]

    answer_lengths, item_lengths = np.array([*map(len, answers)]), np.array([*map(len, item_terms)])
    answer_table = np.full((len(answers), max(answer_lengths)), -2)
    for i, answer in enumerate(answers):
        answer_table[i, :len(answer)] = sorted(answer)
    index = TermIndex([telling_terms(item, answer, uses, least_common) for item, answer in zip(item_terms, answers)], item_lengths, len(weights))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_sets = [frozenset(item) for item in item_terms]

        def leaks(terms: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, float, int]]:
            """Text, item, cosine, common and word of each passage that passes all checks."""
            blocks = Blocks(terms, starts, PASSAGE // 2, np.append(weights > 0, False))
            places = Places(terms)
            goes_on = np.append(blocks.row[1:] == blocks.row[:-1], False)
            for at, i in index.candidates(terms, starts, blocks):
                used = np.unique(at)
                halves = np.unique(np.append(used, used[goes_on[used]] + 1))
                sums = blocks.sums(halves, table.value)
                passages = sums[np.searchsorted(halves, used)]
                passages[goes_on[used]] += sums[np.searchsorted(halves, used[goes_on[used]] + 1)]
                place = np.searchsorted(used, at)
                lengths = np.linalg.norm(passages, axis=1).clip(1e-9)[place]
                alike = np.einsum("ij,ij->i", passages[place], targets[i])
                near = alike >= np.minimum(least_cosine * lengths, held[i])
                at, i, cosines = at[near], i[near], (alike / lengths)[near]
                row = blocks.row[at]
                word = (at - blocks.first[row]) * blocks.size
                low = np.maximum(starts[row], starts[row] + word - item_lengths[i])
                high = np.minimum(starts[row + 1], starts[row] + word + PASSAGE + item_lengths[i])
                answered = places.count(answer_table[i], low, high) * 2 > answer_lengths[i]
                for cosine, i, row, word, low, high in zip(*(x[answered].tolist() for x in (cosines, i, row, word, low, high))):
                    item = item_terms[i]
                    shared = [w for w in terms[low:high].tolist() if w in item_sets[i]]
                    if len(shared) < least_common * len(item):
                        continue
                    common = common_in_order(item, shared) / len(item)
                    if common >= least_common:
                        yield row, i, cosine, common, word

        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            for row, i, cosine, common, word in leaks(*flat(batch.column(1))):
                best[row, i] = max(best.get((row, i), (0.0, 0.0, 0)), (common, cosine, word))
            out = [(row, i, cosine, common, word) for (row, i), (common, cosine, word) in sorted(best.items())]
            columns = [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))]
            columns[1] = numbers.take(columns[1])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]], names=["id", "item", "cosine", "common", "word"])

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", answer_col: str | None = None, rank: int = 128, least_cosine: float = 0.35,
                    least_common: float = 0.75, items_at_once: int = 10_000) -> DataFrame:
    """Documents that hold a passage of a benchmark item, verbatim or reworded.

    Returns one row per document and item: `id_col`, `item_col`, cosine, common
    (share of the item's words found in order) and word (about where in the
    text). Word counts, latent space and search cover all items and all documents
    in full. The answer is `answer_col` or, without it, the item's
    five rarest words that the corpus has; over half of its words must be there,
    in the passage or near it. An answer's words need not be in the item's text.

    Null and blank texts and items match nothing. Rows that repeat are all
    reported, null ids too. A benchmark may have any number of items: about
    `items_at_once` of them at a time are compared with all passages.
    """
    columns = [F.col(item_col).alias("name"), F.col(item_text_col).alias("text"), (F.col(answer_col) if answer_col else F.lit(None).cast("string")).alias("answer")]
    given = benchmark.select(*columns).where(F.length(F.trim("text")) > 0)
    parts = -(-given.count() // items_at_once)
    stored = materialize(given.repartition(max(parts, 1)).select(F.monotonically_increasing_id().alias("item"), F.spark_partition_id().alias("part"), *given.columns))
    texts = stored.select("text").unionAll(stored.select(F.col("answer").alias("text")))
    vocabulary = {r["word"]: i for i, r in enumerate(distinct_words(texts).orderBy("word").collect())}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item long, cosine double, common double, word long"

    def named(found: DataFrame) -> DataFrame:
        return found.join(stored.select("item", "name"), "item").select(F.col("id").alias(id_col), F.col("name").alias(item_col), "cosine", "common", "word")

    if not vocabulary:
        return named(docs.sparkSession.createDataFrame([], schema))

    numbered = materialize(numbered_words(rows, vocabulary))
    frequency, uses, n_docs = term_counts(numbered, len(vocabulary))
    weights = np.log((n_docs + 1) / (frequency + 0.5)).clip(0.01)
    items = materialize(numbered_words(stored.withColumnRenamed("item", "id"), vocabulary))
    item_uses = term_counts(items, len(vocabulary))[1]
    # Words that no document has can match nothing; those of answers alone are looked up, but make no passage more or less alike.
    weights[(frequency == 0) | (item_uses == 0)] = 0
    share = max(float(uses @ weights**2), 1.0) / max(float(item_uses @ weights**2), 1e-9)
    latent = latent_terms(numbered, items, share, weights, rank)
    table = docs.sparkSession.sparkContext.broadcast((latent * weights[:, None]).astype(np.float32))
    found = []
    for part in range(parts):
        some = stored.where(F.col("part") == part).orderBy("item").collect()  # about `items_at_once`
        if some:
            found.append(numbered.mapInArrow(leak_search(some, vocabulary, weights, uses, table, least_cosine, least_common), schema))
    return named(reduce(DataFrame.unionAll, found))
