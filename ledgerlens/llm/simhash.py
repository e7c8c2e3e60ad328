"""Near duplicates by SimHash fingerprints and tables of distances to reference fingerprints.

The 64 bits are cut into seven bands, each with its own reference fingerprints.
The distances of a fingerprint to all references are its coordinates. Changing
one bit changes one band's coordinates, by one each, so two fingerprints that
differ in at most `bits` bits:

- agree in all coordinates of at least 7 - `bits` bands, and so meet under at
  least one choice of that many bands; and
- differ by at most `bits` in every distance to a whole reference fingerprint.

Pairs that meet are discarded by the greatest coordinate difference, and the
survivors are verified bit by bit. No pair within reach is missed.

Where too many fingerprints meet, as in a large family of near copies, they meet
again by finer pieces of their bits. So few bits are left open then that a group
can't grow with the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spread import bucket_of, spread_lookup
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
BANDS = 7
REFERENCES_PER_BAND = 8
# Crowded fingerprints are cut into this many pieces: 3 of them hold 12 bits, so at most 4096 fingerprints agree in all others.
PIECES = 16
HASHES_AT_ONCE = 100_000


def shingle_hashes(text: str | None, words: int) -> bytes:
    """XXH64 of every shingle of `words` words, 8 bytes each; the whole sequence if it is shorter, nothing if empty."""
    found = WORD.findall((text or "").translate(LOWER))
    if len(found) > words:
        shingles = map(" ".join, zip(*(found[i:] for i in range(words))))
    else:
        shingles = [" ".join(found)] if found else []
    digest = xxhash.xxh64_digest
    return b"".join([digest(s, HASH_SEED) for s in shingles])


def fingerprint(hashes: bytes) -> int:
    """The 64 bits set in over half the hashes; zero without any."""
    ones, n = np.zeros(64, np.int64), len(hashes) // 8
    for at in range(0, n, HASHES_AT_ONCE):
        part = np.frombuffer(hashes[8 * at:8 * (at + HASHES_AT_ONCE)], np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the SimHash `fingerprint` (a long holding the 64 bits) of every whole text."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(shingle_hashes(t.as_py(), words)) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _references() -> tuple[np.ndarray, np.ndarray]:
    """The bit mask of each band and all reference fingerprints, from a fixed seed."""
    edges = [round(64 * b / BANDS) for b in range(BANDS + 1)]
    masks = np.array([(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], np.uint64)
    return masks, np.random.default_rng(64).integers(0, 2**64, (BANDS, REFERENCES_PER_BAND), np.uint64)


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent, up := parent[parent]):
        parent = up
    return parent


def links_within_groups(key: np.ndarray, prints: np.ndarray, references: np.ndarray, bits: int) -> np.ndarray:
    """Row pairs that join all rows of equal key within `bits` of each other, directly or through others.

    At most one link fewer than rows: a pair that earlier links already join is left out.
    """
    table = np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], key))
    key, prints, table = key[order], prints[order], table[order]
    parent, links = np.arange(len(key)), []
    near, step = np.arange(len(key) - 1), 1
    while len(near):
        near = near[near + step < len(key)]
        # Sorted by the first coordinate: where it is too far now, it stays so.
        near = near[(key[near] == key[near + step]) & (table[near + step, 0] - table[near, 0] <= bits)]
        a = near[parent[near] != parent[near + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= bits]
        for x in a.tolist():
            p, q = x, x + step
            while parent[p] != p:
                p = parent[p]
            while parent[q] != q:
                q = parent[q]
            if p != q:
                parent[max(p, q)] = min(p, q)
                links.append((x, x + step))
        if len(a):
            parent = _roots(parent)
        step += 1
    return order[np.array(links, np.int64).reshape(-1, 2)]


def _links_by_key(met: DataFrame, whole: np.ndarray, bits: int, crowd: float) -> DataFrame:
    """Links (a, b) within each key of `met` (key, fingerprint, id).

    A key that holds more than `crowd` rows when a batch ends is not searched. Its
    rows come back with their fingerprint as `crowded` and without b.
    """
    id_type = met.schema["id"].dataType.simpleString()

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "crowded"]

        def linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts)
            key, found = rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
            twin = np.zeros(len(key) + 1, bool)
            twin[1:-1] = key[1:] == key[:-1]
            at = np.flatnonzero(twin[1:] | twin[:-1])  # most keys have one row
            pairs = at[links_within_groups(key[at], found[at], whole, bits)]
            ids = rows["id"].combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(pairs[:, 0])), ids.take(pa.array(pairs[:, 1])), pa.nulls(len(pairs), pa.int64())], names=names)

        def unsearched(rows: pa.RecordBatch) -> pa.RecordBatch:
            ids = rows.column("id")
            return pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), ids.type), rows.column("fingerprint")], names=names)

        held: list[pa.RecordBatch] = []  # rows of the last key may go on in the next batch
        full = None  # the last key, once it is crowded
        for batch in batches:
            if full is not None:
                more = int(np.searchsorted(batch.column(0).to_numpy(), full, "right"))
                yield unsearched(batch.slice(0, more))
                batch = batch.slice(more)
            if not batch.num_rows:
                continue
            full, key = None, batch.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut or held and held[-1].column(0)[-1].as_py() != key[0]:
                yield linked([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
            if sum(part.num_rows for part in held) > crowd:
                yield from map(unsearched, held)
                held, full = [], key[-1]
        if held:
            yield linked(held)

    return met.repartition("key").sortWithinPartitions("key").mapInArrow(link, f"a {id_type}, b {id_type}, crowded long")


def near_links(prints: DataFrame, bits: int = 3, crowd: int = 100_000) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most `bits` bits; `prints` has distinct fingerprints.

    Every pair in reach is joined by a chain of links, each of them in reach
    itself, but a crowded group does not give all its pairs. Fingerprints that
    meet more than about `crowd` others at once are compared by finer keys, with
    the same result, so no task has to hold or search them together.
    """
    if not 0 <= bits < BANDS:
        raise ValueError(f"bits must be from 0 to {BANDS - 1}")
    masks, references = _references()
    whole = references[:, 0]

    def signed(x: int) -> int:
        return int(np.uint64(x).astype(np.int64))

    def coordinates(band: int):
        """The distances to the band's references, 4 bits each; a band has at most 10 bits."""
        distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(signed(r))).bitwiseAND(F.lit(signed(masks[band]))))
                     for r in references[band]]
        return sum((F.shiftleft(d.cast("long"), 4 * i) for i, d in enumerate(distances)), F.lit(0).cast("long"))

    table = prints.select("id", "fingerprint", *(coordinates(b).alias(f"band{b}") for b in range(BANDS)))
    choices = combinations(range(BANDS), BANDS - bits)
    keys = F.array(*(F.xxhash64(F.lit(i), *(F.col(f"band{b}") for b in chosen)) for i, chosen in enumerate(choices)))
    met = table.select(F.explode(keys).alias("key"), "fingerprint", "id")
    links = materialize(_links_by_key(met, whole, bits, crowd))
    edges = [64 * p // PIECES for p in range(PIECES + 1)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    agreed = F.array(*(F.lit(signed(sum(chosen))) for chosen in combinations(pieces, PIECES - bits)))
    crowded = links.where("crowded is not null").select(F.col("a").alias("id"), F.col("crowded").alias("fingerprint")).distinct()
    finer = crowded.select("id", "fingerprint", F.explode(agreed).alias("mask")).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"), "fingerprint", "id")
    return links.where("crowded is null").select("a", "b").unionAll(_links_by_key(finer, whole, bits, float("inf")).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text",
                    runs: int = 256) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked at `bits` or fewer differing bits.

    Returns per row: `id_col`, fingerprint (16 hex digits) and component_id, the
    smallest id that can be reached over links, its own included.

    Texts are compared in lower case (A-Z only), by shingles of `words` words.
    A null or blank text has fingerprint zero and is linked like any other.
    Rows that repeat an id are alike. Null ids are linked and link others too, but
    name a component only if it has no other id. An empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, words, id_col, text_col).withColumn("run", bucket_of("doc_id", buckets=runs)))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    # Fingerprints are linked, whoever has them; the smallest id in reach then names each component.
    components = connected_components(near_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), bits))
    joined = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"), bucket_of("fingerprint", buckets=runs).alias("run"))
    names = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = spread_lookup(joined, names, ["component"], "run").select("fingerprint", "component_id")
    return spread_lookup(rows, labels, ["fingerprint"], "run").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
