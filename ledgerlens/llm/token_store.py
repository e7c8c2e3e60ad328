"""A store of token ids: one small zstandard frame per document, with a shared dictionary.

A store is a folder of Parquet tables, so Spark reads and writes it on any
file system and a lost executor costs only its own tasks:

- `dictionary`: the shared zstandard dictionary and its SHA-256. Short
  documents compress well only with one.
- `blocks`: documents in ascending id order. A block holds the frames of some
  neighbouring documents one after another, and for each its id, number of
  token ids and end offset, so one document is read without its neighbours.
  Its first and last id let a search by id skip all other blocks.
- `parts`: the number of ids before each part of the order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.spread import sample_rows
from ledgerlens.llm.tokens import shared_encoder

BLOCK_BYTES = 250_000
# Parquet skips whole pages, so a page holds few blocks.
BLOCKS_A_PAGE = 4
BLOCKS = ("part int, first_start long, first_id long, last_id long, doc_ids array<long>, n_tokens array<int>, ends array<int>, "
          "width int, dictionary string, frames binary")


def train_dictionary(arrays: list[bytes], size: int = 65_536) -> bytes:
    """A zstandard dictionary for serialized id arrays; b'' if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", sample_docs: int = 2000, sample_chars: int = 4000, level: int = 3) -> None:
    """Encodes every whole text, appends `end_id`, and writes the ids to a new store at `path` in ascending id order.

    The dictionary is trained on at most `sample_docs` documents, picked by a
    hash of their id among those of up to `sample_chars` characters. A null
    text counts as empty and holds `end_id` alone. Null ids come first, and
    rows that repeat an id are all kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    width = 2 if shared_encoder(tokenizer_path).tokenizer.get_vocab_size() <= 65_536 and end_id < 65_536 else 4

    sample = sample_rows(docs.where(F.char_length("text") <= sample_chars), sample_docs, "id")
    arrays = [ids.astype(f"<u{width}").tobytes() for ids in shared_encoder(tokenizer_path).encode(r["text"] for r in sample)]
    dictionary = train_dictionary([a for a in arrays if a])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")

    def write_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = shared_encoder(tokenizer_path), _compressor(dictionary, level)
        schema = pa.schema([("part", pa.int32()), ("first_start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("n_tokens", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("width", pa.int32()),
                            ("dictionary", pa.string()), ("frames", pa.binary())])
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(f) for f in frames])
            first_id = next((i for i in doc_ids if i is not None), None)  # null ids come first
            row = [part, start, first_id, doc_ids[-1], doc_ids, counts, ends, width, digest, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0), encoder.encode(texts)):
                doc_ids.append(doc_id.as_py())
                counts.append(len(ids) + 1)
                frames.append(compressor.compress(np.append(ids, end_id).astype(f"<u{width}").tobytes()))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start += sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
        if doc_ids:
            yield block()

    (docs.repartitionByRange(F.col("id")).sortWithinPartitions("id")
     .mapInArrow(write_blocks, BLOCKS)
     .write.option("parquet.page.row.count.limit", BLOCKS_A_PAGE).parquet(f"{path}/blocks"))

    totals = (spark.read.parquet(f"{path}/blocks").groupBy("part")
              .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens, ids.

    `ids` is binary, little-endian unsigned 32-bit integers. Each document is
    decompressed by itself. A block written with another dictionary is an error.

    With `doc_ids`, only those documents are read: Spark skips the blocks whose
    ids lie elsewhere, and no other document of a block is decompressed. Ids
    that the store lacks give no row. Each id adds to the filter that Spark
    plans, so for many thousands read the whole store and join it.
    """
    wanted = None if doc_ids is None else frozenset(doc_ids)
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest = bytes(stored["dictionary"]), stored["sha256"]
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} is damaged")

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["dictionary"] != digest:
                    raise ValueError(f"a block of {path} was written with dictionary {row['dictionary']}")
                counts, ends, frames = np.array(row["n_tokens"], np.int64), row["ends"], memoryview(row["frames"])
                starts = row["part_start"] + row["first_start"] + np.cumsum(counts) - counts
                at = [k for k, doc_id in enumerate(row["doc_ids"]) if wanted is None or doc_id in wanted]
                ids = [np.frombuffer(unpack.decompress(frames[ends[k - 1] if k else 0:ends[k]]), f"<u{row['width']}").astype("<u4").tobytes()
                       for k in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][k] for k in at], pa.int64()), pa.array(starts[at], pa.int64()), pa.array(counts[at], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    parts = spark.read.parquet(f"{path}/parts")  # one row per write task
    blocks = spark.read.parquet(f"{path}/blocks")
    if wanted is not None:
        inside = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in sorted(wanted)]
        blocks = blocks.where(reduce(or_, inside, F.lit(False)))
    return (blocks.join(F.broadcast(parts), "part")
            .mapInArrow(read_blocks, "doc_id long, start long, n_tokens long, ids binary"))
