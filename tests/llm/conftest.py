"""Documents made up for the tests: odd rows that every corpus operator must take."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T


# Columns that carry names the operators use themselves, to show that they are left alone.
CLASHING = ["shard", "slot", "size", "kept", "run", "key", "id", "length", "fingerprint", "_bucket"]
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
                      + [T.StructField(c, T.StringType()) for c in CLASHING])


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null ids and texts, empty and very long texts, ties, and rows that repeat."""
    a, b = made_up_text(1, 60), made_up_text(2, 60)
    texts = [(1, a), (2, a), (3, a + " "), (4, a.replace(" ", "\n")), (5, b), (5, b), (6, None), (7, ""), (8, " \t\r\n"),
             (None, b), (None, None), (9, "é" * 40 + " 漢字 x <|endoftext|> it's A1"), (10, made_up_text(3, 30_000)),
             (11, "one"), (12, "one two"), (13, a[:-3] + "zzz"), (-4, b.upper())]
    return [(i, t, *["x"] * len(CLASHING)) for i, t in texts]


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
