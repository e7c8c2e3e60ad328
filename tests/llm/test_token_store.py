"""Token ids: the piece cache against the tokenizer itself, and an exact round trip through the store."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.token_store import read_token_store, write_token_store
from ledgerlens.llm.tokens import PieceEncoder
from ledgerlens.session import work_folder
from tests.llm.conftest import odd_rows


@pytest.mark.parametrize("max_cached", [600_000, 3])
def test_pieces_give_the_ids_of_the_whole_text(tokenizer_path, max_cached):
    texts = [r[1] or "" for r in odd_rows()] + ["á ́b ΑΣ Σ\tx\x1cy\x85z  '  s 's", "don't\n\nI'll <|startoftext|>x", "A <|ENDOFTEXT|> B", "İI ŞSſK"]
    plain = Tokenizer.from_file(tokenizer_path)
    encoder = PieceEncoder(tokenizer_path, max_cached)
    for text, ids in zip(texts, encoder.encode(texts, group_chars=100), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def expected_ids(docs, tokenizer_path, end_id):
    plain = Tokenizer.from_file(tokenizer_path)
    return [(r["doc_id"], [*plain.encode(r["text"] or "", add_special_tokens=False).ids, end_id]) for r in docs.collect()]


def test_round_trip_in_id_order(spark, odd_docs, tokenizer_path):
    path = work_folder(spark, "test_store")
    write_token_store(odd_docs, path, tokenizer_path, end_id=2)
    rows = sorted(read_token_store(spark, path).collect(), key=lambda r: r["start"])
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert sorted(map(str, got)) == sorted(map(str, expected_ids(odd_docs, tokenizer_path, 2)))
    order = [(i is not None, i or 0) for i, _ in got]
    assert order == sorted(order)
    assert [r["start"] for r in rows] == [sum(len(x) for _, x in got[:i]) for i in range(len(got))]
    assert all(r["n_tokens"] == len(x) for r, (_, x) in zip(rows, got))


def test_many_documents_share_a_trained_dictionary(spark, tokenizer_path):
    docs = spark.createDataFrame([(i, f"short text number {i} about the same few words") for i in range(600)], "doc_id long, text string")
    path = work_folder(spark, "test_store")
    write_token_store(docs, path, tokenizer_path)
    assert len(spark.read.parquet(f"{path}/dictionary").first()["dictionary"]) > 0
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read_token_store(spark, path).collect()}
    assert got == dict(expected_ids(docs, tokenizer_path, 2))


def test_another_dictionary_is_refused(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    path = work_folder(spark, "test_store")
    write_token_store(docs, path, tokenizer_path)
    spark.createDataFrame([("0" * 64, bytearray(b""))], "sha256 string, dictionary binary").write.mode("overwrite").parquet(f"{path}/dictionary")
    with pytest.raises(ValueError, match="damaged"):
        read_token_store(spark, path)


def test_no_documents(spark, no_docs, tokenizer_path):
    path = work_folder(spark, "test_store")
    write_token_store(no_docs, path, tokenizer_path)
    assert read_token_store(spark, path).collect() == []


def test_single_documents_are_read_without_their_neighbours(spark, tokenizer_path):
    docs = spark.createDataFrame([(i, f"short text number {i}") for i in [*range(0, 600, 2), 8]] + [(None, "x")], "doc_id long, text string")
    path, broken = work_folder(spark, "test_store"), work_folder(spark, "test_store")
    write_token_store(docs, path, tokenizer_path)
    whole = {(r["doc_id"], r["start"], bytes(r["ids"])) for r in read_token_store(spark, path).collect()}

    def damaged(row):  # made-up damage: of all frames, only those of documents 8 and 300 stay readable
        frames, ends = bytearray(row["frames"]), row["ends"]
        for doc_id, a, b in zip(row["doc_ids"], [0, *ends], ends):
            if doc_id not in (8, 300):
                frames[a:b] = bytes(b - a)
        return (*row[:-1], frames)

    blocks = spark.read.parquet(f"{path}/blocks")
    spark.createDataFrame([damaged(r) for r in blocks.collect()], blocks.schema).write.parquet(f"{broken}/blocks")
    for table in ("dictionary", "parts"):
        spark.read.parquet(f"{path}/{table}").write.parquet(f"{broken}/{table}")
    got = [(r["doc_id"], r["start"], bytes(r["ids"])) for r in read_token_store(spark, broken, [8, 300, 301, -5]).collect()]
    assert len(got) == 3
    assert set(got) == {r for r in whole if r[0] in (8, 300)}
    assert read_token_store(spark, path, []).collect() == []
