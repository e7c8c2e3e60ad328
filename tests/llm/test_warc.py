"""WARC files read back exactly, and audits of replicas with faults made for the test."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from ledgerlens.llm.warc import _member, _members, audit_replicas, record_hashes, record_states, warc_records, write_members, write_warc
from ledgerlens.session import work_folder

DATE = "2020-01-01T00:00:00Z"


def made_up_pages(spark, n=700):
    odd = [("http://a.example/\r\nx", None), (None, "é漢\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc"), ("http://b.example", ""), ("http://b.example", "")]
    return spark.createDataFrame([(f"http://p{i}.example/", f"<p>page {i}\r\n\r\n") for i in range(n)] + odd, "url string, html string").coalesce(3)


def test_files_hold_every_record(spark):
    folder = work_folder(spark, "test_warc")
    records = warc_records(made_up_pages(spark), DATE)
    write_warc(records, folder)
    files = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(folder).collect()]
    found = [gzip.decompress(data[r["start"]:r["end"]]) for data in files for r in _members(data)]
    assert sorted(found) == sorted(r["value"].encode() + b"\r\n\r\n" for r in records.collect())
    assert record_hashes(spark, folder).count() == 704


def test_audit_finds_exactly_the_damage(spark):
    folder = work_folder(spark, "test_warc")
    records = warc_records(made_up_pages(spark), DATE)
    write_warc(records, f"{folder}/a")
    write_warc(records, f"{folder}/b")
    assert audit_replicas(spark, f"{folder}/a", f"{folder}/b").collect() == []
    hit = F.col("value").rlike("page (17|333|600)\r")
    write_warc(records.withColumn("value", F.when(hit, F.replace("value", F.lit("page"), F.lit("pagf"))).otherwise(F.col("value"))), f"{folder}/c")
    found = audit_replicas(spark, f"{folder}/a", f"{folder}/c").collect()
    assert sorted((r["url"], r["fault"]) for r in found) == [(f"http://p{i}.example/", "changed") for i in (17, 333, 600)]


def test_missing_added_and_empty(spark):
    folder = work_folder(spark, "test_warc")
    pages = made_up_pages(spark, 40).coalesce(1)
    write_warc(warc_records(pages, DATE), f"{folder}/a")
    write_warc(warc_records(pages, DATE).limit(30).coalesce(1), f"{folder}/b")
    write_warc(warc_records(pages.limit(0), DATE), f"{folder}/none")
    assert [r["fault"] for r in audit_replicas(spark, f"{folder}/a", f"{folder}/b").collect()] == ["missing"] * 14
    assert [r["fault"] for r in audit_replicas(spark, f"{folder}/b", f"{folder}/a").collect()] == ["added"] * 14
    assert audit_replicas(spark, f"{folder}/none", f"{folder}/a").count() == 44
    assert audit_replicas(spark, f"{folder}/none", f"{folder}/none").count() == 0


def test_damaged_bytes_cost_only_the_records_they_hit():
    # Corrupted on purpose: a flipped byte in a body and in a gzip header, a lost byte, added bytes and a cut end.
    texts = [f"WARC/1.0\r\nWARC-Target-URI: http://p{i}.example/\r\n\r\npage {i % 50}".encode() for i in range(60)] + [bytes(1 << 24)] * 2
    data = b"".join(_member(t) for t in texts)
    index = list(_members(data))
    assert len(index) == 62
    columns = [[r[c] for r in index] for c in ("start", "end", "mark", "hash")]
    starts = columns[0]

    def lost(damaged: bytes) -> list[int]:
        return [i for i, ((now, _), r) in enumerate(zip(record_states(damaged, *columns), index)) if now != r["hash"]]

    at = starts[7] + 30
    assert lost(data) == []
    assert lost(data[:at] + bytes([data[at] ^ 1]) + data[at + 1:]) == [7]
    assert lost(data[:starts[9]] + b"\0" + data[starts[9] + 1:]) == [9]
    assert lost(data[:at] + data[at + 1:]) == [7]
    assert lost(data[:at] + b"more" + data[at:starts[20] + 5] + data[starts[20] + 9:]) == [7, 20]
    assert lost(data[:starts[61] + 9]) == [61]


def test_added_and_reordered_data_is_found():
    # Corrupted on purpose: records and other bytes added at every kind of place, and halves swapped.
    data = b"".join(members := [_member(f"WARC/1.0\r\nWARC-Target-URI: http://p{i}.example/\r\n\r\npage {i}".encode()) for i in range(40)])
    index = list(_members(data))
    columns = [[r[c] for r in index] for c in ("start", "end", "mark", "hash")]

    def states(damaged: bytes) -> dict[int, str]:
        found = record_states(damaged, *columns)
        assert all((now == r["hash"]) == (state is None) for (now, state), r in zip(found, index))
        return {i: state for i, (_, state) in enumerate(found) if state}

    def joined(*parts) -> bytes:
        return b"".join(b"".join(p) if isinstance(p, list) else p for p in parts)

    new = _member(b"WARC/1.0\r\n\r\nnew")
    assert states(data) == {}
    assert states(joined(members[:9], new, members[9:])) == {8: "extended"}
    assert states(data + new) == states(data + b"\0") == {39: "extended"}
    assert states(b"junk" + data) == {0: "extended"}
    assert states(joined(members[20:], members[:20])) == dict.fromkeys(range(20), "moved")
    assert states(joined(members[:5], members[4:])) == {4: "extended"}


def test_audit_reports_added_bytes_and_files(spark):
    folder = work_folder(spark, "test_warc")
    records = warc_records(made_up_pages(spark, 40).coalesce(1), DATE)
    write_warc(records, f"{folder}/a")
    members = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(f"{folder}/a").collect()]
    one = spark.createDataFrame([(bytearray(members[0] + b"more"),)], "member binary").coalesce(1)
    write_members(one, f"{folder}/b")
    spark.read.parquet(f"{folder}/a/_index").write.parquet(f"{folder}/b/_index")
    assert [(r["record"], r["fault"]) for r in audit_replicas(spark, f"{folder}/a", f"{folder}/b").collect()] == [(43, "extended")]
    write_members(spark.createDataFrame([(bytearray(b"x"),), (bytearray(b"y"),)], "member binary").repartition(2), f"{folder}/c")
    spark.read.parquet(f"{folder}/a/_index").limit(0).write.parquet(f"{folder}/c/_index")
    spark.read.parquet(f"{folder}/a/_index").limit(0).write.parquet(f"{folder}/none/_index")
    spark.createDataFrame([], "value string").write.text(f"{folder}/none/files")
    assert {r["fault"] for r in audit_replicas(spark, f"{folder}/none", f"{folder}/c").collect()} == {"added"}
