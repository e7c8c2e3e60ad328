"""WARC files and a Merkle audit that finds the records in which two replicas differ.

Each record is a gzip member of its own, and an index beside the files keeps
where each member lies and its hash. So damage to stored bytes, whether in a
body, a header or a length, costs only the records that it hits. For the audit,
the stored bytes of every record are hashed with their place in the file, and
runs of `FAN_OUT` neighbours are hashed together, level by level, up to one
root per file. Bytes that belong to no record, and records out of order, count
too, so replicas with equal roots are equal in every byte. Otherwise only the
branches that differ are followed down, to the records that are damaged.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize

RECORD_END = "\r\n\r\n"
FAN_OUT = 16
TARGET = re.compile(rb"^warc-target-uri:[ \t]*(.*?)[ \t]*\r?$", re.I | re.M)
EMPTY = gzip.compress(b"", 6, mtime=0)
# So many last bytes of a record, its checksum among them, serve to find it again.
MARK = 32
PLACE = [("node", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("url", pa.string())]
INDEX = pa.schema([("file", pa.string()), *PLACE, ("mark", pa.binary()), ("hash", pa.binary())])
LEAVES = pa.schema([("file", pa.string()), *PLACE, ("hash", pa.binary()), ("state", pa.string())])


def warc_records(pages: DataFrame, date: str, url_col: str = "url", body_col: str = "html") -> DataFrame:
    """One column `value`: the resource record of each page, without its closing line ends.

    The record id follows from address and content. A null address or body counts as empty.
    """
    body, url = F.coalesce(F.col(body_col), F.lit("")), F.coalesce(F.col(url_col), F.lit(""))
    name = F.md5(F.concat_ws("\n", url, body).cast("binary"))
    uuid = F.concat_ws("-", *(F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    head = [F.lit("WARC/1.0"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), uuid, F.lit(">")),
            F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\r\n]", "%0A")),
            F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return pages.select(F.concat(F.concat_ws("\r\n", *head), F.lit(RECORD_END), body).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records (column `value`) to a new folder of WARC files, one per partition, with an index in its folder `_index`.

    The files are gzip data, one member per record, though their names don't say so.
    """
    write_members(gzip_members(records), path)
    _member_index(records.sparkSession, path).write.parquet(f"{path}/_index")


def gzip_members(records: DataFrame) -> DataFrame:
    """The column `member`: each record as gzip, without the zero byte that ends it."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_member(v.as_py().encode() + RECORD_END.encode())[:-1] for v in batch.column(0)], pa.binary())], names=["member"])

    return records.select("value").mapInArrow(packed, "member binary")


def write_members(members: DataFrame, path: str) -> None:
    """Writes the column `member` to new files, each value with a zero byte after it."""
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _member(data: bytes) -> bytes:
    """The data as gzip that ends with a zero byte; from 16 MB on, an empty member follows for that."""
    member = gzip.compress(data, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", 6, mtime=0)


def _stored_files(spark: SparkSession, path: str) -> DataFrame:
    """`file` and `content`. `file` is the part number in the file's name, or the name itself, so copies written by different jobs match."""
    name = F.element_at(F.split("path", "/"), -1)
    part = F.regexp_extract(name, r"^(part-[0-9]+)-", 1)
    return spark.read.format("binaryFile").load(path).select(F.when(part != "", part).otherwise(name).alias("file"), "content")


def _member_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of newly written files: file, node (place in the file), start, end, url, mark (its last bytes) and hash."""
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield pa.RecordBatch.from_pylist([{"file": file, "node": i, **r} for i, r in enumerate(_members(data.as_py()))], INDEX)

    return _stored_files(spark, path).mapInArrow(listed, "file string, node long, start long, end long, url string, mark binary, hash binary")


def _members(data: bytes) -> Iterator[dict]:
    """Place, address, last bytes and hash of each record in an intact file."""
    at = 0
    while at < len(data):
        end, head = at, b""
        while end == at or data[end:end + len(EMPTY)] == EMPTY:
            member = zlib.decompressobj(31)
            while not member.eof:
                piece = data[end:end + (1 << 16)]
                content = member.decompress(piece)
                head, end = head or content, end + len(piece) - len(member.unused_data)
        target = TARGET.search(head[:head.find(b"\r\n\r\n")])
        yield {"start": at, "end": end, "url": target[1].decode("utf-8", "replace") if target else "", "mark": data[max(at, end - MARK):end],
               "hash": hashlib.sha256(data[at:end]).digest()}
        at = end


def stored_places(data: bytes, starts: list[int], ends: list[int], marks: list[bytes], hashes: list[bytes]) -> list[int | None]:
    """Where each indexed record lies now, also where bytes lost or added before it have moved it; None if it is damaged."""
    places = [a if hashlib.sha256(data[a:b]).digest() == then else None for a, b, then in zip(starts, ends, hashes)]
    taken, shift = {a for a in places if a is not None}, 0
    for i, (start, end, mark, then) in enumerate(zip(starts, ends, marks, hashes)):
        if places[i] is not None:
            continue
        at = start + shift
        if at < 0 or at in taken or hashlib.sha256(data[at:at + end - start]).digest() != then:
            place = data.find(mark)
            while place >= 0:
                at = place + len(mark) - (end - start)
                if at >= 0 and at not in taken and hashlib.sha256(data[at:at + end - start]).digest() == then:
                    break
                place = data.find(mark, place + 1)
            if place < 0:
                continue
        places[i], shift = at, at - start
        taken.add(at)
    return places


def record_states(data: bytes, starts: list[int], ends: list[int], marks: list[bytes], hashes: list[bytes]) -> list[tuple[bytes, str | None]]:
    """The hash of each indexed record as it is stored now, and its state where its own bytes are intact but not all is well.

    A record is 'moved' if one that should follow it comes first, and 'extended'
    if bytes that belong to no record lie beside it. Such bytes between the
    neighbours of a damaged record are taken for what is left of it.
    """
    places = stored_places(data, starts, ends, marks, hashes)
    found = [(then, None) if at is not None else (hashlib.sha256(b"damaged" + data[a:b]).digest(), None)
             for at, a, b, then in zip(places, starts, ends, hashes)]
    damaged = [i for i, at in enumerate(places) if at is None]

    def mark(i: int, state: str, what: bytes) -> None:
        found[i] = hashlib.sha256(found[i][0] + state.encode() + hashlib.sha256(what).digest()).digest(), state

    end, last, most = 0, -1, -1
    for at, i in [*sorted((at, i) for i, at in enumerate(places) if at is not None), (len(data), len(places))]:
        lost_between = bisect_right(damaged, last) < bisect_left(damaged, i)
        if at > end and not lost_between and (last >= 0 or i < len(places)):
            mark(last if last >= 0 else i, "extended", data[end:at])
        if i < most:
            mark(i, "moved", b"")
        if i < len(places):
            end, last, most = at + ends[i] - starts[i], i, max(most, i)
    return found


def record_hashes(spark: SparkSession, path: str) -> DataFrame:
    """The leaves of the tree: file, node (place in the file), start, end, url, hash of the stored bytes, state.

    A file that the index doesn't know is one leaf. One file is held in memory at a time.
    """
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data, records in zip(*(batch.column(i) for i in range(3))):
                data, records = data.as_py(), records.as_py()
                if records is None:
                    whole = {"file": file.as_py(), "node": 0, "start": 0, "end": len(data), "url": "", "hash": hashlib.sha256(data).digest()}
                    yield pa.RecordBatch.from_pylist([whole] if data else [], LEAVES)
                    continue
                now = record_states(data, *([r[c] for r in records] for c in ("start", "end", "mark", "hash")))
                yield pa.RecordBatch.from_pylist([{"file": file.as_py(), **r, "hash": h, "state": s} for r, (h, s) in zip(records, now)], LEAVES)

    index = spark.read.parquet(f"{path}/_index")
    by_file = index.groupBy("file").agg(F.array_sort(F.collect_list(F.struct(*index.columns[1:]))).alias("records"))  # of one file
    files = _stored_files(spark, path).join(by_file, "file", "left").select("file", "content", "records")
    return files.mapInArrow(hashed, "file string, node long, start long, end long, url string, hash binary, state string")


def parents(nodes: DataFrame) -> DataFrame:
    """The next level up: one node for each run of `FAN_OUT` neighbours, over the byte range that they cover."""
    children = F.array_sort(F.collect_list(F.struct("node", F.hex("hash").alias("hash"))))  # FAN_OUT at most
    return (nodes.groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("parent"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.unhex(F.sha2(F.to_json(children), 256)).alias("hash"))
            .withColumnRenamed("parent", "node"))


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """The tree's levels from the records up to one root per file, each stored."""
    levels = [materialize(leaves)]
    most = levels[0].agg(F.max("node")).first()[0] or 0
    while most:
        levels.append(materialize(parents(levels[-1])))
        most //= FAN_OUT
    return levels


def audit_replicas(spark: SparkSession, path: str, replica: str) -> DataFrame:
    """The records in which two folders of WARC files differ; none if the files are equal in every byte.

    Returns file, record (place in the file), url, start and end (its range of
    stored bytes), and fault: 'changed' (also if it can't be read any more),
    'missing' (only in `path`), 'added' (only in `replica`; also a whole file that
    its index doesn't know), 'moved' (out of order) or 'extended' (beside bytes
    that belong to no record). Pages that repeat give equal records, told apart by
    their place.
    """
    ours, theirs = merkle_levels(record_hashes(spark, path)), merkle_levels(record_hashes(spark, replica))
    top = max(len(ours), len(theirs))
    while len(ours) < top:
        ours.append(materialize(parents(ours[-1])))
    while len(theirs) < top:
        theirs.append(materialize(parents(theirs[-1])))
    suspects = None
    for a, b in zip(reversed(ours), reversed(theirs)):
        if suspects is not None:
            branch = suspects.select("file", F.col("node").alias("parent"))
            a, b = (x.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(branch, ["file", "parent"], "left_semi").drop("parent")
                    for x in (a, b))
        both = a.alias("a").join(b.alias("b"), ["file", "node"], "full")
        suspects = materialize(both.where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
                               .select("file", "node", *(F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in a.columns if c not in ("file", "node", "hash")),
                                       F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added")
                                       .otherwise("changed").alias("fault")))
    fault = F.when(F.col("fault") == "changed", F.coalesce("state", "fault")).otherwise(F.col("fault"))
    return suspects.select("file", F.col("node").alias("record"), "url", "start", "end", fault.alias("fault"))
