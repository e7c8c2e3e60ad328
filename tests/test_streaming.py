"""Streaming aggregates and ingest: stopped after half the files, restarted, equal to the batch result.

The test lays the odd tables out as arriving Parquet files in a temporary
folder: the first half of the rows, then the rest.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import contracts, scams
from ledgerlens.schemas import TRANSACTION_TABLE_SCHEMA
from ledgerlens.sources import parse_transaction_lines
from ledgerlens.sources.tables import read_blocks, read_contracts, read_export_lines, read_scams, read_transactions
from ledgerlens.streaming import (
    ingest_transaction_files,
    read_ingested,
)
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _in_two_legs(rows, landing, run):
    seq = rows.withColumn("_seq", F.monotonically_increasing_id())
    cut = seq.approxQuantile("_seq", [0.5], 0.01)[0]
    result = None
    for i, leg in enumerate([seq.where(F.col("_seq") <= cut), seq.where(F.col("_seq") > cut)]):
        leg.repartitionByRange(3, "_seq").drop("_seq").write.parquet(f"{landing}/leg{i}")
        result = run(f"{landing}/*")
    return result


@pytest.fixture(scope="module")
def odd(spark):
    root = data_dir("odd")
    return {"tx": read_transactions(spark, root), "blocks": read_blocks(spark, root),
            "contracts": read_contracts(spark, root), "scams": read_scams(spark, root),
            "lines": read_export_lines(spark, root)}


def test_ingest_is_exactly_once_across_restarts(spark, odd, tmp_path):
    lines = odd["lines"].where(F.col("source") == "transactions")
    names = sorted(r["file"] for r in lines.select("file").distinct().collect())
    landing, table, checkpoint = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "ck")
    for leg in (names[:2], names[2:]):
        for name in leg:
            lines.where(F.col("file") == name).coalesce(1).write.parquet(f"{landing}/{names.index(name):04d}")
        ingest_transaction_files(spark, f"{landing}/*", table, checkpoint)
    # A further run with nothing new must not add rows.
    ingest_transaction_files(spark, f"{landing}/*", table, checkpoint)
    assert_same_rows(read_ingested(spark, table).collect(), parse_transaction_lines(odd["lines"]).collect())


def _transactions(spark, rows):
    """Made-up transactions: (hash, block number, block hash, value, timestamp), with the same long input each."""
    wide = [{"hash": h, "block_number": n, "block_hash": b, "value": v, "block_timestamp": t, "input": "0x" + "ab" * 50} for h, n, b, v, t in rows]
    return spark.createDataFrame([{f: row.get(f) for f in TRANSACTION_TABLE_SCHEMA.names} for row in wide], TRANSACTION_TABLE_SCHEMA)
