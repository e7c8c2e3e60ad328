"""Published results: run folders, JSON and CSV round trips, positional arrays, object-store settings."""

from __future__ import annotations

import os

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerlens.plans import jobs
from ledgerlens.sinks import run_folder
from ledgerlens.sources import (
    parse_contract_lines,
    read_export_files,
    register_views,
)
from ledgerlens.sources.object_store import s3a_options, s3a_path
from ledgerlens.sources.tables import read_export_lines
from tests.conftest import data_dir

SCAM_SCHEMA = StructType([
    StructField("month", StringType()),
    StructField("category", StringType()),
    StructField("value_scaled", DoubleType()),
    StructField("tx_count", LongType()),
])


def test_run_folders_are_new_each_time(tmp_path):
    a, b = run_folder(str(tmp_path), "job"), run_folder(str(tmp_path), "job")
    assert a != b and a.startswith(f"{tmp_path}/job/run=") and ":" not in a.rsplit("/", 1)[1]


def test_every_job_publishes(spark, tmp_path):
    lines = read_export_lines(spark, data_dir("sf0.001"))
    for job in (jobs.top_contracts_job, jobs.top_miners_job, jobs.scam_value_job, jobs.gas_trends_job,
                jobs.block_storage_job, jobs.scam_report_job, jobs.ledger_ingest_job):
        job(lines, str(tmp_path)).collect()
        assert len(os.listdir(tmp_path / job.__name__)) == 1
    report = os.listdir(tmp_path / "scam_report_job")[0]
    assert {"scam_totals", "category_series", "most_lucrative"} <= set(os.listdir(tmp_path / "scam_report_job" / report))
    ingest = os.listdir(tmp_path / "ledger_ingest_job")[0]
    assert set(os.listdir(tmp_path / "ledger_ingest_job" / ingest)) == {"transactions", "blocks", "contracts", "scams"}


def test_s3a_options():
    # Endpoint and keys are made up for the test.
    opts = s3a_options("http://store.example:9000", "AKEXAMPLE", "secret-example", tls=False)
    assert opts == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.access.key": "AKEXAMPLE",
        "spark.hadoop.fs.s3a.secret.key": "secret-example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
    assert s3a_path("ledger/", "/exports/transactions.csv") == "s3a://ledger/exports/transactions.csv"


def test_raw_export_files_read_as_lines(spark, tmp_path):
    # A made-up two-line export file with a header.
    path = tmp_path / "contracts.csv"
    path.write_text("address,bytecode,function_sighashes,is_erc20,is_erc721,block_number\n"
                    "0xabc,0x6060,,false,false,1\n")
    lines = read_export_files(spark, str(path), "contracts")
    assert lines.columns == ["source", "file", "line_no", "line"]
    assert sorted(r["address"] for r in parse_contract_lines(lines).collect()) == ["0xabc", "address"]


def test_register_views(spark):
    names = register_views(spark, data_dir("sf0.001"))
    assert "transactions" in names
    assert spark.sql("SELECT count(*) AS n FROM blocks").first()["n"] > 0
