"""Hand-sized export files, parsed from raw lines, through every core query.

The lines are made up for the test: two transactions either side of a UTC
month boundary, a contract listed twice, an address under two scams, two
miners that tie, and broken lines that the readers must drop.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import activity, contracts, miners, scams, storage
from ledgerlens.sources import (
    line_quality,
    parse_block_lines,
    parse_contract_lines,
    parse_scam_lines,
    parse_transaction_lines,
)
from ledgerlens.schemas import EXPORT_LINE_SCHEMA

TRANSACTIONS = """c0,c1,c2,c3,c4,c5,to_address,value,gas,gas_price,c10,block_timestamp,c12,c13,c14
x,x,x,x,x,x,0xa,100000000000000000000,21000,10,x,1514764799,x,x,x
x,x,x,x,x,x,0xa,300000000000000000000,50000,30,x,1514764800,x,,
x,x,x,x,x,x,0xb,100000000000000000000,30000,20,x,1514764801,x,x,x
x,x,x,x,x,x,0xc,500000000000000000000,21000,40,x,1514764802,x,x,x
x,x,x,x,x,x,,0,90000,10,x,1514764803,x,x,x
x,x,x,x,x,x,0xa,1,1,1,x,oops,x,x,x
x,x,x,x,x,x,0xa,1,1,1,x,1514764804,x,x
x,x,x,x,x,x,0xa,1,1,1,x,1514764805,x,x,"p,q\""""

CONTRACTS = """address,c1,c2,c3,c4,c5
0xa,x,x,x,x,x
0xb,x,x,x,x,x
0xb,y,y,y,y,y
0xd,x,x,x,x,x
0xc,"p,q",x,x,x,x"""

SCAMS = """id,c1,c2,c3,category,c5,address,c7
1,x,x,x,Phishing,x,0xa,x
2,x,x,x,Scamming,x,0xa,x
2,x,x,x,Scamming,x,0xb,x
3,x,x,x,Fake ICO,x,0xe,x"""

BLOCKS = """c0,c1,c2,c3,sha3_uncles,logs_bloom,transactions_root,state_root,receipts_root,miner,c10,c11,size,c13,c14,c15,c16,c17,c18
x,x,x,x,0xaa,0xbbbbbbbb,0xcc,0xdd,0xee,0xf2,x,x,1200,x,x,x,x,x,x
x,x,x,x,0xaa,0xbbbbbbbb,0xcc,0xdd,0xee,0xf1,x,x,500,x,x,x,x,x,x
x,x,x,x,0xaa,0xbbbbbbbb,0xcc,0xdd,0xee,0xf1,x,x,700,x,x,x,x,x,x"""

E20 = Decimal(10) ** 20


def _lines(spark, **sources):
    rows = []
    for source, text in sources.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((source, f"{source}/part-0.csv", i, line))
    return spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)


@pytest.fixture(scope="module")
def lines(spark):
    return _lines(spark, transactions=TRANSACTIONS, contracts=CONTRACTS, scams=SCAMS, blocks=BLOCKS)


@pytest.fixture(scope="module")
def tx(lines):
    return parse_transaction_lines(lines)


@pytest.fixture(scope="module")
def contract_rows(lines):
    return parse_contract_lines(lines)


@pytest.fixture(scope="module")
def register(lines):
    return parse_scam_lines(lines).withColumnRenamed("scam_id", "id")


@pytest.fixture(scope="module")
def blocks(lines):
    return parse_block_lines(lines)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_readers_keep_valid_lines(tx, contract_rows, register, blocks):
    assert tx.count() == 5
    assert blocks.count() == 3
    assert contract_rows.count() == 5
    assert register.count() == 5


def test_line_quality_accounts_for_every_line(lines):
    got = {r["source"]: r for r in line_quality(lines).collect()}
    t = got["transactions"]
    assert (t.total_lines, t.wrong_field_count, t.bad_number, t.kept_lines) == (9, 2, 2, 5)
    assert got["contracts"].kept_lines == 5 and got["contracts"].wrong_field_count == 1
    assert got["blocks"].bad_number == 1 and got["blocks"].kept_lines == 3


def test_monthly_count_and_mean(tx):
    assert sorted(rows(activity.monthly_tx_count(tx))) == [("2017-12", 1), ("2018-01", 4)]
    assert sorted(rows(activity.monthly_avg_value(tx))) == [("2017-12", 1e20), ("2018-01", 2.25e20)]


@pytest.mark.parametrize("limit", [0, 1000])
def test_top_contracts_keep_repeated_listings(tx, contract_rows, limit):
    got = rows(contracts.top_contracts_by_value(tx, contract_rows, broadcast_limit=limit))
    assert got == [("0xa", 4 * E20), ("0xb", E20), ("0xb", E20)]
    distinct = rows(contracts.top_contracts_by_value(tx, contract_rows, distinct=True, broadcast_limit=limit))
    assert distinct == [("0xa", 4 * E20), ("0xb", E20)]


def test_miners_tie_by_name(blocks):
    assert rows(miners.top_miners_by_size(blocks)) == [("0xf1", 1200), ("0xf2", 1200)]


@pytest.mark.parametrize("limit", [0, 1000])
def test_scam_receipts(tx, register, limit):
    got = sorted(rows(scams.scam_monthly_by_category(tx, register, broadcast_limit=limit)))
    assert got == [("2017-12", "Phishing", 1.0, 1, 1.0), ("2017-12", "Scamming", 1.0, 1, 1.0),
                   ("2018-01", "Phishing", 3.0, 1, 3.0), ("2018-01", "Scamming", 4.0, 2, 2.0)]
    by_id = rows(scams.top_scams_by_average(tx, register, broadcast_limit=limit))
    assert by_id == [("1", 4.0, 2, 2.0), ("2", 5.0, 3, 5.0 / 3)]
    assert rows(scams.most_lucrative_scam(tx, register, broadcast_limit=limit))[0][0] == "1"
    assert rows(scams.most_lucrative_scam(tx, register, by="total", broadcast_limit=limit))[0][0] == "2"


def test_gas_price_and_contract_gas(tx, contract_rows):
    assert sorted(rows(activity.monthly_gas_price(tx))) == [
        ("2017-12", Decimal(10), 1, 10.0), ("2018-01", Decimal(100), 4, 25.0)]
    for limit in (0, 1000):
        assert sorted(rows(contracts.monthly_contract_gas(tx, contract_rows, broadcast_limit=limit))) == [
            ("2017-12", 21000, 1, 21000.0), ("2018-01", 110000, 3, 110000 / 3)]
        assert sorted(rows(contracts.monthly_contract_gas(tx, contract_rows, distinct=True,
                                                          broadcast_limit=limit)))[1] == ("2018-01", 80000, 2, 40000.0)


def test_block_storage(blocks):
    lengths = dict(rows(storage.block_hex_lengths(blocks)))
    assert lengths == {"sha3_uncles": 6, "logs_bloom": 24, "transactions_root": 6, "state_root": 6,
                       "receipts_root": 6}
    savings = {r[0]: r[1:] for r in rows(storage.block_storage_savings(blocks))}
    assert savings["logs_bloom"] == (24, 96, 12.0)
    assert savings["state_root"] == (6, 24, 3.0)
    assert savings["TOTAL"] == (48, 192, 24.0)


def test_storage_golden_total(spark):
    # Hex digit totals of a seven-million-block export.
    sums = spark.createDataFrame([(448000073, 3584000520, 448000079, 448000072, 448000075)],
                                 "sha3_uncles long, logs_bloom long, transactions_root long, "
                                 "state_root long, receipts_root long")
    total = [r for r in storage.storage_savings(sums).collect() if r["column_name"] == "TOTAL"][0]
    assert total["bits"] == 21504003276
    assert total["hex_chars"] == 5376000819


def test_empty_input(spark, tx, contract_rows, blocks):
    empty_tx, empty_blocks = tx.limit(0), blocks.limit(0)
    assert rows(activity.monthly_tx_count(empty_tx)) == []
    assert rows(contracts.top_contracts_by_value(empty_tx, contract_rows)) == []
    assert sorted(r[1] for r in rows(storage.block_hex_lengths(empty_blocks))) == [0] * 5
    assert {r[0]: r[1:] for r in rows(storage.block_storage_savings(empty_blocks))}["TOTAL"] == (0, 0, 0.0)


def test_bad_numbers_with_a_good_timestamp(spark):
    text = "\n".join([
        "x,x,x,x,x,x,0xa,1.5e3,21000,10,x,1514764800,x,x,x",
        "x,x,x,x,x,x,0xa,7,gas,ten,x,1514764800,x,x,x",
        "x,x,x,x,x,x,0xa, 8 ,+5,-3,x, 1514764800 ,x,x,x",
    ])
    parsed = parse_transaction_lines(_lines(spark, transactions=text))
    got = sorted(rows(parsed.select("value", "gas", "gas_price", "block_timestamp")), key=str)
    assert got == sorted([(None, 21000, 10, 1514764800), (Decimal(7), None, None, 1514764800),
                          (Decimal(8), 5, -3, 1514764800)], key=str)
    assert rows(activity.monthly_tx_count(parsed)) == [("2018-01", 3)]
    assert rows(activity.monthly_avg_value(parsed)) == [("2018-01", 7.5)]


def test_month_does_not_depend_on_session_time_zone(spark, tx):
    before = sorted(rows(activity.monthly_tx_count(tx)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(rows(activity.monthly_tx_count(tx))) == before
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert sorted(rows(activity.monthly_tx_count(tx))) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_addresses_differing_in_case_are_different(spark, contract_rows):
    text = "\n".join([
        "x,x,x,x,x,x,0xA,5,21000,10,x,1514764800,x,x,x",
        "x,x,x,x,x,x,0xa,7,21000,10,x,1514764800,x,x,x",
    ])
    parsed = parse_transaction_lines(_lines(spark, transactions=text))
    assert sorted(rows(activity.value_by_recipient(parsed))) == [("0xA", Decimal(5)), ("0xa", Decimal(7))]
    assert rows(contracts.top_contracts_by_value(parsed, contract_rows)) == [("0xa", Decimal(7))]


def test_quoted_header_and_trailing_carriage_return(spark):
    text = "x,x,x,x,x,x,0xa,5,21000,10,x,1514764800,x,x,0\r"
    parsed = parse_transaction_lines(_lines(spark, transactions=text))
    assert parsed.count() == 1
    assert parsed.where(F.col("to_address") == "0xa").count() == 1
