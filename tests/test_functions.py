"""Column helpers on edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import (
    ascii_lower,
    hex_digits,
    month_label,
    ratio,
    scaled,
    strict_long,
    usable_wei,
    utc_month_start,
)
from ledgerlens.operators import fits_broadcast
from ledgerlens.plans.activity import daily_activity, monthly_avg_value
from ledgerlens.plans.scams import most_lucrative_scam
from ledgerlens.sources.tables import read_transactions
from tests.compare import plan_text
from tests.conftest import data_dir


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_strict_long(spark):
    cases = {"12": 12, " +12 ": 12, "-5": -5, "9223372036854775807": 9223372036854775807,
             "9223372036854775808": None, "-9223372036854775809": None, "1.0": None, "1e3": None,
             "\t7": None, "": None, "1_000": None, "+": None, " ": None}
    for text, want in cases.items():
        assert _one(spark, strict_long, text) == want, text
    assert _one(spark, strict_long, None) is None


def test_usable_wei(spark):
    cases = {"0": Decimal(0), " 21344686242561598400": Decimal("21344686242561598400"), "9" * 38: Decimal("9" * 38),
             "1" + "0" * 38: None, "-5": None, "+5": None, "1.5": None, "7.317583e+19": None,
             "0x1": None, "NaN": None, "": None, "-0": None}
    for text, want in cases.items():
        assert _one(spark, usable_wei, text) == want, text


def test_utc_month_start_and_label(spark):
    for epoch, want in {0: dt.date(1970, 1, 1), -1: dt.date(1969, 12, 1), 1514764799: dt.date(2017, 12, 1),
                        1514764800: dt.date(2018, 1, 1), 1548979190: dt.date(2019, 1, 1)}.items():
        assert _one(spark, utc_month_start, epoch, "v long") == want
    assert _one(spark, lambda c: month_label(utc_month_start(c)), 1514764800, "v long") == "2018-01"


def test_hex_digits_and_case(spark):
    assert _one(spark, hex_digits, "0xabcd") == 4
    assert _one(spark, hex_digits, "") == -2
    assert _one(spark, hex_digits, None) is None
    assert _one(spark, ascii_lower, "0xAbCdÉ") == "0xabcdÉ"


def test_ratio_and_scaling(spark):
    df = spark.createDataFrame([(Decimal("150000000000000000000"), 3, 0)], "t decimal(38,0), n long, z long")
    row = df.select(ratio("t", "n").alias("r"), ratio("t", "z").alias("zero"), scaled("t").alias("s")).first()
    assert row["r"] == 5e19 and row["zero"] is None and row["s"] == 1.5


def test_daily_window_is_pushed_into_the_scan(spark):
    tx = read_transactions(spark, data_dir("sf0.01"))
    whole = {r["day"]: r for r in daily_activity(tx).collect()}
    busiest = max(whole, key=lambda d: (whole[d]["tx_count"], d))
    first, last = busiest - dt.timedelta(days=3), busiest + dt.timedelta(days=3)
    window = daily_activity(tx, first, last)
    assert "GreaterThanOrEqual(block_timestamp," in plan_text(window)
    got = {r["day"]: r for r in window.collect()}
    assert busiest in got
    assert got == {d: r for d, r in whole.items() if first <= d <= last}


def test_a_trailing_line_break_makes_a_number_unusable(spark):
    for text in ("12\n", "12\r", "12\r\n"):
        assert _one(spark, usable_wei, text) is None
        assert _one(spark, strict_long, text) is None


def test_double_results_outlive_sums_of_over_38_digits(spark):
    rows = [("9" * 38, 1500000000), ("9" * 38, 1500000000), ("7", 1600000000), ("8", 1600000000)]
    tx = spark.createDataFrame(rows, "value string, block_timestamp long")
    got = {r["month"]: r["avg_value_wei"] for r in monthly_avg_value(tx).collect()}
    assert got == {"2017-07": 1e38, "2020-09": 7.5}


def test_scam_totals_outlive_sums_of_over_38_digits(spark):
    rows = [("a", "9" * 38, 1500000000), ("a", "9" * 38, 1500000000), ("b", "5", 1500000000)]
    tx = spark.createDataFrame(rows, "to_address string, value string, block_timestamp long")
    listed = spark.createDataFrame([(1, "Phishing", "a"), (2, "Phishing", "b")], "id long, category string, address string")
    best = most_lucrative_scam(tx, listed, by="total").collect()
    assert [(r["scam_id"], r["value_scaled"]) for r in best] == [(1, 2e18)]


def test_a_listing_replaced_in_place_is_counted_anew(spark, tmp_path):
    path = str(tmp_path / "listing")
    for n, fits in ((1, True), (50, False)):
        spark.range(n).write.mode("overwrite").parquet(path)
        assert fits_broadcast(spark.read.parquet(path), 5) is fits
