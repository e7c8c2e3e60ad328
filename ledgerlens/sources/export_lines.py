"""Validated readers for raw export lines.

An export line is comma-separated text with no quoting rules: a quoted comma
adds a field, and empty fields stay `''`. A line is kept when it has exactly
its source's field count and its integer fields parse (see `schemas.LAYOUTS`).
Headers with the right field count and no integer check (contracts, scams)
are kept: a field count alone cannot tell them from data.

Lines come as a DataFrame of `source, file, line_no, line`, either the
`export_lines` table or `read_export_files` over raw text files. Splitting is
`split(line, ',', -1)`, which keeps trailing empty fields, done once per
line; fields are read with `get`, which gives NULL out of range instead of
failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import strict_long, usable_wei
from ledgerlens.schemas import BLOCKS, CONTRACTS, HEX_COLUMNS, LAYOUTS, SCAMS, TRANSACTIONS, Layout

FIELDS = "_fields"


def read_export_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Raw export text files as lines of one source.

    Plain text files carry no line numbers, so `line_no` is NULL; the file
    path comes from the scan metadata.
    """
    return (spark.read.text(path)
            .select(F.lit(source).alias("source"),
                    F.col("_metadata.file_path").alias("file"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))


def field(i: int) -> Column:
    """Zero-based field `i` of the split line."""
    return F.get(F.col(FIELDS), i)


def split_once(line: Column) -> Column:
    """The fields of `line`, split on every comma, as a one-element generator.

    Catalyst would otherwise inline the split into every filter and field
    expression that uses it (four splits per line for transactions); behind a
    generator it is computed once per line, which halves the parse time.
    """
    return F.explode(F.array(F.split(line, ",", -1)))


def split_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of one source with their fields split on every comma."""
    return (lines.where(F.col("source") == layout.source)
            .select("file", "line_no", split_once(F.col("line")).alias(FIELDS)))


def _valid(layout: Layout) -> Column:
    ok = F.size(F.col(FIELDS)) == layout.field_count
    for name in layout.integer_fields:
        ok = ok & strict_long(field(layout.positions[name])).isNotNull()
    return ok


def valid_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Split lines of one source that pass its field-count and integer checks."""
    return split_lines(lines, layout).where(_valid(layout))


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Typed transactions: 15 fields and an integer block timestamp (field 11).

    `value` is the exact wei amount when field 7 is 1 to 38 digits, else NULL;
    `gas` and `gas_price` are NULL unless they are integers. A trailing
    carriage return stays part of the last field, which is never read.
    """
    p = TRANSACTIONS.positions
    return valid_fields(lines, TRANSACTIONS).select(
        "file", "line_no",
        field(p["to_address"]).alias("to_address"),
        usable_wei(field(p["value"])).alias("value"),
        strict_long(field(p["gas"])).alias("gas"),
        strict_long(field(p["gas_price"])).alias("gas_price"),
        strict_long(field(p["block_timestamp"])).alias("block_timestamp"),
    )


def parse_block_lines(lines: DataFrame) -> DataFrame:
    """Typed blocks: 19 fields and an integer size (field 12); hex fields exactly as written."""
    p = BLOCKS.positions
    return valid_fields(lines, BLOCKS).select(
        "file", "line_no",
        *[field(p[c]).alias(c) for c in HEX_COLUMNS],
        field(p["miner"]).alias("miner"),
        strict_long(field(p["size"])).alias("size"),
    )


def parse_contract_lines(lines: DataFrame) -> DataFrame:
    """Contract addresses of lines with exactly 6 fields (field 0, untouched)."""
    return valid_fields(lines, CONTRACTS).select(
        "file", "line_no", field(CONTRACTS.positions["address"]).alias("address"))


def parse_scam_lines(lines: DataFrame) -> DataFrame:
    """Scam id, category and address (fields 0, 4, 6 as text) of lines with exactly 8 fields."""
    p = SCAMS.positions
    return valid_fields(lines, SCAMS).select(
        "file", "line_no",
        field(p["scam_id"]).alias("scam_id"),
        field(p["category"]).alias("category"),
        field(p["address"]).alias("address"),
    )


PARSERS = {
    "transactions": parse_transaction_lines,
    "blocks": parse_block_lines,
    "contracts": parse_contract_lines,
    "scams": parse_scam_lines,
}


def line_quality(lines: DataFrame) -> DataFrame:
    """Per source: all lines, lines with the wrong field count, lines failing a number check, kept lines.

    One pass over the lines; the per-line verdict is a CASE over the known
    layouts, so every source is split once. A source without a layout counts
    all of its lines as having the wrong field count.
    """
    expected = F.lit(None).cast("int")
    numbers_ok = F.lit(True)
    for layout in LAYOUTS.values():
        is_source = F.col("source") == layout.source
        expected = F.when(is_source, F.lit(layout.field_count)).otherwise(expected)
        if layout.integer_fields:
            check = F.lit(True)
            for name in layout.integer_fields:
                check = check & strict_long(F.get(F.col(FIELDS), layout.positions[name])).isNotNull()
            numbers_ok = F.when(is_source, check).otherwise(numbers_ok)
    verdict = (lines.select("source", split_once(F.col("line")).alias(FIELDS))
               .select("source",
                       F.coalesce(F.size(F.col(FIELDS)) == expected, F.lit(False)).alias("count_ok"),
                       numbers_ok.alias("numbers_ok")))
    return (verdict.groupBy("source")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count_if(~F.col("count_ok")).alias("wrong_field_count"),
                 F.count_if(F.col("count_ok") & ~F.col("numbers_ok")).alias("bad_number"),
                 F.count_if(F.col("count_ok") & F.col("numbers_ok")).alias("kept_lines")))
