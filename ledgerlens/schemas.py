"""Export file layouts and the typed schemas of parsed rows.

Export lines are comma-separated with no quoting rules, so a layout is a
field count plus the zero-based positions that the queries read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Layout:
    """Field count of one export source, its named positions and its integer checks."""

    source: str
    field_count: int
    positions: dict[str, int]
    integer_fields: tuple[str, ...] = ()


# Column order of the transaction export (15 fields).
TRANSACTION_FIELDS = (
    "hash", "nonce", "block_hash", "block_number", "transaction_index", "from_address",
    "to_address", "value", "gas", "gas_price", "input", "block_timestamp",
    "max_fee_per_gas", "max_priority_fee_per_gas", "transaction_type",
)
# Column order of the block export (19 fields).
BLOCK_FIELDS = (
    "number", "hash", "parent_hash", "nonce", "sha3_uncles", "logs_bloom", "transactions_root",
    "state_root", "receipts_root", "miner", "difficulty", "total_difficulty", "size",
    "extra_data", "gas_limit", "gas_used", "timestamp", "transaction_count", "base_fee_per_gas",
)
# Column order of the contract export (6 fields).
CONTRACT_FIELDS = ("address", "bytecode", "function_sighashes", "is_erc20", "is_erc721", "block_number")
# Column order of the scam register export (8 fields).
SCAM_FIELDS = ("id", "name", "url", "coin", "category", "subcategory", "address", "status")


def _positions(fields: tuple[str, ...], *names: str) -> dict[str, int]:
    return {n: fields.index(n) for n in names}


TRANSACTIONS = Layout(
    "transactions", len(TRANSACTION_FIELDS),
    _positions(TRANSACTION_FIELDS, "to_address", "value", "gas", "gas_price", "block_timestamp"),
    integer_fields=("block_timestamp",),
)
BLOCKS = Layout(
    "blocks", len(BLOCK_FIELDS),
    _positions(BLOCK_FIELDS, "sha3_uncles", "logs_bloom", "transactions_root", "state_root",
               "receipts_root", "miner", "size"),
    integer_fields=("size",),
)
CONTRACTS = Layout("contracts", len(CONTRACT_FIELDS), _positions(CONTRACT_FIELDS, "address"))
SCAMS = Layout(
    "scams", len(SCAM_FIELDS),
    {"scam_id": SCAM_FIELDS.index("id"), "category": SCAM_FIELDS.index("category"),
     "address": SCAM_FIELDS.index("address")},
)

LAYOUTS = {layout.source: layout for layout in (TRANSACTIONS, BLOCKS, CONTRACTS, SCAMS)}

# The five hash columns of blocks whose storage the block storage report measures.
HEX_COLUMNS = ("sha3_uncles", "logs_bloom", "transactions_root", "state_root", "receipts_root")

EXPORT_LINE_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

PARSED_TRANSACTION_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("to_address", StringType()),
    StructField("value", DecimalType(38, 0)),
    StructField("gas", LongType()),
    StructField("gas_price", LongType()),
    StructField("block_timestamp", LongType()),
])

TRANSACTION_TABLE_SCHEMA = StructType([
    StructField("hash", StringType()),
    StructField("nonce", LongType()),
    StructField("block_hash", StringType()),
    StructField("block_number", LongType()),
    StructField("transaction_index", LongType()),
    StructField("from_address", StringType()),
    StructField("to_address", StringType()),
    StructField("value", StringType()),
    StructField("gas", LongType()),
    StructField("gas_price", LongType()),
    StructField("input", StringType()),
    StructField("block_timestamp", LongType()),
    StructField("max_fee_per_gas", LongType()),
    StructField("max_priority_fee_per_gas", LongType()),
    StructField("transaction_type", LongType()),
])

BLOCK_TABLE_SCHEMA = StructType([
    StructField("number", LongType()),
    StructField("hash", StringType()),
    StructField("parent_hash", StringType()),
    StructField("nonce", StringType()),
    *[StructField(c, StringType()) for c in HEX_COLUMNS],
    StructField("miner", StringType()),
    StructField("difficulty", LongType()),
    StructField("total_difficulty", DecimalType(38, 0)),
    StructField("size", LongType()),
    StructField("extra_data", StringType()),
    StructField("gas_limit", LongType()),
    StructField("gas_used", LongType()),
    StructField("timestamp", LongType()),
    StructField("transaction_count", LongType()),
    StructField("base_fee_per_gas", LongType()),
])

CONTRACT_TABLE_SCHEMA = StructType([
    StructField("address", StringType()),
    StructField("bytecode", StringType()),
    StructField("function_sighashes", StringType()),
    StructField("is_erc20", BooleanType()),
    StructField("is_erc721", BooleanType()),
    StructField("block_number", LongType()),
])

SCAM_TABLE_SCHEMA = StructType([
    StructField("id", LongType()),
    *[StructField(c, StringType()) for c in ("name", "url", "coin", "category", "subcategory",
                                              "address", "status")],
])
