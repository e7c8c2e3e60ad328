"""Readers for a ledger folder: one Parquet dataset per table, named `<table>.parquet`.

Schemas are given explicitly so that a scan over many files needs no schema
inference, and so that column pruning and filter pushdown reach the Parquet
reader (`ReadSchema`, `PushedFilters` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.schemas import (
    BLOCK_TABLE_SCHEMA,
    CONTRACT_TABLE_SCHEMA,
    EXPORT_LINE_SCHEMA,
    SCAM_TABLE_SCHEMA,
    TRANSACTION_TABLE_SCHEMA,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "transactions": TRANSACTION_TABLE_SCHEMA,
    "blocks": BLOCK_TABLE_SCHEMA,
    "contracts": CONTRACT_TABLE_SCHEMA,
    "scams": SCAM_TABLE_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of one table inside a ledger folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table `name` of the ledger folder `root` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blocks")


def read_contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contracts")


def read_scams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scams")


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def register_views(spark: SparkSession, root: str, names: tuple[str, ...] = tuple(TABLE_SCHEMAS)) -> list[str]:
    """Registers each table of the ledger folder as a temporary view of the same name, for Spark SQL."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
