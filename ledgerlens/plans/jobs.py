"""Whole jobs over raw export lines: validate, compute, publish.

Each job parses the export sources it needs with their layouts (dropping
invalid lines), computes its result with the same plans as the table
queries, and publishes it as JSON (or CSV) under a new run folder
`<out_root>/<job>/run=<UTC start>-<suffix>`; earlier runs are never touched.
A job with one output returns the published rows as read back. A job with
several outputs first computes its small result (bounded by months, scams or
k) once into the shared checkpoint folder and writes every output from that
copy. Either way the export lines are scanned once per job.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import SCAM_UNIT, double_sum, exact_sum, ratio, row_count
from ledgerlens.operators import DEFAULT_BROADCAST_ROWS, fits_broadcast, listings, top_k
from ledgerlens.plans.common import MONTH, dated, labelled
from ledgerlens.plans.contracts import top_contracts_by_value
from ledgerlens.plans.miners import top_miners_by_size
from ledgerlens.plans.scams import receipts, scaled_total
from ledgerlens.plans.storage import block_storage_savings
from ledgerlens.session import materialize
from ledgerlens.sinks import run_folder, write_csv, write_json, write_parquet
from ledgerlens.sources.results import read_json_result
from ledgerlens.sources.export_lines import (
    PARSERS,
    parse_block_lines,
    parse_contract_lines,
    parse_scam_lines,
    parse_transaction_lines,
    read_export_files,
)

# What each published result tells, by its fields: report, job, result, item, category, amount, count.
PUBLISHED = [
    ("activity", "monthly_activity_job", "tx_count", "month", None, None, "tx_count"),
    ("avg_value", "monthly_activity_job", "avg_value", "month", None, "avg_value_wei", None),
    ("top_contracts", "top_contracts_job", "top_contracts", "address", None, "total_wei", None),
    ("top_miners", "top_miners_job", "top_miners", "miner", None, "total_size", None),
    ("scam_months", "scam_value_job", "by_month_category", "month", "category", "value_scaled", "tx_count"),
    ("scam_ids", "scam_value_job", "by_scam", "scam_id", None, "value_scaled", "tx_count"),
    ("gas_price", "gas_trends_job", "gas_price", "month", None, "total_gas_price", "tx_count"),
    ("contract_gas", "gas_trends_job", "contract_gas", "month", None, "contract_gas", "contract_tx_count"),
    ("hex_lengths", "block_storage_job", "block_storage", "column_name", None, "hex_chars", None),
]


def _publish(result: DataFrame, path: str) -> DataFrame:
    """Writes a single-output job's result as JSON and returns the published rows, read back."""
    write_json(result, path)
    return read_json_result(result.sparkSession, path, result.schema)


def _scam_register(lines: DataFrame) -> DataFrame:
    """Parsed scam lines in the register's column names (`id` kept as exact text)."""
    return parse_scam_lines(lines).select(F.col("scam_id").alias("id"), "category", "address")


def monthly_activity_job(lines: DataFrame, out_root: str, started: datetime | None = None) -> DataFrame:
    """`month, tx_count, avg_value_wei` from transaction lines; publishes both series as JSON."""
    started = started or datetime.now(timezone.utc)
    tx = parse_transaction_lines(lines)
    monthly = (dated(tx).groupBy(MONTH)
               .agg(row_count().alias("tx_count"), ratio(double_sum("value"), F.count("value")).alias("avg_value_wei")))
    result = materialize(labelled(monthly, "tx_count", "avg_value_wei"))
    folder = run_folder(out_root, "monthly_activity_job", started)
    write_json(result.select("month", "tx_count"), f"{folder}/tx_count")
    write_json(result.select("month", "avg_value_wei"), f"{folder}/avg_value")
    return result


def top_contracts_job(lines: DataFrame, out_root: str, k: int = 10, started: datetime | None = None,
                      broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`address, total_wei` of the `k` contract lines whose address received most wei; published as JSON."""
    started = started or datetime.now(timezone.utc)
    tx = parse_transaction_lines(lines).where(F.col("value").isNotNull())
    result = top_contracts_by_value(tx, parse_contract_lines(lines), k, broadcast_limit=broadcast_limit)
    return _publish(result, f"{run_folder(out_root, 'top_contracts_job', started)}/top_contracts")


def top_miners_job(lines: DataFrame, out_root: str, k: int = 10, started: datetime | None = None) -> DataFrame:
    """`miner, total_size` of the `k` miners with the largest summed size; published as JSON."""
    started = started or datetime.now(timezone.utc)
    result = top_miners_by_size(parse_block_lines(lines), k)
    return _publish(result, f"{run_folder(out_root, 'top_miners_job', started)}/top_miners")


def _scam_grain(lines: DataFrame, broadcast_limit: int) -> DataFrame:
    """Exact receipts per month, category and scam id: the shared grain of both scam outputs."""
    tx = parse_transaction_lines(lines).where(F.col("value").isNotNull())
    return materialize(receipts(tx, _scam_register(lines), broadcast_limit)
                       .groupBy(MONTH, "category", "scam_id")
                       .agg(exact_sum("wei_sum").alias("wei_sum"), F.sum("wei_double").alias("wei_double"), F.sum("n").alias("tx_count")))


def _rollup(grain: DataFrame, keys: list[str], unit: float) -> DataFrame:
    return grain.groupBy(*keys).agg(scaled_total(unit).alias("value_scaled"), F.sum("tx_count").alias("tx_count"))


def scam_value_job(lines: DataFrame, out_root: str, unit: float = SCAM_UNIT, started: datetime | None = None,
                   broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, category, value_scaled, tx_count` of scam receipts; also publishes per-scam totals."""
    started = started or datetime.now(timezone.utc)
    grain = _scam_grain(lines, broadcast_limit)
    monthly = labelled(_rollup(grain, [MONTH, "category"], unit), "category", "value_scaled", "tx_count")
    per_scam = _rollup(grain, ["scam_id"], unit).select("scam_id", "value_scaled", "tx_count")
    folder = run_folder(out_root, "scam_value_job", started)
    write_json(monthly, f"{folder}/by_month_category")
    write_json(per_scam, f"{folder}/by_scam")
    return monthly


def scam_report_job(lines: DataFrame, out_root: str, k: int = 5, unit: float = SCAM_UNIT,
                    started: datetime | None = None,
                    broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The `k` scams (ids as exact text) with the highest mean receipt; the first is the most lucrative.

    Publishes the per-scam table as CSV with a header, the monthly series per
    category with its mean per match, and the id of the most lucrative scam.
    """
    started = started or datetime.now(timezone.utc)
    grain = _scam_grain(lines, broadcast_limit)
    per_scam = (_rollup(grain, ["scam_id"], unit)
                .withColumn("avg_scaled", F.col("value_scaled") / F.col("tx_count"))
                .select("scam_id", "value_scaled", "tx_count", "avg_scaled"))
    series = labelled(_rollup(grain, [MONTH, "category"], unit)
                      .withColumn("avg_scaled", F.col("value_scaled") / F.col("tx_count")),
                      "category", "value_scaled", "tx_count", "avg_scaled")
    top = materialize(top_k(per_scam, k, F.col("avg_scaled").desc(), F.col("scam_id").asc()))
    folder = run_folder(out_root, "scam_report_job", started)
    write_csv(per_scam, f"{folder}/scam_totals")
    write_csv(series, f"{folder}/category_series")
    write_json(top_k(top, 1, F.col("avg_scaled").desc(), F.col("scam_id").asc()).select(F.col("scam_id").alias("most_lucrative_scam_id")),
               f"{folder}/most_lucrative")
    return top


def gas_trends(tx: DataFrame, contracts: DataFrame,
               broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, total_gas_price, tx_count, contract_gas, contract_tx_count` in one pass.

    Each transaction is joined (left) to its address's listing count, so the
    price series and the contract series come from the same aggregate; a
    contract listed twice counts twice.
    """
    rows = dated(tx).where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull())
    small = fits_broadcast(contracts.select("address"), broadcast_limit)
    lst = listings(contracts)
    if small:
        base = rows.join(F.broadcast(lst), rows["to_address"] == lst["address"], "left")
        parts = {"price": F.col("gas_price").cast("decimal(38,0)"), "n": F.lit(1).cast("bigint"),
                 "gas": F.col("gas")}
    else:
        base = (rows.groupBy("to_address", MONTH)
                .agg(F.sum(F.col("gas_price").cast("decimal(38,0)")).alias("price"),
                     row_count().alias("n"), F.sum("gas").alias("gas"))
                .join(lst, F.col("to_address") == lst["address"], "left"))
        parts = {"price": F.col("price"), "n": F.col("n"), "gas": F.col("gas")}
    weight = F.coalesce(F.col("listings"), F.lit(0))
    agg = base.groupBy(MONTH).agg(
        F.sum(parts["price"]).alias("total_gas_price"),
        F.sum(parts["n"]).cast("bigint").alias("tx_count"),
        F.sum(parts["gas"] * weight).cast("bigint").alias("contract_gas"),
        F.sum(parts["n"] * weight).cast("bigint").alias("contract_tx_count"))
    return labelled(agg, "total_gas_price", "tx_count", "contract_gas", "contract_tx_count")


def gas_trends_job(lines: DataFrame, out_root: str, started: datetime | None = None,
                   broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Monthly gas-price and contract-gas series from raw lines; both published as JSON."""
    started = started or datetime.now(timezone.utc)
    result = materialize(gas_trends(parse_transaction_lines(lines), parse_contract_lines(lines),
                                    broadcast_limit))
    folder = run_folder(out_root, "gas_trends_job", started)
    write_json(result.select("month", "total_gas_price", "tx_count"), f"{folder}/gas_price")
    write_json(result.select("month", "contract_gas", "contract_tx_count"), f"{folder}/contract_gas")
    return result


def block_storage_job(lines: DataFrame, out_root: str, started: datetime | None = None) -> DataFrame:
    """`column_name, hex_chars, bits, bytes` (with `TOTAL`) over valid block lines; published as JSON."""
    started = started or datetime.now(timezone.utc)
    result = block_storage_savings(parse_block_lines(lines))
    return _publish(result, f"{run_folder(out_root, 'block_storage_job', started)}/block_storage")


def ledger_ingest_job(lines: DataFrame, out_root: str, started: datetime | None = None) -> DataFrame:
    """Parses every source once into a typed Parquet table; returns `source, lines_read, rows_kept`.

    Nothing is deduplicated. `rows_kept` is counted from the written tables,
    which Parquet answers from its footers. Each source's pass filters on
    `source`; the filter is pushed into the scan, so when lines are stored
    partitioned or sorted by source each pass reads only its own lines.
    """
    started = started or datetime.now(timezone.utc)
    spark = lines.sparkSession
    folder = run_folder(out_root, "ledger_ingest_job", started)
    kept = []
    for source, parse in PARSERS.items():
        path = write_parquet(parse(lines), f"{folder}/{source}")
        kept.append(spark.read.parquet(path).agg(row_count().alias("rows_kept"))
                    .select(F.lit(source).alias("source"), "rows_kept"))
    kept_counts = kept[0]
    for other in kept[1:]:
        kept_counts = kept_counts.unionByName(other)
    read = lines.groupBy("source").agg(row_count().alias("lines_read"))
    return (read.join(F.broadcast(kept_counts), "source", "left")
            .select("source", "lines_read", F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept")))


def text_reports_job(spark: SparkSession, exports: dict[str, str], out_root: str, started: datetime | None = None) -> DataFrame:
    """Runs the six reporting jobs on raw text exports and publishes their nine results below `out_root`.

    `exports` maps transactions, blocks, contracts and scams to the path (or glob)
    of their text files. The run's own folder holds one folder per job. Returns all
    published records as read back: `report, item, category, amount, tx_count`.
    """
    started = started or datetime.now(timezone.utc)
    folder = run_folder(out_root, "text_reports_job", started)
    lines = None
    for source in PARSERS:
        read = read_export_files(spark, exports[source], source)
        lines = read if lines is None else lines.union(read)
    for job in (monthly_activity_job, top_contracts_job, top_miners_job, scam_value_job, gas_trends_job, block_storage_job):
        job(lines, folder, started=started)
    records = None
    for report, job, result, item, category, amount, count in PUBLISHED:
        fields = {item: "string", category: "string", amount: "double", count: "bigint"}
        read = spark.read.schema(", ".join(f"{f} {t}" for f, t in fields.items() if f)).json(f"{folder}/{job}/run=*/{result}")
        columns = [(F.col(f) if f else F.lit(None)).cast(t).alias(name)
                   for (name, t), f in zip({"item": "string", "category": "string", "amount": "double", "tx_count": "bigint"}.items(), (item, category, amount, count))]
        read = read.select(F.lit(report).alias("report"), *columns)
        records = read if records is None else records.union(read)
    return records
