"""Every query as a function of `(spark, root)`, where `root` is a ledger folder.

A ledger folder holds one Parquet dataset per table (`transactions.parquet`,
`blocks.parquet`, `contracts.parquet`, `scams.parquet`, `export_lines.parquet`).
Each function reads the tables it needs and returns the query's lazy
DataFrame. Jobs publish their results in the folder that `PUBLISH_SETTING` names.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import activity, addresses, chain, contracts, forecast, jobs, miners, quality, resemblance, results, scams, storage
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import export_lines as lines_src
from ledgerlens.sources.tables import (
    read_blocks,
    read_contracts,
    read_export_lines,
    read_scams,
    read_transactions,
)


# Names the folder that jobs publish in; unset, it lies below the shared checkpoint folder.
PUBLISH_SETTING = "spark.ledgerlens.publish.dir"


def _published(spark: SparkSession) -> str:
    return spark.conf.get(PUBLISH_SETTING, None) or f"{checkpoint_root(spark)}/published"


# Monthly activity and value

def monthly_tx_count(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_tx_count(read_transactions(spark, root))


def monthly_avg_value(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_avg_value(read_transactions(spark, root))


def monthly_total_value(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_total_value(read_transactions(spark, root))


def monthly_gas_price(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_gas_price(read_transactions(spark, root))


def value_by_recipient(spark: SparkSession, root: str) -> DataFrame:
    return activity.value_by_recipient(read_transactions(spark, root))


def gas_by_recipient_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.gas_by_recipient_month(read_transactions(spark, root))


def first_months(spark: SparkSession, root: str) -> DataFrame:
    return activity.first_months(read_transactions(spark, root))


def top_recipients_by_value(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_recipients_by_value(read_transactions(spark, root))


def creation_tx_monthly(spark: SparkSession, root: str) -> DataFrame:
    return activity.creation_tx_monthly(read_transactions(spark, root))


def monthly_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_addresses(read_transactions(spark, root))


def approx_monthly_distinct_recipients(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_monthly_distinct_recipients(read_transactions(spark, root))


def monthly_gas_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_gas_price_quantiles(read_transactions(spark, root))


def approx_heavy_recipients(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_heavy_recipients(read_transactions(spark, root))


# Contracts

def top_contracts_by_value(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_by_value(read_transactions(spark, root), read_contracts(spark, root))


def top_contracts_by_value_distinct(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_by_value_distinct(read_transactions(spark, root),
                                                     read_contracts(spark, root))


def monthly_contract_gas(spark: SparkSession, root: str) -> DataFrame:
    return contracts.monthly_contract_gas(read_transactions(spark, root), read_contracts(spark, root))


def monthly_contract_gas_distinct(spark: SparkSession, root: str) -> DataFrame:
    return contracts.monthly_contract_gas_distinct(read_transactions(spark, root),
                                                   read_contracts(spark, root))


def monthly_contract_share(spark: SparkSession, root: str) -> DataFrame:
    return contracts.monthly_contract_share(read_transactions(spark, root), read_contracts(spark, root))


def top_contracts_by_gas(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_by_gas(read_transactions(spark, root), read_contracts(spark, root))


def top_contracts_by_tx_count(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_by_tx_count(read_transactions(spark, root), read_contracts(spark, root))


def top_contracts_by_value_per_month(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_by_value_per_month(read_transactions(spark, root),
                                                      read_contracts(spark, root))


def idle_contracts(spark: SparkSession, root: str) -> DataFrame:
    return contracts.idle_contracts(read_transactions(spark, root), read_contracts(spark, root))


def monthly_ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    return contracts.monthly_ledger_summary(read_transactions(spark, root), read_contracts(spark, root))


# Miners and blocks

def top_miners_by_size(spark: SparkSession, root: str) -> DataFrame:
    return miners.top_miners_by_size(read_blocks(spark, root))


def top_miners_by_block_count(spark: SparkSession, root: str) -> DataFrame:
    return miners.top_miners_by_block_count(read_blocks(spark, root))


def miner_monthly_blocks(spark: SparkSession, root: str) -> DataFrame:
    return miners.miner_monthly_blocks(read_blocks(spark, root))


def monthly_block_stats(spark: SparkSession, root: str) -> DataFrame:
    return miners.monthly_block_stats(read_blocks(spark, root))


def competing_blocks(spark: SparkSession, root: str) -> DataFrame:
    return miners.competing_blocks(read_blocks(spark, root))


def block_hex_lengths(spark: SparkSession, root: str) -> DataFrame:
    return storage.block_hex_lengths(read_blocks(spark, root))


def block_storage_savings(spark: SparkSession, root: str) -> DataFrame:
    return storage.block_storage_savings(read_blocks(spark, root))


# Scams

def scam_transactions(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_transactions(read_transactions(spark, root), read_scams(spark, root))


def scam_monthly_by_category(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_monthly_by_category(read_transactions(spark, root), read_scams(spark, root))


def scam_totals_by_id(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_totals_by_id(read_transactions(spark, root), read_scams(spark, root))


def top_scams_by_average(spark: SparkSession, root: str) -> DataFrame:
    return scams.top_scams_by_average(read_transactions(spark, root), read_scams(spark, root))


def most_lucrative_scam(spark: SparkSession, root: str) -> DataFrame:
    return scams.most_lucrative_scam(read_transactions(spark, root), read_scams(spark, root))


def most_lucrative_scam_by_total(spark: SparkSession, root: str) -> DataFrame:
    return scams.most_lucrative_scam(read_transactions(spark, root), read_scams(spark, root), by="total")


def scam_categories(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_categories(read_transactions(spark, root), read_scams(spark, root))


def scam_category_series(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_category_series(read_transactions(spark, root), read_scams(spark, root))


def scam_address_totals(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_address_totals(read_transactions(spark, root), read_scams(spark, root))


def scam_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_activity_span(read_transactions(spark, root), read_scams(spark, root))


def scam_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_category_totals(read_transactions(spark, root), read_scams(spark, root))


def unpaid_scams(spark: SparkSession, root: str) -> DataFrame:
    return scams.unpaid_scams(read_transactions(spark, root), read_scams(spark, root))


def scam_victim_counts(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_victim_counts(read_transactions(spark, root), read_scams(spark, root))


def monthly_scam_share(spark: SparkSession, root: str) -> DataFrame:
    return scams.monthly_scam_share(read_transactions(spark, root), read_scams(spark, root))


def scam_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_category_pivot(read_transactions(spark, root), read_scams(spark, root))


# Data quality

def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_transactions(read_transactions(spark, root))


def address_case_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.address_case_variants(read_transactions(spark, root))


def block_hex_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.block_hex_anomalies(read_blocks(spark, root))


# Raw export lines

def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    return lines_src.parse_transaction_lines(read_export_lines(spark, root))


def parse_contracts(spark: SparkSession, root: str) -> DataFrame:
    return lines_src.parse_contract_lines(read_export_lines(spark, root))


def parse_blocks(spark: SparkSession, root: str) -> DataFrame:
    return lines_src.parse_block_lines(read_export_lines(spark, root))


def parse_scams(spark: SparkSession, root: str) -> DataFrame:
    return lines_src.parse_scam_lines(read_export_lines(spark, root))


def export_line_quality(spark: SparkSession, root: str) -> DataFrame:
    return lines_src.line_quality(read_export_lines(spark, root))


# Whole jobs over raw export lines

def monthly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.monthly_activity_job(read_export_lines(spark, root), _published(spark))


def top_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.top_contracts_job(read_export_lines(spark, root), _published(spark))


def top_miners_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.top_miners_job(read_export_lines(spark, root), _published(spark))


def scam_value_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.scam_value_job(read_export_lines(spark, root), _published(spark))


def gas_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.gas_trends_job(read_export_lines(spark, root), _published(spark))


def block_storage_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.block_storage_job(read_export_lines(spark, root), _published(spark))


def scam_report_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.scam_report_job(read_export_lines(spark, root), _published(spark))


def text_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """All reporting jobs over raw text files in `root`: one file or folder per source, named like it."""
    exports = {source: f"{root.rstrip('/')}/{source}" for source in lines_src.PARSERS}
    return jobs.text_reports_job(spark, exports, _published(spark))


def ledger_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ledger_ingest_job(read_export_lines(spark, root), _published(spark))


# Published results read back

def result_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return results.result_json_roundtrip(read_transactions(spark, root), read_contracts(spark, root),
                                         _published(spark))


def result_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return results.result_csv_roundtrip(read_transactions(spark, root), read_scams(spark, root),
                                        _published(spark))


def read_nested_result(spark: SparkSession, root: str) -> DataFrame:
    return results.read_nested_result(read_transactions(spark, root), read_contracts(spark, root),
                                      _published(spark))


# Further queries

def top_senders_by_value(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_senders_by_value(read_transactions(spark, root))


def reciprocal_pairs(spark: SparkSession, root: str) -> DataFrame:
    return activity.reciprocal_pairs(read_transactions(spark, root))


def scam_status_receipts(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_status_receipts(read_transactions(spark, root), read_scams(spark, root))


def token_contract_monthly(spark: SparkSession, root: str) -> DataFrame:
    return contracts.token_contract_monthly(read_transactions(spark, root), read_contracts(spark, root))


def bytecode_clone_families(spark: SparkSession, root: str) -> DataFrame:
    return contracts.bytecode_clone_families(read_transactions(spark, root), read_contracts(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_activity(read_transactions(spark, root))


def miner_concentration(spark: SparkSession, root: str) -> DataFrame:
    return miners.miner_concentration(read_blocks(spark, root))


def block_fullness_monthly(spark: SparkSession, root: str) -> DataFrame:
    return miners.block_fullness_monthly(read_blocks(spark, root))


def top_deployers(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_deployers(read_transactions(spark, root))


# The main chain and the completeness of the export

def canonical_blocks(spark: SparkSession, root: str) -> DataFrame:
    return chain.canonical_blocks(read_blocks(spark, root))


def settled_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return chain.settled_ledger_job(read_transactions(spark, root), read_blocks(spark, root), _published(spark))


def export_coverage_monthly(spark: SparkSession, root: str) -> DataFrame:
    return chain.export_coverage_monthly(read_transactions(spark, root), read_blocks(spark, root))


# Patterns in who pays whom, and what is called

def scam_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_campaigns(read_transactions(spark, root), read_scams(spark, root))


def contract_function_calls(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_function_calls(read_transactions(spark, root), read_contracts(spark, root))


def daily_value_window(spark: SparkSession, root: str) -> DataFrame:
    """The days around 16 October 2017, when a planned fork changed fees and rewards."""
    return activity.daily_value_window(read_transactions(spark, root), date(2017, 10, 16))


def nonce_gaps(spark: SparkSession, root: str) -> DataFrame:
    return activity.nonce_gaps(read_transactions(spark, root))


def scam_like_recipients(spark: SparkSession, root: str) -> DataFrame:
    return resemblance.scam_like_recipients(read_transactions(spark, root), read_scams(spark, root))


# Single addresses, and what comes next

def address_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_daily_balance(read_transactions(spark, root))


def address_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_profile_job(read_transactions(spark, root), read_blocks(spark, root), read_contracts(spark, root),
                                         read_scams(spark, root), _published(spark))


def address_rank(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_rank(read_transactions(spark, root))


def gas_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.gas_price_forecast(read_transactions(spark, root))
