"""PySpark analytics over smart-contract ledger exports.

Typed readers and validating parsers for transaction, block, contract and
scam-register exports, and composable DataFrame queries over them: monthly
activity and value, contract and miner rankings, scam receipts, gas trends,
block storage, data-quality reports, approximate summaries, whole publishing
jobs and streaming aggregates.
"""

__version__ = "0.1.0"
