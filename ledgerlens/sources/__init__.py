"""Sources: ledger tables, raw export lines, saved results and object-store settings."""

from ledgerlens.sources.export_lines import (
    PARSERS,
    line_quality,
    parse_block_lines,
    parse_contract_lines,
    parse_scam_lines,
    parse_transaction_lines,
    read_export_files,
)
from ledgerlens.sources.tables import (
    read_blocks,
    read_contracts,
    read_export_lines,
    read_scams,
    read_table,
    read_transactions,
    register_views,
    table_path,
)

__all__ = [
    "PARSERS",
    "line_quality",
    "parse_block_lines",
    "parse_contract_lines",
    "parse_scam_lines",
    "parse_transaction_lines",
    "read_blocks",
    "read_contracts",
    "read_export_files",
    "read_export_lines",
    "read_scams",
    "read_table",
    "read_transactions",
    "register_views",
    "table_path",
]
