"""Structured Streaming: restart-safe aggregates over arriving files, and incremental ingest."""
from ledgerlens.streaming.ingest import ingest_transaction_files, read_ingested

__all__ = [
    "ingest_transaction_files",
    "read_ingested",
]
