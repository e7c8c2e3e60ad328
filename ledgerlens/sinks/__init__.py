"""Sinks: run folders and JSON, CSV, Parquet and positional-array writers."""

from ledgerlens.sinks.results import (
    positional_record,
    run_folder,
    write_csv,
    write_json,
    write_parquet,
    write_positional_array,
)

__all__ = [
    "positional_record",
    "run_folder",
    "write_csv",
    "write_json",
    "write_parquet",
    "write_positional_array",
]
