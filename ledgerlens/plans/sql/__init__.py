"""DuckDB reference SQL, one file per query, over views named after the ledger tables.

Each file states what its query returns in plain SQL, so tests can compare
the Spark plan with an independent engine on the same Parquet tables.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The reference SQL of query `name`."""
    return files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
