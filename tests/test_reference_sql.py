"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerlens import reports
from ledgerlens.plans.sql import reference_names, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_over

NAMES = [n for n in reference_names() if hasattr(reports, n)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    sql = reference_sql(name)
    con = duckdb_over(folder)
    expected_cursor = con.execute(sql)
    expected_cols = [d[0] for d in expected_cursor.description]
    expected = expected_cursor.fetchall()
    df = getattr(reports, name)(spark, folder)
    assert df.columns == expected_cols
    ordered = "ORDER BY" in sql.upper() and "LIMIT" in sql.upper()
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=ordered)
