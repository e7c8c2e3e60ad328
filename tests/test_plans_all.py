"""Plan shape of every table query: built-in operators only, top-k without a full sort."""

from __future__ import annotations

import inspect

import pytest

from ledgerlens import reports
from tests.compare import plan_text
from tests.conftest import data_dir

WRITING = {"monthly_activity_job", "top_contracts_job", "top_miners_job", "scam_value_job", "gas_trends_job",
           "block_storage_job", "scam_report_job", "ledger_ingest_job", "result_json_roundtrip",
           "result_csv_roundtrip", "read_nested_result", "settled_ledger_job", "text_reports_job", "address_profile_job"}
NAMES = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
               if f.__module__ == reports.__name__ and not n.startswith("_") and n not in WRITING)


@pytest.mark.parametrize("name", NAMES)
def test_plan_uses_built_in_operators(spark, name):
    plan = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name.startswith(("top_", "most_lucrative", "first_months")) and not name.endswith("per_month"):
        assert "TakeOrderedAndProject" in plan
