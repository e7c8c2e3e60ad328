"""The command line lists the queries and writes one query's result."""

from __future__ import annotations

import json
import os

from ledgerlens.__main__ import main, query_names
from tests.conftest import data_dir


def test_list(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_tx_count" in listed and listed == query_names()


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["top_miners_by_size", data_dir("sf0.001"), out, "--format", "json"]) == 0
    rows = [json.loads(line) for f in os.listdir(out) if f.startswith("part-")
            for line in open(os.path.join(out, f))]
    assert len(rows) == 10 and set(rows[0]) == {"miner", "total_size"}
