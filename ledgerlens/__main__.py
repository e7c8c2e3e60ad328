"""Command line: run one query over a ledger folder and write its result.

    spark-submit --py-files ledgerlens.zip -m ledgerlens QUERY ROOT OUTPUT [--format parquet|json|csv]
    python -m ledgerlens --list

The output folder must not exist yet; results are written by Spark, never
collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens import reports
from ledgerlens.session import RECOMMENDED_CONF
from ledgerlens.sinks import write_csv, write_json, write_parquet

WRITERS = {"parquet": write_parquet, "json": write_json, "csv": write_csv}


def query_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
                  if f.__module__ == reports.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("root", nargs="?", help="ledger folder with one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=sorted(WRITERS), default="parquet")
    parser.add_argument("--publish-to", help="folder in which jobs publish their results, each run in a new one")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on (off by default)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(query_names()))
        return 0
    if not (args.query and args.root and args.output):
        parser.error("QUERY, ROOT and OUTPUT are required")
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}")
    existing = SparkSession.getActiveSession()
    builder = (SparkSession.builder.appName(f"ledgerlens-{args.query}")
               .config("spark.ui.enabled", str(args.ui).lower()))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.publish_to:
        spark.conf.set(reports.PUBLISH_SETTING, args.publish_to)
    try:
        WRITERS[args.format](getattr(reports, args.query)(spark, args.root), args.output)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
