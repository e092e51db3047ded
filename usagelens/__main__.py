"""Command line: ``python -m usagelens COMMAND ...``.

Commands:

* ``daily DATA WAREHOUSE [--as-of D]`` — one daily run: check the batches,
  restate the core tables and the touched months of the marts;
* ``backfill DATA WAREHOUSE --from A --to B`` — replay the daily adoption
  refresh for every run date from A to B, in order;
* ``report NAME DATA OUT`` — write one report (``run_NAME`` of a jobs
  module) as Parquet to OUT.

The Spark session comes from ``spark-submit`` or the environment; nothing
here sets cluster options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from usagelens import DEFAULT_RUN_DATE
from usagelens.plans import activity, adoption, cohort_state, quality, refresh, restate, retention, trailing, upgrades, users, versions

REPORT_MODULES = [
    retention, adoption, upgrades, activity, users, versions, trailing, quality, refresh, restate, cohort_state,
]


def find_report(name: str):
    """The ``run_<name>`` job of the jobs modules."""
    for module in REPORT_MODULES:
        job = getattr(module, f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="usagelens")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily")
    daily.add_argument("data")
    daily.add_argument("warehouse")
    daily.add_argument("--as-of", default=DEFAULT_RUN_DATE)
    back = sub.add_parser("backfill")
    back.add_argument("data")
    back.add_argument("warehouse")
    back.add_argument("--from", dest="first", required=True)
    back.add_argument("--to", dest="last", required=True)
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("data")
    report.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"usagelens-{args.command}").getOrCreate()
    if args.command == "daily":
        refresh.daily_full_refresh(refresh.Warehouse(spark, args.warehouse), refresh.Inputs(spark, args.data), args.as_of)
    elif args.command == "backfill":
        i = refresh.Inputs(spark, args.data)
        refresh.backfill_new_user_adoption(
            refresh.Warehouse(spark, args.warehouse), i.usage_events(), i.app_users(), args.first, args.last
        )
    else:
        find_report(args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
