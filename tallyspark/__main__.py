"""Command line: list the reports and jobs, or run one over a data folder.

    python -m tallyspark list
    python -m tallyspark run daily_revenue_all_days /data/current --out /data/reports/daily --show 20

``run`` uses the active Spark configuration (``spark-submit`` settings, or a local
session when started with plain ``python``). ``--out`` writes the result as Parquet.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report and job names")
    run = sub.add_parser("run", help="run a report or job over a data folder")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder with one <table>.parquet per table")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    from tallyspark.plans.catalog import CATALOG

    if args.command == "list":
        for name in sorted(CATALOG):
            print(name)
        return 0
    if args.name not in CATALOG:
        print(f"unknown report {args.name!r}; see 'python -m tallyspark list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        from tallyspark.session import local_session

        active = local_session()
    result = CATALOG[args.name](active, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
