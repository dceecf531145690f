"""Command line: ``python -m tickline list`` or ``python -m tickline run JOB TABLES [--out PATH | --show N]``.

``run`` executes one job over the folder of tables with the session that
``spark-submit`` (or the local default) provides, and either writes the
result as Parquet to ``--out`` (the rows stay on the executors) or prints
its first ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the tables, one <name>.parquet each")
    out = run.add_mutually_exclusive_group()
    out.add_argument("--out", help="write the result as Parquet to this path")
    out.add_argument("--show", type=int, default=20, help="print this many rows (default 20)")
    args = parser.parse_args(argv)

    from tickline.plans.catalog import JOBS

    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {(inspect.getdoc(job) or '').splitlines()[0]}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'python -m tickline list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tickline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
