"""Run one job over a folder of tables and write its result.

    python -m overage_audit success_rate_by_category /data/audit --out /data/reports/rate
    python -m overage_audit csv_load /data/exports --strict
    python -m overage_audit --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from overage_audit import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main() -> None:
    parser = argparse.ArgumentParser(prog="overage_audit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files (csv_load: CSV files)")
    parser.add_argument("--out", help="write the result to this new folder as Parquet (default: show 20 rows)")
    parser.add_argument("--strict", action="store_true", help="fail a load that rejects any row, and write nothing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args()
    names = available()
    if args.list or not args.job:
        for name in sorted(names):
            doc = (names[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    options = {"strict": True} if args.strict else {}
    if args.strict and "strict" not in inspect.signature(names[args.job]).parameters:
        parser.error(f"{args.job} has no strict mode")
    builder = SparkSession.builder.appName(f"overage-audit-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    result = names[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
