"""Run one report from the command line.

    python -m marketlens lane_hotspots /data/marketplace                 # print the rows
    python -m marketlens order_facts /data/marketplace --output /data/out/order_facts
    python -m marketlens --list

The session comes from the environment (spark-submit or a configured
SparkSession builder); jobs that write keep their outputs under
spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens.plans import reports


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(reports).items()
        if inspect.isfunction(fn) and fn.__module__ == reports.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description="Run one marketlens report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when no --output is given")
    parser.add_argument("--list", action="store_true", help="list the report names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if args.report not in available() or not args.tables_dir:
        parser.error(f"choose a report from --list and give the tables folder (got {args.report!r})")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marketlens-{args.report}").getOrCreate()
    result = getattr(reports, args.report)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
