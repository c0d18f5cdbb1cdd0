"""Run one job from the command line and write its result as Parquet.

    python -m tessera stock.dealers_above_average_stock /data/tables /data/results/above_average

The job is ``<module>.<function>`` of ``tessera.plans``; it reads the tables
under the given folder and its result is written to the output folder (which
must not exist).  With ``--current-sales`` it starts from the snapshot that a
sales stream keeps in that folder, not from the whole sales feed.  Spark settings come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tessera.plans.common import WithCurrentSales
from tessera.streaming import latest_sales_snapshot


def resolve(job: str):
    module, _, function = job.rpartition(".")
    if not module:
        raise SystemExit("job must be <module>.<function>, e.g. stock.dealers_above_average_stock")
    return getattr(importlib.import_module(f"tessera.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run a tessera job.")
    parser.add_argument("job", help="<module>.<function> in tessera.plans")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--current-sales", metavar="FOLDER", help="where maintain_sales_snapshot keeps its snapshots")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    tables = args.tables
    if args.current_sales:
        tables = WithCurrentSales(tables, latest_sales_snapshot(spark, args.current_sales))
    job(spark, tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
