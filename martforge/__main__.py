"""Command line: run the full refresh, or one query, over a folder of raw tables.

    python -m martforge refresh --raw /data/raw --root /data/warehouse --database sales_dw
    python -m martforge query daily_sales --raw /data/raw --out /data/out/daily_sales

The session comes from ``spark-submit`` (or a local one); it is sized for the
input before the job runs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martforge.plans import queries
from martforge.plans.pipeline import Warehouse, full_refresh
from martforge.tuning import apply_scale_settings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="clean, join, publish and validate")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--database", default="sales_dw")
    refresh.add_argument("--as-of", default=queries.AS_OF)
    one = sub.add_parser("query", help="run one query and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--raw", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"martforge-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    apply_scale_settings(spark, args.raw)
    if args.command == "refresh":
        for row in full_refresh(spark, args.raw, Warehouse(args.root.rstrip("/"), args.database), args.as_of).collect():
            print(f"{row.dataset}\t{row.row_count}")
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or not callable(fn):
            parser.error(f"unknown query {args.name}")
        fn(spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
