"""Command line: run the pipeline stages or write any report.

    python -m lakemart refresh --source <snapshots> --lake <root>
    python -m lakemart extract --source <snapshots> --lake <root>
    python -m lakemart extract --jdbc-url <url> --jdbc-option user=... --lake <root>
    python -m lakemart curate --lake <root> [--append]
    python -m lakemart publish --lake <root>
    python -m lakemart report <name> --source <snapshots> --out <folder>
    python -m lakemart sql "SELECT ... FROM presentation.clv" --lake <root> [--out <folder>]
    python -m lakemart list

``--lake`` and ``--out`` may be any URI Spark can write. Reports that write
intermediate folders use ``spark.checkpoint.dir``, which must name a folder
every executor can reach (pass it with ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import sys

from lakemart.plans import (
    analytics,
    baskets,
    cleaning,
    customer_history,
    data_quality,
    estimates,
    maintenance,
    marts,
    models,
    organisation,
    recommendations,
    row_measures,
    sales_table,
    settlement,
    stages,
    stock,
)
from lakemart.session import build_session

REPORT_MODULES = (marts, row_measures, analytics, data_quality, maintenance, organisation,
                  baskets, estimates, models, stages, customer_history, settlement, sales_table, cleaning, stock,
                  recommendations)


def reports() -> dict:
    out = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            if name.startswith("run_") and getattr(module, name).__module__ == module.__name__:
                out[name[4:]] = getattr(module, name)
    return out


def jdbc_splits(options: list[str]) -> dict[str, tuple[str, int, int, int]]:
    """``table:column:lower:upper:partitions`` options by table."""
    parts = [option.split(":") for option in options]
    return {table: (column, int(lower), int(upper), int(count)) for table, column, lower, upper, count in parts}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakemart")
    parser.add_argument("command", choices=["refresh", "extract", "curate", "publish", "report",
                                            "sql", "list"])
    parser.add_argument("name", nargs="?", help="report name, or the query text for sql")
    parser.add_argument("--source", help="folder of <table>.parquet snapshots")
    parser.add_argument("--lake", help="lake root folder")
    parser.add_argument("--out", help="output folder for a report")
    parser.add_argument("--jdbc-url", help="read source tables from this database instead")
    parser.add_argument("--jdbc-option", action="append", default=[],
                        help="key=value JDBC connection property (user, password, driver, ...)")
    parser.add_argument("--jdbc-split", action="append", default=[], metavar="TABLE:COLUMN:LOWER:UPPER:PARTITIONS",
                        help="read a table in parallel ranges of a numeric column")
    parser.add_argument("--append", action="store_true", help="curate in append mode")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, extra=extra)
    if args.command == "report":
        job = reports()[args.name]
        job(spark, args.source).write.mode("overwrite").parquet(args.out)
        return 0
    lake = stages.Lake(args.lake)
    if args.command == "sql":
        # The catalog lives in the session: declare the published marts, then query them.
        stages.declare_marts(spark, lake)
        result = spark.sql(args.name)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(truncate=False)
        return 0
    if args.command in ("extract", "refresh"):
        if args.jdbc_url:
            options = dict(item.split("=", 1) for item in args.jdbc_option)
            reader = stages.jdbc_source_reader(spark, args.jdbc_url, options,
                                               splits=jdbc_splits(args.jdbc_split),
                                               source_names={"order_headers": "orders"})
        elif args.source:
            reader = stages.source_reader(spark, args.source)
        else:
            parser.error("--source or --jdbc-url is required")
    if args.command == "refresh":
        stages.refresh(spark, lake, reader).show(truncate=False)
    elif args.command == "extract":
        stages.extract(spark, lake, reader)
    elif args.command == "curate":
        stages.curate(spark, lake, mode="append" if args.append else "overwrite")
    elif args.command == "publish":
        stages.publish(spark, lake)
    return 0


if __name__ == "__main__":
    sys.exit(main())
