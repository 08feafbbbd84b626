"""Command line: run one job over a folder of tables and store its result.

    python -m vitrine list
    python -m vitrine run <job> <tables_dir> <output_dir> [--format parquet|csv]

With ``spark-submit``, pass this module's file as the application. The
session is the one ``spark-submit`` configures; without it, a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from vitrine.plans import captures, dashboard, landing, refresh, storage, streams, trends

_MODULES = (dashboard, landing, captures, storage, refresh, trends, streams)


def jobs() -> dict[str, object]:
    """Every function of ``(spark, tables_dir)`` in the job modules that returns a table."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"vitrine-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output_dir)
    else:
        writer.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
