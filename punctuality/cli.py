"""Command line: run the report job, or any job over a tables folder.

    python -m punctuality.cli report --flights 'in/ontime/*.csv' --airports in/airports.csv \\
        --out out/report --sep ,
    python -m punctuality.cli job route_report_rows --tables warehouse/ontime --out out/rows

``report`` reads flight and airport text files and writes the report's text
part files to a new folder.  ``job`` runs one function of
:mod:`punctuality.plans.jobs` and writes its result as a new Parquet table.
A job that stores its own tables stores them in ``--out``; the statistics store
and the feed streams go on from what an earlier run left there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from punctuality.plans import jobs, report
from punctuality.sources.sinks import write_table


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="punctuality")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="flight and airport text files to a report folder")
    rep.add_argument("--flights", nargs="+", required=True)
    rep.add_argument("--airports", nargs="+", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--sep", default=".")
    run = sub.add_parser("job", help="one job over a tables folder, written as Parquet")
    run.add_argument("name", choices=job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"punctuality-{args.command}").getOrCreate()
    if args.command == "report":
        report.write_report_from_text_files(spark, args.flights, args.airports, args.out, args.sep)
    else:
        job = getattr(jobs, args.name)
        own = [p for p in inspect.signature(job).parameters if p in ("output_dir", "store_dir")]
        if own:
            job(spark, args.tables, **{own[0]: args.out})
        else:
            write_table(job(spark, args.tables), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
