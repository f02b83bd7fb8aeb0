"""Command line: run the batch, or write one report of a raw-tables folder.

    spark-submit --py-files wxetl.zip wxetl/__main__.py etl --catalogue-url URL \
        --readings-url URL --raw ROOT --clean ROOT --warehouse ROOT
    spark-submit --py-files wxetl.zip wxetl/__main__.py report country_year_climate \
        --folder DIR --out DIR

or, with pyspark installed locally, ``python -m wxetl ...`` with the same arguments.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wxetl.plans import etl, reports


def _report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wxetl")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("etl", help="land, clean, load and check")
    run.add_argument("--catalogue-url", required=True)
    run.add_argument("--readings-url", required=True)
    run.add_argument("--raw", required=True)
    run.add_argument("--clean", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--min-rows", type=int, default=1)
    run.add_argument("--max-nulls", type=int, default=0)
    run.add_argument("--max-concurrency", type=int, default=16)
    rep = sub.add_parser("report", help="write one report")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--folder", required=True, help="folder of raw tables")
    rep.add_argument("--out", required=True, help="output folder (Parquet)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wxetl-{args.command}").getOrCreate()
    if args.command == "etl":
        layout = etl.EtlLayout(args.catalogue_url, args.readings_url, args.raw, args.clean, args.warehouse)
        result = etl.weather_etl(spark, layout, args.min_rows, args.max_nulls, args.max_concurrency)
        result.report.show(truncate=False)
    else:
        getattr(reports, args.name)(spark, args.folder).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
