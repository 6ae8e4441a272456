"""Command line: run the refresh, or any query over a tables folder, as a Spark application.

    python -m lakemart refresh --feed <folder of delivered CSV> --root <lake root>
    python -m lakemart run reports.top_countries_per_year --tables <folder> --out <folder>

``run`` takes ``<module>.<function>`` below ``lakemart.plans`` (or ``streaming.runs.<function>``)
naming a function of (spark, tables_dir), and writes its result as Parquet (or CSV with
``--format csv``), replacing ``--out``.  Submit it with spark-submit on a cluster; the session
comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def _resolve(target: str):
    module_name, _, function_name = target.rpartition(".")
    package = "lakemart" if module_name.startswith("streaming.") else "lakemart.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakemart")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="land, clean, aggregate, export and publish")
    refresh.add_argument("--feed", required=True, help="folder of delivered CSV files")
    refresh.add_argument("--root", required=True, help="root folder of the lake layers")
    run = commands.add_parser("run", help="run one query over a tables folder and store its result")
    run.add_argument("query", help="<module>.<function>, e.g. reports.top_countries_per_year")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="folder to write the result to (replaced)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while running")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"lakemart {args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.command == "refresh":
        from lakemart.plans import jobs
        from lakemart.spec import PipelineSpec

        publication = jobs.refresh(spark, PipelineSpec.under(args.root), args.feed)
        publication.report.show(truncate=False)
        return 0
    result = _resolve(args.query)(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
