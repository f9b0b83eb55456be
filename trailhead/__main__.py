"""Command line: write the timeline and cohort reports of a folder of exports.

    python -m trailhead INPUT_FOLDER OUTPUT_FOLDER [referral presentation outcome] [--as-of-year 2025] [--columns COLUMNS.json]

The inputs are Parquet tables or, with ``--columns``, CSV files whose headers that file maps.

Runs on the session given by ``spark-submit`` or, without one, a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from trailhead.plans.bundle import REPORTS, report_bundle
from trailhead.plans.inputs import read_specs, stored_csv_inputs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="trailhead", description="Timeline and cohort reports of career-office exports.")
    parser.add_argument("input", help="folder holding the input tables as Parquet, or CSV files")
    parser.add_argument("output", help="folder for the CSV outputs")
    parser.add_argument("reports", nargs="*", help=f"any of {', '.join(REPORTS)} (default: all)")
    parser.add_argument("--as-of-year", type=int, default=2025, help="last year of eligible presentation control terms")
    parser.add_argument("--columns", help="JSON file naming each input's CSV files and headers")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("trailhead").getOrCreate()
    tables = args.input
    if args.columns:
        tables = stored_csv_inputs(spark, read_specs(spark, args.columns, args.input))
    manifest = report_bundle(spark, tables, args.output, reports=tuple(args.reports or REPORTS), as_of_year=args.as_of_year)
    for row in manifest.collect():
        print(f"{row['output']}: {row['rows']} rows -> {row['path']}")


if __name__ == "__main__":
    main()
