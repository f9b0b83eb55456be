"""The report bundle: the timeline and the chosen cohort reports as CSV outputs at one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhead.plans.reports import AS_OF_YEAR, TIMELINE, publish

REPORTS = ("referral", "presentation", "outcome")


def report_bundle(spark: SparkSession, folder: str, out: str | None = None, reports=REPORTS, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Publish the timeline and the chosen reports at ``out``; returns (output, path, rows, rebuilt) per output."""
    unknown = set(reports) - set(REPORTS)
    if unknown:
        raise ValueError(f"unknown reports {sorted(unknown)}; choose from {REPORTS}")
    outputs = [TIMELINE, *[f"{report}_activity_{form}" for report in REPORTS if report in reports for form in ("wide", "long")]]
    manifest = [(p.output, p.path, p.rows.count(), p.rebuilt) for p in publish(spark, folder, out, outputs, as_of_year)]
    return spark.createDataFrame(manifest, "output string, path string, rows bigint, rebuilt boolean")
