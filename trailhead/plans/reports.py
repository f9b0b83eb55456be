"""The timeline and the cohort reports as stored tables, each built once from the inputs it depends on.

Every report starts from the stored timeline, and its long form from its stored wide form. While the
inputs of one of these stay as they are, no job computes it again; activity exports are read only to
build the timeline.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trailhead.plans import outcome, presentation, referral
from trailhead.plans import timeline as tl
from trailhead.plans.lineage import shared_folder
from trailhead.sources.builds import input_key, refreshed, stored_build, table_paths
from trailhead.sources.exports import ACTIVITY_SOURCES
from trailhead.sources.tables import write_csv

# Reporting year of the presentation cohorts; control terms run from fall 2022 to it.
AS_OF_YEAR = 2025
TIMELINE = "student_timeline"
TIMELINE_INPUTS = ("enrollment", *[s.table for s in ACTIVITY_SOURCES])
#: Each report with the table that it reads beside the timeline's.
REPORT_INPUTS = {
    "referral_activity": "referrals",
    "presentation_activity": "presentation_attendance",
    "outcome_activity": "outcome_survey",
}
#: Everything that can be published, in order.
OUTPUTS = (TIMELINE, *[f"{report}_{form}" for report in REPORT_INPUTS for form in ("wide", "long")])


def stored_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline of ``folder`` with its ``event_time``, from storage; built first if its inputs are new."""
    key = input_key(spark, table_paths(folder, TIMELINE_INPUTS))
    return spark.read.parquet(stored_build(spark, "timeline", key, lambda path: tl.write_timeline(tl.build_timeline(spark, folder), path)))


def presentation_members(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Both presentation cohorts of ``folder``."""
    attendance = presentation.read_attendance(spark, folder)
    controls = presentation.never_attended(tl.enrollment_clean(spark, folder), attendance, as_of_year)
    return presentation.cohorts(presentation.first_presentation(attendance), controls)


def _referral_wide(spark: SparkSession, folder: str, as_of_year: int) -> DataFrame:
    anchors = referral.referral_anchors(referral.read_referrals(spark, folder), keep_undated=True)
    return referral.activity_wide(anchors, referral.followup_days(anchors, stored_timeline(spark, folder)))


def _presentation_wide(spark: SparkSession, folder: str, as_of_year: int) -> DataFrame:
    return presentation.activity_wide(presentation_members(spark, folder, as_of_year), stored_timeline(spark, folder))


def _outcome_wide(spark: SparkSession, folder: str, as_of_year: int) -> DataFrame:
    return outcome.outcome_report(outcome.typed_survey(outcome.read_survey(spark, folder)), stored_timeline(spark, folder))


class Report(NamedTuple):
    """How a report's wide form is computed, and its long form from that."""

    wide: Callable[[SparkSession, str, int], DataFrame]
    long: Callable[[DataFrame], DataFrame]


REPORTS = {
    "referral_activity": Report(_referral_wide, referral.activity_long),
    "presentation_activity": Report(_presentation_wide, presentation.activity_long),
    "outcome_activity": Report(_outcome_wide, outcome.outcome_long),
}


def output_key(spark: SparkSession, folder: str, output: str, as_of_year: int = AS_OF_YEAR) -> str:
    """Key of the inputs that ``output`` depends on."""
    if output == TIMELINE:
        return input_key(spark, table_paths(folder, TIMELINE_INPUTS))
    report = output.rsplit("_", 1)[0]
    options = [as_of_year] if report == "presentation_activity" else []
    return input_key(spark, table_paths(folder, (*TIMELINE_INPUTS, REPORT_INPUTS[report])), *options)


def stored_report(spark: SparkSession, folder: str, report: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The wide form of ``report`` from storage; computed first if its inputs are new."""
    key = output_key(spark, folder, f"{report}_wide", as_of_year)
    path = stored_build(spark, report, key, lambda path: REPORTS[report].wide(spark, folder, as_of_year).write.parquet(path))
    return spark.read.parquet(path)


def output_rows(spark: SparkSession, folder: str, output: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The rows of one of :data:`OUTPUTS`."""
    if output == TIMELINE:
        return tl.as_timeline(stored_timeline(spark, folder))
    report, form = output.rsplit("_", 1)
    wide = stored_report(spark, folder, report, as_of_year)
    return wide if form == "wide" else REPORTS[report].long(wide)


class Published(NamedTuple):
    """One output: its rows, the path of its current CSV files, and whether they were written anew."""

    output: str
    rows: DataFrame
    path: str
    rebuilt: bool


def default_place(spark: SparkSession, folder: str) -> str:
    """Where outputs of ``folder`` go if the caller names no place: one folder for each input folder."""
    return f"{shared_folder(spark)}/outputs/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def publish(
    spark: SparkSession, folder: str, place: str | None = None, outputs: Iterable[str] = OUTPUTS, as_of_year: int = AS_OF_YEAR
) -> list[Published]:
    """Brings ``outputs`` at ``place`` up to date with the tables of ``folder``, as headered CSV.

    ``place`` has one folder for each output; :func:`trailhead.sources.builds.current_version` finds its
    current files. An output whose inputs have not changed is left as it is. A new one replaces the
    earlier one whole, and only once it is finished.
    """
    place, done = (place or default_place(spark, folder)).rstrip("/"), []
    for output in outputs:
        rows = output_rows(spark, folder, output, as_of_year)
        key = output_key(spark, folder, output, as_of_year)
        path, rebuilt = refreshed(spark, f"{place}/{output}", key, lambda path, rows=rows: write_csv(rows, path))
        done.append(Published(output, rows, path, rebuilt))
    return done
