"""Stored builds and replaced outputs: unchanged inputs are read once, and readers see whole versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from handmade import write_tables
from trailhead import jobs
from trailhead.plans import reports
from trailhead.plans.outcome import PAIR_COLUMNS
from trailhead.plans.timeline import build_timeline
from trailhead.sources.builds import current_version, refreshed, replace_version, superseded_versions


@pytest.fixture()
def inputs(tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    write_tables(str(folder))
    return folder


def change(folder, table):
    """Each row once more."""
    path = folder / f"{table}.parquet"
    df = pd.read_parquet(path)
    pd.concat([df, df]).to_parquet(path, index=False)


def test_reports_share_one_timeline_until_its_inputs_change(spark, inputs):
    folder = str(inputs)
    first = reports.stored_timeline(spark, folder).inputFiles()
    for report in reports.REPORTS.values():
        read = {os.path.basename(path) for path in report.wide(spark, folder, 2025).inputFiles()}
        # Activity exports are behind the stored timeline.
        assert not read & {"logins.parquet", "applications.parquet", "event_attendance.parquet"}
    change(inputs, "referrals")
    assert reports.stored_timeline(spark, folder).inputFiles() == first
    rows = reports.stored_timeline(spark, folder).count()
    change(inputs, "applications")
    assert reports.stored_timeline(spark, folder).inputFiles() != first
    assert reports.stored_timeline(spark, folder).count() > rows


def test_published_outputs_replace_each_other(spark, inputs, tmp_path):
    folder, place = str(inputs), str(tmp_path / "out")
    outputs = ["referral_activity_wide", "outcome_activity_long"]
    assert [p.rebuilt for p in reports.publish(spark, folder, place, outputs)] == [True, True]
    assert [p.rebuilt for p in reports.publish(spark, folder, place, outputs)] == [False, False]
    change(inputs, "referrals")
    again = reports.publish(spark, folder, place, outputs)
    assert [p.rebuilt for p in again] == [True, False]
    where = f"{place}/referral_activity_wide"
    assert current_version(spark, where)[0] == again[0].path
    assert len(superseded_versions(spark, where)) == 1
    assert spark.read.option("header", True).csv(again[0].path).count() == again[0].rows.count()


def test_a_stopped_run_leaves_the_earlier_version(spark, tmp_path):
    place = str(tmp_path)

    def write(path, rows=3):
        spark.range(rows).write.parquet(path)

    first = replace_version(spark, place, "a", write)

    def stopped(path):
        write(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        replace_version(spark, place, "b", stopped)
    assert current_version(spark, place) == (first, "a")
    assert refreshed(spark, place, "a", stopped) == (first, False)
    second, rebuilt = refreshed(spark, place, "b", lambda path: write(path, 5))
    assert rebuilt and spark.read.parquet(second).count() == 5
    assert len(superseded_versions(spark, place)) == 2


def test_missing_value_texts_are_null_in_the_timeline(spark, inputs):
    path = inputs / "applications.parquet"
    # Made-up values that an export might write for a missing email.
    pd.read_parquet(path).assign(Email="#N/A N/A").to_parquet(path, index=False)
    found = build_timeline(spark, str(inputs)).where("Event_Type = 'Applications'")
    assert found.count() > 0 and found.where("Email is not null").count() == 0


def test_observed_pairs_hold_the_counts_of_the_full_report(spark, inputs):
    wide, observed = (job(spark, str(inputs)) for job in (jobs.outcome_activity_wide, jobs.outcome_activity_observed_only))
    left_out = set(wide.columns) - set(observed.columns)
    assert left_out < set(PAIR_COLUMNS)
    assert all(not row[name] for row in wide.collect() for name in left_out)
    assert sorted(map(str, observed.collect())) == sorted(map(str, wide.select(observed.columns).collect()))
