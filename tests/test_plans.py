"""Physical plans: no Python row functions, no cartesian products, no nested-loop joins."""

from __future__ import annotations

from functools import partial

import pytest

from trailhead import jobs
from trailhead.functions.dates import ACTIVITY_LAYOUTS
from trailhead.plans import matching, presentation
from trailhead.plans.timeline import build_timeline

JOBS = [
    "student_timeline", "referral_activity_wide", "presentation_activity_wide", "outcome_activity_wide",
    "login_sessions", "activity_type_transitions", "export_overlap_check", "retention_by_entry_term",
    "engagement_rate_by_class_year", "activity_ingest_quarantine", "matched_presentation_controls",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_operators(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_latest_export_filter_reaches_the_scan(spark, small_dir):
    plan = jobs.latest_export_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(export_file), EqualTo(export_file," in plan


def test_dates_are_parsed_once(spark, small_dir):
    # Each layout's pattern is tested in one place, however many conditions the join puts on the time.
    plan = build_timeline(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" RLIKE ") + plan.count("RLIKE(") == len(ACTIVITY_LAYOUTS)


def test_timeline_join_sorts_neither_side(spark, small_dir):
    plan = build_timeline(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_type_filter_scans_one_source(spark, small_dir):
    events = jobs.activity_events(spark, small_dir).where("Event_Type = 'Events'")
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["referral_activity_wide", "presentation_activity_wide", "outcome_activity_wide"])
def test_reports_reduce_to_days_before_the_anchor_join(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan


@pytest.mark.parametrize("counts", [partial(presentation.activity_wide, keep_inactive=True), matching.counts_since_term_start])
def test_activity_days_are_merged_and_not_broadcast(spark, tmp_path, counts):
    # Stored in a few kilobytes, both tables look small enough for a broadcast.
    spark.sql("SELECT 's1' Student_ID, '20230105' Date, 'Logins' Event_Type").write.parquet(f"{tmp_path}/timeline")
    member = "SELECT 's1' Student_ID, 'Arts' college_program, 'Music' college_major, '202310' term_code_key, DATE'2023-01-01' anchor_day, 'single' Tag"
    spark.sql(member).write.parquet(f"{tmp_path}/members")
    result = counts(spark.read.parquet(f"{tmp_path}/members"), spark.read.parquet(f"{tmp_path}/timeline"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert [row.Logins for row in result.collect()] == [1]
