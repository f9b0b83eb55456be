"""The hand-worked example: date boundaries, null rules and the report shapes."""

from __future__ import annotations

import pandas as pd
import pytest

from handmade import write_tables
from trailhead import jobs


@pytest.fixture(scope="module")
def hand(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    write_tables(folder)
    return folder


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_timeline_rows(spark, hand):
    tl = jobs.student_timeline(spark, hand)
    per = {r["Student_ID"]: r["n"] for r in tl.groupBy("Student_ID").count().withColumnRenamed("count", "n").collect()}
    # Summer, sub-term 05, graduate and id-less events drop; the repeated enrollment row counts once.
    assert per == {"001": 8, "002": 1}
    assert set(tl.columns[:13]) >= {"Student_ID", "term_code_key", "fg"}
    row = tl.where("Event_Type = 'Career_Fairs'").first()
    assert (row["Year"], row["Term_Code"], row["term_code_key"], row["college_year"], row["Date"], row["Key"]) == (
        "2023", "40", "202335", "Sophomore", "20231004", "40")


def test_referral_report(spark, hand):
    wide = as_dict(jobs.referral_activity_wide(spark, hand), "Email")
    first = wide["s001@example.edu"]
    # The anchor day itself is excluded and two logins on one day are one day.
    assert [first[t] for t in ("Applications", "Appointments", "Career_Fairs", "Events", "Logins")] == [1, 1, 1, 1, 1]
    assert first["Term"] == "202240"
    second = wide["s002@example.edu"]
    assert second["Term"] is None and second["Logins"] is None
    assert "s003@example.edu" not in wide
    assert jobs.referral_activity_long(spark, hand).count() == 10
    filled = as_dict(jobs.referral_activity_filled(spark, hand), "Email")["s002@example.edu"]
    assert filled["Term"] == "202240" and filled["Logins"] == 0


def test_presentation_report(spark, hand):
    rows = {(r["Student_ID"], r["Tag"]): r.asDict() for r in jobs.presentation_activity_wide(spark, hand).collect()}
    treated = rows[("001", "single")]
    assert [treated[t] for t in ("Applications", "Appointments", "Career_Fairs", "Events", "Logins")] == [1, 1, 1, 2, 2]
    control = rows[("002", "no")]
    assert [control[t] for t in ("Applications", "Appointments", "Career_Fairs", "Events", "Logins")] == [0, 0, 0, 0, 1]
    assert ("003", "no") not in rows
    assert jobs.presentation_activity_long(spark, hand).count() == 10
    everyone = {(r["Student_ID"], r["Tag"]) for r in jobs.presentation_activity_all_members(spark, hand).collect()}
    assert ("003", "no") in everyone


def test_outcome_report(spark, hand):
    wide = as_dict(jobs.outcome_activity_wide(spark, hand), "Student_ID")
    first = wide["001"]
    # The 18:00 application on the response day counts: its midnight precedes 15:00.
    assert [first[c] for c in ("Total_Applications", "Total_Appointments", "Total_Career_Fairs", "Total_Events", "Total_Logins")] == [1, 1, 1, 2, 3]
    assert first["outcome"] == "1" and first["internships"] == "1" and first["outcome_desc"] == "Employed Full-Time"
    third = wide["003"]
    assert third["outcome"] == "0" and third["fg"] == "0" and third["Total_Logins"] == 0
    assert "002" not in wide
    assert jobs.outcome_activity_long(spark, hand).count() == 40


def test_report_bundle_writes_seven_outputs(spark, hand, tmp_path):
    from trailhead.plans.bundle import report_bundle

    manifest = {r["output"]: r["rows"] for r in report_bundle(spark, hand, str(tmp_path / "out")).collect()}
    assert manifest == {
        "student_timeline": 9, "referral_activity_wide": 2, "referral_activity_long": 10, "presentation_activity_wide": 2,
        "presentation_activity_long": 10, "outcome_activity_wide": 2, "outcome_activity_long": 40,
    }
    again = {r["output"]: r["rows"] for r in report_bundle(spark, hand, str(tmp_path / "out"), reports=("referral",)).collect()}
    assert again == {"student_timeline": 9, "referral_activity_wide": 2, "referral_activity_long": 10}


def test_control_programs_stay_as_exported(spark, tmp_path):
    write_tables(str(tmp_path))
    path = tmp_path / "enrollment.parquet"
    student = pd.read_parquet(path).head(1).assign(Student_ID="777", term_code_key="202240", college_year="Freshman")
    # Made-up second major whose program text looks like a missing value.
    pd.concat([student.assign(college_program="Zoology"), student.assign(college_program="NA")]).to_parquet(path, index=False)
    kept = jobs.never_attended_freshmen(spark, str(tmp_path)).where("Student_ID = '777'").collect()
    assert [row["college_program"] for row in kept] == ["NA"]
