"""Work is dealt out by what is known of the rows, so that no task's share grows with the tables."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from trailhead.operators import sequences
from trailhead.plans import advising, identity, quality
from trailhead.plans.timeline import write_timeline
from trailhead.sources import tables


@pytest.fixture
def logins(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"s{i % 7}", start + dt.timedelta(minutes=17 * i), "Logins" if i % 3 else "Events") for i in range(300)]
    return spark.createDataFrame(rows, "Student_ID string, event_time timestamp_ntz, Event_Type string")


def test_sorting_is_shared_by_as_many_tasks_as_the_rows_need(logins, monkeypatch):
    monkeypatch.setattr(sequences, "TASK_ROWS", 60)
    tasks = sequences.tasks_for(logins.count())
    assert tasks == 5
    for found, dealt in (
        [sequences.sessions(logins, "Student_ID", "event_time", tasks=t) for t in (None, tasks)],
        [sequences.transitions(logins, "Student_ID", "event_time", "Event_Type", tasks=t) for t in (None, tasks)],
    ):
        assert sorted(map(str, found.collect())) == sorted(map(str, dealt.collect()))
        assert dealt._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2


def test_stored_timeline_is_in_order_over_files_of_bounded_size(spark, logins, monkeypatch, tmp_path):
    monkeypatch.setattr(sequences, "TASK_ROWS", 100)
    path = write_timeline(logins, str(tmp_path / "timeline"))
    files = sorted(glob.glob(f"{path}/part-*"))
    assert len(files) == 3
    rows = [(r["Student_ID"], r["event_time"]) for file in files for r in spark.read.parquet(file).collect()]
    assert rows == sorted(rows) and len(rows) == 300


def test_csv_outputs_have_files_of_bounded_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "FILE_ROWS", 40)
    path = tables.write_csv(spark.range(100).selectExpr("cast(id AS string) AS id").coalesce(1), str(tmp_path / "rows"))
    assert len(glob.glob(f"{path}/part-*")) == 3
    assert tables.read_csv(spark, path, multiline=True).count() == 100


def test_unknown_ids_are_looked_up_once_for_each_source_and_year(spark):
    events = spark.createDataFrame([("logins", 2024, "kiosk")] * 50 + [("logins", 2024, "a"), ("logins", None, "b"), ("logins", 2024, None)], "source string, Year int, Student_ID string")
    enrollment = spark.createDataFrame([("a",)], "Student_ID string")
    found = quality.unknown_student_activity(events, enrollment)
    assert {tuple(r) for r in found.collect()} == {("logins", 2024, 50, 1), ("logins", None, 1, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Join LeftAnti")[1]


def test_only_ids_that_share_an_email_are_grouped_in_rounds(spark, monkeypatch):
    seen, rounds = [], identity.component_labels
    monkeypatch.setattr(identity, "component_labels", lambda edges: seen.append(edges.count()) or rounds(edges))
    people = [(f"{i}", f"p{i}@example.edu") for i in range(20)] + [("1", "p2@example.edu"), ("3", "p2@example.edu")]
    found = identity.identity_components([spark.createDataFrame(people, "Student_ID string, Email string")])
    groups = {(r["kind"], r["name"]): (r["group_id"], r["size"]) for r in found.collect()}
    assert len(groups) == 40 and groups["id", "3"] == groups["email", "p3@example.edu"] == ("1", 6) and groups["id", "4"] == ("4", 2)
    assert seen == [2]


def test_activity_outside_terms_is_never_sorted(spark):
    # Made-up activity of one shared account, and one enrollment term before it.
    events = spark.createDataFrame(
        [("kiosk", "k@example.edu", "Logins", None, dt.datetime(2024, 2, 1))] * 40,
        "Student_ID string, Email string, Event_Type string, Events_Name string, event_time timestamp_ntz",
    )
    enrollment = spark.createDataFrame(
        [("kiosk", "2023", "40", "Junior", "Arts", "History")],
        "Student_ID string, Year string, Term_Code string, college_year string, college_program string, college_major string",
    )
    found = advising.outside_enrolled_terms(events, enrollment)
    assert [(r["situation"], r["last_term"]) for r in found.collect()] == [("after", "202340")] * 40
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
