"""Career records and recommended events on a few made-up students."""

from __future__ import annotations

import datetime as dt
import random

from trailhead.plans.advising import career_records
from trailhead.plans.co_attendance import co_attendance, recommended_events


def test_career_record_takes_the_latest_of_each_source(spark):
    columns = "Student_ID string, Year string, Term_Code string, college_year string, college_program string, college_major string"
    enrollment = spark.createDataFrame(
        [("A", "2023", "40", "Junior", "P", "M"), ("A", "2024", "10", "Senior", None, "M"), ("A", "2024", "10", "Senior", "Q", "N"), ("B", "2022", "30", "Freshman", "P", None)],
        columns,
    )
    timeline = spark.createDataFrame(
        [("A", "Logins", "20240105"), ("A", "Logins", "20240301"), ("A", "Events", "20230101"), ("C", "Logins", "20250101")],
        "Student_ID string, Event_Type string, Date string",
    )
    presented = spark.createDataFrame([("B", dt.date(2022, 9, 1))], "Student_ID string, anchor_day date")
    referrals = spark.createDataFrame(
        [("A", "true", "Fri Sep 15 2023 10:00:00"), ("A", "true", "Wed Feb 14 2024 10:00:00"), ("A", "false", "Thu Feb 15 2024 10:00:00"), (None, "true", "Thu Feb 15 2024 10:00:00")],
        "resolved_id string, Completed string, Date string",
    )
    outcomes = spark.createDataFrame([("A", "Employed Full-Time")], "Student_ID string, outcome_desc string")
    found = {r["Student_ID"]: tuple(r)[1:] for r in career_records(enrollment, timeline, presented, referrals, outcomes).collect()}
    assert found == {
        "A": ("2024", "10", "Senior", "Q", "N", 0, 0, 0, 1, 2, dt.date(2024, 3, 1), None, dt.date(2024, 2, 14), "Employed Full-Time"),
        "B": ("2022", "30", "Freshman", "P", None, 0, 0, 0, 0, 0, None, dt.date(2022, 9, 1), None, None),
    }


def test_recommended_events_are_the_same_however_they_are_dealt_into_blocks(spark):
    draw = random.Random(5)
    went = {f"s{i}": set(draw.sample([f"event {k:02d}" for k in range(30)], draw.randint(1, 12))) for i in range(40)}
    attended = spark.createDataFrame([(s, e) for s, events in went.items() for e in events], "Student_ID string, event string")
    similar = {(r["event_a"], r["event_b"]): r["similarity"] for r in co_attendance(attended).collect()}
    expected = set()
    for student, events in went.items():
        scores = {e: sum(similar.get((min(e, o), max(e, o)), 0) for o in events) for e in {x for pair in similar for x in pair} - events}
        best = sorted((-round(score, 9), e) for e, score in scores.items() if score > 0)[:10]
        expected |= {(student, rank, e) for rank, (_, e) in enumerate(best, 1)}
    for sizes in ({}, {"block_rows": 60, "block_pairs": 200}):
        found = recommended_events(attended, co_attendance(attended), **sizes)
        assert {tuple(r)[:3] for r in found.collect()} == expected
