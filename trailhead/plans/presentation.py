"""Activity of first-year presentation attendees against never-attending freshmen.

Treated members signed in to the class presentation (with an email); their
activity counts from the day of their first sign-in. Controls are freshmen of
eligible terms who never signed in; with no anchor, all their activity
counts, so the two windows are not comparable and the report says so by
its tags ``single`` and ``no``.

The timeline is reduced to rows per (student, type, day) before it meets the
cohorts; both cohorts, disjoint by student, go through one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES
from trailhead.functions.calendar import eligible_terms, term_key
from trailhead.functions.dates import ISO_MINUTE, parse_wall_clock
from trailhead.operators.ranking import first_per_key
from trailhead.operators.reshape import count_columns, melt
from trailhead.sources.tables import read_table, require_columns

ATTENDANCE_COLUMNS = ("Student_ID", "Email", "Date", "college_program", "college_major")
COHORT_KEYS = ("Student_ID", "college_program", "college_major", "term_code_key")
TREATED_TAG = "single"
CONTROL_TAG = "no"


def read_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return require_columns(read_table(spark, folder, "presentation_attendance"), ATTENDANCE_COLUMNS, "presentation_attendance")


def typed_attendance(attendance: DataFrame) -> DataFrame:
    """Sign-ins with an email, their wall-clock time, day and three-term ``term_code_key``."""
    ts = parse_wall_clock("Date", (ISO_MINUTE,))
    return (
        attendance.where(F.col("Email").isNotNull())
        .withColumn("_ts", ts)
        .where(F.col("_ts").isNotNull())
        .withColumn("anchor_day", F.to_date("_ts"))
        .withColumn("term_code_key", term_key(F.col("_ts")))
    )


def first_presentation(attendance: DataFrame) -> DataFrame:
    """Treated cohort: each student's first sign-in, by (Email, term, Date, program, major), nulls last."""
    rows = typed_attendance(attendance).where(F.col("Student_ID").isNotNull()).select(
        "Student_ID", "Email", "anchor_day", "term_code_key", "college_program", "college_major", "Date"
    )
    first = first_per_key(rows, ["Student_ID"], ["Email", "term_code_key", "Date", "college_program", "college_major"])
    return first.select("Student_ID", "Email", "anchor_day", "term_code_key", "college_program", "college_major")


def control_terms(as_of_year: int, first_year: int = 2022) -> list[str]:
    """Enrollment terms in which never-attending freshmen qualify as controls."""
    return eligible_terms(first_year, as_of_year, codes=("40", "10"), exclude=(f"{first_year}10",))


def never_attended(enrollment: DataFrame, attendance: DataFrame, as_of_year: int) -> DataFrame:
    """Control cohort: freshmen of eligible terms never seen on a sign-in with an email.

    An anti join, not ``NOT IN``: sign-ins without a student id exclude nobody.
    Each student keeps its smallest (term, program, major), nulls last.
    """
    attendees = attendance.where(F.col("Email").isNotNull() & F.col("Student_ID").isNotNull()).select("Student_ID").distinct()
    freshmen = enrollment.where(
        (F.col("college_year") == "Freshman")
        & F.col("Student_ID").isNotNull()
        & F.col("term_code_key").isin(control_terms(as_of_year))
    ).select("Student_ID", "term_code_key", "college_program", "college_major")
    candidates = freshmen.join(attendees, "Student_ID", "left_anti")
    return first_per_key(candidates, ["Student_ID"], ["term_code_key", "college_program", "college_major"])


def student_type_days(timeline: DataFrame) -> DataFrame:
    """Timeline rows per (Student_ID, Event_Type, day), to be shuffled and merged with students.

    The stored timeline is so well compressed that its days may look small enough for a copy on each
    executor; they grow with the activity, so joins don't broadcast them.
    """
    days = timeline.groupBy("Student_ID", "Event_Type", F.to_date(F.col("Date"), "yyyyMMdd").alias("day")).agg(F.count("*").alias("n"))
    return days.hint("merge")


def cohorts(treated: DataFrame, controls: DataFrame) -> DataFrame:
    """Both cohorts stacked and tagged; controls have no anchor day."""
    t = treated.select(*COHORT_KEYS, "anchor_day", F.lit(TREATED_TAG).alias("Tag"))
    c = controls.select(*COHORT_KEYS, F.lit(None).cast("date").alias("anchor_day"), F.lit(CONTROL_TAG).alias("Tag"))
    return t.unionByName(c)


def activity_wide(members: DataFrame, timeline: DataFrame, keep_inactive: bool = False) -> DataFrame:
    """Rows per activity type of each member: on or after the anchor day, or all time without one.

    Members without counted activity, or with a null program or major, are
    left out unless ``keep_inactive``; then they appear with zero counts.
    """
    # Days before the join: a shared account then brings its days and not all of its rows.
    days = student_type_days(timeline)
    joined = members.join(days, "Student_ID", "left" if keep_inactive else "inner")
    in_window = F.col("anchor_day").isNull() | (F.col("day") >= F.col("anchor_day"))
    counted = F.when(in_window, F.col("n"))
    wide = joined.groupBy(*COHORT_KEYS, "Tag").agg(
        *count_columns(F.col("Event_Type"), ACTIVITY_TYPES, weight=counted), F.sum(counted).alias("_total")
    )
    if not keep_inactive:
        wide = wide.where(
            (F.col("_total") > 0) & F.col("college_program").isNotNull() & F.col("college_major").isNotNull()
        )
    return wide.select(*COHORT_KEYS, *ACTIVITY_TYPES, "Tag")


def activity_long(wide: DataFrame) -> DataFrame:
    """Five rows per member and cohort, one per activity type."""
    long = melt(wide, [*COHORT_KEYS, "Tag"], [({"Event_Type": t}, t) for t in ACTIVITY_TYPES], "Count")
    return long.select(*COHORT_KEYS, "Event_Type", F.col("Count").cast("bigint").alias("Count"), "Tag")


def cohort_summary(long: DataFrame) -> DataFrame:
    """Per cohort and type: members, total and mean count, and members with any activity."""
    return long.groupBy("Tag", "Event_Type").agg(
        F.count_distinct("Student_ID").alias("members"),
        F.sum("Count").cast("bigint").alias("total"),
        F.count_if(F.col("Count") > 0).alias("active"),
    ).select("Tag", "Event_Type", "members", "total", (F.col("total") / F.col("members")).alias("mean"), "active")


def repeat_attendance(attendance: DataFrame) -> DataFrame:
    """Students with two or more sign-ins: sign-ins, distinct parsed days and distinct emails."""
    day = F.to_date(parse_wall_clock("Date", (ISO_MINUTE,)))
    return (
        attendance.where(F.col("Student_ID").isNotNull())
        .groupBy("Student_ID")
        .agg(F.count("*").alias("signins"), F.count_distinct(day).alias("days"), F.count_distinct("Email").alias("emails"))
        .where(F.col("signins") >= 2)
    )
