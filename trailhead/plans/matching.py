"""Treated presentation attendees matched with comparable never-attending freshmen.

Members are matched exactly on program, major and entry term (the first term
enrolled as a freshman; for controls, the first eligible one). Both groups' activity is counted from the first day of that term, so
the windows are comparable. Controls are summarised per stratum (their number
and mean counts) and each treated student is joined to its stratum's
summary: every comparable control counts, and no pair of students is ever
formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES
from trailhead.operators.reshape import count_columns
from trailhead.plans.presentation import student_type_days

STRATUM = ("college_program", "college_major", "term_code_key")
# First month of each term code: winter January, summer May, fall September.
TERM_START_MONTH = {"10": 1, "30": 5, "40": 9}


def term_start(term_code_key) -> F.Column:
    months = F.create_map(*[F.lit(x) for kv in TERM_START_MONTH.items() for x in kv])
    return F.make_date(F.substring(term_code_key, 1, 4).cast("int"), F.element_at(months, F.substring(term_code_key, -2, 2)), F.lit(1))


def with_entry_term(treated: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Treated students with the first term each was enrolled in as a freshman; null, and so unmatched, without one."""
    freshmen = enrollment.where((F.col("college_year") == "Freshman") & F.col("Student_ID").isNotNull())
    entry = freshmen.groupBy("Student_ID").agg(F.min(F.concat("Year", "Term_Code")).alias("term_code_key"))
    return treated.drop("term_code_key").join(entry, "Student_ID", "left")


def counts_since_term_start(members: DataFrame, timeline: DataFrame) -> DataFrame:
    """Rows per type of each member from the first day of its stratum's term; zeros when none."""
    m = members.withColumn("_start", term_start(F.col("term_code_key")))
    days = student_type_days(timeline)
    joined = m.join(days, "Student_ID", "left")
    counted = F.when(F.col("day") >= F.col("_start"), F.col("n"))
    return joined.groupBy("Student_ID", *STRATUM).agg(*count_columns(F.col("Event_Type"), ACTIVITY_TYPES, weight=counted))


def matched_controls(treated: DataFrame, controls: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per treated student: its counts, the number of matched controls and their mean counts."""
    t = counts_since_term_start(treated.select("Student_ID", *STRATUM), timeline)
    c = counts_since_term_start(controls.select("Student_ID", *STRATUM), timeline)
    summary = c.groupBy(*STRATUM).agg(
        F.count("*").alias("matched_controls"), *[F.avg(x).alias(f"control_mean_{x}") for x in ACTIVITY_TYPES]
    )
    s = summary.select(*[F.col(k).alias(f"_s_{k}") for k in STRATUM], "matched_controls", *[f"control_mean_{x}" for x in ACTIVITY_TYPES])
    on = [t[k].eqNullSafe(s[f"_s_{k}"]) for k in STRATUM]
    joined = t.join(s, on, "left")
    return joined.select(
        "Student_ID", *STRATUM, *ACTIVITY_TYPES,
        F.coalesce("matched_controls", F.lit(0)).alias("matched_controls"),
        *[f"control_mean_{x}" for x in ACTIVITY_TYPES],
    )
