"""One record per student for advisers, activity outside enrolled terms, and figures on outcomes for others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES
from trailhead.functions.calendar import term_code
from trailhead.functions.dates import embedded_day
from trailhead.functions.text import nullify_tokens
from trailhead.operators.ranking import first_per_key, ordering
from trailhead.operators.reshape import count_columns
from trailhead.plans.lineage import checkpointed
from trailhead.plans.outcome import TOTAL_COLUMNS, UNDERGRADUATE

#: What a released group is described by, the most telling detail last.
RELEASE_COLUMNS = ("college_program", "FDS_year", "gender", "fg", "urm_status", "honors_college", "athlete_status")
SMALLEST_GROUP = 10


def latest_enrollment(enrollment: DataFrame, order=("college_program", "college_major", "college_year")) -> DataFrame:
    """Each student's cleaned enrollment row of the latest term; of several, the smallest by ``order``, nulls last."""
    columns = ["Student_ID", "Year", "Term_Code", "college_year", "college_program", "college_major"]
    per_term = first_per_key(enrollment.select(*columns), ["Student_ID", "Year", "Term_Code"], list(order))
    latest = per_term.groupBy("Student_ID").agg(F.max_by(F.struct(*columns[1:]), F.struct("Year", "Term_Code")).alias("row"))
    return latest.select("Student_ID", "row.*")


def career_records(
    enrollment: DataFrame, timeline: DataFrame, first_presentations: DataFrame, resolved_referrals: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """One row per enrolled student: latest enrollment, activity, presentation, referral and outcome; nulls where there is none."""
    activity = timeline.groupBy("Student_ID").agg(
        *count_columns(F.col("Event_Type"), ACTIVITY_TYPES), F.to_date(F.max("Date"), "yyyyMMdd").alias("last_active")
    )
    referred = (
        resolved_referrals.where((F.col("Completed") == "true") & F.col("resolved_id").isNotNull())
        .groupBy(F.col("resolved_id").alias("Student_ID"))
        .agg(F.max(embedded_day("Date")).alias("referral_day"))
    )
    presented = first_presentations.select("Student_ID", F.col("anchor_day").alias("presentation_day"))
    known = outcomes.select("Student_ID", F.col("outcome_desc").alias("outcome"))
    # Each side has one row per student.
    records = reduce(lambda left, right: left.join(right, "Student_ID", "left"), [latest_enrollment(enrollment), activity, presented, referred, known])
    return records.select(
        "Student_ID", "Year", "Term_Code", "college_year", "college_program", "college_major",
        *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in ACTIVITY_TYPES],
        "last_active", "presentation_day", "referral_day", "outcome",
    )


def outside_enrolled_terms(events: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Activity rows of enrolled students in terms in which they weren't enrolled, with their latest earlier enrollment.

    A student's terms, a few dozen at most, come as one array, so that no activity row is multiplied.
    Activity passes by these arrays unsorted, so a shared account's rows are never held in one task.
    """
    described = ["college_year", "college_program", "college_major"]
    per_term = first_per_key(
        enrollment.select("Student_ID", F.concat("Year", "Term_Code").alias("term"), *described),
        ["Student_ID", "term"], ["college_program", "college_major", "college_year"],
    )
    terms = per_term.groupBy("Student_ID").agg(F.array_sort(F.collect_list(F.struct("term", *described))).alias("terms"))
    rows = nullify_tokens(events, ["Student_ID", "Email", "Events_Name"]).where(F.col("Student_ID").isNotNull() & F.col("event_time").isNotNull())
    term = F.concat(F.year("event_time").cast("string"), term_code(F.month("event_time")))
    joined = rows.withColumn("term", term).join(terms.hint("shuffle_hash"), "Student_ID").where(~F.exists("terms", lambda t: t["term"] == F.col("term")))
    with_last = joined.withColumn("last", F.try_element_at(F.filter("terms", lambda t: t["term"] < F.col("term")), F.lit(-1)))
    before = F.col("last").isNull()
    after = F.element_at("terms", -1)["term"] < F.col("term")
    return with_last.select(
        "Student_ID", "Email", F.to_date("event_time").alias("day"), "Event_Type",
        F.when(F.col("Event_Type") == "Events", F.col("Events_Name")).alias("Events_Name"),
        F.when(before, "before").when(after, "after").otherwise("between").alias("situation"),
        F.col("last.term").alias("last_term"), *[F.col(f"last.{c}").alias(c) for c in described],
    )


def survey_coverage(enrollment: DataFrame, survey: DataFrame) -> DataFrame:
    """Per graduating year and program: seniors who left, those who answered the outcome survey, and known outcomes."""
    final = F.lit(None) if (last := enrollment.agg(F.max(F.concat("Year", "Term_Code"))).first()[0]) is None else F.lit(last)
    leavers = latest_enrollment(enrollment, ("college_program", "college_major", "college_year")).where(
        (F.col("college_year") == "Senior") & (F.concat("Year", "Term_Code") < final)
    )
    answers = survey.where(F.col("college_level") == UNDERGRADUATE).groupBy("Student_ID").agg(F.count("outcome").alias("outcomes"))
    return (
        leavers.join(answers, "Student_ID", "left")
        .groupBy("Year", "college_program")
        .agg(F.count("*").alias("leavers"), F.count("outcomes").alias("responded"), F.count_if(F.col("outcomes") > 0).alias("known"))
        .withColumn("coverage", F.col("known") / F.col("leavers"))
    )


def releasable_outcomes(wide: DataFrame, columns=RELEASE_COLUMNS, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Outcome figures of groups of at least ``smallest`` students.

    Students are grouped by all ``columns``. Groups that are too small lose their last column and are
    grouped anew, and so on until none is left. A released row has nulls for columns it lost.
    """
    activity = sum((F.col(c) for c in TOTAL_COLUMNS), F.lit(0))
    sums = ("students", "classified", "successes", "activity")
    left = checkpointed(
        wide.groupBy(*columns).agg(
            F.count("*").alias("students"), F.count_if(F.col("outcome").isin("1", "0")).alias("classified"),
            F.count_if(F.col("outcome") == "1").alias("successes"), F.sum(activity).alias("activity"),
        )
    )
    released = []
    for kept in range(len(columns), -1, -1):
        if kept < len(columns):
            left = left.groupBy(*columns[:kept]).agg(*[F.sum(s).alias(s) for s in sums])
        lost = [F.lit(None).cast("string").alias(c) for c in columns[kept:]]
        released.append(left.where(F.col("students") >= smallest).select(*columns[:kept], *lost, *sums))
        left = left.where(F.col("students") < smallest)
    rows = reduce(DataFrame.unionByName, released)
    return rows.select(*columns, "students", "classified", "successes", (F.col("activity") / F.col("students")).alias("mean_activity"))
