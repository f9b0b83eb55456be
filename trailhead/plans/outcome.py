"""Activity before a graduate outcome survey response.

For undergraduates who answered the outcome survey, the report counts their
timeline rows before the response, by activity type and class year, adds
per-type totals and a success flag derived from the outcome label.

An event counts against a response when the midnight of its day is strictly
before the response's wall-clock time, so same-day activity counts unless
the response was at exactly 00:00. Every response of a student adds its
prior events to one summed count. Instead of pairing each response with
each event, the timeline is reduced to rows per student, type, class year,
first-generation flag and day, and each such day is weighted by the number
of the student's responses after its midnight: a running sum over the
student's days and responses in descending time. A student's rows are then
bounded by days times categories, however many events or responses it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES, CLASS_YEARS
from trailhead.functions.dates import wall_clock_timestamp
from trailhead.operators.ranking import first_per_key
from trailhead.operators.reshape import count_columns, melt
from trailhead.plans.lineage import checkpointed
from trailhead.sources.tables import read_table, require_columns

SURVEY_COLUMNS = (
    "Student_ID", "Date", "internships", "internship_emp", "outcome", "FDS_year", "college_level",
    "college_major", "college_program", "gender", "honors_college", "gpa", "athlete_status", "urm_status",
)
# Survey descriptors carried into the report, in output order.
DESCRIPTORS = (
    "outcome", "internships", "gender", "honors_college", "gpa", "athlete_status", "urm_status",
    "FDS_year", "college_program", "college_major",
)
# Outcome labels and whether each counts as a success ("1") or not ("0").
OUTCOME_SUCCESS = {
    "Employed (Unknown Hours Worked)": "1",
    "Employed Full-Time": "1",
    "Employed Part-Time": "1",
    "Not Seeking Employment": "0",
    "Pursuing Continuing Education": "1",
    "Seeking Employment": "0",
    "Serving in the Military": "1",
    "Volunteer or Service Program": "1",
}
UNDERGRADUATE = "Undergraduate"
PAIR_COLUMNS = [f"{t}_{y}" for t in ACTIVITY_TYPES for y in CLASS_YEARS]
TOTAL_COLUMNS = {
    "Total_Events": "Events",
    "Total_Appointments": "Appointments",
    "Total_Career_Fairs": "Career_Fairs",
    "Total_Applications": "Applications",
    "Total_Logins": "Logins",
}
WIDE_COLUMNS = ["Student_ID", *DESCRIPTORS, "fg", *PAIR_COLUMNS, "outcome_desc", *TOTAL_COLUMNS]


def read_survey(spark: SparkSession, folder: str, wave: str = "outcome_survey") -> DataFrame:
    """The responses to one ``wave`` of the survey, each wave a table of its own."""
    return require_columns(read_table(spark, folder, wave), SURVEY_COLUMNS, wave)


def outcome_class(outcome) -> F.Column:
    """``1`` for a success label, ``0`` for a non-success label, null for any other text."""
    lookup = F.create_map(*[F.lit(x) for kv in OUTCOME_SUCCESS.items() for x in kv])
    return F.try_element_at(lookup, outcome)


def repaired_internships() -> F.Column:
    """``internships`` becomes ``1`` where it says ``0`` but an employer is named."""
    named = F.col("internship_emp").isNotNull() & (F.col("internship_emp") != "NA")
    return F.when((F.col("internships") == "0") & named, F.lit("1")).otherwise(F.col("internships"))


def typed_survey(survey: DataFrame) -> DataFrame:
    """Survey rows with ``response_time`` (wall clock, offset dropped), repaired internships and ``outcome_class``."""
    return survey.withColumns(
        {
            "response_time": wall_clock_timestamp("Date"),
            "internships": repaired_internships(),
            "outcome_class": outcome_class(F.col("outcome")),
        }
    )


def survey_responses_typed(survey: DataFrame) -> DataFrame:
    return typed_survey(survey).select("Student_ID", "response_time", "internships", "outcome", "outcome_class", "college_level")


def events_before_response(typed: DataFrame, timeline: DataFrame) -> DataFrame:
    """Every (response, timeline row) pair of one student where the event day's midnight precedes the response."""
    responses = typed.where(F.col("response_time").isNotNull()).select("Student_ID", "response_time")
    events = timeline.select("Student_ID", "Event_Type", F.to_date("Date", "yyyyMMdd").alias("event_day"), "college_year", "fg")
    joined = responses.join(events, "Student_ID").where(F.col("event_day").cast("timestamp_ntz") < F.col("response_time"))
    return joined.select("Student_ID", "response_time", "Event_Type", "event_day", "college_year", "fg")


def weighted_prior_days(timeline: DataFrame, responses: DataFrame) -> DataFrame:
    """Timeline days weighted by the number of the student's responses after the day's midnight.

    ``responses`` holds (Student_ID, response_time) rows, repeats counting.
    Returns (Student_ID, Event_Type, college_year, fg, n, weight) with weight > 0.
    """
    resp = responses.where(F.col("response_time").isNotNull()).groupBy("Student_ID", "response_time").agg(F.count("*").alias("m"))
    # Only students who responded can have prior activity; other accounts never reach the window.
    responders = resp.select("Student_ID").distinct()
    days = (
        timeline.groupBy("Student_ID", "Event_Type", "college_year", "fg", F.to_date("Date", "yyyyMMdd").alias("day"))
        .agg(F.count("*").alias("n"))
        .join(responders, "Student_ID")
    )
    ev = days.select(
        "Student_ID", "Event_Type", "college_year", "fg", "n",
        F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("m"),
    )
    rs = resp.select(
        "Student_ID",
        *[F.lit(None).cast("string").alias(c) for c in ("Event_Type", "college_year", "fg")],
        F.lit(0).cast("bigint").alias("n"),
        F.col("response_time").alias("t"), F.lit(1).alias("kind"), "m",
    )
    later_first = Window.partitionBy("Student_ID").orderBy(F.col("t").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weighted = ev.unionByName(rs).withColumn("weight", F.sum("m").over(later_first))
    return weighted.where((F.col("kind") == 0) & (F.col("weight") > 0)).select(
        "Student_ID", "Event_Type", "college_year", "fg", "n", "weight"
    )


def prior_counts(weighted: DataFrame) -> DataFrame:
    """Counts per (Student_ID, fg) and '<type>_<class year>' column, summed over responses."""
    pair = F.concat_ws("_", "Event_Type", "college_year")
    return weighted.groupBy("Student_ID", "fg").agg(
        *count_columns(pair, PAIR_COLUMNS, weight=F.col("n") * F.col("weight"))
    )


def members(typed: DataFrame) -> DataFrame:
    """Distinct undergraduate survey rows with an outcome, with their earliest response time."""
    return (
        typed.where(F.col("college_level") == UNDERGRADUATE)
        .groupBy("Student_ID", *DESCRIPTORS)
        .agg(F.min("response_time").alias("first_response"))
        .where(F.col("outcome").isNotNull())
    )


def outcome_wide(typed: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per surveyed undergraduate: descriptors, 20 counts, label, success flag and totals.

    When a student has several distinct rows or first-generation groups, the
    earliest response wins, then the descriptors in order, then ``fg`` with
    nulls last. Missing descriptors and ``fg`` become ``0``.
    """
    candidates = members(typed).join(counts, "Student_ID", "left")
    one = first_per_key(candidates, ["Student_ID"], ["first_response", *DESCRIPTORS, "fg"])
    filled = one.select(
        "Student_ID",
        outcome_class(F.col("outcome")).alias("outcome"),
        *[F.coalesce(F.col(c), F.lit("0")).alias(c) for c in DESCRIPTORS if c != "outcome"],
        F.coalesce(F.col("fg"), F.lit("0")).alias("fg"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in PAIR_COLUMNS],
        F.col("outcome").alias("outcome_desc"),
    )
    totals = {
        name: sum((F.col(f"{t}_{y}") for y in CLASS_YEARS), F.lit(0)).cast("bigint")
        for name, t in TOTAL_COLUMNS.items()
    }
    return filled.withColumns(totals).select(*WIDE_COLUMNS)


def all_responses(typed: DataFrame) -> DataFrame:
    return typed.select("Student_ID", "response_time")


def earliest_undergraduate_response(typed: DataFrame) -> DataFrame:
    """Each student's earliest parsing undergraduate response, counted once."""
    return (
        typed.where((F.col("college_level") == UNDERGRADUATE) & F.col("response_time").isNotNull())
        .groupBy("Student_ID")
        .agg(F.min("response_time").alias("response_time"))
    )


def outcome_report(typed: DataFrame, timeline: DataFrame, one_response: bool = False) -> DataFrame:
    """The wide outcome report; ``one_response`` counts only before the earliest undergraduate response."""
    responses = earliest_undergraduate_response(typed) if one_response else all_responses(typed)
    return outcome_wide(typed, prior_counts(weighted_prior_days(timeline, responses)))


def outcome_long(wide: DataFrame) -> DataFrame:
    """Twenty rows per student: one per activity type and class year."""
    ids = ["Student_ID", *DESCRIPTORS, "fg", "outcome_desc", *TOTAL_COLUMNS]
    entries = [({"Event_Type": t, "Year": y}, f"{t}_{y}") for t in ACTIVITY_TYPES for y in CLASS_YEARS]
    long = melt(wide, ids, entries, "Count")
    return long.select(*ids, "Event_Type", "Count", "Year")


def observed_pairs(weighted: DataFrame) -> list[str]:
    """Count columns of the (type, class year) pairs that occur before some response (at most 20 names)."""
    rows = weighted.select(F.concat_ws("_", "Event_Type", "college_year").alias("pair")).distinct().collect()
    seen = {r["pair"] for r in rows}
    return [c for c in PAIR_COLUMNS if c in seen]


def outcome_report_observed_only(typed: DataFrame, timeline: DataFrame) -> DataFrame:
    """The wide report with count columns only for observed (type, class year) pairs."""
    weighted = checkpointed(weighted_prior_days(timeline, all_responses(typed)))
    wide = outcome_wide(typed, prior_counts(weighted))
    keep = set(observed_pairs(weighted))
    return wide.select(*[c for c in wide.columns if c not in PAIR_COLUMNS or c in keep])


def type_by_class_year_counts(timeline: DataFrame) -> DataFrame:
    """Timeline rows per (Student_ID, fg) in twenty '<type>_<class year>' columns."""
    pair = F.concat_ws("_", "Event_Type", "college_year")
    return timeline.groupBy("Student_ID", "fg").agg(*count_columns(pair, PAIR_COLUMNS))


def survey_multiple_responses(survey: DataFrame) -> DataFrame:
    """Students with two or more distinct survey rows."""
    distinct = survey.distinct()
    return (
        distinct.groupBy("Student_ID")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("outcome").alias("outcomes"),
            F.array_join(F.array_sort(F.collect_set("college_level")), ",").alias("levels"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
        .where(F.col("responses") >= 2)
    )


def outcome_by_first_generation(wide: DataFrame) -> DataFrame:
    return wide.groupBy("fg", "outcome_desc").agg(
        F.count("*").alias("students"),
        F.avg("Total_Appointments").alias("mean_appointments"),
        F.avg("Total_Events").alias("mean_events"),
    )


def engagement_level(total) -> F.Column:
    """Band of a prior-activity total."""
    return F.when(total == 0, "none").when(total < 10, "1-9").when(total < 50, "10-49").otherwise("50+")


def outcome_rate_by_engagement_level(wide: DataFrame) -> DataFrame:
    total = sum((F.col(c) for c in TOTAL_COLUMNS), F.lit(0))
    classified = F.col("outcome").isin("1", "0")
    return (
        wide.withColumn("level", engagement_level(total))
        .groupBy("level")
        .agg(
            F.count("*").alias("students"),
            F.count_if(classified).alias("classified"),
            F.count_if(F.col("outcome") == "1").alias("successes"),
        )
        .withColumn("rate", F.when(F.col("classified") > 0, F.col("successes") / F.col("classified")))
    )


def program_outcome_rates(survey: DataFrame) -> DataFrame:
    """Per program and survey year: responses, classified, successes and those with an internship."""
    typed = typed_survey(survey).select(
        "Student_ID", "response_time", "internships", "outcome", "outcome_class", "college_level", "college_program", "FDS_year"
    )
    rows = typed.where((F.col("college_level") == UNDERGRADUATE) & F.col("outcome").isNotNull()).distinct()
    return rows.groupBy("college_program", "FDS_year").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("outcome_class").isNotNull()).alias("classified"),
        F.count_if(F.col("outcome_class") == "1").alias("successes"),
        F.count_if(F.col("internships").try_cast("double") > 0).alias("interned"),
    )
