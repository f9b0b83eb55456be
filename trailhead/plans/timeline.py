"""The student timeline: activity events attached to enrollment records.

Every activity row of the latest exports whose date parses and whose student
is enrolled in that term becomes one timeline row per matching cleaned
enrollment row. A student with two enrollment rows in one term (a second
major, or sub-term 35 beside 40) therefore has each event twice; the
``unique_period`` option keeps one enrollment row per student-term instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead import CLASS_YEARS
from trailhead.functions.calendar import SUBTERM_ALIASES, TERM_CODES, split_term_key, term_code
from trailhead.functions.dates import day_key
from trailhead.functions.text import ENROLLMENT_MISSING_TOKENS, MISSING_TOKENS, nullify_tokens
from trailhead.operators.ranking import first_per_key
from trailhead.operators.sequences import tasks_for
from trailhead.sources.exports import activity_events
from trailhead.sources.tables import read_table, require_columns

ENROLLMENT_COLUMNS = (
    "Student_ID", "term_code_key", "college_year", "college_program", "first_name", "gender",
    "honors_college", "last_name", "college_major", "gpa", "athlete_status", "urm_status", "fg",
)
TIMELINE_COLUMNS = ENROLLMENT_COLUMNS + ("Year", "Term_Code", "Email", "Date", "Event_Type", "Events_Name", "Month", "Key")


def read_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """The enrollment extract of ``folder``, checked for its thirteen columns."""
    df = read_table(spark, folder, "enrollment")
    return require_columns(df, ENROLLMENT_COLUMNS, "enrollment").select(*ENROLLMENT_COLUMNS)


def clean_enrollment(
    enrollment: DataFrame,
    tokens=ENROLLMENT_MISSING_TOKENS,
    class_years=CLASS_YEARS,
    aliases=SUBTERM_ALIASES,
    codes=TERM_CODES,
) -> DataFrame:
    """Distinct undergraduate student-term rows with ``Year`` and a normalized ``Term_Code``.

    Missing-value tokens become null first, so rows that differ only in how
    a value is missing count once. ``college_year`` must equal one of
    ``class_years`` exactly. The code is the last two characters of the term
    key with sub-term ``aliases`` applied as whole values; codes outside
    ``codes`` (such as ``05``) drop.
    """
    df = nullify_tokens(enrollment.select(*ENROLLMENT_COLUMNS), tokens=tokens).distinct()
    df = df.where(F.col("college_year").isin(list(class_years)))
    year, _, code = split_term_key(F.col("term_code_key"), aliases)
    return df.withColumns({"Year": year, "Term_Code": code}).where(F.col("Term_Code").isin(list(codes)))


def one_row_per_term(enrollment_clean: DataFrame) -> DataFrame:
    """At most one cleaned row per (Student_ID, Year, Term_Code).

    The kept row is the smallest by term key, then by the other enrollment
    columns in order, nulls last.
    """
    order = [c for c in ENROLLMENT_COLUMNS if c != "Student_ID"]
    return first_per_key(enrollment_clean, ["Student_ID", "Year", "Term_Code"], order)


def timeline_events(events: DataFrame, enrollment_clean: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Timeline rows keeping the wall-clock ``event_time`` (used by analyses that need the clock).

    ``events`` are typed activity events; rows without a parsed time or a
    student id drop. The join is an inner equi-join on student, year and term
    code; how it is carried out is left to Spark, or to a hint on ``enrollment_clean``.
    Adaptive execution splits hot join keys where both sides are shuffled.
    """
    ev = nullify_tokens(events.select("Student_ID", "Email", "Events_Name", "Event_Type", "event_time", "Month"), ["Student_ID", "Email", "Events_Name"], tokens)
    ev = ev.where(F.col("Student_ID").isNotNull() & F.col("event_time").isNotNull()).select(
        "Student_ID",
        F.year("event_time").cast("string").alias("Year"),
        term_code(F.col("Month")).alias("Key"),
        "Email",
        "event_time",
        "Event_Type",
        F.when(F.col("Event_Type") == "Events", F.col("Events_Name")).alias("Events_Name"),
        "Month",
    )
    joined = enrollment_clean.join(
        ev,
        (enrollment_clean["Student_ID"] == ev["Student_ID"])
        & (enrollment_clean["Year"] == ev["Year"])
        & (enrollment_clean["Term_Code"] == ev["Key"]),
        "inner",
    )
    return joined.select(
        *[enrollment_clean[c] for c in ENROLLMENT_COLUMNS],
        enrollment_clean["Year"], enrollment_clean["Term_Code"],
        ev["Email"], ev["event_time"], day_key(ev["event_time"]).alias("Date"),
        ev["Event_Type"], ev["Events_Name"], ev["Month"], ev["Key"],
    )


def as_timeline(timeline_with_time: DataFrame) -> DataFrame:
    """The published timeline columns (the day as ``yyyyMMdd`` text, no clock time)."""
    return timeline_with_time.select(*TIMELINE_COLUMNS)


def build_timeline(spark: SparkSession, folder: str, unique_period: bool = False) -> DataFrame:
    """Timeline rows (with ``event_time``) from the tables of ``folder``."""
    enrollment = clean_enrollment(read_enrollment(spark, folder), MISSING_TOKENS)
    if unique_period:
        enrollment = one_row_per_term(enrollment)
    # Enrollment is the smaller side and no student-term has many rows: looked up by hash, neither side is sorted.
    return timeline_events(activity_events(spark, folder), enrollment.hint("shuffle_hash"))


def student_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The student timeline of the tables in ``folder``."""
    return as_timeline(build_timeline(spark, folder))


def timeline_unique_period(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline with at most one enrollment row per student-term, so no event repeats."""
    return as_timeline(build_timeline(spark, folder, unique_period=True))


def enrollment_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned enrollment of ``folder`` (see :func:`clean_enrollment`)."""
    return clean_enrollment(read_enrollment(spark, folder))


def write_timeline(timeline: DataFrame, path: str) -> str:
    """Write the timeline as Parquet ordered by student, then event time.

    Range partitioning on both columns spreads a student with very many
    events over several files instead of one task. It samples the rows before
    it moves them, so they are held on disk meanwhile and the join runs once;
    rows lost with an executor are computed again. Their number decides how
    many tasks sort them, so that none has more to sort as the table grows.
    """
    held = timeline.persist(StorageLevel.DISK_ONLY)
    try:
        order = ["Student_ID", "event_time" if "event_time" in held.columns else "Date"]
        ordered = held.repartitionByRange(tasks_for(held.count()), *order).sortWithinPartitions(*order)
        ordered.write.mode("overwrite").parquet(path)
    finally:
        held.unpersist()
    return path
