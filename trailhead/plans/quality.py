"""Data-quality profiles of the raw exports and the enrollment extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead import CLASS_YEARS
from trailhead.functions.calendar import SUBTERM_ALIASES, TERM_CODES, split_term_key, term_code
from trailhead.functions.dates import parse_wall_clock
from trailhead.functions.text import MISSING_TOKENS, email_key, nullify_tokens
from trailhead.plans.timeline import ENROLLMENT_COLUMNS

ROW_COLUMNS = ("Student_ID", "Email", "Date", "Events_Name")


def null_token_normalize(enrollment: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """The enrollment extract with every missing-value token turned into a real null."""
    return nullify_tokens(enrollment.select(*ENROLLMENT_COLUMNS), tokens=tokens)


def enrollment_term_codes(enrollment: DataFrame, aliases=SUBTERM_ALIASES, codes=TERM_CODES) -> DataFrame:
    """Each raw term key with its year, raw and normalized code, usability and row count."""
    per = enrollment.groupBy("term_code_key").agg(F.count("*").alias("rows"))
    year, raw, code = split_term_key(F.col("term_code_key"), aliases)
    return per.select(
        "term_code_key", year.alias("Year"), raw.alias("raw_code"), code.alias("Term_Code"),
        code.isin(list(codes)).alias("usable"), "rows",
    )


def eligible_control_terms(enrollment: DataFrame, terms: list[str]) -> DataFrame:
    """Eligible control terms with the number of distinct freshmen enrolled in each (0 when none)."""
    spark = enrollment.sparkSession
    listed = spark.createDataFrame([(t,) for t in terms], "term_code_key string")
    freshmen = (
        enrollment.where((F.col("college_year") == "Freshman") & F.col("term_code_key").isin(terms))
        .groupBy("term_code_key")
        .agg(F.count_distinct("Student_ID").alias("freshmen"))
    )
    return listed.join(freshmen, "term_code_key", "left").select(
        "term_code_key", F.coalesce("freshmen", F.lit(0)).alias("freshmen")
    )


def enrollment_term_conflicts(enrollment_clean: DataFrame) -> DataFrame:
    """Student-terms where the cleaned enrollment holds two or more rows."""
    return (
        enrollment_clean.groupBy("Student_ID", "Year", "Term_Code")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("college_major").alias("majors"),
            F.array_join(F.array_sort(F.collect_set("term_code_key")), ",").alias("raw_keys"),
        )
        .where(F.col("rows") >= 2)
    )


def fg_inconsistent_students(enrollment: DataFrame) -> DataFrame:
    """Students whose first-generation flag differs across rows or is missing on some of them."""
    per = enrollment.groupBy("Student_ID").agg(
        F.array_sort(F.collect_set("fg")).alias("_values"),
        F.count_if(F.col("fg").isNull()).alias("null_rows"),
        F.count("*").alias("_rows"),
        F.count_distinct("term_code_key").alias("terms"),
    )
    flagged = (F.size("_values") >= 2) | ((F.col("null_rows") > 0) & (F.col("null_rows") < F.col("_rows")))
    return per.where(flagged).select("Student_ID", F.array_join("_values", ",").alias("values"), "null_rows", "terms")


def email_id_conflicts(latest_rows: DataFrame) -> DataFrame:
    """Normalized emails linked to several ids, and ids linked to several normalized emails."""
    pairs = (
        latest_rows.where(F.col("Student_ID").isNotNull() & F.col("Email").isNotNull())
        .groupBy("Student_ID", email_key(F.col("Email")).alias("email"))
        .agg(F.count("*").alias("n"))
    )
    by_email = pairs.groupBy("email").agg(F.count("*").alias("linked"), F.sum("n").alias("rows")).where(F.col("linked") >= 2)
    by_id = pairs.groupBy("Student_ID").agg(F.count("*").alias("linked"), F.sum("n").alias("rows")).where(F.col("linked") >= 2)
    return by_email.select(F.lit("email").alias("kind"), F.col("email").alias("name"), "linked", "rows").unionByName(
        by_id.select(F.lit("id").alias("kind"), F.col("Student_ID").alias("name"), "linked", "rows")
    )


def enrolled_ids(enrollment: DataFrame) -> DataFrame:
    return enrollment.select("Student_ID").where(F.col("Student_ID").isNotNull()).distinct()


def unknown_student_activity(events: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Rows and distinct ids per source and event year from ids that no enrollment row has.

    Rows are counted per id before the lookup, so a shared account brings it a few counts and not all its rows.
    """
    per_id = events.where(F.col("Student_ID").isNotNull()).groupBy("source", F.col("Year").alias("year"), "Student_ID").agg(F.count("*").alias("n"))
    unknown = per_id.join(enrolled_ids(enrollment), "Student_ID", "left_anti")
    return unknown.groupBy("source", "year").agg(F.sum("n").alias("rows"), F.count("*").alias("ids"))


def activity_source_quality(all_rows: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per source and export: rows, missing ids and emails, bad dates, unknown ids and repeated rows.

    Rows are first counted per distinct row, which both gives the repeat
    count and shrinks what the enrollment lookup has to join.
    """
    distinct = all_rows.groupBy("source", "export_file", *ROW_COLUMNS).agg(F.count("*").alias("n"))
    known = enrolled_ids(enrollment).withColumn("_known", F.lit(True))
    flagged = distinct.join(known, "Student_ID", "left").withColumn("_bad_date", parse_wall_clock("Date").isNull())
    n = F.col("n")
    return flagged.groupBy("source", "export_file").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("Student_ID").isNull(), n).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col("Email").isNull(), n).otherwise(0)).alias("null_emails"),
        F.sum(F.when(F.col("_bad_date"), n).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(F.col("Student_ID").isNotNull() & F.col("_known").isNull(), n).otherwise(0)).alias("unknown_ids"),
        (F.sum(n) - F.count("*")).alias("repeats"),
    )


def export_overlap_check(all_rows: DataFrame) -> DataFrame:
    """Earlier exports against the latest one, compared as bags of rows (nulls equal).

    For each earlier export: its rows, how many the latest export carries,
    how many it dropped, and the latest rows inside the earlier export's date
    range that the earlier export lacks (rows that arrived late).

    Equal rows of all exports meet in one window, so no export is joined with
    another. A carried row with a readable date lies inside the range, which
    leaves the late rows as the latest export's rows in the range less those.
    """
    counted = all_rows.groupBy("source", "export_file", *ROW_COLUMNS).agg(F.count("*").alias("n"))
    # One row per source.
    latest_name = all_rows.groupBy("source").agg(F.max("export_file").alias("_latest"))
    is_latest = F.col("export_file") == F.col("_latest")
    same_row = Window.partitionBy("source", *ROW_COLUMNS)
    rows = counted.join(F.broadcast(latest_name), "source").select(
        "source", "export_file", is_latest.alias("_is_latest"), "n",
        F.least("n", F.coalesce(F.max(F.when(is_latest, F.col("n"))).over(same_row), F.lit(0))).alias("_carried"),
        F.to_date(parse_wall_clock("Date")).alias("_day"),
    )
    days = rows.groupBy("source", "export_file", "_is_latest", "_day").agg(F.sum("n").alias("n"), F.sum("_carried").alias("_carried"))
    dated = F.col("_day").isNotNull()
    exports = days.groupBy("source", "export_file", "_is_latest").agg(
        F.sum("n").alias("earlier_rows"),
        F.sum("_carried").alias("carried"),
        F.sum(F.when(dated, F.col("_carried")).otherwise(0)).alias("_carried_dated"),
        F.min("_day").alias("_first"),
        F.max("_day").alias("_last"),
        F.collect_list(F.when(F.col("_is_latest") & dated, F.struct("_day", "n"))).alias("_days"),
    )
    latest_days = F.max(F.when(F.col("_is_latest"), F.col("_days"))).over(Window.partitionBy("source"))
    in_range = F.filter("_latest_days", lambda d: d["_day"].between(F.col("_first"), F.col("_last")))
    return exports.withColumn("_latest_days", latest_days).where(~F.col("_is_latest")).select(
        "source", "export_file", "earlier_rows", "carried",
        (F.col("earlier_rows") - F.col("carried")).alias("dropped"),
        (F.aggregate(in_range, F.lit(0).cast("bigint"), lambda total, d: total + d["n"]) - F.col("_carried_dated")).alias("late"),
    )


QUARANTINE_REASONS = ("missing_id", "bad_date", "not_enrolled")


def quarantine(events: DataFrame, enrollment: DataFrame, class_years=CLASS_YEARS, aliases=SUBTERM_ALIASES) -> DataFrame:
    """Latest-export rows the timeline cannot use, each with the first failing check as ``reason``.

    The enrollment check mirrors the timeline join: an enrollment row of the
    student with an accepted class year whose term key gives the event's year
    and normalized term code.
    """
    year, _, code = split_term_key(F.col("term_code_key"), aliases)
    usable = (
        enrollment.where(F.col("college_year").isin(list(class_years)) & F.col("Student_ID").isNotNull())
        .select("Student_ID", year.alias("_year"), code.alias("_code"))
        .distinct()
        .withColumn("_enrolled", F.lit(True))
    )
    keyed = events.withColumns(
        {"_year": F.year("event_time").cast("string"), "_code": term_code(F.month("event_time"))}
    )
    checked = keyed.join(usable, ["Student_ID", "_year", "_code"], "left")
    reason = (
        F.when(F.col("Student_ID").isNull() | (F.col("Student_ID") == ""), F.lit("missing_id"))
        .when(F.col("event_time").isNull(), F.lit("bad_date"))
        .when(F.col("_enrolled").isNull(), F.lit("not_enrolled"))
    )
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "source", "Student_ID", "Email", "Date", "export_file", "reason"
    )


def quarantine_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per source and reason."""
    return rejected.groupBy("source", "reason").agg(F.count("*").alias("rows"))


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to their own table under ``path``, and their counts per source and reason beside it.

    Returns the stored rejected rows.
    """
    rejected.write.mode("overwrite").parquet(f"{path}/rows")
    stored = rejected.sparkSession.read.parquet(f"{path}/rows")
    counts = quarantine_counts(stored)
    counts.write.mode("overwrite").parquet(f"{path}/counts")
    return stored
