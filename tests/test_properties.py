"""Laws the reports must keep, on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES, CLASS_YEARS, jobs
from trailhead.plans.outcome import TOTAL_COLUMNS


def test_referral_melt_sums_to_wide(spark, odd_dir):
    wide = jobs.referral_activity_wide(spark, odd_dir)
    long = jobs.referral_activity_long(spark, odd_dir)
    assert long.count() == 5 * wide.count()
    w = wide.select("Email", sum(F.coalesce(F.col(t), F.lit(0)) for t in ACTIVITY_TYPES).alias("s"))
    l = long.groupBy("Email").agg(F.coalesce(F.sum("Count"), F.lit(0)).alias("s"))
    assert w.join(l, "Email").where(w["s"] != l["s"]).count() == 0


def test_presentation_cohorts_disjoint_and_melt(spark, odd_dir):
    wide = jobs.presentation_activity_wide(spark, odd_dir)
    tags = wide.groupBy("Student_ID").agg(F.count_distinct("Tag").alias("n"))
    assert tags.where("n > 1").count() == 0
    treated = jobs.first_presentation_per_student(spark, odd_dir).select("Student_ID")
    controls = jobs.never_attended_freshmen(spark, odd_dir).select("Student_ID")
    assert treated.join(controls, "Student_ID").count() == 0
    long = jobs.presentation_activity_long(spark, odd_dir)
    assert long.count() == 5 * wide.count()
    everyone = jobs.presentation_activity_all_members(spark, odd_dir)
    kept = everyone.where(
        (sum(F.col(t) for t in ACTIVITY_TYPES) > 0) & F.col("college_program").isNotNull() & F.col("college_major").isNotNull()
    )
    assert kept.exceptAll(wide).count() == 0 and wide.exceptAll(kept).count() == 0


def test_outcome_totals_equal_parts(spark, odd_dir):
    wide = jobs.outcome_activity_wide(spark, odd_dir)
    for total, t in TOTAL_COLUMNS.items():
        parts = sum(F.col(f"{t}_{y}") for y in CLASS_YEARS)
        assert wide.where(F.col(total) != parts).count() == 0
    long = jobs.outcome_activity_long(spark, odd_dir)
    assert long.count() == 20 * wide.count()
    assert wide.groupBy("Student_ID").count().where("count > 1").count() == 0


def test_unique_period_law(spark, odd_dir):
    once = jobs.timeline_unique_period(spark, odd_dir)
    events = jobs.activity_events(spark, odd_dir).where(F.col("event_time").isNotNull() & F.col("Student_ID").isNotNull())
    full = jobs.student_timeline(spark, odd_dir)
    matched = full.select("Student_ID", "Date", "Event_Type", "Email", "Events_Name", "Year", "Key").distinct().count()
    assert once.count() <= full.count()
    assert once.count() <= events.count()
    assert once.select("Student_ID", "Date", "Event_Type", "Email", "Events_Name", "Year", "Key").distinct().count() == matched


def test_counts_sum_to_timeline(spark, odd_dir):
    tl = jobs.student_timeline(spark, odd_dir)
    counts = jobs.activity_type_counts(spark, odd_dir)
    assert counts.select(F.sum(sum(F.col(t) for t in ACTIVITY_TYPES))).first()[0] == tl.count()
    pairs = jobs.type_by_class_year_counts(spark, odd_dir)
    cols = [c for c in pairs.columns if c not in ("Student_ID", "fg")]
    assert pairs.select(F.sum(sum(F.col(c) for c in cols))).first()[0] == tl.count()
    days = jobs.active_days_per_type(spark, odd_dir)
    assert days.where("active_days > rows").count() == 0
    weekly = jobs.weekly_active_students(spark, odd_dir)
    alls = weekly.where("Event_Type = 'All'").select("week", F.col("students").alias("a"))
    per = weekly.where("Event_Type != 'All'").groupBy("week").agg(F.max("students").alias("mx"), F.sum("students").alias("sm"))
    assert alls.join(per, "week").where("a < mx OR a > sm").count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = jobs.outcome_activity_wide(spark, odd_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = jobs.outcome_activity_wide(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_quarantine_table_and_counts(spark, odd_dir, tmp_path):
    from trailhead.plans import quality
    from trailhead.plans.timeline import read_enrollment
    from trailhead.sources.exports import activity_events

    rejected = quality.quarantine(activity_events(spark, odd_dir), read_enrollment(spark, odd_dir))
    stored = quality.write_quarantine(rejected, str(tmp_path / "q"))
    counts = {(r["source"], r["reason"]): r["rows"] for r in spark.read.parquet(str(tmp_path / "q" / "counts")).collect()}
    direct = {(r["source"], r["reason"]): r["count"] for r in stored.groupBy("source", "reason").count().collect()}
    assert counts == direct and sum(counts.values()) == rejected.count()
    timeline_rows = jobs.student_timeline(spark, odd_dir).select("Email", "Date").count()
    assert timeline_rows > 0 and set(r for _, r in counts) <= {"missing_id", "bad_date", "not_enrolled"}
