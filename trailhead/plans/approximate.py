"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches from every partition, so no group is ever gathered in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.text import email_key

# Relative standard deviation of the distinct-count sketches: 1%, so a 5% error is five deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10000


def distinct_students_per_month(events: DataFrame) -> DataFrame:
    """Approximate distinct students per calendar month and source."""
    parsed = events.where(F.col("event_time").isNotNull())
    return parsed.groupBy(F.trunc(F.to_date("event_time"), "month").alias("month"), "source").agg(
        F.approx_count_distinct("Student_ID", DISTINCT_RSD).alias("students")
    )


def distinct_emails_per_source(events: DataFrame) -> DataFrame:
    """Approximate distinct normalized emails per source and event year (null year for bad dates)."""
    with_email = events.where(F.col("Email").isNotNull())
    return with_email.groupBy("source", F.col("Year").alias("year")).agg(
        F.approx_count_distinct(email_key(F.col("Email")), DISTINCT_RSD).alias("emails")
    )


def activity_quantiles_per_term(timeline: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of per-student row counts in each term; student count exact."""
    per_student = timeline.groupBy("Year", "Term_Code", "Student_ID").agg(F.count("*").alias("n"))
    q = per_student.groupBy("Year", "Term_Code").agg(
        F.count("*").alias("students"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("Year", "Term_Code", "students", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_accounts(rows: DataFrame, threshold_share: float = 0.0075) -> DataFrame:
    """Accounts holding at least ``threshold_share`` of all rows, with their counts and shares.

    Per-account counts come from a grouped count, which combines partial
    counts before the shuffle and is exact; the total is a scalar subquery.
    The default threshold sits between the 0.5% an account must exceed to be
    worth reporting and the 1% that must always be reported.
    """
    total = rows.select(F.count("*").alias("n"))
    counts = rows.where(F.col("Student_ID").isNotNull()).groupBy("Student_ID").agg(F.count("*").alias("rows"))
    n = total.scalar()
    return counts.where(F.col("rows") >= n * F.lit(threshold_share)).select(
        "Student_ID", "rows", (F.col("rows") / n).alias("share")
    )
