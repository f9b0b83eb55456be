"""Per-account ordered sequences without one window over an account's whole history.

A shared or scripted account may hold a large share of all rows, so a window
partitioned by account alone would put that share in one task. These
operators partition by (account, time bucket) instead and stitch bucket
boundaries with a second, small window over per-bucket summaries, whose size
per account is bounded by the number of buckets in the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts. Ids and times shrink so much on their way that the size of a shuffle says little about them.
TASK_ROWS = 500_000


def tasks_for(rows: int) -> int:
    """How many tasks share the sorting of ``rows`` rows."""
    return max(1, -(-rows // TASK_ROWS))


def _dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800, bucket: str = "hour", tasks: int | None = None) -> DataFrame:
    """Group each key's times into sessions split by gaps longer than ``gap_seconds``.

    A gap of exactly ``gap_seconds`` continues the session; repeated equal
    times are one point for gaps and all count in ``events``. Returns
    (key, session_start, session_end, events).

    Sessions are first built inside each bucket, then neighbours that touch
    across a bucket's edge are merged. ``tasks`` share the rows (see
    :func:`tasks_for`); without it Spark decides.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")

    def numbered(rows: DataFrame, within: list[str], start: str, end: str) -> DataFrame:
        # Wall-clock arithmetic: no time zone enters the gap.
        order = Window.partitionBy(*within).orderBy(start, end)
        begins = F.col(start) > F.lag(end).over(order) + gap
        return rows.withColumn("_begins", begins.cast("int")).withColumn("_session", F.coalesce(F.sum("_begins").over(order), F.lit(0)))

    rows = df.select(key, F.col(ts).alias("_ts"), F.date_trunc(bucket, F.col(ts).cast("timestamp_ntz")).alias("_b"))
    parts = numbered(_dealt(rows, tasks, key, "_b"), [key, "_b"], "_ts", "_ts").groupBy(key, "_b", "_session").agg(
        F.min("_ts").alias("_start"), F.max("_ts").alias("_end"), F.count("*").alias("_n")
    )
    merged = numbered(_dealt(parts.drop("_session"), tasks, key), [key], "_start", "_end").groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_n").alias("events")
    )
    return merged.drop("_session")


def transitions(df: DataFrame, key: str, ts: str, label: str, bucket: str = "day", tasks: int | None = None) -> DataFrame:
    """Consecutive label pairs of each key's distinct (time, label) points ordered by time, then label.

    Labels are not null. Returns (key, from_label, to_label, transitions), with
    the pairs counted per bucket: a key's rows are bounded by its buckets
    and the kinds of pairs. ``tasks`` is as in :func:`sessions`.
    """
    points = df.select(key, F.struct(F.col(ts).alias("ts"), F.col(label).alias("label")).alias("_point")).withColumn(
        "_b", F.date_trunc(bucket, F.col("_point.ts").cast("timestamp_ntz"))
    )
    before = F.lag("_point").over(Window.partitionBy(key, "_b").orderBy("_point"))
    pairs = (
        _dealt(points, tasks, key, "_b").withColumn("_before", before)
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("_point")))
        .groupBy(key, "_b", F.col("_before.label").alias("_from"), F.col("_point.label").alias("to_label"))
        .agg(F.count("*").alias("transitions"), F.max("_point").alias("_last"))
    )
    # The first point of a bucket has no label before it and sorts first there: it follows the last point of earlier buckets.
    earlier = Window.partitionBy(key).orderBy("_b", F.col("_from").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    linked = _dealt(pairs, tasks, key).withColumn("from_label", F.coalesce("_from", F.max("_last").over(earlier)["label"]))
    return linked.where(F.col("from_label").isNotNull()).select(key, "from_label", "to_label", "transitions")
