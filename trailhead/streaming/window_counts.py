"""Counts per time window that grow with arriving exports, without counting earlier rows again.

Each micro-batch is reduced to rows per window and student, and stored under its own number. Then only
the months that it touched are added up anew from these stored parts. A batch that runs twice replaces
its own part, so nothing counts twice, and a late row simply touches an earlier month.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.operators.sequences import tasks_for
from trailhead.sources.exports import ACTIVITY_SOURCES, type_events
from trailhead.streaming.exports import latest_per_source, record_exports, stream_exports

#: What one stored count belongs to: months of different exports never mix.
PARTITION = ("source", "export_file", "month")
COUNTS = "source string, Event_Type string, window_start timestamp_ntz, rows bigint, students bigint, export_file string, month string"


def _replace(rows: DataFrame, path: str, *partition: str) -> None:
    """Write ``rows`` in place of the partitions that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path)


def _store_batch(events: DataFrame, batch: int, path: str, unit: str) -> DataFrame:
    """Store the rows per window and student of one batch as its part of ``path``; returns what was stored.

    Tasks take ranges of months and students, as many as the batch has rows for: a large month is shared
    by several tasks, and few tasks write to one month. Spark samples the rows to find the ranges, so they
    are held on disk meanwhile and their dates parsed once.
    """
    window = F.date_trunc(unit, "event_time").cast("timestamp_ntz")
    dated = events.select("source", "export_file", "Event_Type", window.alias("window_start"), "Student_ID")
    held = dated.withColumn("month", F.date_format("window_start", "yyyyMM")).persist(StorageLevel.DISK_ONLY)
    try:
        dealt = held.repartitionByRange(tasks_for(held.count()), *PARTITION, "Student_ID", "window_start")
        per_student = dealt.groupBy(*PARTITION, "Event_Type", "window_start", "Student_ID").agg(F.count("*").alias("n"))
        part = per_student.withColumn("batch", F.lit(batch))
        _replace(part, path, *PARTITION, "batch")
        return part
    finally:
        held.unpersist()


def add_batch(events: DataFrame, batch: int, work: str, unit: str) -> None:
    """Add one batch of typed events to the counts under ``work``; ``unit`` is the length of a window."""
    spark = events.sparkSession
    stored = _store_batch(events, batch, f"{work}/parts", unit)

    parts = spark.read.option("basePath", f"{work}/parts").schema(stored.schema).parquet(f"{work}/parts")
    # A few sources and exports, and the months of their time span.
    touched: dict[tuple[str, str], list[str]] = {}
    for source, export, month in parts.where(F.col("batch") == batch).select(*PARTITION).distinct().collect():
        touched.setdefault((source, export), []).append(month)
    if not touched:
        return
    wanted = [(F.col("source") == s) & (F.col("export_file") == e) & F.col("month").isin(months) for (s, e), months in touched.items()]
    changed, keys = parts.where(reduce(or_, wanted)), [*PARTITION, "Event_Type", "window_start", "Student_ID"]
    # Dealt before they are added up: a task that adds up what it reads would hold all students of a large file.
    students = changed.repartition(tasks_for(changed.count()), *keys).groupBy(*keys).agg(F.sum("n").alias("n"))
    counts = students.groupBy(*PARTITION, "Event_Type", "window_start").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("Student_ID").alias("students")
    )
    _replace(counts.repartition(*PARTITION), f"{work}/counts", *PARTITION)


def window_counts(spark: SparkSession, folder: str, work: str, unit: str, sources=ACTIVITY_SOURCES) -> DataFrame:
    """``window_start, Event_Type, rows, students`` of each source's latest export, after all arrived files are counted.

    ``work`` holds the progress and the counts; a later call with it reads new files only.
    """
    exports = record_exports(spark, folder, work, sources)
    events = type_events(stream_exports(spark, folder, sources), sources).where(F.col("event_time").isNotNull())
    query = (
        events.select("source", "export_file", "event_time", "Event_Type", "Student_ID")
        .writeStream.foreachBatch(lambda rows, batch: add_batch(rows, batch, work, unit))
        .option("checkpointLocation", f"{work}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counts = spark.read.schema(COUNTS).parquet(f"{work}/counts")
    return latest_per_source(counts, exports).select("window_start", "Event_Type", "rows", "students")
