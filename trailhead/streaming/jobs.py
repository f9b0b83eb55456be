"""Streaming jobs over activity exports arriving as files.

Each job takes the folder of input tables and a work folder for its
checkpoint and outputs, runs its streams until every available file is
processed, and returns the current result as a DataFrame.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.calendar import term_code
from trailhead.functions.dates import day_key
from trailhead.functions.text import MISSING_TOKENS, nullify_tokens
from trailhead.plans import referral
from trailhead.plans import timeline as tl
from trailhead.sources.exports import ACTIVITY_SOURCES, latest_export_names, load_sources, type_events
from trailhead.sources.store import read_store, replace_sources, stored_exports
from trailhead.streaming.exports import current_activity, folder_exists, latest_per_source, merge_exports, record_exports, stream_exports, stream_table
from trailhead.streaming.window_counts import window_counts

def _trigger(once: bool) -> dict:
    return {"once": True} if once else {"availableNow": True}


def _stream_timeline_rows(spark: SparkSession, folder: str, exports: DataFrame) -> DataFrame:
    """Streamed export rows as timeline rows, keeping ``source`` and ``export_file``."""
    enrollment = tl.clean_enrollment(tl.read_enrollment(spark, folder), MISSING_TOKENS)
    events = type_events(exports)
    ev = nullify_tokens(events, ["Student_ID", "Email", "Events_Name"], MISSING_TOKENS)
    ev = ev.where(F.col("Student_ID").isNotNull() & F.col("event_time").isNotNull()).select(
        "source", "export_file", "Student_ID", "Email", "event_time", "Event_Type",
        F.when(F.col("Event_Type") == "Events", F.col("Events_Name")).alias("Events_Name"),
        F.year("event_time").cast("string").alias("_year"),
        term_code(F.month("event_time")).alias("Key"),
        F.month("event_time").alias("Month"),
    )
    joined = ev.join(
        enrollment,
        (ev["Student_ID"] == enrollment["Student_ID"]) & (ev["_year"] == enrollment["Year"]) & (ev["Key"] == enrollment["Term_Code"]),
    )
    return joined.select(
        ev["source"], ev["export_file"],
        *[enrollment[c] for c in tl.ENROLLMENT_COLUMNS], enrollment["Year"], enrollment["Term_Code"],
        ev["Email"], day_key(ev["event_time"]).alias("Date"), ev["Event_Type"], ev["Events_Name"], ev["Month"], ev["Key"],
        ev["event_time"],
    )


def run_timeline_stream(spark: SparkSession, folder: str, work: str, once: bool = False):
    """Keep the timeline current as export files arrive: stream-static join with enrollment into a file sink.

    Late rows (older event dates) are joined like any other; nothing is
    dropped, because the join is stateless.
    """
    record_exports(spark, folder, work)
    rows = _stream_timeline_rows(spark, folder, stream_exports(spark, folder))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/_checkpoint")
        .trigger(**_trigger(once))
        .start(f"{work}/timeline")
    )
    query.awaitTermination()
    return query


def current_timeline(spark: SparkSession, work: str) -> DataFrame:
    """Timeline rows of each source's latest export, from the streamed store."""
    rows = spark.read.parquet(f"{work}/timeline")
    return latest_per_source(rows, spark.read.parquet(f"{work}/export_names")).select(*tl.TIMELINE_COLUMNS)


def timeline_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Run the streaming timeline over every available export and return the current timeline."""
    run_timeline_stream(spark, folder, work)
    return current_timeline(spark, work)


def stop_after_batch(query) -> None:
    """Stop a running stream once its first micro-batch is done."""
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    failure = query.exception()
    query.stop()
    if failure:
        raise failure


def timeline_restart_after_stop(
    spark: SparkSession, folder: str, work: str, max_files_per_trigger: int = 1000, restart: bool = True
) -> DataFrame:
    """Build the timeline with a stop after the first micro-batch and a restart that finishes it.

    Without ``restart`` it stays as the stop left it; a later call with the same ``work`` folder goes on.

    The latest export of each source is fixed from the inputs first, so the
    written table holds exactly the timeline: the file sink commits each
    micro-batch once, the checkpoint makes the restart resume after the last
    commit, and readers of the sink never see files of an unfinished batch.
    """
    latest = latest_export_names(load_sources(spark, folder))
    exports = stream_exports(spark, folder, max_files_per_trigger=max_files_per_trigger)
    keep = None
    for s in ACTIVITY_SOURCES:
        cond = (F.col("source") == s.table) & (F.col("export_file") == F.lit(latest[s.table]))
        keep = cond if keep is None else keep | cond
    rows = _stream_timeline_rows(spark, folder, exports.where(keep)).select(*tl.TIMELINE_COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{work}/_checkpoint")
    # The next batch would start in a day, so the stop comes between two.
    stop_after_batch(writer.trigger(processingTime="1 day").start(f"{work}/timeline"))
    if restart:
        writer.trigger(availableNow=True).start(f"{work}/timeline").awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{work}/timeline")


def activity_export_merge(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Merge newly arrived exports and store each source's latest one, without rows of the exports it replaces.

    Only sources with a new latest export are written; the files of others stay as they are.
    """
    merge_exports(spark, folder, f"{work}/history", f"{work}/_checkpoint")
    current, store = current_activity(spark, f"{work}/history"), f"{work}/store"
    # One row for each source. Rows that arrive later for the same export count as new, too.
    now = {r["source"]: (r["export_file"], r["rows"]) for r in current.groupBy("source", "export_file").agg(F.count("*").alias("rows")).collect()}
    held = {source: (export, rows) for (source, export), rows in stored_exports(spark, store).items()} if folder_exists(spark, store) else {}
    changed = [source for source, export in now.items() if held.get(source) != export]
    if changed or not held:
        replace_sources(current.where(F.col("source").isin(changed)), store)
    return read_store(spark, store)


def activity_daily_counts_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Rows and distinct students per day and type, kept current as exports arrive."""
    counts = window_counts(spark, folder, work, "day")
    return counts.select(F.to_date("window_start").alias("day"), "Event_Type", "rows", "students")


def login_hourly_windows_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Logins and distinct accounts per one-hour window, late rows counted in their own window."""
    counts = window_counts(spark, folder, work, "hour", [s for s in ACTIVITY_SOURCES if s.table == "logins"])
    return counts.select("window_start", F.col("rows").alias("logins"), F.col("students").alias("accounts"))


def referral_followup_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The referral report kept current as referral rows and activity rows arrive as streams.

    Activity streams into the timeline store; referral rows stream into their
    own store. The report is recomputed from both stores, so a later referral
    of an email replaces its earlier anchor.
    """
    run_timeline_stream(spark, folder, f"{work}/timeline_work")
    referrals = stream_table(spark, folder, "referrals")
    query = (
        referrals.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/_referrals_checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/referrals")
    )
    query.awaitTermination()
    anchors = referral.referral_anchors(spark.read.parquet(f"{work}/referrals"), keep_undated=True)
    timeline = current_timeline(spark, f"{work}/timeline_work")
    return referral.activity_wide(anchors, referral.followup_days(anchors, timeline))
