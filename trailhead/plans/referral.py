"""Activity after a referral to a career appointment.

Referrals come from a shared sheet keyed by email. For each email its latest
completed referral is the anchor; the report counts, per activity type, the
distinct days on which timeline activity with that exact email followed the
anchor day.

The timeline is first reduced to distinct (email, type, day) rows, which is
exactly what the report counts and keeps the join input small however many
rows a busy account has on one day. Anchors are one row per email, so the
join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES
from trailhead.functions.calendar import HALF_YEAR_CODES, term_key
from trailhead.functions.dates import embedded_day
from trailhead.operators.reshape import count_columns, melt
from trailhead.sources.tables import read_table, require_columns

REFERRAL_COLUMNS = ("Email", "Date", "Completed")


def read_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return require_columns(read_table(spark, folder, "referrals"), REFERRAL_COLUMNS, "referrals")


def completed_referrals(referrals: DataFrame) -> DataFrame:
    """Referrals marked exactly ``true`` that have an email, with their ``referral_day``."""
    return referrals.where((F.col("Completed") == "true") & F.col("Email").isNotNull()).withColumn(
        "referral_day", embedded_day("Date")
    )


def referral_anchors(referrals: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Latest completed referral day per exact email, with its half-year ``Term``.

    An email none of whose completed referrals has a readable date is left
    out, or kept with a null day and term when ``keep_undated``.
    """
    latest = (
        completed_referrals(referrals)
        .where(F.lit(keep_undated) | F.col("referral_day").isNotNull())
        .groupBy("Email")
        .agg(F.max("referral_day").alias("referral_day"))
    )
    return latest.withColumn("Term", term_key(F.col("referral_day"), HALF_YEAR_CODES))


def referral_anchors_raw_order(referrals: DataFrame) -> DataFrame:
    """Anchors chosen by the greatest raw ``Date`` text per email.

    The weekday name leads the text, so this is not chronological; it exists
    to reconcile with older reports that picked anchors this way.
    """
    latest = (
        referrals.where((F.col("Completed") == "true") & F.col("Email").isNotNull())
        .groupBy("Email")
        .agg(F.max("Date").alias("Date"))
        .withColumn("referral_day", embedded_day("Date"))
        .where(F.col("referral_day").isNotNull())
    )
    return latest.select("Email", "referral_day", term_key(F.col("referral_day"), HALF_YEAR_CODES).alias("Term"))


def email_active_days(timeline: DataFrame) -> DataFrame:
    """Distinct (Email, Event_Type, day) of the timeline."""
    return (
        timeline.where(F.col("Email").isNotNull())
        .select("Email", "Event_Type", F.to_date(F.col("Date"), "yyyyMMdd").alias("engagement_day"))
        .distinct()
    )


def followup_days(anchors: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each distinct day and type on which an anchored email was active strictly after its anchor.

    The timeline is reduced to distinct days before the join, so an email that
    many people share brings days and not all of its rows.
    """
    days = email_active_days(timeline)
    joined = anchors.join(days, "Email").where(F.col("engagement_day") > F.col("referral_day"))
    return joined.select("Email", "Term", "referral_day", "Event_Type", "engagement_day")


def activity_wide(anchors: DataFrame, followups: DataFrame, fill_zero: bool = False) -> DataFrame:
    """One row per anchored email: distinct active days per type after the anchor.

    Emails with no later activity have null ``Term`` and counts, or zeros and
    the anchor's term when ``fill_zero``.
    """
    counts = followups.groupBy("Email").agg(*count_columns(F.col("Event_Type"), ACTIVITY_TYPES))
    wide = anchors.join(counts, "Email", "left")
    active = F.col("Applications").isNotNull()
    if fill_zero:
        return wide.select("Email", "Term", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in ACTIVITY_TYPES])
    return wide.select("Email", F.when(active, F.col("Term")).alias("Term"), *[F.col(t).cast("bigint") for t in ACTIVITY_TYPES])


def activity_long(wide: DataFrame) -> DataFrame:
    """Five rows per email, one per activity type, nulls kept."""
    return melt(wide, ["Email", "Term"], [({"Event_Type": t}, t) for t in ACTIVITY_TYPES], "Count").select(
        "Email", "Term", "Event_Type", F.col("Count").cast("bigint").alias("Count")
    )


def followup_first_days(followups: DataFrame) -> DataFrame:
    """Per email and type: first later active day, whole days to it, and active days."""
    return followups.groupBy("Email", "Event_Type").agg(
        F.min("referral_day").alias("referral_day"),
        F.min("engagement_day").alias("first_day"),
        F.count("*").alias("active_days"),
    ).select(
        "Email", "Event_Type", "referral_day", "first_day",
        F.datediff("first_day", "referral_day").cast("int").alias("days"), "active_days",
    )


def followup_rate(anchors: DataFrame, followups: DataFrame) -> DataFrame:
    """Per referral term: referred emails, those active afterwards, and the share."""
    came_back = followups.select("Email").distinct().withColumn("_back", F.lit(1))
    per = anchors.join(came_back, "Email", "left")
    return per.groupBy("Term").agg(
        F.count("*").alias("referred"), F.count("_back").alias("followed")
    ).withColumn("rate", F.col("followed") / F.col("referred"))


def source_followup(referrals: DataFrame, followups: DataFrame) -> DataFrame:
    """Per referring office: completed referrals, their distinct emails, and emails active afterwards.

    Every ``Referred_By`` value of the sheet is a row, null included; an
    email counts as followed up when it was active after its own latest
    completed referral, whichever office made that one.
    """
    completed = F.col("Completed") == "true"
    rows = referrals.groupBy("Referred_By").agg(F.count_if(completed).alias("referrals"))
    came_back = followups.select("Email").distinct().withColumn("_back", F.lit(True))
    per_email = (
        referrals.where(completed & F.col("Email").isNotNull())
        .select(F.col("Referred_By").alias("_office"), "Email")
        .distinct()
        .join(came_back, "Email", "left")
        .groupBy("_office")
        .agg(F.count("*").alias("emails"), F.count_if(F.col("_back")).alias("followed"))
    )
    joined = rows.join(per_email, rows["Referred_By"].eqNullSafe(per_email["_office"]), "left")
    return joined.select(
        "Referred_By", "referrals",
        F.coalesce("emails", F.lit(0)).alias("emails"), F.coalesce("followed", F.lit(0)).alias("followed"),
    )
