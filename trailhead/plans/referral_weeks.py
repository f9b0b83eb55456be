"""Engagement in each week before and after a referral."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES
from trailhead.plans.referral import email_active_days


def observed_weeks(weeks: DataFrame) -> DataFrame:
    """``week, observed``: how many of the ranges ``first_week``..``last_week`` hold each week.

    Ranges are counted by their starts and ends, summed up week by week, and not by one row for each
    of their weeks. The last step sorts at most two rows for each week of the time span.
    """
    ends = weeks.select(F.inline(F.array(
        F.struct(F.col("first_week").alias("week"), F.lit(1).alias("change")), F.struct((F.col("last_week") + 1).alias("week"), F.lit(-1).alias("change"))
    )))
    changes = ends.groupBy("week").agg(F.sum("change").alias("change"))
    by_week = Window.orderBy("week")
    steps = changes.select("week", F.sum("change").over(by_week).alias("observed"), F.lead("week").over(by_week).alias("next"))
    return steps.where("observed > 0").select(F.explode(F.sequence("week", F.col("next") - 1)).alias("week"), "observed")


def weeks_around_referral(anchors: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per week around ``anchors`` (Email, referral_day) and activity type: emails observed and active, their days, and the rate.

    Week 0 begins on the referral day. An email is observed in a week that lies wholly between the first
    and last day of the timeline, whether or not it was active.
    """
    days = email_active_days(timeline)
    # Two dates.
    first_day, last_day = timeline.agg(*[F.to_date(end("Date"), "yyyyMMdd") for end in (F.min, F.max)]).first()
    weeks = anchors.select(
        "Email", "referral_day",
        F.ceil(F.datediff(F.lit(first_day), "referral_day") / 7).cast("int").alias("first_week"),
        F.floor((F.datediff(F.lit(last_day), "referral_day") - 6) / 7).cast("int").alias("last_week"),
    ).where("first_week <= last_week")
    week = F.floor(F.datediff("engagement_day", "referral_day") / 7).cast("int").alias("week")
    in_weeks = weeks.join(days, "Email").select("Email", "Event_Type", week, "first_week", "last_week").where("week between first_week and last_week")
    per_email = in_weeks.groupBy("week", "Event_Type", "Email").agg(F.count("*").alias("days"))
    active = per_email.groupBy("week", "Event_Type").agg(F.count("*").alias("active"), F.sum("days").alias("active_days"))
    every = observed_weeks(weeks).withColumn("Event_Type", F.explode(F.array(*map(F.lit, ACTIVITY_TYPES))))
    return every.join(active, ["week", "Event_Type"], "left").select(
        "week", "Event_Type", "observed",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        (F.coalesce("active", F.lit(0)) / F.col("observed")).alias("rate"),
    )
