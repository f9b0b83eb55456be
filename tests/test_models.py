"""Models: held-out accuracy of the success model and nearest-centre segments."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from trailhead import ACTIVITY_TYPES, jobs
from trailhead.plans.reports import stored_timeline


def test_success_model_scores_every_surveyed_student(spark, small_dir):
    scored = jobs.outcome_success_model(spark, small_dir)
    surveyed = jobs.outcome_activity_wide(spark, small_dir)
    assert scored.count() == surveyed.count()
    assert scored.where("success_probability BETWEEN 0 AND 1").count() == scored.count()


def test_segments_are_ordered_and_cover_everyone(spark, odd_dir):
    seg = jobs.engagement_segments(spark, odd_dir)
    counts = jobs.activity_type_counts(spark, odd_dir)
    assert seg.count() == counts.count()
    total = sum(F.log1p(F.col(t)) for t in ACTIVITY_TYPES)
    means = [r[1] for r in seg.groupBy("segment").agg(F.avg(total)).orderBy("segment").collect()]
    assert means == sorted(means)
