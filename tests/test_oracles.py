"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import importlib

import pytest

from oracle import diff, duck
from trailhead import jobs

MODULES = [
    "trailhead.plans.timeline_sql", "trailhead.plans.referral_sql", "trailhead.plans.presentation_sql",
    "trailhead.plans.outcome_sql", "trailhead.plans.engagement_sql", "trailhead.plans.quality_sql",
    "trailhead.plans.sequences_sql", "trailhead.plans.advising_sql", "trailhead.streaming.jobs_sql",
]


def statements() -> dict[str, str]:
    out = {}
    for m in MODULES:
        mod = importlib.import_module(m)
        for k in dir(mod):
            name = k[:-4].lower()
            if k.endswith("_SQL") and hasattr(jobs, name):
                out[name] = getattr(mod, k)
    return out


STATEMENTS = statements()


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_tables(spark, odd_dir, odd_con, name):
    n, m, extra, lost = diff(getattr(jobs, name)(spark, odd_dir), odd_con, STATEMENTS[name])
    assert not extra and not lost, (n, m, extra, lost)


SMALL = [
    "student_timeline", "referral_activity_wide", "presentation_activity_wide", "outcome_activity_wide",
    "outcome_activity_one_response", "login_sessions", "activity_type_transitions", "export_overlap_check",
]


@pytest.mark.parametrize("name", SMALL)
def test_small_tables(spark, small_dir, small_con, name):
    n, m, extra, lost = diff(getattr(jobs, name)(spark, small_dir), small_con, STATEMENTS[name])
    assert n > 0
    assert not extra and not lost, (n, m, extra, lost)
