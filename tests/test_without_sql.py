"""Jobs whose result has no exact statement, checked against brute force on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from trailhead import jobs
from trailhead.operators.sequences import sessions, transitions
from trailhead.plans.identity import identity_components
from trailhead.plans.matching import matched_controls, with_entry_term
from trailhead.plans.sequences import stationary_mix
from trailhead.sources.exports import load_sources
from trailhead.sources.tables import read_table


def test_identity_components_match_union_find(spark, odd_dir):
    tables = list(load_sources(spark, odd_dir).values()) + [
        read_table(spark, odd_dir, n) for n in ("referrals", "presentation_attendance", "outcome_survey")
    ]
    got = {(r["kind"], r["name"]): (r["group_id"], r["size"]) for r in identity_components(tables).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t in tables:
        for r in t.where("Student_ID IS NOT NULL AND Email IS NOT NULL").select("Student_ID", "Email").distinct().collect():
            a, b = find(("id", r[0])), find(("email", r[1].strip().lower()))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        smallest = min(name for kind, name in members if kind == "id")
        for node in members:
            want[node] = (smallest, len(members))
    assert got == want


def test_referral_resolution(spark, odd_dir):
    out = jobs.referral_student_resolution(spark, odd_dir)
    assert out.count() == read_table(spark, odd_dir, "referrals").count()
    bad = out.where(
        "(how = 'given' AND resolved_id <> Student_ID) OR (how IN ('ambiguous', 'none') AND resolved_id IS NOT NULL)"
        " OR (how = 'email' AND resolved_id IS NULL)"
    )
    assert bad.count() == 0


def _brute_sessions(times, gap):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if last is None or (t - last).total_seconds() > gap:
            if start is not None:
                out.append((start, last, n))
            start, n = t, 0
        last, n = t, n + 1
    out.append((start, last, n))
    return out


def test_sessions_on_one_busy_account(spark):
    # A made-up shared account: gaps of exactly 30 and 31 minutes across hour and day boundaries.
    base = dt.datetime(2024, 1, 1, 23, 10)
    steps = [0, 30, 30, 31, 0, 5, 29, 30, 31, 45, 60, 30, 1, 120, 30, 30]
    times, t = [], base
    for s in steps:
        t = t + dt.timedelta(minutes=s)
        times.append(t)
    rows = [("K", x) for x in times] + [("B", base), ("B", base + dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = sorted((r["session_start"], r["session_end"], r["events"]) for r in sessions(df, "k", "ts").where("k = 'K'").collect())
    assert got == _brute_sessions(times, 1800)
    assert sessions(df, "k", "ts").where("k = 'B'").count() == 2


def test_transitions_across_days(spark):
    rows = [("K", dt.datetime(2024, 1, d, h), t) for d, h, t in [(1, 9, "A"), (1, 9, "B"), (1, 23, "A"), (3, 1, "C"), (3, 1, "C"), (9, 5, "A")]]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, t string")
    got = Counter()
    for r in transitions(df, "k", "ts", "t").collect():
        got[r["from_label"], r["to_label"]] += r["transitions"]
    assert got == Counter({("A", "B"): 1, ("B", "A"): 1, ("A", "C"): 1, ("C", "A"): 1})


def test_transitions_match_a_plain_walk(spark):
    rng = random.Random(2)
    rows = [(rng.choice("KLM"), dt.datetime(2024, 1, rng.randint(1, 9), rng.randint(0, 3)), rng.choice("ABC")) for _ in range(400)]
    want = Counter()
    for key in "KLM":
        points = sorted({(ts, t) for k, ts, t in rows if k == key})
        want.update((key, a[1], b[1]) for a, b in pairwise(points))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, t string")
    got = transitions(df, "k", "ts", "t").groupBy("k", "from_label", "to_label").agg(F.sum("transitions"))
    assert {tuple(r)[:3]: r[3] for r in got.collect()} == dict(want)


def test_matched_controls_share_the_entry_term(spark):
    """One attendee entered as a freshman in fall 2022 and attended later; another was never a freshman."""
    enrollment = spark.createDataFrame(
        [
            ("T", "Junior", "2024", "10"), ("T", "Freshman", "2023", "10"), ("T", "Freshman", "2022", "40"),
            ("S", "Senior", "2024", "10"),
        ],
        "Student_ID string, college_year string, Year string, Term_Code string",
    )
    members = "Student_ID string, college_program string, college_major string, term_code_key string"
    treated = spark.createDataFrame([("T", "P", "M", "202410"), ("S", "P", "M", "202410")], members)
    controls = spark.createDataFrame(
        [("C1", "P", "M", "202240"), ("C2", "P", "M", "202240"), ("C3", "P", "M", "202410"), ("C4", "P", "N", "202240")], members
    )
    timeline = spark.createDataFrame(
        [("T", "Logins", "20220831"), ("T", "Logins", "20220901"), ("T", "Events", "20240301"), ("C1", "Logins", "20230101"), ("C3", "Logins", "20240201")],
        "Student_ID string, Event_Type string, Date string",
    )
    got = {r["Student_ID"]: r for r in matched_controls(with_entry_term(treated, enrollment), controls, timeline).collect()}
    t, s = got["T"], got["S"]
    assert (t["term_code_key"], t["Logins"], t["Events"], t["matched_controls"], t["control_mean_Logins"]) == ("202240", 1, 1, 2, 0.5)
    assert (s["term_code_key"], s["matched_controls"], s["control_mean_Logins"]) == (None, 0, None)


def test_stationary_mix(spark, odd_dir):
    mix = {r["Event_Type"]: r["share"] for r in jobs.activity_type_stationary_mix(spark, odd_dir).collect()}
    assert abs(sum(mix.values()) - 1) < 1e-9
    trans = jobs.activity_type_transitions(spark, odd_dir).collect()
    out = defaultdict(float)
    for r in trans:
        out[r["from_type"]] += r["transitions"]
    nxt = defaultdict(float)
    for r in trans:
        nxt[r["to_type"]] += mix[r["from_type"]] * r["transitions"] / out[r["from_type"]]
    for t in mix:
        if out[t] == 0:
            nxt[t] += mix[t]
    assert all(abs(nxt[t] - mix[t]) < 1e-6 for t in mix)


def test_stationary_mix_periodic_and_absorbing(spark):
    cycle = spark.createDataFrame([("A", "B", 3), ("B", "A", 5)], "from_type string, to_type string, transitions bigint")
    got = {r[0]: r[1] for r in stationary_mix(cycle).collect()}
    assert abs(got["A"] - 0.5) < 1e-9 and abs(got["B"] - 0.5) < 1e-9
    absorbing = spark.createDataFrame([("A", "B", 1), ("C", "B", 1)], "from_type string, to_type string, transitions bigint")
    got = {r[0]: r[1] for r in stationary_mix(absorbing).collect()}
    assert abs(got["B"] - 1) < 1e-9 and abs(got["A"]) < 1e-9


def test_approximate_counts_within_bounds(spark, small_dir):
    est = {(r["month"], r["source"]): r["students"] for r in jobs.approx_distinct_students_per_month(spark, small_dir).collect()}
    ev = jobs.latest_export_rows(spark, small_dir)
    from trailhead.sources.exports import type_events

    exact_rows = (
        type_events(ev).where(F.col("event_time").isNotNull())
        .groupBy(F.trunc(F.to_date("event_time"), "month").alias("month"), "source")
        .agg(F.count_distinct("Student_ID").alias("n")).collect()
    )
    exact = {(r["month"], r["source"]): r["n"] for r in exact_rows}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, small_dir):
    q = jobs.approx_activity_quantiles_per_term(spark, small_dir).collect()
    tl = jobs.student_timeline(spark, small_dir)
    per = tl.groupBy("Year", "Term_Code", "Student_ID").count().collect()
    counts = defaultdict(list)
    for r in per:
        counts[(r["Year"], r["Term_Code"])].append(r["count"])
    assert len(q) == len(counts)
    for r in q:
        vals = sorted(counts[(r["Year"], r["Term_Code"])])
        n = len(vals)
        assert r["students"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters(spark, small_dir):
    logins = read_table(spark, small_dir, "logins")
    n = logins.count()
    exact = {r[0]: r[1] for r in logins.where("Student_ID IS NOT NULL").groupBy("Student_ID").count().collect()}
    got = {r["Student_ID"]: r["rows"] for r in jobs.approx_heavy_hitter_accounts(spark, small_dir).collect()}
    assert all(k in got for k, v in exact.items() if v >= 0.01 * n)
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    assert "000999999" in got
