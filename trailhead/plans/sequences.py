"""Ordered-activity analyses: login sessions, type transitions and their long-run mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.operators.sequences import sessions, transitions
from trailhead.plans.lineage import checkpointed


def login_sessions(events: DataFrame, gap_minutes: int = 30, tasks: int | None = None) -> DataFrame:
    """Sessions of each student's latest-export logins, split by more than ``gap_minutes`` idle."""
    logins = events.where(
        (F.col("Event_Type") == "Logins") & F.col("Student_ID").isNotNull() & F.col("event_time").isNotNull()
    )
    out = sessions(logins, "Student_ID", "event_time", gap_seconds=gap_minutes * 60, tasks=tasks)
    return out.select("Student_ID", "session_start", "session_end", F.col("events").alias("logins"))


def activity_type_transitions(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """How often one activity type follows another in each student's time-ordered activity."""
    rows = events.where(F.col("Student_ID").isNotNull() & F.col("event_time").isNotNull())
    pairs = transitions(rows, "Student_ID", "event_time", "Event_Type", tasks=tasks)
    return pairs.groupBy(F.col("from_label").alias("from_type"), F.col("to_label").alias("to_type")).agg(
        F.sum("transitions").alias("transitions"), F.count_distinct("Student_ID").alias("students")
    )


def stationary_mix(transition_counts: DataFrame, tolerance: float = 1e-12, max_squarings: int = 64) -> DataFrame:
    """Long-run share of each type under the transition chain, by repeated squaring.

    P(a, b) is the share of a's outgoing transitions that go to b; a type
    without outgoing transitions stays put. The lazy chain L = (I + P) / 2
    has the same stationary distributions and no period, and its powers
    converge to the same limit as the averaged powers of P, so squaring L
    until it stops changing and applying it to equal starting shares gives
    the averaged limit of repeated multiplication. The matrix is types x
    types; each squaring is one small join and aggregation, checkpointed so
    the plan stays short.
    """
    # Types x types rows that every step below reads: kept, so that the activity is read once.
    t = checkpointed(transition_counts.select(F.col("from_type").alias("a"), F.col("to_type").alias("b"), F.col("transitions").cast("double").alias("c")))
    types = t.select(F.col("a").alias("s")).union(t.select(F.col("b").alias("s"))).distinct()
    out_total = t.groupBy("a").agg(F.sum("c").alias("tot"))
    p = t.join(out_total, "a").select("a", "b", (F.col("c") / F.col("tot")).alias("p"))
    # Types with no outgoing transitions move to themselves.
    sinks = types.join(out_total, types["s"] == out_total["a"], "left_anti").select(F.col("s").alias("a"), F.col("s").alias("b"), F.lit(1.0).alias("p"))
    p = p.unionByName(sinks)
    ident = types.select(F.col("s").alias("a"), F.col("s").alias("b"), F.lit(1.0).alias("p"))
    lazy = p.unionByName(ident).groupBy("a", "b").agg((F.sum("p") / 2).alias("p"))
    m = checkpointed(lazy)
    for _ in range(max_squarings):
        x, y = m.alias("x"), m.alias("y")
        sq = x.join(y, F.col("x.b") == F.col("y.a")).groupBy(F.col("x.a").alias("a"), F.col("y.b").alias("b")).agg(
            F.sum(F.col("x.p") * F.col("y.p")).alias("p")
        )
        # Rows stay shares of one: rounding errors would otherwise double with each squaring.
        total = sq.groupBy("a").agg(F.sum("p").alias("total"))
        sq = checkpointed(sq.join(total, "a").select("a", "b", (F.col("p") / F.col("total")).alias("p")))
        diff = sq.join(m, ["a", "b"], "full").select(
            F.max(F.abs(F.coalesce(sq["p"], F.lit(0.0)) - F.coalesce(m["p"], F.lit(0.0)))).alias("d")
        ).first()["d"]
        m = sq
        if diff is None or diff < tolerance:
            break
    else:
        raise RuntimeError(f"the mix still changes after {max_squarings} squarings")
    n = types.count()
    share = m.groupBy(F.col("b").alias("Event_Type")).agg((F.sum("p") / F.lit(float(n))).alias("share"))
    return types.select(F.col("s").alias("Event_Type")).join(share, "Event_Type", "left").select(
        "Event_Type", F.coalesce("share", F.lit(0.0)).alias("share")
    )
