"""Events that draw the same students, and what to recommend from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.text import event_name_key

#: Events of one student in one part; a part meets all events of the student in one task.
PART_EVENTS = 64
#: Attended events and similar pairs that meet in one task, and scores held there at once.
BLOCK_ROWS, BLOCK_PAIRS, CELLS = 250_000, 2_000_000, 2_000_000


def attended_events(check_ins: DataFrame) -> DataFrame:
    """Distinct (Student_ID, event); names that differ in case or surrounding white space are one event."""
    rows = check_ins.where(F.col("Student_ID").isNotNull() & F.col("Events_Name").isNotNull())
    return rows.select("Student_ID", event_name_key(F.col("Events_Name")).alias("event")).distinct()


def co_attendance(attended: DataFrame, part_events: int = PART_EVENTS) -> DataFrame:
    """Each pair of events with a common student: common and own attendance, and their Jaccard similarity.

    A student's pairs grow with the square of their events. The events of a shared account or a very
    active student are therefore dealt into parts, and each part meets all of them in a task of its own.
    """
    parts = attended.groupBy("Student_ID").agg(F.ceil(F.count("*") / part_events).cast("int").alias("parts"))
    dealt = attended.join(parts, "Student_ID")
    first = dealt.select("Student_ID", F.col("event").alias("event_a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    second = dealt.select("Student_ID", F.col("event").alias("event_b"), F.pmod(F.xxhash64("event"), F.col("parts")).cast("int").alias("part"))
    both = first.join(second, ["Student_ID", "part"]).where("event_a < event_b").groupBy("event_a", "event_b").agg(F.count("*").alias("students_both"))
    each = attended.groupBy("event").agg(F.count("*").alias("students"))
    counted = both.join(each.toDF("event_a", "students_a"), "event_a").join(each.toDF("event_b", "students_b"), "event_b")
    together = F.col("students_a") + F.col("students_b") - F.col("students_both")
    return counted.select(
        "event_a", "event_b", "students_both", "students_a", "students_b", (F.col("students_both") / together).alias("similarity")
    )


def _best_of(attended: pa.Table, similar: pa.Table, most: int) -> pa.Table:
    """The ``most`` best candidates in ``similar`` of each student in ``attended``: Student_ID, event, score."""
    names, events = (pc.unique(similar[c]).sort() for c in ("other", "event"))
    place = lambda column, among: pc.fill_null(pc.index_in(column, value_set=among), -1).to_numpy()
    row, width = place(similar["event"], events), len(names)
    order = np.argsort(row, kind="stable")
    other, similarity = place(similar["other"], names)[order], similar["similarity"].to_numpy()[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(events)))])

    ids = pc.unique(attended["Student_ID"])
    student = place(attended["Student_ID"], ids)
    order = np.argsort(student, kind="stable")
    student, went, own = student[order], place(attended["event"], events)[order], place(attended["event"], names)[order]
    start, length = first[went], np.where(went < 0, 0, first[went + 1] - first[went])
    found = []
    several = max(1, CELLS // max(1, width))
    for low in range(0, len(ids) if width else 0, several):
        students = min(several, len(ids) - low)
        begin, end = np.searchsorted(student, [low, low + students])
        scores = np.zeros(students * width)
        # So many attended events at once that their similar events fill no more than the cells, or one.
        slices = np.cumsum(length[begin:end]) // CELLS
        for rows in np.split(np.arange(begin, end), np.flatnonzero(np.diff(slices)) + 1):
            each = length[rows]
            entry = np.arange(each.sum()) + np.repeat(start[rows] - np.cumsum(each) + each, each)
            cell = np.repeat((student[rows] - low) * width, each) + other[entry]
            scores += np.bincount(cell, similarity[entry], len(scores))
        scores = scores.reshape(students, width)
        known = np.arange(begin, end)[own[begin:end] >= 0]
        scores[student[known] - low, own[known]] = 0
        rounded = np.where(scores > 0, np.floor(scores * 1e9 + 0.5), -1)
        last = np.partition(rounded, max(0, width - most), axis=1)[:, max(0, width - most), None]
        above, equal = rounded > last, rounded == last
        # Names are in order, so the first of equal ones stay.
        kept = (above | (equal & (np.cumsum(equal, axis=1) <= most - above.sum(axis=1, keepdims=True)))) & (scores > 0)
        who, which = np.nonzero(kept)
        found.append(pa.table({"Student_ID": ids.take(pa.array(who + low)), "event": names.take(pa.array(which)), "score": scores[kept]}))
    return pa.concat_tables(found) if found else pa.table({"Student_ID": pa.array([], "string"), "event": pa.array([], "string"), "score": pa.array([], "double")})


def recommended_events(
    attended: DataFrame, pairs: DataFrame, most: int = 10, block_rows: int = BLOCK_ROWS, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """The ``most`` events that each student hasn't attended and that are most similar to those they did attend.

    An event's score adds up its similarity to every attended event. Scores count to nine decimals;
    ties go to the name that sorts first.

    Almost every student has a score for almost every event, far more than the input has rows. Blocks of
    students therefore meet blocks of candidates, each in a task that keeps only the best of its scores.
    """
    either = pairs.select(F.col("event_a").alias("event"), F.col("event_b").alias("other"), "similarity").union(
        pairs.select("event_b", "event_a", "similarity")
    )
    students, candidates = (max(1, -(-rows // block)) for rows, block in ((attended.count(), block_rows), (2 * pairs.count(), block_pairs)))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = lambda c, blocks: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")
    left = attended.select("Student_ID", "event", block("Student_ID", students).alias("students"), every(candidates).alias("candidates"))
    right = either.select("event", "other", "similarity", every(students).alias("students"), block("other", candidates).alias("candidates"))
    best = left.groupBy("students", "candidates").cogroup(right.groupBy("students", "candidates")).applyInArrow(
        lambda a, b: _best_of(a, b, most), "Student_ID string, event string, score double"
    )
    order = Window.partitionBy("Student_ID").orderBy(F.round("score", 9).desc(), "event")
    ranked = best.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("Student_ID", "rank", "event", "score")
