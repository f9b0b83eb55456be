"""Streams over exports split into several files: restart, idempotent merge and equality with batch."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from handmade import TABLE_OF_TYPE, write_tables
from trailhead import jobs
from trailhead.operators import sequences
from trailhead.sources.exports import load_sources, stack_exports
from trailhead.sources.store import compact_store, read_store, replace_sources
from trailhead.streaming import jobs as streams
from trailhead.streaming.window_counts import COUNTS, add_batch


@pytest.fixture()
def split_exports(tmp_path):
    """The hand-worked tables with each activity source split into two export files (made-up rows)."""
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    write_tables(folder, extra_export=True)
    for table in TABLE_OF_TYPE.values():
        path = f"{folder}/{table}.parquet"
        df = pd.read_parquet(path)
        os.remove(path)
        os.makedirs(path)
        for i, (_, part) in enumerate(df.groupby("export_file", sort=True)):
            part.to_parquet(f"{path}/part-{i}.parquet", index=False)
    return folder


def rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_restart_gives_the_batch_timeline(spark, split_exports, tmp_path):
    for table in TABLE_OF_TYPE.values():
        # The latest export comes in two files, so one batch can't take it whole.
        path = f"{split_exports}/{table}.parquet"
        newest = pd.read_parquet(path).query("export_file == export_file.max()")
        newest.to_parquet(f"{path}/part-7.parquet", index=False)
    work = str(tmp_path / "work")
    want = jobs.student_timeline(spark, split_exports)
    stopped = streams.timeline_restart_after_stop(spark, split_exports, work, max_files_per_trigger=1, restart=False)
    assert stopped.count() < want.count()
    got = streams.timeline_restart_after_stop(spark, split_exports, work, max_files_per_trigger=1)
    assert rows(got.select(*want.columns)) == rows(want)
    again = streams.timeline_restart_after_stop(spark, split_exports, work)
    assert again.count() == want.count()


def test_stream_keeps_only_latest_exports(spark, split_exports, tmp_path):
    got = streams.timeline_stream(spark, split_exports, str(tmp_path / "w"))
    want = jobs.student_timeline(spark, split_exports)
    assert rows(got) == rows(want)
    merged = streams.activity_export_merge(spark, split_exports, str(tmp_path / "m"))
    latest = jobs.latest_export_rows(spark, split_exports)
    assert rows(merged.select(*latest.columns)) == rows(latest)


def test_stream_counts_equal_batch(spark, split_exports, tmp_path):
    daily = streams.activity_daily_counts_stream(spark, split_exports, str(tmp_path / "d"))
    assert daily.groupBy().sum("rows").first()[0] == jobs.activity_events(spark, split_exports).where("event_time IS NOT NULL").count()
    wide = streams.referral_followup_stream(spark, split_exports, str(tmp_path / "r"))
    assert rows(wide) == rows(jobs.referral_activity_wide(spark, split_exports))


def test_latest_export_without_usable_rows_leaves_none(spark, split_exports, tmp_path):
    # A made-up newest export whose only date can't be read.
    path = f"{split_exports}/logins.parquet"
    newest = pd.read_parquet(path).head(1).assign(Date="TBD", export_file="logins_2999-01-01.csv")
    newest.to_parquet(f"{path}/part-9.parquet", index=False)
    want = jobs.student_timeline(spark, split_exports)
    assert want.where("Event_Type = 'Logins'").count() == 0
    assert rows(streams.timeline_stream(spark, split_exports, str(tmp_path / "t"))) == rows(want)
    assert streams.login_hourly_windows_stream(spark, split_exports, str(tmp_path / "h")).count() == 0
    daily = streams.activity_daily_counts_stream(spark, split_exports, str(tmp_path / "d"))
    assert daily.where("Event_Type = 'Logins'").count() == 0


def files(folder):
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_a_late_row_changes_only_its_month(spark, split_exports, tmp_path):
    work = tmp_path / "d"
    first = streams.activity_daily_counts_stream(spark, split_exports, str(work))
    before, total = files(work / "counts"), first.groupBy().sum("rows").first()[0]
    folder = f"{split_exports}/applications.parquet"
    newest = pd.read_parquet(folder).query("export_file == export_file.max()").head(1)
    newest.assign(Date="2021-03-04 05:06:07").to_parquet(f"{folder}/part-8.parquet", index=False)
    again = streams.activity_daily_counts_stream(spark, split_exports, str(work))
    assert again.groupBy().sum("rows").first()[0] == total + 1
    changed = {path for path, time in files(work / "counts").items() if before.get(path) != time}
    assert changed and all("source=applications" in path and "month=202103" in path for path in changed)
    assert before.keys() <= files(work / "counts").keys()


def test_a_repeated_batch_counts_once(spark, tmp_path):
    # Made-up events; the same batch comes again after a failure, and then another one.
    events = spark.createDataFrame(
        [("logins", "e1", "Logins", "S", dt.datetime(2024, 5, 1, 9)), ("logins", "e1", "Logins", None, dt.datetime(2024, 5, 1, 10))],
        "source string, export_file string, Event_Type string, Student_ID string, event_time timestamp_ntz",
    )
    for batch in (0, 0, 1):
        add_batch(events, batch, str(tmp_path), "day")
    found = spark.read.schema(COUNTS).parquet(f"{tmp_path}/counts").collect()
    assert [(r["rows"], r["students"]) for r in found] == [(4, 1)]


def test_a_large_month_is_counted_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequences, "TASK_ROWS", 50)
    # Made-up logins of 200 students in one month.
    events = spark.createDataFrame(
        [("logins", "e1", "Logins", f"S{i}", dt.datetime(2024, 5, 1 + i % 2, 9)) for i in range(200)],
        "source string, export_file string, Event_Type string, Student_ID string, event_time timestamp_ntz",
    )
    add_batch(events, 0, str(tmp_path), "day")
    assert len([path for path in files(tmp_path / "parts") if path.endswith(".parquet")]) >= 3
    found = spark.read.schema(COUNTS).parquet(f"{tmp_path}/counts").collect()
    assert [(r["rows"], r["students"]) for r in found] == [(100, 100)] * 2


def test_merging_again_writes_only_new_sources(spark, split_exports, tmp_path):
    work = tmp_path / "m"
    streams.activity_export_merge(spark, split_exports, str(work))
    before = files(work / "store")
    folder = f"{split_exports}/logins.parquet"
    newest = pd.read_parquet(folder).query("export_file == export_file.max()").assign(export_file="logins_2999-01-01.csv")
    newest.to_parquet(f"{folder}/part-8.parquet", index=False)
    merged = streams.activity_export_merge(spark, split_exports, str(work))
    assert {r[0] for r in merged.where("source = 'logins'").select("export_file").distinct().collect()} == {"logins_2999-01-01.csv"}
    after = files(work / "store")
    assert {p: t for p, t in before.items() if "source=logins" not in p} == {p: t for p, t in after.items() if "source=logins" not in p}


def test_compacting_again_changes_no_file(spark, split_exports, tmp_path):
    store = str(tmp_path / "store")
    replace_sources(stack_exports(load_sources(spark, split_exports)), store)
    report = compact_store(spark, store).collect()
    assert {r["kept_rows"] == 0 for r in report if r["superseded"]} == {True}
    assert all(r["kept_rows"] == r["stored_rows"] for r in report if not r["superseded"])
    before = files(tmp_path / "store")
    latest = jobs.latest_export_rows(spark, split_exports)
    assert rows(read_store(spark, store).select(*latest.columns)) == rows(latest)
    assert not any(r["superseded"] for r in compact_store(spark, store).collect())
    assert files(tmp_path / "store") == before
