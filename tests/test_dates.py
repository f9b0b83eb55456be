"""Date parsing on made-up texts, including junk and impossible dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trailhead.functions.dates import embedded_day, has_time_part, parse_wall_clock, wall_clock_timestamp

CASES = {
    "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
    "2019-01-27T12:29:59": dt.datetime(2019, 1, 27, 12, 29, 59),
    "1/5/2024 9:03": dt.datetime(2024, 1, 5, 9, 3),
    "12/31/2025 23:48": dt.datetime(2025, 12, 31, 23, 48),
    "1/5/2024": dt.datetime(2024, 1, 5),
    "20190101": dt.datetime(2019, 1, 1),
    "Apr 1 2019": dt.datetime(2019, 4, 1),
    "Sep 15 2022": dt.datetime(2022, 9, 15),
    "2024-02-29 10:00:00": dt.datetime(2024, 2, 29, 10),
    "0000-00-00 00:00:00": None,
    "13/45/2022": None,
    "2/30/2023": None,
    "2023-02-29 10:00:00": None,
    "1/5/24": None,
    "TBD": None,
    "#N/A": None,
    "": None,
    "2024-01-05 23:30:00 ": None,
    "20191301": None,
    "1/5/2024 24:00": None,
}


def test_activity_layouts(spark):
    df = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "d string")
    got = {r["d"]: r["t"] for r in df.select("d", parse_wall_clock("d").alias("t")).collect()}
    for text, want in CASES.items():
        assert got[text] == want, text
    assert got[None] is None


def test_parsing_ignores_session_zone(spark):
    # 02:30 on this day does not exist in New York; the wall clock must survive anyway.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "d string")
        assert df.select(parse_wall_clock("d")).first()[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_part(spark):
    df = spark.createDataFrame([("1/5/2024 9:03",), ("1/5/2024",), ("20190101",), ("2019-01-27T12:29:59",), ("TBD",)], "d string")
    got = [r[0] for r in df.select(has_time_part("d")).collect()]
    assert got == [True, False, False, True, False]


def test_wall_clock_and_embedded_day(spark):
    df = spark.createDataFrame(
        [("2023-11-20T15:00:00-05:00", "Thu Sep 15 2022 10:00:00 GMT-0400 (Eastern Daylight Time)"),
         ("2023-11-20T23:30:00", "Mon Oct 03 2022 10:00:00"),
         ("", "junk"), ("2023-11-20", "Thu Sep 5 2022")],
        "a string, b string",
    )
    rows = df.select(wall_clock_timestamp("a").alias("w"), embedded_day("b").alias("d")).collect()
    assert rows[0]["w"] == dt.datetime(2023, 11, 20, 15) and rows[0]["d"] == dt.date(2022, 9, 15)
    assert rows[1]["w"] == dt.datetime(2023, 11, 20, 23, 30) and rows[1]["d"] == dt.date(2022, 10, 3)
    assert rows[2]["w"] is None and rows[2]["d"] is None
    assert rows[3]["w"] is None and rows[3]["d"] is None
    assert df.select(F.count("*")).first()[0] == 4
