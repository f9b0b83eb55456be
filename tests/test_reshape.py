"""Small reshaping operators on rows built in the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailhead.operators.ranking import first_per_key
from trailhead.operators.reshape import count_columns, melt, project_available, split_label


def test_project_available(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project_available(df, ["c", "a", "zzz"]).columns == ["a", "c"]


def test_split_label(spark):
    df = spark.createDataFrame([("Career_Fairs Senior",), ("Logins Freshman",), ("NoSpace",), (None,)], "l string")
    head, tail = split_label(F.col("l"))
    got = [(r[0], r[1]) for r in df.select(head, tail).collect()]
    assert got == [("Career_Fairs", "Senior"), ("Logins", "Freshman"), (None, None), (None, None)]


def test_count_columns_and_melt_keep_nulls(spark):
    df = spark.createDataFrame([("x", "A"), ("x", "A"), ("x", "B"), ("y", None)], "k string, t string")
    wide = df.groupBy("k").agg(*count_columns(F.col("t"), ["A", "B", "C"]))
    rows = {r["k"]: (r["A"], r["B"], r["C"]) for r in wide.collect()}
    assert rows == {"x": (2, 1, 0), "y": (0, 0, 0)}
    withnull = spark.createDataFrame([("x", 1, None)], "k string, A int, B int")
    long = melt(withnull, ["k"], [({"t": "A"}, "A"), ({"t": "B"}, "B")], "n").collect()
    assert sorted((r["t"], r["n"]) for r in long) == [("A", 1), ("B", None)]


def test_first_per_key_puts_nulls_last_and_keeps_one_row(spark):
    df = spark.createDataFrame(
        [("k", None, "p1"), ("k", "b", "p2"), ("k", "a", None), ("j", None, "q")], "key string, o string, v string"
    )
    got = {r["key"]: (r["o"], r["v"]) for r in first_per_key(df, ["key"], ["o", "v"]).collect()}
    assert got == {"k": ("a", None), "j": (None, "q")}
    latest = {r["key"]: r["o"] for r in first_per_key(df, ["key"], ["o"], latest=True).collect()}
    assert latest["k"] == "b"
