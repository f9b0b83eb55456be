"""The date parser against a plain-Python statement of the layout rules, on generated texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trailhead.functions.dates import parse_wall_clock

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
RULES = [
    (r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})", ("y", "M", "d", "H", "m", "s")),
    (r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", ("M", "d", "y", "H", "m")),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", ("M", "d", "y")),
    (r"(\d{4})(\d{2})(\d{2})", ("y", "M", "d")),
    (r"([A-Za-z]{3}) (\d{1,2}) (\d{4})", ("b", "d", "y")),
]


def expected(text):
    for rx, names in RULES:
        m = re.fullmatch(rx, text, flags=re.ASCII)
        if not m:
            continue
        parts = dict(zip(names, m.groups()))
        if "b" in parts:
            if parts["b"].lower() not in MONTHS:
                return None
            parts["M"] = MONTHS.index(parts["b"].lower()) + 1
        try:
            return dt.datetime(int(parts["y"]), int(parts["M"]), int(parts["d"]), int(parts.get("H", 0)), int(parts.get("m", 0)), int(parts.get("s", 0)))
        except ValueError:
            return None
    return None


num = st.integers(min_value=0, max_value=99)
texts = st.one_of(
    st.builds(lambda y, M, d, H, m, s, sep: f"{y:04d}-{M:02d}-{d:02d}{sep}{H:02d}:{m:02d}:{s:02d}",
              st.integers(0, 9999), num, num, num, num, num, st.sampled_from([" ", "T", "  ", "t"])),
    st.builds(lambda M, d, y, H, m: f"{M}/{d}/{y} {H}:{m:02d}", num, num, st.integers(1000, 9999), num, num),
    st.builds(lambda M, d, y: f"{M}/{d}/{y}", num, num, st.integers(0, 99999)),
    st.builds(lambda y, M, d: f"{y:04d}{M:02d}{d:02d}", st.integers(0, 9999), num, num),
    st.builds(lambda b, d, y: f"{b} {d} {y}", st.sampled_from(["Jan", "feb", "MAR", "Apr", "Sept", "Foo", "dec"]), num, st.integers(900, 9999)),
    st.text(alphabet="0123456789-/: TAprjan", max_size=20),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=20, max_size=60))
def test_parser_follows_the_layout_rules(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "d string")
    got = {r["d"]: r["t"] for r in df.select("d", parse_wall_clock("d").alias("t")).collect()}
    for text in batch:
        assert got[text] == expected(text), text
