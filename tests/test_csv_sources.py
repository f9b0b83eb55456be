"""Reading raw CSV exports: latest file by name, renaming, tokens, quoted text and leading zeros."""

from __future__ import annotations

import pytest

from trailhead.sources.exports import ExportSpec, latest_path, load_csv_sources, stack_exports, type_events
from trailhead.sources.tables import MissingColumnsError, conform_columns, read_csv, write_csv

HEADER = "Students Id,Email Address,Login Date\n"


@pytest.fixture()
def exports(tmp_path):
    """Made-up exports: two snapshots of logins and one of each other source."""
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "logins_2025-06-30.csv").write_text(HEADER + "000123,a@example.edu,2025-01-02 10:00:00\n")
    (folder / "logins_2025-12-31.csv").write_text(
        HEADER + '000123,a@example.edu,2025-01-02 10:00:00\n000456,"b,c@example.edu",NA\n000789,,#N/A\n'
    )
    for name in ("applications", "appointments", "career_fairs"):
        (folder / f"{name}_2025-12-31.csv").write_text(HEADER + "000123,a@example.edu,1/5/2025\n")
    (folder / "events_2025-12-31.csv").write_text(
        'Students Id,Email Address,Login Date,Event\n000123,a@example.edu,Jan 5 2025,"Fair, with ""quotes"""\n'
    )
    return str(folder)


def specs(folder):
    cols = {"Student_ID": "Students Id", "Email": "Email Address", "Date": "Login Date"}
    out = {t: ExportSpec(f"{folder}/{t}_*.csv", cols) for t in ("logins", "applications", "appointments", "career_fairs")}
    out["event_attendance"] = ExportSpec(f"{folder}/events_*.csv", {**cols, "Events_Name": "Event"})
    return out


def test_latest_file_by_name(spark, exports):
    assert latest_path(spark, f"{exports}/logins_*.csv").endswith("logins_2025-12-31.csv")


def test_csv_sources_read_as_text(spark, exports):
    tables = load_csv_sources(spark, specs(exports))
    logins = {r["Student_ID"]: r.asDict() for r in tables["logins"].collect()}
    assert set(logins) == {"000123", "000456", "000789"}
    assert logins["000456"]["Email"] == "b,c@example.edu" and logins["000456"]["Date"] is None
    assert logins["000789"]["Email"] is None and logins["000789"]["export_file"] == "logins_2025-12-31.csv"
    events = tables["event_attendance"].first()
    assert events["Events_Name"] == 'Fair, with "quotes"'


def test_missing_required_column_fails_clearly(spark, exports):
    bad = specs(exports)
    bad["logins"] = ExportSpec(f"{exports}/logins_*.csv", {"Student_ID": "Students Id", "Date": "Login Date"})
    with pytest.raises(MissingColumnsError, match="Email"):
        load_csv_sources(spark, bad)


def test_rename_keeps_leftmost_duplicate(spark):
    df = spark.createDataFrame([("1", "2", "3")], "a string, b string, c string")
    out = conform_columns(df, {"x": "a", "y": "b"})
    assert out.columns == ["x", "y", "c"]


def test_csv_round_trip(spark, tmp_path):
    rows = [("000001", "line one\nline two", "naïve, quoted \"text\""), ("000002", None, "")]
    df = spark.createDataFrame(rows, "id string, note string, other string")
    path = write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, path, multiline=True)
    assert sorted(back.collect(), key=lambda r: r[0])[0]["note"] == "line one\nline two"
    assert back.where("id = '000001'").first()["other"] == 'naïve, quoted "text"'


def test_typed_csv_events(spark, exports):
    tables = load_csv_sources(spark, specs(exports))
    ev = type_events(stack_exports(tables))
    parsed = ev.where("event_time IS NOT NULL").count()
    # One parsing login (the others are tokens), three M/d/yyyy rows and one MMM d yyyy event.
    assert parsed == 5
