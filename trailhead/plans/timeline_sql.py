"""DuckDB statements of the timeline and enrollment jobs, for tests."""

from trailhead.plans.sql_fragments import (
    ENROLLMENT_COLS, MISSING_IN_ENROLLMENT, clean_enrollment_cte, events_cte, latest_rows, null_tokens, term_code_of_month, timeline_cte,
)

_TIMELINE_COLS = ", ".join(ENROLLMENT_COLS + ("Year", "Term_Code", "Email", "Date", "Event_Type", "Events_Name", "Month", "Key"))

STUDENT_TIMELINE_SQL = f"SELECT {_TIMELINE_COLS} FROM ({timeline_cte()})"

ENROLLMENT_CLEAN_SQL = f"SELECT * FROM ({clean_enrollment_cte(MISSING_IN_ENROLLMENT)})"

LATEST_EXPORT_ROWS_SQL = f"SELECT source, Student_ID, Email, Date, Events_Name, export_file FROM ({latest_rows()})"

ACTIVITY_EVENTS_SQL = f"""
SELECT Student_ID, Email, ts AS event_time, Event_Type, Events_Name,
       CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month
FROM ({events_cte()})
"""

NULL_TOKEN_NORMALIZE_SQL = "SELECT " + ", ".join(f"{null_tokens(c)} AS {c}" for c in ENROLLMENT_COLS) + " FROM enrollment"

EVENT_TERM_KEYS_SQL = f"""
SELECT source, Student_ID, strftime(ts, '%Y%m%d') AS day_key, CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month,
       {term_code_of_month('month(ts)')} AS Key, CAST(year(ts) AS VARCHAR) || {term_code_of_month('month(ts)')} AS term_code_key
FROM ({events_cte()}) WHERE ts IS NOT NULL
"""

ENROLLMENT_TERM_CODES_SQL = """
SELECT term_code_key, substr(term_code_key, 1, 4) AS Year, right(term_code_key, 2) AS raw_code,
       CASE right(term_code_key, 2) WHEN '35' THEN '40' WHEN '25' THEN '30' ELSE right(term_code_key, 2) END AS Term_Code,
       (CASE right(term_code_key, 2) WHEN '35' THEN '40' WHEN '25' THEN '30' ELSE right(term_code_key, 2) END) IN ('10', '30', '40') AS usable,
       count(*) AS rows
FROM enrollment GROUP BY term_code_key
"""

_ORDER = ", ".join(f"{c} NULLS LAST" for c in ENROLLMENT_COLS if c != "Student_ID")
_ENROLL_ONE = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Student_ID, Year, Term_Code ORDER BY {_ORDER}) AS rn
                            FROM ({clean_enrollment_cte()})) WHERE rn = 1
"""

TIMELINE_UNIQUE_PERIOD_SQL = STUDENT_TIMELINE_SQL.replace(clean_enrollment_cte(), _ENROLL_ONE)
