"""DuckDB statements of the presentation jobs, for tests."""

from trailhead.plans.sql_fragments import (
    CONTROL_TERMS, TYPES, first_presentation_cte, never_attended_cte,
    presentation_members_cte, presentation_ts,
)

FIRST_PRESENTATION_PER_STUDENT_SQL = f"SELECT * FROM ({first_presentation_cte()})"

NEVER_ATTENDED_FRESHMEN_SQL = f"SELECT * FROM ({never_attended_cte('FROM enrollment')})"

ELIGIBLE_CONTROL_TERMS_SQL = f"""
SELECT v.term_code_key, count(DISTINCT e.Student_ID) AS freshmen
FROM (VALUES {', '.join(f"('{t}')" for t in CONTROL_TERMS)}) v(term_code_key)
LEFT JOIN enrollment e ON e.term_code_key = v.term_code_key AND e.college_year = 'Freshman'
GROUP BY v.term_code_key
"""

PRESENTATION_ACTIVITY_WIDE_SQL = presentation_members_cte(keep_inactive=False)

PRESENTATION_ACTIVITY_ALL_MEMBERS_SQL = presentation_members_cte(keep_inactive=True)

PRESENTATION_ACTIVITY_LONG_SQL = f"""
SELECT Student_ID, college_program, college_major, term_code_key, v.Event_Type,
       CASE v.Event_Type {' '.join(f"WHEN '{t}' THEN w.{t}" for t in TYPES)} END AS Count, Tag
FROM ({PRESENTATION_ACTIVITY_WIDE_SQL}) w, (VALUES {', '.join(f"('{t}')" for t in TYPES)}) v(Event_Type)
"""

PRESENTATION_COHORT_SUMMARY_SQL = f"""
SELECT Tag, Event_Type, count(DISTINCT Student_ID) AS members, CAST(sum(Count) AS BIGINT) AS total,
       sum(Count) / count(DISTINCT Student_ID) AS mean, count(*) FILTER (WHERE Count > 0) AS active
FROM ({PRESENTATION_ACTIVITY_LONG_SQL}) GROUP BY Tag, Event_Type
"""

REPEAT_PRESENTATION_ATTENDANCE_SQL = f"""
SELECT Student_ID, count(*) AS signins, count(DISTINCT CAST({presentation_ts()} AS DATE)) AS days, count(DISTINCT Email) AS emails
FROM presentation_attendance WHERE Student_ID IS NOT NULL GROUP BY Student_ID HAVING count(*) >= 2
"""

