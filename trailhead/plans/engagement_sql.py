"""DuckDB statements of the engagement analyses, for tests."""

from trailhead.plans.sql_fragments import TYPES, clean_enrollment_cte, events_cte, has_time, timeline_cte, type_counts

_TL = f"({timeline_cte()})"

ACTIVITY_TYPE_COUNTS_SQL = f"SELECT Student_ID, {type_counts()} FROM {_TL} GROUP BY Student_ID"

ACTIVE_DAYS_PER_TYPE_SQL = f"SELECT Student_ID, Event_Type, count(DISTINCT Date) AS active_days, count(*) AS rows FROM {_TL} GROUP BY ALL"

TOP_STUDENTS_BY_ACTIVITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, Student_ID) AS INTEGER) AS rank, Student_ID, total, {', '.join(TYPES)}
FROM (SELECT *, CAST({' + '.join(TYPES)} AS BIGINT) AS total FROM ({ACTIVITY_TYPE_COUNTS_SQL}))
ORDER BY total DESC, Student_ID LIMIT 100
"""

TOP_EVENT_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY checkins DESC, name) AS INTEGER) AS rank, name, checkins, attendees FROM (
  SELECT lower(trim(Events_Name)) AS name, count(*) AS checkins, count(DISTINCT Student_ID) AS attendees
  FROM event_attendance WHERE export_file = (SELECT max(export_file) FROM event_attendance) AND Events_Name IS NOT NULL
  GROUP BY 1)
ORDER BY checkins DESC, name LIMIT 50
"""

WEEKLY_ACTIVE_STUDENTS_SQL = f"""
SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week, Event_Type, count(DISTINCT Student_ID) AS students, count(*) AS rows FROM {_TL} GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week, 'All', count(DISTINCT Student_ID), count(*) FROM {_TL} GROUP BY 1
"""

MONTHLY_ACTIVITY_BY_TYPE_SQL = f"""
SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month, Event_Type, count(*) AS rows, count(DISTINCT Student_ID) AS students
FROM {_TL} GROUP BY 1, 2
"""

TERM_ENGAGEMENT_BY_PROGRAM_SQL = f"""
SELECT Year, Term_Code, college_program, Event_Type, count(*) AS events, count(DISTINCT Student_ID) AS students FROM {_TL} GROUP BY ALL
"""

EVENT_ATTENDANCE_BY_CLASS_YEAR_SQL = f"""
SELECT Year, college_year, college_program, count(*) AS checkins, count(DISTINCT Student_ID) AS attendees,
       count(DISTINCT lower(trim(Events_Name))) AS named_events
FROM {_TL} WHERE Event_Type = 'Events' GROUP BY ALL
"""

ENROLLED_WITHOUT_ACTIVITY_SQL = f"""
SELECT Student_ID, Year, Term_Code, min(college_year) AS college_year, min(college_program) AS college_program
FROM ({clean_enrollment_cte()}) e
WHERE NOT EXISTS (SELECT 1 FROM {_TL} t WHERE t.Student_ID = e.Student_ID AND t.Year = e.Year AND t.Term_Code = e.Term_Code)
GROUP BY Student_ID, Year, Term_Code
"""

ENGAGEMENT_RATE_BY_CLASS_YEAR_SQL = f"""
SELECT Year, Term_Code, college_year, count(*) AS enrolled, count(a.Student_ID) AS engaged, count(a.Student_ID) / count(*) AS rate
FROM (SELECT DISTINCT Student_ID, Year, Term_Code, college_year FROM ({clean_enrollment_cte()})) e
LEFT JOIN (SELECT DISTINCT Student_ID AS sid, Year AS y, Term_Code AS tc, college_year AS cy, Student_ID FROM {_TL}) a
  ON a.sid = e.Student_ID AND a.y = e.Year AND a.tc = e.Term_Code AND a.cy = e.college_year
GROUP BY Year, Term_Code, college_year
"""

_IDX = "(CAST({y} AS INTEGER) * 3 + CASE {c} WHEN '10' THEN 0 WHEN '30' THEN 1 ELSE 2 END)"

RETENTION_BY_ENTRY_TERM_SQL = f"""
WITH entry AS (
  SELECT Student_ID, arg_min(Year, {_IDX.format(y='Year', c='Term_Code')}) AS entry_year,
         arg_min(Term_Code, {_IDX.format(y='Year', c='Term_Code')}) AS entry_code, min({_IDX.format(y='Year', c='Term_Code')}) AS ei
  FROM ({clean_enrollment_cte()}) WHERE college_year = 'Freshman' GROUP BY Student_ID),
cohort AS (SELECT entry_year, entry_code, count(*) AS cohort FROM entry GROUP BY ALL),
act AS (SELECT DISTINCT Student_ID, {_IDX.format(y='Year', c='Term_Code')} AS ti FROM {_TL})
SELECT e.entry_year, e.entry_code, CAST(a.ti - e.ei AS INTEGER) AS "offset", c.cohort, count(*) AS active
FROM entry e JOIN act a ON a.Student_ID = e.Student_ID JOIN cohort c ON c.entry_year = e.entry_year AND c.entry_code = e.entry_code
WHERE a.ti >= e.ei GROUP BY ALL
"""

FIRST_ENGAGEMENT_PER_STUDENT_SQL = f"""
SELECT Student_ID, ts AS first_time, Event_Type, Year, Term_Code, college_year, events FROM (
  SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY ts, Event_Type, college_year) AS rn,
         count(*) OVER (PARTITION BY Student_ID) AS events FROM {_TL})
WHERE rn = 1
"""

ACTIVITY_HOUR_WEEKDAY_PROFILE_SQL = f"""
SELECT Event_Type, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS rows
FROM ({events_cte()}) WHERE ts IS NOT NULL AND {has_time()} GROUP BY ALL
"""
