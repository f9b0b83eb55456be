"""DuckDB statements of the outcome-survey jobs, for tests.

Prior activity is computed here by pairing every response with every
earlier timeline row of the student, the plain way, so the tests check the
jobs' weighted day counts against it.
"""

from trailhead.plans.sql_fragments import TYPES, YEARS, timeline_cte

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?$"
_SUCCESS = (
    "'Employed (Unknown Hours Worked)', 'Employed Full-Time', 'Employed Part-Time', "
    "'Pursuing Continuing Education', 'Serving in the Military', 'Volunteer or Service Program'"
)
_CLASS = f"(CASE WHEN outcome IN ({_SUCCESS}) THEN '1' WHEN outcome IN ('Seeking Employment', 'Not Seeking Employment') THEN '0' END)"
_DESC = ("outcome", "internships", "gender", "honors_college", "gpa", "athlete_status", "urm_status", "FDS_year", "college_program", "college_major")
_PAIRS = [f"{t}_{y}" for t in TYPES for y in YEARS]
_TOTALS = {"Total_Events": "Events", "Total_Appointments": "Appointments", "Total_Career_Fairs": "Career_Fairs", "Total_Applications": "Applications", "Total_Logins": "Logins"}

TYPED_SURVEY = f"""
SELECT * EXCLUDE (internships),
       CASE WHEN regexp_full_match(Date, '{_ISO}') THEN TRY_CAST(regexp_replace(Date, '{_ISO}', '\\1 \\2') AS TIMESTAMP) END AS response_time,
       CASE WHEN internships = '0' AND internship_emp IS NOT NULL AND internship_emp <> 'NA' THEN '1' ELSE internships END AS internships,
       {_CLASS} AS outcome_class
FROM outcome_survey
"""

SURVEY_RESPONSES_TYPED_SQL = f"SELECT Student_ID, response_time, internships, outcome, outcome_class, college_level FROM ({TYPED_SURVEY})"

EVENTS_BEFORE_RESPONSE_SQL = f"""
SELECT s.Student_ID, s.response_time, t.Event_Type, CAST(t.ts AS DATE) AS event_day, t.college_year, t.fg
FROM ({TYPED_SURVEY}) s JOIN ({timeline_cte()}) t ON s.Student_ID = t.Student_ID
WHERE s.response_time IS NOT NULL AND CAST(CAST(t.ts AS DATE) AS TIMESTAMP) < s.response_time
"""


def _wide(responses: str) -> str:
    counts = ", ".join(
        f"count(*) FILTER (WHERE Event_Type = '{t}' AND college_year = '{y}') AS {t}_{y}" for t in TYPES for y in YEARS
    )
    order = ", ".join(f"{c} NULLS LAST" for c in ("first_response", *_DESC, "fg"))
    totals = ", ".join(f"({' + '.join(f'coalesce({t}_{y}, 0)' for y in YEARS)}) AS {name}" for name, t in _TOTALS.items())
    return f"""
WITH s AS ({TYPED_SURVEY}),
r AS ({responses}),
pairs AS (SELECT r.Student_ID, t.fg, t.Event_Type, t.college_year FROM r JOIN ({timeline_cte()}) t ON r.Student_ID = t.Student_ID
          WHERE CAST(CAST(t.ts AS DATE) AS TIMESTAMP) < r.response_time),
counts AS (SELECT Student_ID, fg, {counts} FROM pairs GROUP BY Student_ID, fg),
mem AS (SELECT Student_ID, {', '.join(_DESC)}, min(response_time) AS first_response FROM s
        WHERE college_level = 'Undergraduate' GROUP BY ALL HAVING outcome IS NOT NULL),
cand AS (SELECT m.*, c.* EXCLUDE (Student_ID) FROM mem m LEFT JOIN counts c ON m.Student_ID = c.Student_ID),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY {order}) AS rn FROM cand) WHERE rn = 1)
SELECT Student_ID, {_CLASS} AS outcome,
       {', '.join(f"coalesce({c}, '0') AS {c}" for c in _DESC if c != 'outcome')}, coalesce(fg, '0') AS fg,
       {', '.join(f'CAST(coalesce({p}, 0) AS BIGINT) AS {p}' for p in _PAIRS)},
       outcome AS outcome_desc, {totals}
FROM one
"""


OUTCOME_ACTIVITY_WIDE_SQL = _wide("SELECT Student_ID, response_time FROM s WHERE response_time IS NOT NULL")

OUTCOME_ACTIVITY_ONE_RESPONSE_SQL = _wide(
    "SELECT Student_ID, min(response_time) AS response_time FROM s "
    "WHERE college_level = 'Undergraduate' AND response_time IS NOT NULL GROUP BY Student_ID"
)

_IDS = ("Student_ID", *_DESC, "fg", "outcome_desc", *_TOTALS)

OUTCOME_ACTIVITY_LONG_SQL = f"""
SELECT {', '.join('w.' + c for c in _IDS)}, v.Event_Type,
       CASE {' '.join(f"WHEN v.Event_Type = '{t}' AND v.Year = '{y}' THEN w.{t}_{y}" for t in TYPES for y in YEARS)} END AS Count, v.Year
FROM ({OUTCOME_ACTIVITY_WIDE_SQL}) w,
     (VALUES {', '.join(f"('{t}', '{y}')" for t in TYPES for y in YEARS)}) v(Event_Type, Year)
"""

TYPE_BY_CLASS_YEAR_COUNTS_SQL = f"""
SELECT Student_ID, fg, {', '.join(f"count(*) FILTER (WHERE Event_Type = '{t}' AND college_year = '{y}') AS {t}_{y}" for t in TYPES for y in YEARS)}
FROM ({timeline_cte()}) GROUP BY Student_ID, fg
"""

SURVEY_MULTIPLE_RESPONSES_SQL = """
SELECT Student_ID, count(*) AS responses, count(DISTINCT outcome) AS outcomes,
       array_to_string(list_sort(list_distinct(list(college_level) FILTER (WHERE college_level IS NOT NULL))), ',') AS levels,
       min(Date) AS first_date, max(Date) AS last_date
FROM (SELECT DISTINCT * FROM outcome_survey) GROUP BY Student_ID HAVING count(*) >= 2
"""

OUTCOME_BY_FIRST_GENERATION_SQL = f"""
SELECT fg, outcome_desc, count(*) AS students, avg(Total_Appointments) AS mean_appointments, avg(Total_Events) AS mean_events
FROM ({OUTCOME_ACTIVITY_WIDE_SQL}) GROUP BY fg, outcome_desc
"""

OUTCOME_RATE_BY_ENGAGEMENT_LEVEL_SQL = f"""
SELECT level, count(*) AS students, count(*) FILTER (WHERE outcome IN ('1', '0')) AS classified,
       count(*) FILTER (WHERE outcome = '1') AS successes,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('1', '0')) > 0
            THEN count(*) FILTER (WHERE outcome = '1') / count(*) FILTER (WHERE outcome IN ('1', '0')) END AS rate
FROM (SELECT *, CASE WHEN tot = 0 THEN 'none' WHEN tot < 10 THEN '1-9' WHEN tot < 50 THEN '10-49' ELSE '50+' END AS level
      FROM (SELECT *, {' + '.join(_TOTALS)} AS tot FROM ({OUTCOME_ACTIVITY_WIDE_SQL})))
GROUP BY level
"""

PROGRAM_OUTCOME_RATES_SQL = f"""
SELECT college_program, FDS_year, count(*) AS responses, count(outcome_class) AS classified,
       count(*) FILTER (WHERE outcome_class = '1') AS successes,
       count(*) FILTER (WHERE TRY_CAST(internships AS DOUBLE) > 0) AS interned
FROM (SELECT DISTINCT Student_ID, response_time, internships, outcome, outcome_class, college_level, college_program, FDS_year
      FROM ({TYPED_SURVEY}) WHERE college_level = 'Undergraduate' AND outcome IS NOT NULL)
GROUP BY college_program, FDS_year
"""
