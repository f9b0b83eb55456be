"""DuckDB statements of the jobs on co-attendance, referral weeks, advising and the activity store, for tests."""

from trailhead.plans.advising import RELEASE_COLUMNS, SMALLEST_GROUP
from trailhead.plans.outcome_sql import OUTCOME_ACTIVITY_WIDE_SQL
from trailhead.plans.sql_fragments import (
    MISSING_IN_ENROLLMENT, clean_enrollment_cte, events_cte, null_tokens, referral_anchors_cte, term_code_of_month, timeline_cte,
)
from trailhead.sources.exports import ACTIVITY_SOURCES

_ATTENDED = r"""
SELECT DISTINCT Student_ID, lower(regexp_replace(Events_Name, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '', 'g')) AS event
FROM event_attendance WHERE export_file = (SELECT max(export_file) FROM event_attendance) AND Student_ID IS NOT NULL AND Events_Name IS NOT NULL
"""

EVENT_CO_ATTENDANCE_SQL = f"""
WITH attended AS ({_ATTENDED}), each_event AS (SELECT event, count(*) AS n FROM attended GROUP BY event),
common AS (SELECT a.event AS event_a, b.event AS event_b, count(*) AS students_both
         FROM attended a JOIN attended b ON a.Student_ID = b.Student_ID AND a.event < b.event GROUP BY 1, 2)
SELECT event_a, event_b, students_both, a.n AS students_a, b.n AS students_b, students_both / (a.n + b.n - students_both) AS similarity
FROM common JOIN each_event a ON event_a = a.event JOIN each_event b ON event_b = b.event
"""

NEXT_EVENT_RECOMMENDATIONS_SQL = f"""
WITH attended AS ({_ATTENDED}), pairs AS ({EVENT_CO_ATTENDANCE_SQL}),
either AS (SELECT event_a AS event, event_b AS other, similarity FROM pairs UNION ALL SELECT event_b, event_a, similarity FROM pairs),
scored AS (SELECT Student_ID, other AS event, sum(similarity) AS score FROM attended JOIN either USING (event) GROUP BY 1, 2)
SELECT * FROM (
  SELECT Student_ID, CAST(row_number() OVER (PARTITION BY Student_ID ORDER BY round(score, 9) DESC, event) AS INTEGER) AS rank, event, score
  FROM scored ANTI JOIN attended USING (Student_ID, event)) WHERE rank <= 10
"""

ACTIVITY_WEEKS_AROUND_REFERRAL_SQL = f"""
WITH days AS (SELECT DISTINCT Email, Event_Type, CAST(ts AS DATE) AS day FROM ({timeline_cte()})),
span AS (SELECT min(day) AS first, max(day) AS last FROM days),
anchors AS ({referral_anchors_cte()}),
weeks AS (SELECT Email, referral_day, w AS week FROM anchors, span, range(-1000, 1000) r(w)
          WHERE referral_day + CAST(7 * w AS INTEGER) >= first AND referral_day + CAST(7 * w + 6 AS INTEGER) <= last),
observed AS (SELECT week, count(*) AS observed FROM weeks GROUP BY week),
active AS (SELECT week, Event_Type, count(DISTINCT Email) AS active, count(*) AS active_days
           FROM weeks JOIN days USING (Email) WHERE day BETWEEN referral_day + CAST(7 * week AS INTEGER) AND referral_day + CAST(7 * week + 6 AS INTEGER) GROUP BY 1, 2)
SELECT CAST(week AS INTEGER) AS week, Event_Type, observed, coalesce(active, 0) AS active, coalesce(active_days, 0) AS active_days,
       coalesce(active, 0) / observed AS rate
FROM observed CROSS JOIN (SELECT unnest(['Applications', 'Appointments', 'Career_Fairs', 'Events', 'Logins']) AS Event_Type)
LEFT JOIN active USING (week, Event_Type)
"""

_TERM = f"(CAST(year(ts) AS VARCHAR) || {term_code_of_month('month(ts)')})"
ACTIVITY_OUTSIDE_ENROLLED_TERMS_SQL = f"""
WITH enrolled AS (SELECT *, Year || Term_Code AS term FROM ({clean_enrollment_cte()})),
activity AS (SELECT row_number() OVER () AS id, Student_ID, Email, ts, Event_Type, Events_Name, {_TERM} AS term FROM (
               SELECT {null_tokens('Student_ID')} AS Student_ID, {null_tokens('Email')} AS Email, ts, Event_Type,
                      CASE WHEN Event_Type = 'Events' THEN {null_tokens('Events_Name')} END AS Events_Name FROM ({events_cte()}))
             WHERE ts IS NOT NULL AND Student_ID IN (SELECT Student_ID FROM enrolled)),
outside AS (SELECT * FROM activity ANTI JOIN enrolled USING (Student_ID, term)),
earlier AS (SELECT o.id, e.term, e.college_year, e.college_program, e.college_major,
                   row_number() OVER (PARTITION BY o.id ORDER BY e.term DESC, e.college_program NULLS LAST, e.college_major NULLS LAST, e.college_year) AS n
            FROM outside o JOIN enrolled e ON o.Student_ID = e.Student_ID AND e.term < o.term)
SELECT o.Student_ID, o.Email, CAST(o.ts AS DATE) AS day, o.Event_Type, o.Events_Name,
       CASE WHEN l.term IS NULL THEN 'before'
            WHEN o.term > (SELECT max(e.term) FROM enrolled e WHERE e.Student_ID = o.Student_ID) THEN 'after' ELSE 'between' END AS situation,
       l.term AS last_term, l.college_year, l.college_program, l.college_major
FROM outside o LEFT JOIN earlier l ON o.id = l.id AND l.n = 1
"""

OUTCOME_SURVEY_COVERAGE_SQL = f"""
WITH enrolled AS ({clean_enrollment_cte(MISSING_IN_ENROLLMENT)}),
final AS (SELECT * FROM enrolled QUALIFY row_number() OVER (PARTITION BY Student_ID
          ORDER BY Year DESC, Term_Code DESC, college_program NULLS LAST, college_major NULLS LAST, college_year) = 1),
leavers AS (SELECT * FROM final WHERE college_year = 'Senior' AND Year || Term_Code < (SELECT max(Year || Term_Code) FROM enrolled)),
answers AS (SELECT Student_ID, count(outcome) AS outcomes FROM outcome_survey WHERE college_level = 'Undergraduate' GROUP BY Student_ID)
SELECT Year, college_program, count(*) AS leavers, count(outcomes) AS responded, count(*) FILTER (WHERE outcomes > 0) AS known,
       count(*) FILTER (WHERE outcomes > 0) / count(*) AS coverage
FROM leavers LEFT JOIN answers USING (Student_ID) GROUP BY Year, college_program
"""


def _release_statement() -> str:
    """Students on their own, grouped by ever fewer columns; those in large enough groups leave."""
    steps, found, left = [], [], "students_wide"
    for kept in range(len(RELEASE_COLUMNS), -1, -1):
        keys = ", ".join(RELEASE_COLUMNS[:kept])
        over = f"PARTITION BY {keys}" if keys else ""
        steps.append(f"sized_{kept} AS (SELECT * EXCLUDE (size), count(*) OVER ({over}) AS size FROM {left})")
        steps.append(f"left_{kept} AS (SELECT * FROM sized_{kept} WHERE size < {SMALLEST_GROUP})")
        columns = ", ".join([*RELEASE_COLUMNS[:kept], *[f"CAST(NULL AS VARCHAR) AS {c}" for c in RELEASE_COLUMNS[kept:]]])
        found.append(
            f"SELECT {columns}, count(*) AS students, count(*) FILTER (WHERE outcome IN ('1', '0')) AS classified, "
            f"count(*) FILTER (WHERE outcome = '1') AS successes, avg(activity) AS mean_activity FROM sized_{kept} WHERE size >= {SMALLEST_GROUP} "
            + (f"GROUP BY {keys}" if keys else "HAVING count(*) > 0")
        )
        left = f"left_{kept}"
    wide = (
        "students_wide AS (SELECT *, 0 AS size, Total_Events + Total_Appointments + Total_Career_Fairs + Total_Applications + Total_Logins AS activity "
        f"FROM ({OUTCOME_ACTIVITY_WIDE_SQL}))"
    )
    return f"WITH {', '.join([wide, *steps])} {' UNION ALL '.join(found)}"


OUTCOME_FIGURES_FOR_RELEASE_SQL = _release_statement()

EXPORT_HISTORY_COMPACTION_SQL = " UNION ALL ".join(
    f"SELECT '{s.table}' AS source, export_file, export_file <> (SELECT max(export_file) FROM {s.table}) AS superseded, count(*) AS stored_rows, "
    f"CASE WHEN export_file = (SELECT max(export_file) FROM {s.table}) THEN count(*) ELSE 0 END AS kept_rows FROM {s.table} GROUP BY export_file"
    for s in ACTIVITY_SOURCES
)
