"""DuckDB statements of the sequence jobs, for tests (one plain window per student)."""

from trailhead.plans.sql_fragments import events_cte

LOGIN_SESSIONS_SQL = f"""
WITH l AS (SELECT Student_ID, ts FROM ({events_cte()}) WHERE Event_Type = 'Logins' AND Student_ID IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY Student_ID ORDER BY ts) AS prev FROM l),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY Student_ID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT Student_ID, min(ts) AS session_start, max(ts) AS session_end, count(*) AS logins FROM s GROUP BY Student_ID, sid
"""

ACTIVITY_TYPE_TRANSITIONS_SQL = f"""
WITH p AS (SELECT DISTINCT Student_ID, ts, Event_Type FROM ({events_cte()}) WHERE Student_ID IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT Student_ID, lag(Event_Type) OVER (PARTITION BY Student_ID ORDER BY ts, Event_Type) AS from_type, Event_Type AS to_type FROM p)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT Student_ID) AS students FROM t WHERE from_type IS NOT NULL GROUP BY ALL
"""
