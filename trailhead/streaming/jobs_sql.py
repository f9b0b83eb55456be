"""DuckDB statements of the streaming jobs' final results, for tests.

Once every file has arrived, a stream's result equals the batch result over
the same tables, so these restate the batch results.
"""

from trailhead.plans.referral_sql import REFERRAL_ACTIVITY_WIDE_SQL
from trailhead.plans.sql_fragments import events_cte
from trailhead.plans.timeline_sql import LATEST_EXPORT_ROWS_SQL, STUDENT_TIMELINE_SQL

TIMELINE_STREAM_SQL = STUDENT_TIMELINE_SQL

TIMELINE_RESTART_AFTER_STOP_SQL = STUDENT_TIMELINE_SQL

ACTIVITY_EXPORT_MERGE_SQL = LATEST_EXPORT_ROWS_SQL

REFERRAL_FOLLOWUP_STREAM_SQL = REFERRAL_ACTIVITY_WIDE_SQL

ACTIVITY_DAILY_COUNTS_STREAM_SQL = f"""
SELECT CAST(ts AS DATE) AS day, Event_Type, count(*) AS rows, count(DISTINCT Student_ID) AS students
FROM ({events_cte()}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LOGIN_HOURLY_WINDOWS_STREAM_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, count(*) AS logins, count(DISTINCT Student_ID) AS accounts
FROM ({events_cte()}) WHERE Event_Type = 'Logins' AND ts IS NOT NULL GROUP BY 1
"""
