"""DuckDB statements of the data-quality jobs, for tests."""

from trailhead.plans.sql_fragments import clean_enrollment_cte, events_cte, latest_rows, parse_activity_date, term_code_of_month

EMAIL_ID_CONFLICTS_SQL = f"""
WITH p AS (SELECT Student_ID, lower(trim(Email)) AS email, count(*) AS n FROM ({latest_rows()})
           WHERE Student_ID IS NOT NULL AND Email IS NOT NULL GROUP BY ALL)
SELECT 'email' AS kind, email AS name, count(*) AS linked, CAST(sum(n) AS BIGINT) AS rows FROM p GROUP BY email HAVING count(*) >= 2
UNION ALL
SELECT 'id', Student_ID, count(*), CAST(sum(n) AS BIGINT) FROM p GROUP BY Student_ID HAVING count(*) >= 2
"""

ENROLLMENT_TERM_CONFLICTS_SQL = f"""
SELECT Student_ID, Year, Term_Code, count(*) AS rows, count(DISTINCT college_major) AS majors,
       array_to_string(list_sort(list_distinct(list(term_code_key))), ',') AS raw_keys
FROM ({clean_enrollment_cte()}) GROUP BY ALL HAVING count(*) >= 2
"""

FG_INCONSISTENT_STUDENTS_SQL = """
SELECT Student_ID, array_to_string(list_sort(list_distinct(list(fg) FILTER (WHERE fg IS NOT NULL))), ',') AS "values",
       count(*) FILTER (WHERE fg IS NULL) AS null_rows, count(DISTINCT term_code_key) AS terms
FROM enrollment GROUP BY Student_ID
HAVING count(DISTINCT fg) >= 2 OR (count(*) FILTER (WHERE fg IS NULL) > 0 AND count(fg) > 0)
"""

UNKNOWN_STUDENT_ACTIVITY_SQL = f"""
SELECT source, CAST(year(ts) AS INTEGER) AS year, count(*) AS rows, count(DISTINCT Student_ID) AS ids
FROM ({events_cte()}) WHERE Student_ID IS NOT NULL AND Student_ID NOT IN (SELECT Student_ID FROM enrollment WHERE Student_ID IS NOT NULL)
GROUP BY ALL
"""

ACTIVITY_SOURCE_QUALITY_SQL = f"""
SELECT source, export_file, count(*) AS rows, count(*) FILTER (WHERE Student_ID IS NULL) AS null_ids,
       count(*) FILTER (WHERE Email IS NULL) AS null_emails, count(*) FILTER (WHERE ts IS NULL) AS bad_dates,
       count(*) FILTER (WHERE Student_ID IS NOT NULL AND Student_ID NOT IN (SELECT Student_ID FROM enrollment WHERE Student_ID IS NOT NULL)) AS unknown_ids,
       count(*) - count(DISTINCT (Student_ID, Email, Date, Events_Name)) AS repeats
FROM ({events_cte(latest_only=False)}) GROUP BY source, export_file
"""

_KEY = "Student_ID, Email, Date, Events_Name"
EXPORT_OVERLAP_CHECK_SQL = f"""
WITH r AS ({latest_rows(latest_only=False)}),
lt AS (SELECT source, max(export_file) AS latest FROM r GROUP BY source),
c AS (SELECT r.source, r.export_file, {_KEY}, count(*) AS n, r.export_file = lt.latest AS is_latest
      FROM r JOIN lt ON r.source = lt.source GROUP BY ALL),
L AS (SELECT * FROM c WHERE is_latest),
E AS (SELECT * FROM c WHERE NOT is_latest),
carried AS (SELECT E.source, E.export_file, sum(E.n) AS earlier_rows, sum(least(E.n, coalesce(L.n, 0))) AS carried
            FROM E LEFT JOIN L ON E.source = L.source AND E.Student_ID IS NOT DISTINCT FROM L.Student_ID AND E.Email IS NOT DISTINCT FROM L.Email
                 AND E.Date IS NOT DISTINCT FROM L.Date AND E.Events_Name IS NOT DISTINCT FROM L.Events_Name
            GROUP BY E.source, E.export_file),
rng AS (SELECT source, export_file, min(CAST({parse_activity_date()} AS DATE)) AS d0, max(CAST({parse_activity_date()} AS DATE)) AS d1 FROM E GROUP BY ALL),
late AS (SELECT rng.source, rng.export_file, sum(greatest(L.n - coalesce(E.n, 0), 0)) AS late
         FROM rng JOIN L ON L.source = rng.source
         LEFT JOIN E ON E.source = L.source AND E.export_file = rng.export_file AND E.Student_ID IS NOT DISTINCT FROM L.Student_ID
              AND E.Email IS NOT DISTINCT FROM L.Email AND E.Date IS NOT DISTINCT FROM L.Date AND E.Events_Name IS NOT DISTINCT FROM L.Events_Name
         WHERE CAST({parse_activity_date('L.Date')} AS DATE) BETWEEN rng.d0 AND rng.d1
         GROUP BY ALL)
SELECT c.source, c.export_file, CAST(c.earlier_rows AS BIGINT) AS earlier_rows, CAST(c.carried AS BIGINT) AS carried,
       CAST(c.earlier_rows - c.carried AS BIGINT) AS dropped, CAST(coalesce(late.late, 0) AS BIGINT) AS late
FROM carried c LEFT JOIN late ON c.source = late.source AND c.export_file = late.export_file
"""

_CODE = "(CASE right(term_code_key, 2) WHEN '35' THEN '40' WHEN '25' THEN '30' ELSE right(term_code_key, 2) END)"
ACTIVITY_INGEST_QUARANTINE_SQL = f"""
SELECT source, Student_ID, Email, Date, export_file,
       CASE WHEN Student_ID IS NULL OR Student_ID = '' THEN 'missing_id'
            WHEN ts IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.Student_ID = v.Student_ID
                               AND e.college_year IN ('Freshman', 'Sophomore', 'Junior', 'Senior')
                               AND substr(e.term_code_key, 1, 4) = CAST(year(v.ts) AS VARCHAR)
                               AND {_CODE} = {term_code_of_month('month(v.ts)')}) THEN 'not_enrolled' END AS reason
FROM ({events_cte()}) v
WHERE reason IS NOT NULL
"""
