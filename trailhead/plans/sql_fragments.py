"""Building blocks of the DuckDB statements that tests compare the jobs with.

The statements restate each job's result in plain SQL over the input tables,
registered as views under their table names. They use DuckDB's own date
parser, so they check the Spark expressions independently.
"""

from __future__ import annotations

from trailhead.sources.exports import ACTIVITY_SOURCES

# Whole-text shape and strptime format of each activity date layout, in the order tried.
ACTIVITY_DATE_SHAPES = (
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", "%m/%d/%Y %H:%M"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    (r"\d{8}", "%Y%m%d"),
    (r"[A-Za-z]{3} \d{1,2} \d{4}", "%b %d %Y"),
)
TIMED_SHAPES = ACTIVITY_DATE_SHAPES[:3]


def parse_activity_date(col: str = "Date") -> str:
    """DuckDB expression: wall-clock timestamp of an activity date, or NULL."""
    arms = " ".join(f"WHEN regexp_full_match({col}, '{rx}') THEN try_strptime({col}, '{fmt}')" for rx, fmt in ACTIVITY_DATE_SHAPES)
    return f"(CASE {arms} END)"


def has_time(col: str = "Date") -> str:
    """DuckDB predicate: the date text has a clock time."""
    return "(" + " OR ".join(f"regexp_full_match({col}, '{rx}')" for rx, _ in TIMED_SHAPES) + ")"


# Whole texts that exports use for a missing value, and the shorter list of the published enrollment extract.
MISSING = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
MISSING_IN_ENROLLMENT = ("", "NA", "N/A", "#N/A", "null")


def null_tokens(col: str, tokens=MISSING) -> str:
    """DuckDB expression: NULL when the whole text is a missing-value token."""
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"(CASE WHEN {col} IN ({listed}) THEN NULL ELSE {col} END)"


def term_code_of_month(month: str) -> str:
    return f"(CASE WHEN {month} <= 4 THEN '10' WHEN {month} <= 8 THEN '30' ELSE '40' END)"


def latest_rows(latest_only: bool = True) -> str:
    """DuckDB query: stacked export rows of the five sources (latest export only by default)."""
    parts = []
    for s in ACTIVITY_SOURCES:
        name = "Events_Name" if s.has_event_name else "CAST(NULL AS VARCHAR)"
        where = f" WHERE export_file = (SELECT max(export_file) FROM {s.table})" if latest_only else ""
        parts.append(
            f"SELECT '{s.table}' AS source, '{s.event_type}' AS Event_Type, Student_ID, Email, Date, "
            f"{name} AS Events_Name, export_file FROM {s.table}{where}"
        )
    return "\nUNION ALL\n".join(parts)


ENROLLMENT_COLS = (
    "Student_ID", "term_code_key", "college_year", "college_program", "first_name", "gender",
    "honors_college", "last_name", "college_major", "gpa", "athlete_status", "urm_status", "fg",
)


def clean_enrollment_cte(tokens=MISSING) -> str:
    """DuckDB query: the cleaned enrollment with Year and Term_Code."""
    cols = ", ".join(f"{null_tokens(c, tokens)} AS {c}" for c in ENROLLMENT_COLS)
    return f"""
SELECT *, substr(term_code_key, 1, 4) AS Year,
       CASE right(term_code_key, 2) WHEN '35' THEN '40' WHEN '25' THEN '30' ELSE right(term_code_key, 2) END AS Term_Code
FROM (SELECT DISTINCT {cols} FROM enrollment)
WHERE college_year IN ('Freshman', 'Sophomore', 'Junior', 'Senior')
  AND (CASE right(term_code_key, 2) WHEN '35' THEN '40' WHEN '25' THEN '30' ELSE right(term_code_key, 2) END) IN ('10', '30', '40')
"""


def timeline_cte() -> str:
    """DuckDB query: timeline rows with the parsed ``ts`` kept."""
    return f"""
SELECT e.*, t.Email, t.ts, strftime(t.ts, '%Y%m%d') AS Date, t.Event_Type, t.Events_Name,
       CAST(month(t.ts) AS INTEGER) AS Month, {term_code_of_month('month(t.ts)')} AS Key
FROM ({clean_enrollment_cte()}) e
JOIN (
  SELECT {null_tokens('Student_ID')} AS Student_ID, {null_tokens('Email')} AS Email, Event_Type,
         CASE WHEN Event_Type = 'Events' THEN {null_tokens('Events_Name')} END AS Events_Name,
         {parse_activity_date()} AS ts
  FROM ({latest_rows()})
) t
  ON e.Student_ID = t.Student_ID AND e.Year = CAST(year(t.ts) AS VARCHAR)
 AND e.Term_Code = {term_code_of_month('month(t.ts)')}
WHERE t.ts IS NOT NULL
"""


def events_cte(latest_only: bool = True) -> str:
    """DuckDB query: stacked export rows with the parsed wall-clock ``ts``."""
    return f"SELECT *, {parse_activity_date()} AS ts FROM ({latest_rows(latest_only)})"


def referral_day(col: str = "Date") -> str:
    """DuckDB expression: characters 5-15 of a referral date read as MMM dd yyyy."""
    part = f"substr({col}, 5, 11)"
    return f"(CASE WHEN regexp_full_match({part}, '[A-Za-z]{{3}} \\d{{2}} \\d{{4}}') THEN CAST(try_strptime({part}, '%b %d %Y') AS DATE) END)"


def half_year_term(day: str) -> str:
    return f"(CAST(year({day}) AS VARCHAR) || CASE WHEN month({day}) <= 6 THEN '10' ELSE '40' END)"


def referral_anchors_cte() -> str:
    return f"""
SELECT Email, referral_day, {half_year_term('referral_day')} AS Term FROM (
  SELECT Email, max({referral_day()}) AS referral_day FROM referrals
  WHERE Completed = 'true' AND Email IS NOT NULL AND {referral_day()} IS NOT NULL GROUP BY Email)
"""


def followup_days_cte() -> str:
    return f"""
SELECT DISTINCT a.Email, a.Term, a.referral_day, t.Event_Type, CAST(t.ts AS DATE) AS engagement_day
FROM ({referral_anchors_cte()}) a JOIN ({timeline_cte()}) t ON a.Email = t.Email
WHERE CAST(t.ts AS DATE) > a.referral_day
"""


TYPES = ("Applications", "Appointments", "Career_Fairs", "Events", "Logins")
YEARS = ("Freshman", "Sophomore", "Junior", "Senior")


def type_counts(expr: str = "1", label: str = "Event_Type") -> str:
    """DuckDB select list: one BIGINT column per activity type summing ``expr`` over matching rows."""
    return ", ".join(f"CAST(coalesce(sum(CASE WHEN {label} = '{t}' THEN {expr} END), 0) AS BIGINT) AS {t}" for t in TYPES)


def presentation_ts(col: str = "Date") -> str:
    return f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M') END)"


def first_presentation_cte() -> str:
    ts = presentation_ts()
    return f"""
SELECT Student_ID, Email, anchor_day, term_code_key, college_program, college_major FROM (
  SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY Email, term_code_key, Date,
         college_program NULLS LAST, college_major NULLS LAST) AS rn
  FROM (SELECT Student_ID, Email, Date, college_program, college_major, CAST({ts} AS DATE) AS anchor_day,
               CAST(year({ts}) AS VARCHAR) || {term_code_of_month(f'month({ts})')} AS term_code_key
        FROM presentation_attendance WHERE Email IS NOT NULL AND {ts} IS NOT NULL AND Student_ID IS NOT NULL))
WHERE rn = 1
"""


CONTROL_TERMS = ("202240", "202310", "202340", "202410", "202440", "202510", "202540")


def never_attended_cte(enrollment: str | None = None) -> str:
    terms = ", ".join(f"'{t}'" for t in CONTROL_TERMS)
    return f"""
SELECT Student_ID, term_code_key, college_program, college_major FROM (
  SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY term_code_key, college_program NULLS LAST, college_major NULLS LAST) AS rn
  FROM ({enrollment or clean_enrollment_cte()}) e
  WHERE college_year = 'Freshman' AND Student_ID IS NOT NULL AND term_code_key IN ({terms})
    AND Student_ID NOT IN (SELECT Student_ID FROM presentation_attendance WHERE Email IS NOT NULL AND Student_ID IS NOT NULL))
WHERE rn = 1
"""


def presentation_members_cte(keep_inactive: bool) -> str:
    join = "LEFT JOIN" if keep_inactive else "JOIN"
    having = "" if keep_inactive else "WHERE total > 0 AND college_program IS NOT NULL AND college_major IS NOT NULL"
    counted = "CASE WHEN m.anchor_day IS NULL OR CAST(t.ts AS DATE) >= m.anchor_day THEN 1 END"
    return f"""
SELECT Student_ID, college_program, college_major, term_code_key, {', '.join(TYPES)}, Tag FROM (
  SELECT m.Student_ID, m.college_program, m.college_major, m.term_code_key, m.Tag,
         {type_counts(counted, 't.Event_Type')}, sum({counted}) AS total
  FROM (SELECT Student_ID, college_program, college_major, term_code_key, anchor_day, 'single' AS Tag FROM ({first_presentation_cte()})
        UNION ALL
        SELECT Student_ID, college_program, college_major, term_code_key, CAST(NULL AS DATE), 'no' FROM ({never_attended_cte()})) m
  {join} ({timeline_cte()}) t ON m.Student_ID = t.Student_ID
  GROUP BY ALL) {having}
"""
