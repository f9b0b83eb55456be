"""A tiny hand-worked set of input tables, written as Parquet into a folder.

All people, emails, dates and answers are made up for the tests. Every
column is text, as in real exports.
"""

from __future__ import annotations

import pandas as pd

ENROLLMENT_COLUMNS = [
    "Student_ID", "term_code_key", "college_year", "college_program", "first_name", "gender",
    "honors_college", "last_name", "college_major", "gpa", "athlete_status", "urm_status", "fg",
]


def _email(sid):
    return None if sid is None else f"s{sid}@example.edu"


def enrollment_rows():
    base = [
        ("001", "202240", "Freshman", "Eng", "CS", "Y"),
        ("001", "202240", "Freshman", "Eng", "CS", "Y"),
        ("001", "202310", "Freshman", "Eng", "CS", "Y"),
        ("001", "202335", "Sophomore", "Eng", "CS", "Y"),
        ("002", "202240", "Freshman", "Bus", "Fin", "N"),
        ("002", "202305", "Freshman", "Bus", "Fin", "N"),
        ("003", "202240", "Freshman", "Bus", "Mkt", "N"),
        ("004", "202240", "Graduate", "Eng", "EE", "N"),
    ]
    return [
        {"Student_ID": s, "term_code_key": t, "college_year": y, "college_program": p, "first_name": "Ann",
         "gender": "F", "honors_college": "N", "last_name": "Lee", "college_major": m, "gpa": "3.50",
         "athlete_status": "N", "urm_status": "N", "fg": fg}
        for s, t, y, p, m, fg in base
    ]


ACTIVITY = [
    ("001", "Logins", "2022-09-01 08:00:00"),
    ("001", "Events", "2022-09-15 12:00:00"),
    ("001", "Logins", "2022-10-03 09:00:00"),
    ("001", "Logins", "2022-10-03 17:00:00"),
    ("001", "Appointments", "2023-02-06 10:00:00"),
    ("001", "Events", "2023-03-07 10:00:00"),
    ("001", "Applications", "2023-06-10 10:00:00"),
    ("001", "Career_Fairs", "2023-10-04 11:00:00"),
    ("001", "Applications", "2023-11-20 18:00:00"),
    ("002", "Logins", "2022-09-02 08:00:00"),
    ("002", "Events", "2023-02-01 12:00:00"),
    ("004", "Logins", "2022-09-05 08:00:00"),
    (None, "Logins", "2022-09-06 08:00:00"),
]
TABLE_OF_TYPE = {
    "Applications": "applications", "Appointments": "appointments", "Career_Fairs": "career_fairs",
    "Events": "event_attendance", "Logins": "logins",
}


def write_tables(folder: str, activity=ACTIVITY, extra_export: bool = False) -> None:
    """Write the hand-worked tables into ``folder``; ``extra_export`` adds an earlier export of each source."""
    pd.DataFrame(enrollment_rows(), columns=ENROLLMENT_COLUMNS).to_parquet(f"{folder}/enrollment.parquet", index=False)
    for etype, table in TABLE_OF_TYPE.items():
        rows = [
            {"Student_ID": s, "Email": _email(s), "Date": d, "export_file": f"{table}_2025-12-31.csv"}
            for s, t, d in activity if t == etype
        ]
        if extra_export:
            rows += [{"Student_ID": "001", "Email": _email("001"), "Date": "2022-09-20 10:00:00", "export_file": f"{table}_2025-06-30.csv"}]
        df = pd.DataFrame(rows, columns=["Student_ID", "Email", "Date", "export_file"]).astype("string")
        if etype == "Events":
            df.insert(3, "Events_Name", pd.Series(["Career Fair Prep"] * len(df), dtype="string"))
        df.to_parquet(f"{folder}/{table}.parquet", index=False)
    referrals = pd.DataFrame(
        [
            {"Email": _email("001"), "Date": "Thu Sep 15 2022 10:00:00", "Student_ID": "001", "Completed": "true", "Referred_By": "Advising", "Notes": "made up"},
            {"Email": _email("002"), "Date": "Mon Oct 03 2022 10:00:00 GMT-0400 (Eastern Daylight Time)", "Student_ID": None, "Completed": "true", "Referred_By": "Advising", "Notes": "made up"},
            {"Email": _email("003"), "Date": "Tue Oct 04 2022 10:00:00", "Student_ID": "003", "Completed": "false", "Referred_By": None, "Notes": None},
        ]
    ).astype("string")
    referrals.to_parquet(f"{folder}/referrals.parquet", index=False)
    attendance = pd.DataFrame(
        [{"Student_ID": "001", "Email": _email("001"), "Date": "2022-09-15 10:30", "college_program": "Eng", "college_major": "CS", "Section": "SEC-001"}]
    ).astype("string")
    attendance.to_parquet(f"{folder}/presentation_attendance.parquet", index=False)
    survey_cols = ["Student_ID", "Date", "internships", "internship_emp", "outcome", "FDS_year", "college_level", "college_major",
                   "college_program", "Email", "gender", "honors_college", "gpa", "athlete_status", "urm_status"]
    survey = pd.DataFrame(
        [
            ["001", "2023-11-20T15:00:00-05:00", "0", "Acme Tools", "Employed Full-Time", "2023", "Undergraduate", "CS", "Eng", None, "F", "N", "3.50", "N", "N"],
            ["002", "2023-11-20T15:00:00-05:00", "1", None, None, "2023", "Undergraduate", "Fin", "Bus", None, "F", "N", "3.50", "N", "N"],
            ["003", "2023-11-20T15:00:00-05:00", "0", "NA", "Seeking Employment", "2023", "Undergraduate", "Mkt", "Bus", None, "F", "N", "3.50", "N", "N"],
        ],
        columns=survey_cols,
    ).astype("string")
    survey.to_parquet(f"{folder}/outcome_survey.parquet", index=False)
