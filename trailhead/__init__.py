"""Engagement timelines and anchored cohort reports on Spark.

The package turns raw activity exports of a career office (logins, job
applications, appointments, career fairs, event check-ins) into one student
timeline attached to enrollment records, and derives cohort reports from it:
activity after a referral, activity of presentation attendees against
never-attending freshmen, and activity before a graduate outcome survey.

Every transformation is a DataFrame -> DataFrame function built from Spark's
own expressions, so the same code runs on a laptop or a cluster.
"""

ACTIVITY_TYPES = ("Applications", "Appointments", "Career_Fairs", "Events", "Logins")
CLASS_YEARS = ("Freshman", "Sophomore", "Junior", "Senior")

__all__ = ["ACTIVITY_TYPES", "CLASS_YEARS"]
