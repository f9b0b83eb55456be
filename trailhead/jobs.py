"""Ready-to-run jobs: each takes a Spark session and the folder holding the input tables.

Input tables are Parquet files named after the exports: ``enrollment``,
``logins``, ``applications``, ``appointments``, ``career_fairs``,
``event_attendance``, ``referrals``, ``presentation_attendance`` and
``outcome_survey``. Each job returns a DataFrame; nothing is collected. The
timeline is stored once for all jobs, and built again only when its inputs
change. The timeline and the six cohort reports are also published as headered
CSV at the ``place`` that the caller names, each replacing its earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhead.functions.text import MISSING_TOKENS
from trailhead.operators.sequences import tasks_for
from trailhead.plans import advising, approximate, engagement, identity, outcome, presentation, quality, referral, sequences
from trailhead.plans import timeline as tl
from trailhead.plans.lineage import checkpointed, work_dir
from trailhead.plans.reports import AS_OF_YEAR, presentation_members, publish, stored_report, stored_timeline
from trailhead.sources.exports import ACTIVITY_SOURCES, latest_export_rows as _latest_rows, load_sources, stack_exports, type_events
from trailhead.sources.tables import read_table


def _events(spark: SparkSession, folder: str, tables=None) -> DataFrame:
    """Typed latest-export events of all sources, or only of the named ``tables``."""
    sources = [s for s in ACTIVITY_SOURCES if tables is None or s.table in tables]
    return type_events(_latest_rows(load_sources(spark, folder, sources), sources), sources)


def _tasks(spark: SparkSession, folder: str, tables=None) -> int:
    """How many tasks share the sorting of these events; Parquet files know how many rows they have."""
    return tasks_for(sum(read_table(spark, folder, s.table).count() for s in ACTIVITY_SOURCES if tables is None or s.table in tables))


def _timeline(spark: SparkSession, folder: str) -> DataFrame:
    return stored_timeline(spark, folder)


# Sources and the timeline


def latest_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each activity source's latest export."""
    return _latest_rows(load_sources(spark, folder))


def activity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-export activity as typed, tagged events."""
    ev = _events(spark, folder)
    return ev.select("Student_ID", "Email", "event_time", "Event_Type", "Events_Name", "Year", "Month")


def event_term_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Day key, year, month and three-term code of every parsed activity row."""
    from pyspark.sql import functions as F

    from trailhead.functions.calendar import term_code
    from trailhead.functions.dates import day_key

    ev = _events(spark, folder).where(F.col("event_time").isNotNull())
    key = term_code(F.col("Month"))
    return ev.select(
        "source", "Student_ID", day_key(F.col("event_time")).alias("day_key"), "Year", "Month",
        key.alias("Key"), F.concat(F.col("Year").cast("string"), key).alias("term_code_key"),
    )


def _published(spark: SparkSession, folder: str, output: str, place: str | None) -> DataFrame:
    return publish(spark, folder, place, [output])[0].rows


def student_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Activity events attached to the student's enrollment rows of that term, stored in order of student and time."""
    return tl.as_timeline(_timeline(spark, folder))


def timeline_unique_period(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline with one enrollment row per student-term."""
    return tl.timeline_unique_period(spark, folder)


def enrollment_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct undergraduate student-terms with normalized term codes."""
    return tl.enrollment_clean(spark, folder)


def null_token_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The enrollment extract with missing-value tokens as real nulls."""
    return quality.null_token_normalize(tl.read_enrollment(spark, folder))


def enrollment_term_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw enrollment term keys, their normalized codes and whether the timeline can use them."""
    return quality.enrollment_term_codes(tl.read_enrollment(spark, folder))


# Referral report


def _anchors(spark, folder, keep_undated=False):
    return referral.referral_anchors(referral.read_referrals(spark, folder), keep_undated)


def _followups(spark, folder):
    return referral.followup_days(_anchors(spark, folder), _timeline(spark, folder))


def referral_anchor_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest completed referral per email, with its day and half-year term."""
    return _anchors(spark, folder)


def referral_anchor_raw_order(spark: SparkSession, folder: str) -> DataFrame:
    """Referral anchors chosen by raw date text, for reconciling with older reports."""
    return referral.referral_anchors_raw_order(referral.read_referrals(spark, folder))


def referral_followup_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each day and type on which a referred email was active after its anchor."""
    return _followups(spark, folder)


def referral_activity_wide(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Distinct active days per type after each email's latest completed referral."""
    return _published(spark, folder, "referral_activity_wide", place)


def referral_activity_long(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """The referral report melted to one row per email and type."""
    return _published(spark, folder, "referral_activity_long", place)


def referral_activity_filled(spark: SparkSession, folder: str) -> DataFrame:
    """The referral report with zeros and the anchor term for emails with no later activity."""
    anchors = _anchors(spark, folder, keep_undated=True)
    return referral.activity_wide(anchors, referral.followup_days(anchors, _timeline(spark, folder)), fill_zero=True)


def days_to_followup_after_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each email's anchor to its first later activity, per type."""
    return referral.followup_first_days(_followups(spark, folder))


def referral_followup_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per referral term, the share of referred emails active afterwards."""
    anchors = _anchors(spark, folder)
    return referral.followup_rate(anchors, referral.followup_days(anchors, _timeline(spark, folder)))


def referral_source_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Per referring office, completed referrals and emails active afterwards."""
    return referral.source_followup(referral.read_referrals(spark, folder), _followups(spark, folder))


# Presentation report


def eligible_control_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment terms in which never-attending freshmen qualify as controls."""
    return quality.eligible_control_terms(tl.read_enrollment(spark, folder), presentation.control_terms(AS_OF_YEAR))


def first_presentation_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Each attending student's first presentation sign-in."""
    return presentation.first_presentation(presentation.read_attendance(spark, folder))


def never_attended_freshmen(spark: SparkSession, folder: str) -> DataFrame:
    """Freshmen of eligible terms who never signed in, at their earliest such term."""
    return presentation.never_attended(tl.read_enrollment(spark, folder), presentation.read_attendance(spark, folder), AS_OF_YEAR)


def presentation_activity_wide(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Activity counts of treated (since first presentation) and control (all time) members."""
    return _published(spark, folder, "presentation_activity_wide", place)


def presentation_activity_long(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """The presentation report melted to one row per member, cohort and type."""
    return _published(spark, folder, "presentation_activity_long", place)


def presentation_activity_all_members(spark: SparkSession, folder: str) -> DataFrame:
    """The presentation report keeping inactive members and those missing program or major."""
    return presentation.activity_wide(presentation_members(spark, folder), _timeline(spark, folder), keep_inactive=True)


def presentation_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Members and mean activity per cohort and type."""
    return presentation.cohort_summary(presentation.activity_long(stored_report(spark, folder, "presentation_activity")))


def repeat_presentation_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Students who signed in more than once."""
    return presentation.repeat_attendance(presentation.read_attendance(spark, folder))


# Outcome report


def _typed_survey(spark, folder):
    return outcome.typed_survey(outcome.read_survey(spark, folder))


def survey_responses_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows with wall-clock response time, repaired internship flag and outcome class."""
    return outcome.survey_responses_typed(outcome.read_survey(spark, folder))


def events_before_response(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey response paired with the student's earlier timeline events."""
    return outcome.events_before_response(_typed_survey(spark, folder), _timeline(spark, folder))


def outcome_activity_wide(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Prior activity by type and class year of surveyed undergraduates, with totals and success flag."""
    return _published(spark, folder, "outcome_activity_wide", place)


def outcome_activity_long(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """The outcome report melted to one row per student, type and class year."""
    return _published(spark, folder, "outcome_activity_long", place)


def outcome_activity_one_response(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome report counting only before each student's earliest undergraduate response."""
    return outcome.outcome_report(_typed_survey(spark, folder), _timeline(spark, folder), one_response=True)


def outcome_activity_observed_only(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome report with count columns only for observed type and class year pairs."""
    return outcome.outcome_report_observed_only(_typed_survey(spark, folder), _timeline(spark, folder))


def type_by_class_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline rows per student and first-generation flag by type and class year."""
    return outcome.type_by_class_year_counts(_timeline(spark, folder))


def survey_multiple_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Students with more than one distinct survey response."""
    return outcome.survey_multiple_responses(outcome.read_survey(spark, folder))


def outcome_by_first_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome mix and mean prior activity by first-generation flag."""
    return outcome.outcome_by_first_generation(stored_report(spark, folder, "outcome_activity"))


def outcome_rate_by_engagement_level(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate by band of prior activity."""
    return outcome.outcome_rate_by_engagement_level(stored_report(spark, folder, "outcome_activity"))


def program_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Success and internship rates by program and survey year."""
    return outcome.program_outcome_rates(outcome.read_survey(spark, folder))


# Engagement analyses


def activity_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline rows per student and type in one wide row."""
    return engagement.activity_type_counts(_timeline(spark, folder))


def active_days_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active days and rows per student and type."""
    return engagement.active_days_per_type(_timeline(spark, folder))


def top_students_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most active students with per-type counts."""
    return engagement.top_students(engagement.activity_type_counts(_timeline(spark, folder)))


def top_event_names(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most attended events by check-ins."""
    events_only = [s for s in ACTIVITY_SOURCES if s.table == "event_attendance"]
    return engagement.top_event_names(_latest_rows(load_sources(spark, folder, events_only), events_only))


def weekly_active_students(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active students per week and type."""
    return engagement.weekly_active_students(_timeline(spark, folder))


def monthly_activity_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows and distinct students per type."""
    return engagement.monthly_activity_by_type(_timeline(spark, folder))


def term_engagement_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Engaged students and events per term, program and type."""
    return engagement.term_engagement_by_program(_timeline(spark, folder))


def event_attendance_by_class_year(spark: SparkSession, folder: str) -> DataFrame:
    """Event check-ins by year, class year and program."""
    return engagement.event_attendance_by_class_year(_timeline(spark, folder))


def enrolled_without_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled student-terms with no recorded activity."""
    return engagement.enrolled_without_activity(tl.enrollment_clean(spark, folder), _timeline(spark, folder))


def engagement_rate_by_class_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of enrolled students with activity, per term and class year."""
    return engagement.engagement_rate_by_class_year(tl.enrollment_clean(spark, folder), _timeline(spark, folder))


def retention_by_entry_term(spark: SparkSession, folder: str) -> DataFrame:
    """Entry-term cohorts and their activity in later terms."""
    return engagement.retention_by_entry_term(tl.enrollment_clean(spark, folder), _timeline(spark, folder))


def first_engagement_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's first timeline event."""
    return engagement.first_engagement(_timeline(spark, folder))


def activity_hour_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per type, weekday and hour of day."""
    return engagement.hour_weekday_profile(_events(spark, folder))


# Sequences


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Login sessions split by more than 30 idle minutes."""
    return sequences.login_sessions(_events(spark, folder, ["logins"]), tasks=_tasks(spark, folder, ["logins"]))


def activity_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one activity type followed by another."""
    return sequences.activity_type_transitions(_events(spark, folder), _tasks(spark, folder))


def activity_type_stationary_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run share of each activity type under the transition chain."""
    return sequences.stationary_mix(activity_type_transitions(spark, folder))


# Approximate aggregates


def approx_distinct_students_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct students per month and source."""
    return approximate.distinct_students_per_month(_events(spark, folder))


def approx_distinct_emails_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct normalized emails per source and year."""
    return approximate.distinct_emails_per_source(_events(spark, folder))


def approx_activity_quantiles_per_term(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of per-student activity per term."""
    return approximate.activity_quantiles_per_term(_timeline(spark, folder))


def approx_heavy_hitter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding a large share of all login rows."""
    return approximate.heavy_hitter_accounts(read_table(spark, folder, "logins"))


# Data quality


def _all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every export of every source."""
    return stack_exports(load_sources(spark, folder))



def activity_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of every activity export."""
    return quality.activity_source_quality(_all_exports(spark, folder), tl.read_enrollment(spark, folder))


def export_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier exports compared with the latest one."""
    return quality.export_overlap_check(_all_exports(spark, folder))


def unknown_student_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of ids that no enrollment row has, per source and year."""
    return quality.unknown_student_activity(_events(spark, folder), tl.read_enrollment(spark, folder))


def email_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Emails tied to several ids and ids tied to several emails."""
    return quality.email_id_conflicts(_latest_rows(load_sources(spark, folder)))


def enrollment_term_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Student-terms with several cleaned enrollment rows."""
    return quality.enrollment_term_conflicts(tl.enrollment_clean(spark, folder))


def fg_inconsistent_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose first-generation flag varies or is missing."""
    return quality.fg_inconsistent_students(tl.read_enrollment(spark, folder))


def activity_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-export rows the timeline cannot use, with the reason, stored in their own table.

    The rejected rows and their counts per source and reason are written under
    a fresh folder of the session's checkpoint folder; the stored rows are returned.
    """
    rejected = quality.quarantine(_events(spark, folder), tl.read_enrollment(spark, folder))
    return quality.write_quarantine(rejected, work_dir(spark, "activity_ingest_quarantine"))


# Identity


def _identity_tables(spark, folder):
    tables = list(load_sources(spark, folder).values())
    for name in ("referrals", "presentation_attendance", "outcome_survey"):
        tables.append(read_table(spark, folder, name))
    return tables


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Identity groups of student ids and emails that occur together."""
    return identity.identity_components(_identity_tables(spark, folder))


def referral_student_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Referral student ids filled from the identity groups of their emails."""
    return identity.resolve_referral_ids(read_table(spark, folder, "referrals"), identity_components(spark, folder))



# Report bundle and streaming jobs. Streams resume from an earlier call's ``work`` folder; without one they start anew
# in a fresh folder under the session's checkpoint folder.


def report_bundle(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Timeline and all cohort reports written as CSV; one row per output with its path and rows."""
    from trailhead.plans.bundle import report_bundle as bundle

    return bundle(spark, folder, place)


def timeline_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The timeline maintained by a stream of arriving export files."""
    from trailhead.streaming import jobs as streams

    return streams.timeline_stream(spark, folder, work or work_dir(spark, "timeline_stream"))


def timeline_restart_after_stop(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The timeline written by a run stopped after one batch and restarted."""
    from trailhead.streaming import jobs as streams

    return streams.timeline_restart_after_stop(spark, folder, work or work_dir(spark, "timeline_restart"))


def activity_export_merge(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The activity store after merging every arrived export."""
    from trailhead.streaming import jobs as streams

    return streams.activity_export_merge(spark, folder, work or work_dir(spark, "activity_export_merge"))


def activity_daily_counts_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Streaming rows and distinct students per day and type."""
    from trailhead.streaming import jobs as streams

    return streams.activity_daily_counts_stream(spark, folder, work or work_dir(spark, "activity_daily_counts"))


def login_hourly_windows_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Streaming logins and accounts per hourly window."""
    from trailhead.streaming import jobs as streams

    return streams.login_hourly_windows_stream(spark, folder, work or work_dir(spark, "login_hourly_windows"))


def referral_followup_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The referral report kept current from streams of referrals and activity."""
    from trailhead.streaming import jobs as streams

    return streams.referral_followup_stream(spark, folder, work or work_dir(spark, "referral_followup_stream"))


# Events that draw the same students, and jobs for advisers


def _attended(spark, folder):
    from trailhead.plans.co_attendance import attended_events

    check_ins = [s for s in ACTIVITY_SOURCES if s.table == "event_attendance"]
    return attended_events(_latest_rows(load_sources(spark, folder, check_ins), check_ins))


def event_co_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of events with common students, and how similar their attendance is."""
    from trailhead.plans.co_attendance import co_attendance

    return co_attendance(_attended(spark, folder))


def next_event_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten events for each student that draw the same students as the events they attended."""
    from trailhead.plans.co_attendance import co_attendance, recommended_events

    attended = checkpointed(_attended(spark, folder))
    return recommended_events(attended, checkpointed(co_attendance(attended)))


def activity_weeks_around_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Share of referred emails active in each week before and after their latest completed referral."""
    from trailhead.plans.referral_weeks import weeks_around_referral

    return weeks_around_referral(_anchors(spark, folder), _timeline(spark, folder))


def student_career_record(spark: SparkSession, folder: str) -> DataFrame:
    """One record per student: latest enrollment, activity, presentation, referral and outcome."""
    return advising.career_records(
        tl.enrollment_clean(spark, folder), _timeline(spark, folder), first_presentation_per_student(spark, folder),
        referral_student_resolution(spark, folder), stored_report(spark, folder, "outcome_activity"),
    )


def activity_outside_enrolled_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Activity in terms in which the student wasn't enrolled, with the latest earlier enrollment."""
    enrollment = tl.clean_enrollment(tl.read_enrollment(spark, folder), MISSING_TOKENS)
    return advising.outside_enrolled_terms(_events(spark, folder), enrollment)


def outcome_survey_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each graduating class and program whose outcome is known."""
    return advising.survey_coverage(tl.enrollment_clean(spark, folder), outcome.read_survey(spark, folder))


def outcome_figures_for_release(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes and prior activity in groups of at least ten students."""
    return advising.releasable_outcomes(stored_report(spark, folder, "outcome_activity"))


def export_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Every export stored in one history, and the rows of superseded ones removed from it."""
    from trailhead.sources.store import compact_store, replace_sources

    store = work_dir(spark, "activity_history")
    replace_sources(_all_exports(spark, folder), store)
    return compact_store(spark, store)


# Models and matching


def outcome_success_model(spark: SparkSession, folder: str) -> DataFrame:
    """Success probability of every surveyed undergraduate, learned from the survey's follow-up wave."""
    from trailhead.plans.models import outcome_success_model as model

    followup = outcome.typed_survey(outcome.read_survey(spark, folder, "outcome_followup"))
    return model(stored_report(spark, folder, "outcome_activity"), outcome.outcome_report(followup, _timeline(spark, folder)))


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Students clustered by their per-type activity profile."""
    from trailhead.plans.models import engagement_segments as segments

    return segments(engagement.activity_type_counts(_timeline(spark, folder)))


def matched_presentation_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Each treated presentation student against never-attending freshmen of the same program, major and entry term."""
    from trailhead.plans.matching import matched_controls, with_entry_term

    attendance = presentation.read_attendance(spark, folder)
    enrollment = tl.enrollment_clean(spark, folder)
    treated = with_entry_term(presentation.first_presentation(attendance), enrollment)
    controls = presentation.never_attended(enrollment, attendance, AS_OF_YEAR)
    return matched_controls(treated, controls, _timeline(spark, folder))
