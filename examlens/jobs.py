"""Runnable jobs: each takes a session and the folder holding the base tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

These are the entry points a scheduler or a notebook calls. Parameters
default to the values the dashboard uses; every job reads whole tables, and
jobs that write stored tables put them in a fresh folder under the session's
``spark.checkpoint.dir`` (see :mod:`examlens.session`) unless given one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from examlens.plans import (
    approx,
    assessment,
    audits,
    calibration,
    copying,
    dashboard,
    extracts,
    facts,
    incremental,
    questions,
    refresh_all,
    risk,
    runs,
    sessions,
    tiles,
)
from examlens.plans.sessions import DEFAULT_AS_OF
from examlens.session import scratch_folder
from examlens.sources import Tables
from examlens.sources.constrained import load_with_constraints as _load_with_constraints
from examlens.sources.store import FactStore
from examlens.sources.validated import load_answers_validated as _load_answers_validated
from examlens.streaming import facts as stream_facts
from examlens.streaming import funnel, volume

# Default windows of the hour-, day- and month-long runs.
HOUR_WINDOW = (dt.datetime(2026, 11, 2, 0), dt.datetime(2026, 11, 2, 1))
DAY_WINDOW = (dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 3))
REFRESH_WINDOW = (dt.datetime(2026, 11, 2, 0), dt.datetime(2026, 11, 2, 6))
FUNNEL_WINDOW = (dt.datetime(2026, 10, 1), dt.datetime(2026, 11, 1))
# The months that the dashboard's question and session tabs show at first.
QUESTION_DATES = (dt.date(2026, 9, 1), dt.date(2026, 10, 31))
SESSION_DATES = (dt.date(2026, 10, 1), dt.date(2026, 10, 31))
SAMPLE_WEEK = (dt.datetime(2026, 10, 5), dt.datetime(2026, 10, 12))
TERM = (dt.datetime(2026, 9, 1), dt.datetime(2026, 12, 21))


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _f1(t: Tables) -> DataFrame:
    return facts.question_interaction_fact(t.answers, t.questions)


def _f2(t: Tables) -> DataFrame:
    return facts.test_summary_fact(t.answers, t.questions, t.sessions, t.submissions)


# Facts ---------------------------------------------------------------------

def graded_answers(spark, tables_dir):
    """Every distinct answer with its question's key and whether it is correct."""
    t = _t(spark, tables_dir)
    return facts.graded_answers(t.answers, t.questions)


def question_interaction_fact(spark, tables_dir, start=None, end=None):
    """How each student handled each question: attempt span, count, final answer, correctness."""
    t = _t(spark, tables_dir)
    return facts.question_interaction_fact(t.answers, t.questions, start, end)


def question_interaction_fact_lenient(spark, tables_dir):
    """The interaction fact with null keys dropped, the last non-null option kept and unanswered counted wrong."""
    t = _t(spark, tables_dir)
    return facts.question_interaction_fact(t.answers, t.questions, lenient=True)


def question_interaction_fact_whole_seconds(spark, tables_dir):
    """The interaction fact with durations between times truncated to whole seconds."""
    t = _t(spark, tables_dir)
    return facts.question_interaction_fact(t.answers, t.questions, whole_seconds=True)


def test_summary_fact(spark, tables_dir, start=None, end=None):
    """Each student's sessions, questions, attempts, time span, score and latest submission per test."""
    t = _t(spark, tables_dir)
    return facts.test_summary_fact(t.answers, t.questions, t.sessions, t.submissions, start, end)


def test_summary_fact_null_is_wrong(spark, tables_dir):
    """The test summary with cleared answers and missing keys scored as wrong."""
    t = _t(spark, tables_dir)
    return facts.test_summary_fact(t.answers, t.questions, t.sessions, t.submissions, null_is_wrong=True)


def test_funnel_fact(spark, tables_dir, start=None, end=None):
    """Per test: questions, students started, completed, answered all, dropped and enrolled."""
    t = _t(spark, tables_dir)
    return facts.test_funnel_fact(t.tests, t.questions, t.sessions, t.answers, t.submissions, start, end)


def students_answered_all(spark, tables_dir):
    """Students who answered every question of a test at least once."""
    t = _t(spark, tables_dir)
    return facts.students_answered_all(t.answers, t.questions)


def test_scorecard(spark, tables_dir):
    """Per attempt: test size, attempted, revisited and correct final answers, accuracy, time to submit."""
    t = _t(spark, tables_dir)
    return facts.test_scorecard(t.answers, t.questions, t.sessions, t.submissions)


def submission_funnel(spark, tables_dir):
    """Per test: submissions, completed and incomplete ones, completion rate, mean time to submit."""
    t = _t(spark, tables_dir)
    return facts.submission_funnel(t.submissions, t.sessions)


# Documented dashboard queries ---------------------------------------------

def tests_started(spark, tables_dir):
    """Headline count of test sittings started (distinct sessions)."""
    return sessions.tests_started(_t(spark, tables_dir).sessions)


def tests_completed(spark, tables_dir):
    """Headline count of submissions with status exactly 'completed'."""
    return sessions.tests_completed(_t(spark, tables_dir).submissions)


def tests_not_completed(spark, tables_dir):
    """Headline count of submissions with any other recorded status."""
    return sessions.tests_not_completed(_t(spark, tables_dir).submissions)


def expired_sessions_by_test(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Per test: expired sessions whose student has no recorded outcome."""
    t = _t(spark, tables_dir)
    return sessions.expired_sessions_by_test(t.sessions, t.submissions, as_of)


def sessions_without_outcome(spark, tables_dir):
    """Sessions paired with each null-status submission of the pair, or with none."""
    t = _t(spark, tables_dir)
    return sessions.sessions_without_outcome(t.sessions, t.submissions)


def avg_question_timeline(spark, tables_dir):
    """Mean seconds between first and last attempt per question."""
    return questions.avg_question_timeline(_f1(_t(spark, tables_dir)))


def funnel_view(spark, tables_dir):
    """Per test: submissions, completed and incomplete ones and completion rate."""
    t = _t(spark, tables_dir)
    return sessions.funnel_view(t.submissions, t.sessions)


def session_level_stats(spark, tables_dir):
    """Per student and test: time on questions, questions touched, correct final answers."""
    return questions.session_level_stats(_f1(_t(spark, tables_dir)))


def slowest_questions(spark, tables_dir, k=10):
    """The k questions with the largest mean time between first and last attempt."""
    return questions.slowest_questions(_f1(_t(spark, tables_dir)), k)


def most_correct_questions(spark, tables_dir, k=10):
    """The k questions with the highest share of correct final answers."""
    return questions.most_correct_questions(_f1(_t(spark, tables_dir)), k)


def most_revisited_questions(spark, tables_dir, k=10):
    """The k questions with the highest share of students who revisited them."""
    return questions.most_revisited_questions(_f1(_t(spark, tables_dir)), k)


# Dashboard metrics ---------------------------------------------------------

def question_insights(spark, tables_dir):
    """Per question: attempts, correct answers, accuracy, revisits and mean time."""
    return questions.question_insights(_f1(_t(spark, tables_dir)))


def most_incorrect_questions(spark, tables_dir, k=10):
    """The k questions with the highest share of final answers not correct."""
    return questions.most_incorrect_questions(_f1(_t(spark, tables_dir)), k)


def top_revisit_counts(spark, tables_dir, k=10):
    """The k questions revisited by the most students."""
    return questions.top_revisit_counts(_f1(_t(spark, tables_dir)), k)


def avg_question_accuracy(spark, tables_dir):
    """The unweighted mean of per-question accuracy."""
    return questions.avg_question_accuracy(_f1(_t(spark, tables_dir)))


def accuracy_over_time(spark, tables_dir, by_student=False):
    """Share of final answers correct per day, overall or per student."""
    return questions.accuracy_over_time(_f1(_t(spark, tables_dir)), by_student)


def accuracy_over_time_by_student(spark, tables_dir):
    """Share of final answers correct per day and student."""
    return accuracy_over_time(spark, tables_dir, by_student=True)


def session_monitor(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Per session: test title, times, active or expired state, and abandonment."""
    t = _t(spark, tables_dir)
    return sessions.session_monitor(t.sessions, t.tests, t.submissions, as_of)


def session_state_counts(spark, tables_dir, as_of=DEFAULT_AS_OF, by_test=False):
    """Active, expired and abandoned session counts, overall or per test."""
    return sessions.session_state_counts(session_monitor(spark, tables_dir, as_of), by_test)


def session_state_counts_by_test(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Active, expired and abandoned session counts per test."""
    return session_state_counts(spark, tables_dir, as_of, by_test=True)


def avg_session_duration(spark, tables_dir):
    """Mean seconds from a session's start to its last answer."""
    t = _t(spark, tables_dir)
    return sessions.avg_session_duration(t.sessions, t.answers)


def answers_after_session_expiry(spark, tables_dir):
    """Per test: answers stamped after their session expired (late offline syncs)."""
    t = _t(spark, tables_dir)
    return sessions.answers_after_session_expiry(t.answers, t.sessions)


def peak_submission_hour(spark, tables_dir):
    """The hour of day with the most submissions."""
    return sessions.peak_submission_hour(_t(spark, tables_dir).submissions)


def overall_kpis(spark, tables_dir):
    """The dashboard's headline tiles in one row."""
    t = _t(spark, tables_dir)
    return dashboard.overall_kpis(t.sessions, t.submissions, _f2(t))


def avg_time_to_submit(spark, tables_dir, completed_only=False):
    """Mean seconds from test start to submission, optionally for completed attempts only."""
    return dashboard.avg_time_to_submit(_f2(_t(spark, tables_dir)), completed_only)


def avg_time_to_submit_completed(spark, tables_dir):
    """Mean seconds from test start to submission over completed attempts only."""
    return avg_time_to_submit(spark, tables_dir, completed_only=True)


def student_performance(spark, tables_dir):
    """Per student: attempts, mean score and performance quartile."""
    return dashboard.student_performance(_f2(_t(spark, tables_dir)))


def score_improvement(spark, tables_dir):
    """Each attempt with the student's previous test and the change in score."""
    return dashboard.score_improvement(_f2(_t(spark, tables_dir)))


def attempts_per_test(spark, tables_dir):
    """Attempts per test with its title."""
    t = _t(spark, tables_dir)
    return dashboard.attempts_per_test(_f2(t), t.tests)


def most_attempted_test(spark, tables_dir):
    """The test with the most attempts."""
    t = _t(spark, tables_dir)
    return dashboard.most_attempted_test(_f2(t), t.tests)


def test_overview(spark, tables_dir):
    """Per test: title, attempts, starters, completions, completion rate, mean time and score."""
    t = _t(spark, tables_dir)
    f3 = facts.test_funnel_fact(t.tests, t.questions, t.sessions, t.answers, t.submissions)
    return dashboard.test_overview(t.tests, _f2(t), f3, facts.submission_funnel(t.submissions, t.sessions))


def completion_extremes(spark, tables_dir):
    """The tests with the highest and the lowest completion rate."""
    t = _t(spark, tables_dir)
    return dashboard.completion_extremes(facts.submission_funnel(t.submissions, t.sessions))


def dashboard_filtered_attempts(spark, tables_dir, **filters):
    """Attempts passing the dashboard's filters (dates, student, test name, status)."""
    t = _t(spark, tables_dir)
    if ("question_id" in filters or "question_attributes" in filters) and "f1" not in filters:
        filters["f1"] = _f1(t)
    return dashboard.dashboard_filtered_attempts(_f2(t), t.tests, **filters)


def filtered_question_insights(
    spark, tables_dir, date_from=QUESTION_DATES[0], date_to=QUESTION_DATES[1],
    test_name="Placement Exam: General Aptitude", student_id=None, question_id=None, topic=None, difficulty=None,
):
    """Question insights over the interactions that pass the question tab's filters."""
    t = _t(spark, tables_dir)
    f1 = _f1(t)
    bands = calibration.question_difficulty_calibration(f1) if difficulty is not None else None
    return questions.filtered_question_insights(
        f1, t.tests, t.question_topics, date_from, date_to, test_name, student_id, question_id, topic, difficulty, bands
    )


def filtered_session_monitor(
    spark, tables_dir, as_of=DEFAULT_AS_OF, date_from=SESSION_DATES[0], date_to=SESSION_DATES[1],
    test_name=None, session_status="expired",
):
    """Sessions with state and duration that pass the session tab's filters."""
    t = _t(spark, tables_dir)
    monitor = sessions.session_monitor(t.sessions, t.tests, t.submissions, as_of)
    return sessions.filtered_session_monitor(
        monitor, t.sessions, t.answers, date_from, date_to, test_name, session_status
    )


# Analyses for the authors of tests ------------------------------------------

def item_option_analysis(spark, tables_dir):
    """Per question and option: how many chose it, and whether stronger students did."""
    t = _t(spark, tables_dir)
    return assessment.item_option_analysis(_f1(t), t.questions)


def student_topic_mastery(spark, tables_dir):
    """Per student and topic: questions answered and accuracy, beside all students' accuracy."""
    t = _t(spark, tables_dir)
    return assessment.student_topic_mastery(_f1(t), t.question_topics)


def question_response_times(spark, tables_dir):
    """Per question: mean and median time since the student's previous answer."""
    t = _t(spark, tables_dir)
    return assessment.question_response_times(t.answers, t.questions, t.sessions)


def matching_wrong_answers(spark, tables_dir, max_gap=dt.timedelta(seconds=60), min_matches=2):
    """Pairs of students who gave the same wrong answers at nearly the same time."""
    return copying.matching_wrong_answers(_f1(_t(spark, tables_dir)), max_gap, min_matches)


# Approximate metrics and models --------------------------------------------

def approx_students_per_test(spark, tables_dir):
    """Estimated distinct students per test from a HyperLogLog sketch."""
    return approx.approx_students_per_test(_t(spark, tables_dir).sessions)


def approx_question_time_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile of time spent per question."""
    return approx.approx_question_time_quantiles(_f1(_t(spark, tables_dir)))


def approx_score_quartiles(spark, tables_dir):
    """Approximate quartile cut-offs of attempt scores."""
    return approx.approx_score_quartiles(_f2(_t(spark, tables_dir)))


def question_difficulty_calibration(spark, tables_dir):
    """Rasch difficulty of each question estimated from final answers."""
    return calibration.question_difficulty_calibration(_f1(_t(spark, tables_dir)))


def question_difficulty_bands(spark, tables_dir):
    """Per question insights with the calibrated difficulty and its band."""
    return calibration.question_difficulty_bands(_f1(_t(spark, tables_dir)))


def completion_risk_model(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Risk that a sitting ends without completion, learned from early behaviour."""
    t = _t(spark, tables_dir)
    return risk.completion_risk_model(t.sessions, t.answers, t.questions, t.submissions, as_of)


def peak_concurrent_sessions(spark, tables_dir):
    """Per hour, the most sessions open at the same moment."""
    return sessions.peak_concurrent_sessions(_t(spark, tables_dir).sessions)


def dashboard_tile_cube(spark, tables_dir, date_from=SESSION_DATES[0], date_to=SESSION_DATES[1], store_root=None):
    """Store the cube behind the headline tiles, and answer them for a date range from it."""
    t = _t(spark, tables_dir)
    return tiles.stored_tiles(_store(spark, "tile_cube", store_root), _f2(t), t.tests, date_from, date_to)


# Audits --------------------------------------------------------------------

def primary_key_violations(spark, tables_dir):
    """Null or repeated primary keys in every base table and the run log."""
    return audits.primary_key_violations(_t(spark, tables_dir))


def duplicate_emails(spark, tables_dir):
    """Emails held by more than one student or teacher."""
    t = _t(spark, tables_dir)
    return audits.duplicate_emails(t.students, t.teachers)


def orphan_references(spark, tables_dir):
    """Foreign-key values that point at no parent row."""
    return audits.orphan_references(_t(spark, tables_dir))


# Run history ---------------------------------------------------------------

def window_answer_count(spark, tables_dir, start=HOUR_WINDOW[0], end=HOUR_WINDOW[1]):
    """Distinct answers in a time window, used to size a run."""
    return runs.window_answer_count(_t(spark, tables_dir).answers, start, end)


def next_run_window(spark, tables_dir, as_of=DEFAULT_AS_OF, names=(), start=None, end=None):
    """Each pipeline's next load window chosen from its run history."""
    return runs.next_run_window(_t(spark, tables_dir).run_log, as_of, names, start, end)


def current_run_status(spark, tables_dir):
    """Each pipeline's latest run and run counts."""
    return runs.current_run_status(_t(spark, tables_dir).run_log)


def consecutive_failure_alerts(spark, tables_dir, n=2, alert_channel=None):
    """Alert rows for pipelines whose ``n`` newest runs failed, appended to the
    alerts table ``alert_channel``, or to a new one beside the checkpoints."""
    alerts = runs.consecutive_failure_alerts(_t(spark, tables_dir).run_log, n)
    runs.deliver_alerts(alerts, alert_channel or scratch_folder(spark, "alerts"))
    return alerts


def latest_runs_per_job(spark, tables_dir, n=2):
    """The newest runs of every pipeline."""
    return runs.latest_runs_per_job(_t(spark, tables_dir).run_log, n)


def uncovered_run_hours(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Hours of each pipeline's active period no successful run covered."""
    return runs.uncovered_run_hours(_t(spark, tables_dir).run_log, as_of)


def run_metadata_upsert(spark, tables_dir, store_root=None):
    """Apply every logged run, in run order, as a keyed upsert of the
    one-row-per-pipeline metadata table, and return the stored table."""
    store = FactStore(spark, store_root or scratch_folder(spark, "run_metadata"))
    store.upsert_metadata(runs.latest_run_metadata(_t(spark, tables_dir).run_log))
    return store.read("run_metadata")


# Stored facts: loads, refreshes, backfills and streams ---------------------

def _store(spark, label, store_root):
    return FactStore(spark, store_root or scratch_folder(spark, label))


def load_interaction_fact_window(spark, tables_dir, start=HOUR_WINDOW[0], end=HOUR_WINDOW[1], store_root=None):
    """The hourly interaction job for one window: build, append, log the run."""
    store = _store(spark, "interaction_window", store_root)
    return incremental.load_interaction_fact_window(store, _t(spark, tables_dir), start, end)


def load_summary_fact_window(spark, tables_dir, start=DAY_WINDOW[0], end=DAY_WINDOW[1], store_root=None):
    """The hourly summary job for one window: build, append, log the run."""
    store = _store(spark, "summary_window", store_root)
    return incremental.load_summary_fact_window(store, _t(spark, tables_dir), start, end)


def load_funnel_fact_window(spark, tables_dir, start=FUNNEL_WINDOW[0], end=FUNNEL_WINDOW[1], store_root=None):
    """The hourly funnel job for tests starting in one window: build, replace, log the run."""
    store = _store(spark, "funnel_window", store_root)
    return incremental.load_funnel_fact_window(store, _t(spark, tables_dir), start, end)


def refresh_interaction_fact(spark, tables_dir, start=HOUR_WINDOW[0], end=HOUR_WINDOW[1], store_root=None):
    """Rebuild the stored interaction rows that one window's answers touch."""
    store = _store(spark, "interaction_refresh", store_root)
    return incremental.refresh_interaction_fact(store, _t(spark, tables_dir), start, end)


def refresh_summary_fact(spark, tables_dir, start=DAY_WINDOW[0], end=DAY_WINDOW[1], store_root=None):
    """Rebuild the stored summary rows that one window's answers and submissions touch."""
    store = _store(spark, "summary_refresh", store_root)
    return incremental.refresh_summary_fact(store, _t(spark, tables_dir), start, end)


def refresh_funnel_fact(spark, tables_dir, start=DAY_WINDOW[0], end=DAY_WINDOW[1], store_root=None):
    """Rebuild the stored funnel rows of the tests active in one window."""
    store = _store(spark, "funnel_refresh", store_root)
    return incremental.refresh_funnel_fact(store, _t(spark, tables_dir), start, end)


def scheduled_fact_refresh(spark, tables_dir, as_of=DEFAULT_AS_OF, store_root=None):
    """Refresh all stored facts up to ``as_of`` from where the store's last
    successful runs ended, and log the runs there."""
    store = _store(spark, "scheduled_refresh", store_root)
    return incremental.scheduled_fact_refresh(store, _t(spark, tables_dir), as_of=as_of)


def recover_missed_runs(spark, tables_dir, as_of=DEFAULT_AS_OF, store_root=None):
    """Replay every hour that a fact pipeline missed into the stored facts, and log the runs."""
    t = _t(spark, tables_dir)
    return incremental.recover_missed_runs(_store(spark, "recovery", store_root), t, t.run_log, as_of)


def fact_backfill_by_hour(spark, tables_dir, start=TERM[0], end=TERM[1], store_root=None):
    """Replay hourly interaction runs over a range in one job and store them by hour."""
    store = _store(spark, "interaction_backfill", store_root)
    incremental.fact_backfill_by_hour(store, _t(spark, tables_dir), start, end)
    return store.read("question_interaction_fact_hourly")


def load_answers_validated(spark, tables_dir, target=None):
    """Raw answers under the declared schema, copies dropped, stored one row per answer."""
    t = _t(spark, tables_dir)
    return _load_answers_validated(spark, t.path("answers"), target or scratch_folder(spark, "answers_validated"))


def load_with_constraints(spark, tables_dir, target=None):
    """Store the base tables under the source database's constraints; returns what was rejected and why."""
    return _load_with_constraints(spark, _t(spark, tables_dir), target or scratch_folder(spark, "constrained"))


def sample_data_extract(spark, tables_dir, start=SAMPLE_WEEK[0], end=SAMPLE_WEEK[1], target=None):
    """Write the tests of a week and all they refer to as CSV files; returns the ids written."""
    path = target or scratch_folder(spark, "sample")
    return extracts.sample_data_extract(_t(spark, tables_dir), start, end, path)


def stream_interaction_fact(spark, tables_dir, store_root=None):
    """Keep the interaction fact current from the answers read as a stream."""
    store = _store(spark, "interaction_stream", store_root)
    t = _t(spark, tables_dir)
    return stream_facts.stream_interaction_fact(
        spark, t.stream_path("answers"), t.questions, store, f"{store.root}/_checkpoint"
    )


def stream_summary_fact(spark, tables_dir, store_root=None):
    """Keep the summary fact current from answers and submissions read as streams."""
    store = _store(spark, "summary_stream", store_root)
    t = _t(spark, tables_dir)
    return stream_facts.stream_summary_fact(
        spark, t.stream_path("answers"), t.stream_path("submissions"), t.questions, t.sessions, store,
        f"{store.root}/_checkpoint",
    )


def stream_funnel_fact(spark, tables_dir, store_root=None):
    """Keep every test's funnel current from sessions, answers and submissions read as streams."""
    store = _store(spark, "funnel_stream", store_root)
    t = _t(spark, tables_dir)
    sources = {table: t.stream_path(table) for table in ("sessions", "answers", "submissions")}
    return funnel.stream_funnel_fact(spark, sources, t.tests, t.questions, store, f"{store.root}/_checkpoint")


def stream_hourly_answer_volume(spark, tables_dir, store_root=None):
    """Hourly answer volume, active students and tests from the answers stream."""
    root = store_root or scratch_folder(spark, "answer_volume")
    return volume.stream_hourly_answer_volume(
        spark, _t(spark, tables_dir).stream_path("answers"), f"{root}/hourly_answer_volume", f"{root}/_checkpoint"
    )


def full_dashboard_refresh(spark, tables_dir, store_root=None):
    """Rebuild the stored facts and write every dashboard dataset from them."""
    return refresh_all.refresh_dashboard(spark, _t(spark, tables_dir), store_root or scratch_folder(spark, "dashboard"))

