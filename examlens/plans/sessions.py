"""Headline counts and session-level metrics over sessions, submissions and answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import epoch, floor_hour, micros_between, ntz
from examlens.operators import distinct_rows, top_k
from examlens.plans.facts import mean_seconds, submission_funnel

# The end of the extract's term: the default "now" for expiry-based metrics.
DEFAULT_AS_OF = dt.datetime(2026, 12, 21)

PAIR = ["student_id", "test_id"]


def tests_started(sessions: DataFrame) -> DataFrame:
    """Test sittings started: distinct sessions, not distinct tests."""
    return sessions.agg(F.count_distinct("session_id").alias("tests_started"))


def tests_completed(submissions: DataFrame) -> DataFrame:
    """Submissions whose status is exactly ``completed``; repeats each count."""
    return submissions.agg(F.count_if(F.col("completion_status") == "completed").alias("tests_completed"))


def tests_not_completed(submissions: DataFrame) -> DataFrame:
    """Submissions with any other non-null status (``Completed`` included)."""
    return submissions.agg(
        F.count_if(F.col("completion_status") != "completed").alias("tests_not_completed")
    )


def outcome_counts(submissions: DataFrame) -> DataFrame:
    """Per (student, test) pair: submissions with a null and a non-null status.

    One row per pair, so joining it to sessions never multiplies rows.
    """
    return (
        submissions.where("student_id IS NOT NULL AND test_id IS NOT NULL")
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("_subs"),
            F.count_if(F.col("completion_status").isNull()).alias("_null_status"),
        )
        .withColumn("_has_outcome", F.col("_subs") > F.col("_null_status"))
    )


def sessions_without_outcome(sessions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Sessions paired with each submission of the same student and test whose
    status is null, plus sessions with no submission at all (submission null).

    This is the left join the dashboard's reason-for-incompletion query uses,
    not an anti join: a session appears once per null-status submission.
    """
    s = sessions.select("session_id", "student_id", "test_id", "expiry_time")
    subs = submissions.select("submission_id", "student_id", "test_id", "completion_status")
    cond = (s["student_id"] == subs["student_id"]) & (s["test_id"] == subs["test_id"])
    joined = s.join(subs, cond, "left").where(subs["completion_status"].isNull())
    return joined.select(
        s["session_id"], subs["submission_id"], s["student_id"], s["test_id"], s["expiry_time"]
    )


def expired_sessions_by_test(sessions: DataFrame, submissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per test: sessions past expiry whose student has no recorded outcome.

    Counts the same pairs as :func:`sessions_without_outcome` restricted to
    expired sessions, but without materialising them: each session
    contributes one row if its pair has no submission, else its pair's
    number of null-status submissions.
    """
    expired = sessions.where(F.col("expiry_time") < ntz(as_of)).select("session_id", *PAIR)
    weighted = expired.join(outcome_counts(submissions), PAIR, "left").select(
        "test_id",
        F.when(F.col("_subs").isNull(), F.lit(1)).otherwise(F.col("_null_status")).alias("_pairs"),
    )
    return (
        weighted.groupBy("test_id")
        .agg(F.sum("_pairs").cast("long").alias("expired_sessions"))
        .where(F.col("expired_sessions") > 0)
    )


def funnel_view(submissions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per test: submissions, completed and incomplete ones and completion rate."""
    return submission_funnel(submissions, sessions).drop("avg_submit_time")


def session_monitor(
    sessions: DataFrame, tests: DataFrame, submissions: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per session: test title, start, expiry, state at ``as_of`` and abandonment.

    A session is ``expired`` when its expiry is strictly before ``as_of`` and
    ``active`` otherwise (the stored status is stale and ignored). An expired
    session is abandoned when its student has no submission with a recorded
    status for the test.
    """
    titles = tests.select("test_id", "title")
    outcome = outcome_counts(submissions).select(*PAIR, "_has_outcome")
    expired = F.coalesce(F.col("expiry_time") < ntz(as_of), F.lit(False))
    joined = sessions.join(titles, "test_id", "left").join(outcome, PAIR, "left")
    return joined.select(
        "session_id",
        "student_id",
        "test_id",
        "title",
        "start_time",
        "expiry_time",
        F.when(expired, F.lit("expired")).otherwise(F.lit("active")).alias("state"),
        (expired & ~F.coalesce(F.col("_has_outcome"), F.lit(False))).alias("abandoned"),
    )


def session_state_counts(monitor: DataFrame, by_test: bool = False) -> DataFrame:
    """Active, expired and abandoned session counts, per test or in one row
    (of zeros for an empty table)."""
    counts = [
        F.count_if(F.col("state") == "active").alias("active_sessions"),
        F.count_if(F.col("state") == "expired").alias("expired_sessions"),
        F.count_if(F.col("abandoned")).alias("abandoned_sessions"),
    ]
    if by_test:
        return monitor.groupBy("test_id").agg(*counts)
    return monitor.agg(*counts).select(F.lit(None).cast("long").alias("test_id"), "*")


def session_micros(sessions: DataFrame, answers: DataFrame) -> DataFrame:
    """Sessions with a start and a timed answer, and the microseconds from the
    start to the last such answer, late ones included (``duration``)."""
    last_answer = (
        answers.where("session_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("session_id")
        .agg(F.max("timestamp").alias("_last"))
    )
    measured = sessions.where(F.col("start_time").isNotNull()).join(last_answer, "session_id")
    return measured.select("session_id", micros_between("start_time", "_last").alias("duration"))


def avg_session_duration(sessions: DataFrame, answers: DataFrame) -> DataFrame:
    """Mean seconds from a session's start to its last answer (late ones too)."""
    return session_micros(sessions, answers).agg(
        F.count(F.lit(1)).alias("sessions"),
        mean_seconds(F.sum("duration"), F.count("duration")).alias("avg_duration_seconds"),
    )


def filtered_session_monitor(
    monitor: DataFrame,
    sessions: DataFrame,
    answers: DataFrame,
    date_from=None,
    date_to=None,
    test_name: str | None = None,
    session_status: str | None = None,
) -> DataFrame:
    """Rows of the session monitor that pass every given filter, with the
    session's duration in seconds (null where it has no start or timed answer).

    Dates are inclusive and apply to ``start_time``; ``session_status`` is the
    computed state. A null value fails its filter.
    """
    if date_from is not None:
        monitor = monitor.where(F.to_date("start_time") >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        monitor = monitor.where(F.to_date("start_time") <= F.lit(str(date_to)).cast("date"))
    if test_name is not None:
        monitor = monitor.where(F.col("title") == F.lit(test_name))
    if session_status is not None:
        monitor = monitor.where(F.col("state") == F.lit(session_status))
    seconds = session_micros(sessions, answers).select(
        "session_id", (F.col("duration") / F.lit(1_000_000.0)).alias("duration_seconds")
    )
    return monitor.join(seconds, "session_id", "left")


def answers_after_session_expiry(answers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per test: answers stamped at or after their session's expiry.

    Sizes the offline syncs that arrive after a session closed, which an
    hourly window on answer time would otherwise pick up late or miss.
    """
    expiry = sessions.where(F.col("expiry_time").isNotNull()).select("session_id", "expiry_time")
    late = (
        distinct_rows(answers, "answer_id")
        .join(expiry, "session_id")
        .where(F.col("timestamp") >= F.col("expiry_time"))
    )
    return late.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("late_answers"),
        F.count_distinct("session_id").alias("sessions_affected"),
        (F.max(micros_between("expiry_time", "timestamp")).cast("double") / F.lit(1_000_000.0)).alias(
            "max_delay_seconds"
        ),
    )


def peak_submission_hour(submissions: DataFrame) -> DataFrame:
    """The hour of day with the most submissions; the earliest hour wins ties."""
    per_hour = (
        submissions.where(F.col("submit_time").isNotNull())
        .groupBy(F.hour("submit_time").cast("int").alias("submit_hour"))
        .agg(F.count(F.lit(1)).alias("submissions"))
    )
    return top_k(per_hour, [F.desc("submissions"), F.asc("submit_hour")], 1).drop("rank_no")


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per clock hour in which a session starts: how many do, the most sessions
    open at one moment, and the first moment at which that many are.

    A session is open from its start to its expiry, both included, whatever its
    stored status; one without a valid span is left out. Openings and closings
    are first summed per moment and minute. Only the minutes' sums, whose number
    depends on the length of the history and not on its sessions, are added up in
    one sequence; within a minute the moments are added up apart from the others.
    """
    valid = sessions.where("start_time <= expiry_time").select("start_time", "expiry_time")
    hours = valid.groupBy(floor_hour("start_time").alias("hour_start")).agg(F.count("*").alias("sessions_started"))
    closed = F.timestamp_add("MICROSECOND", F.lit(1), F.col("expiry_time"))
    steps = (
        valid.select(F.col("start_time").alias("moment"), F.lit(1).alias("step"))
        .unionByName(valid.select(closed.alias("moment"), F.lit(-1).alias("step")))
        .unionByName(hours.select(F.col("hour_start").alias("moment"), F.lit(0).alias("step")))
    )
    moments = steps.groupBy("moment").agg(F.sum("step").alias("step")).withColumn("minute", F.date_trunc("minute", "moment"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.sum("step").alias("net"))
    minutes = minutes.select("minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("minute").orderBy("moment")
    opened = moments.withColumn("open", F.sum("step").over(within)).join(minutes, "minute")
    opened = opened.select("moment", (F.col("open") + F.col("before")).alias("open"))
    order = F.struct("open", -micros_between(epoch(), "moment"))
    peaks = opened.groupBy(floor_hour("moment").alias("hour_start")).agg(
        F.max("open").alias("peak_sessions"), F.max_by("moment", order).alias("peak_time")
    )
    return hours.join(peaks, "hour_start").select("hour_start", "sessions_started", "peak_sessions", "peak_time")
