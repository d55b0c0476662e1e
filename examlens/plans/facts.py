"""The fact builders: grading, question interactions, test summaries and funnels.

Each builder is a pure function from base-table DataFrames to a DataFrame, so
Catalyst sees the whole plan: window bounds reach the Parquet scan, unused
columns are pruned, and every aggregation is partial (combined map-side)
before its shuffle. Joins are plain equi-joins; Spark's size statistics and
adaptive execution decide which side, if any, is small enough to broadcast,
and fall back to a sort-merge join with skew splitting beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import elapsed_seconds, elapsed_whole_seconds, micros_between, safe_percent
from examlens.operators import dealt_by, distinct_rows, last_value, time_window
from examlens.schemas import QUESTION_INTERACTION_FACT, TEST_FUNNEL_FACT, TEST_SUMMARY_FACT

ANSWER_COLUMNS = [
    "answer_id",
    "student_id",
    "test_id",
    "question_id",
    "session_id",
    "submitted_option",
    "timestamp",
]
INTERACTION_KEY = ["student_id", "test_id", "question_id"]
SUMMARY_KEY = ["student_id", "test_id"]


def graded_answers(answers: DataFrame, questions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct answer with its question's answer key and correctness.

    Copies of an answer (same ``answer_id``) count once. The answer pairs with
    its question on ``question_id`` alone, whatever its own ``test_id``; an
    answer with a null or unknown question is dropped. ``is_correct`` is exact
    string equality and null when either side is null.

    ``columns`` limits the answer columns carried (``answer_id`` and
    ``question_id`` are always kept), so callers that do not need a column
    never read it from the scan.
    """
    columns = columns or ANSWER_COLUMNS
    keep = [c for c in ANSWER_COLUMNS if c in set(columns) | {"answer_id", "question_id"}]
    key = questions.select("question_id", "correct_option")
    # Copies of an answer have one question, and so do all attempts at it: dealt out
    # by question once, the answers need no other shuffle up to a row per question.
    # Answers marked unique have no copies to remove, and aren't dealt out.
    rows = answers.select(*keep).where(F.col("question_id").isNotNull())
    if distinct_rows(rows, "answer_id") is not rows:
        rows = distinct_rows(dealt_by(rows, "question_id"), "answer_id")
    graded = rows.join(key, "question_id")
    return graded.select(
        *keep,
        "correct_option",
        (F.col("submitted_option") == F.col("correct_option")).alias("is_correct"),
    )


def question_interaction_fact(
    answers: DataFrame,
    questions: DataFrame,
    start=None,
    end=None,
    whole_seconds: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """How each student handled each question, one row per (student, test, question).

    Attempts are ordered by (timestamp, answer_id) with null timestamps
    first; the final option and its correctness come from the last attempt,
    even when that attempt cleared the answer. ``time_spent`` is the span from
    first to last attempt in seconds with microsecond fractions.

    ``start``/``end`` restrict the answers to ``[start, end)``, as one hourly
    run sees them. ``whole_seconds`` truncates both ends to the second before
    subtracting. ``lenient`` drops null keys, takes the last non-null option
    and counts an unanswered or unkeyed question as wrong.
    """
    graded = graded_answers(
        time_window(answers, "timestamp", start, end),
        questions,
        ["student_id", "test_id", "submitted_option", "timestamp"],
    )
    if lenient:
        graded = graded.where(" AND ".join(f"{k} IS NOT NULL" for k in INTERACTION_KEY))
    per_key = graded.groupBy(*INTERACTION_KEY).agg(
        F.min("timestamp").alias("first_answer_time"),
        F.max("timestamp").alias("last_answer_time"),
        F.count(F.lit(1)).alias("answer_count"),
        last_value("submitted_option", "timestamp", "answer_id", skip_nulls=lenient).alias(
            "final_answer_option"
        ),
        F.max("correct_option").alias("_key"),
    )
    is_correct = F.col("final_answer_option") == F.col("_key")
    if lenient:
        is_correct = F.coalesce(is_correct, F.lit(False))
    span = elapsed_whole_seconds if whole_seconds else elapsed_seconds
    return per_key.select(
        *INTERACTION_KEY,
        "first_answer_time",
        "last_answer_time",
        "answer_count",
        "final_answer_option",
        is_correct.alias("is_correct"),
        (F.col("answer_count") > 1).alias("revisited"),
        span("first_answer_time", "last_answer_time").alias("time_spent"),
    ).select([F.col(f.name).cast(f.dataType) for f in QUESTION_INTERACTION_FACT.fields])


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """The latest submission of each (student, test) pair.

    Latest means greatest (submit_time, submission_id), a null time being the
    oldest. Pairs with a null key are left out, as they match nothing.
    """
    order = F.struct("submit_time", "submission_id")
    return (
        submissions.where(F.col("student_id").isNotNull() & F.col("test_id").isNotNull())
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.max_by(F.struct("submit_time", "completion_status"), order).alias("_latest"),
        )
        .select(
            *SUMMARY_KEY,
            F.col("_latest.submit_time").alias("test_submit_time"),
            F.col("_latest.completion_status").alias("completion_status"),
        )
    )


def test_summary_fact(
    answers: DataFrame,
    questions: DataFrame,
    sessions: DataFrame,
    submissions: DataFrame,
    start=None,
    end=None,
    null_is_wrong: bool = False,
) -> DataFrame:
    """Each student's activity and score on each test, one row per (student, test).

    An answer counts only when its question and its session exist. The score
    is the mean correctness over attempts; attempts with a null option or
    answer key are left out unless ``null_is_wrong`` scores them 0. The
    submission columns come from the pair's latest submission over all time.
    """
    graded = graded_answers(time_window(answers, "timestamp", start, end), questions)
    session_start = sessions.select("session_id", F.col("start_time").alias("_session_start"))
    correct = F.when(F.col("is_correct"), F.lit(1)).otherwise(F.lit(0))
    if not null_is_wrong:
        correct = F.when(F.col("is_correct").isNotNull(), correct)
    kept = graded.join(session_start, "session_id").select(
        *SUMMARY_KEY, "session_id", "question_id", "timestamp", "_session_start", correct.alias("_right")
    )

    def first_of(column: str) -> F.Column:
        return F.row_number().over(Window.partitionBy(*SUMMARY_KEY, column).orderBy(column)) == 1

    # Counting distinct values of two columns would shuffle each answer three times.
    # Dealt out by pair once, the first answer of each session and question is counted.
    marked = dealt_by(kept, *SUMMARY_KEY).select(
        "*", first_of("session_id").alias("_new_session"), first_of("question_id").alias("_new_question")
    )
    per_pair = marked.groupBy(*SUMMARY_KEY).agg(
        F.min("_session_start").alias("test_start_time"),
        F.count_if("_new_session").alias("total_sessions"),
        F.count_if("_new_question").alias("total_questions"),
        F.count(F.lit(1)).alias("questions_answered"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.sum("_right").alias("_correct"),
        F.count("_right").alias("_scored"),
    )
    total_time = elapsed_seconds("_first", "_last")
    summary = per_pair.join(latest_submissions(submissions), SUMMARY_KEY, "left")
    return summary.select(
        *SUMMARY_KEY,
        "test_start_time",
        "test_submit_time",
        "completion_status",
        "total_sessions",
        "total_questions",
        "questions_answered",
        (F.col("questions_answered") - F.col("total_questions")).alias("questions_revisited"),
        (total_time / F.col("questions_answered")).alias("avg_time_per_question"),
        total_time.alias("total_time_spent"),
        F.when(F.col("_scored") > 0, F.col("_correct") / F.col("_scored")).alias("score"),
    ).select([F.col(f.name).cast(f.dataType) for f in TEST_SUMMARY_FACT.fields])


def question_counts(questions: DataFrame) -> DataFrame:
    """Questions per test (``questions_created``), for tests with at least one."""
    return (
        questions.where(F.col("test_id").isNotNull())
        .groupBy("test_id")
        .agg(F.count(F.lit(1)).alias("questions_created"))
    )


def students_answered_all(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Students who answered every question of a test at least once.

    Relational division by counting: the distinct question ids a student
    answered under a test equal the test's question count (above 0). The
    distinct (test, student, question) step collapses repeated attempts
    map-side, so a hot test never ships its raw answers to one task; the
    per-test question counts are one row per test.
    """
    answered = (
        answers.select("test_id", "student_id", "question_id")
        .where("test_id IS NOT NULL AND student_id IS NOT NULL AND question_id IS NOT NULL")
        .distinct()
        .groupBy("test_id", "student_id")
        .agg(F.count(F.lit(1)).alias("questions_answered"))
    )
    return (
        answered.join(question_counts(questions), "test_id")
        .where(F.col("questions_answered") == F.col("questions_created"))
        .select("test_id", "student_id", "questions_answered")
    )


def test_funnel_fact(
    tests: DataFrame,
    questions: DataFrame,
    sessions: DataFrame,
    answers: DataFrame,
    submissions: DataFrame,
    start=None,
    end=None,
) -> DataFrame:
    """Student funnel per test: created, started, completed, answered all, dropped.

    ``start``/``end`` select tests by ``start_time``; the counts cover all
    time. Every count is a distinct-student count built from pre-aggregated
    (test, student) pairs, then left-joined to the selected tests with 0 for
    no activity. ``students_enrolled`` is started plus dropped, so a student
    who started and dropped counts twice; there is no enrolment table to do
    better with.
    """
    selected = time_window(tests.select("test_id", "start_time"), "start_time", start, end).select("test_id")
    started = (
        sessions.where("test_id IS NOT NULL AND student_id IS NOT NULL")
        .groupBy("test_id")
        .agg(F.count_distinct("student_id").alias("students_started"))
    )
    outcomes = (
        submissions.where(
            "test_id IS NOT NULL AND student_id IS NOT NULL AND completion_status IS NOT NULL"
        )
        .select("test_id", "student_id", (F.col("completion_status") == "completed").alias("_done"))
        .distinct()
        .groupBy("test_id")
        .agg(
            F.count_if(F.col("_done")).alias("students_completed"),
            F.count_if(~F.col("_done")).alias("students_dropped_midway"),
        )
    )
    answered_all = (
        students_answered_all(answers, questions)
        .groupBy("test_id")
        .agg(F.count(F.lit(1)).alias("students_answered_all"))
    )
    funnel = (
        selected.join(question_counts(questions), "test_id", "left")
        .join(started, "test_id", "left")
        .join(outcomes, "test_id", "left")
        .join(answered_all, "test_id", "left")
        .na.fill(
            0,
            [
                "questions_created",
                "students_started",
                "students_completed",
                "students_dropped_midway",
                "students_answered_all",
            ],
        )
    )
    return funnel.select(
        "test_id",
        "questions_created",
        (F.col("students_started") + F.col("students_dropped_midway")).alias("students_enrolled"),
        "students_started",
        "students_completed",
        "students_answered_all",
        "students_dropped_midway",
    ).select([F.col(f.name).cast(f.dataType) for f in TEST_FUNNEL_FACT.fields])


def test_scorecard(answers, questions, sessions, submissions) -> DataFrame:
    """The per-attempt scorecard: test size, attempted, revisited and correct
    final answers, accuracy, and time from start to submission.

    A (student, test) pair has a row if one of its answers has a session. The
    answers are graded once: one aggregate reduces them to a row per question
    and a row per session of each pair, and a second one counts both.
    """
    starts = sessions.groupBy("session_id").agg(F.min("start_time").alias("_start"))
    starts = starts.withColumnRenamed("session_id", "_session")
    graded = graded_answers(answers, questions)
    attempts = graded.join(starts, graded["session_id"] == starts["_session"], "left")
    parts = attempts.groupingSets(
        [[*SUMMARY_KEY, "question_id"], [*SUMMARY_KEY, "_session"]], *SUMMARY_KEY, "question_id", "_session"
    ).agg(
        F.count(F.lit(1)).alias("_attempts"),
        last_value("submitted_option", "timestamp", "answer_id").alias("_final"),
        F.max("correct_option").alias("_key"),
        F.min("_start").alias("_start"),
    )
    is_question = F.col("question_id").isNotNull()
    per_pair = (
        parts.groupBy(*SUMMARY_KEY)
        .agg(
            F.count("question_id").alias("questions_attempted"),
            F.count_if(is_question & (F.col("_attempts") > 1)).alias("questions_revisited"),
            F.count_if(is_question & (F.col("_final") == F.col("_key"))).alias("correct_answers"),
            F.count("_session").alias("total_sessions"),
            F.min("_start").alias("test_start_time"),
        )
        .where("total_sessions > 0")
    )
    joined = per_pair.join(latest_submissions(submissions), SUMMARY_KEY, "left").join(
        question_counts(questions).withColumnRenamed("questions_created", "_size"), "test_id", "left"
    )
    attempted = F.col("questions_attempted")
    time_spent = elapsed_seconds("test_start_time", "test_submit_time")
    return joined.select(
        "student_id",
        "test_id",
        "test_start_time",
        "test_submit_time",
        "completion_status",
        "total_sessions",
        F.coalesce(F.col("_size"), F.lit(0)).cast("long").alias("total_questions"),
        "questions_attempted",
        "questions_revisited",
        "correct_answers",
        safe_percent(F.col("correct_answers"), attempted).alias("accuracy_percent"),
        time_spent.alias("time_spent"),
        F.try_divide(time_spent, attempted).alias("avg_time_per_question"),
    )


def first_session_starts(sessions: DataFrame) -> DataFrame:
    """The earliest session start of each (student, test) pair."""
    return (
        sessions.where("student_id IS NOT NULL AND test_id IS NOT NULL")
        .groupBy(*SUMMARY_KEY)
        .agg(F.min("start_time").alias("_first_start"))
    )


def submission_funnel(submissions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per test: submissions, completed and incomplete ones, completion rate,
    and mean seconds from the student's first session to the submission.

    Every submission row counts, repeats included; a null status counts only
    in the total. The mean sums whole microseconds and divides once, so it
    does not depend on row order.
    """
    subs = submissions.where(F.col("test_id").isNotNull())
    with_start = subs.join(first_session_starts(sessions), SUMMARY_KEY, "left")
    delay = micros_between("_first_start", "submit_time")
    per_test = with_start.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("total_submissions"),
        F.count_if(F.col("completion_status") == "completed").alias("completed_submissions"),
        F.count_if(F.col("completion_status") != "completed").alias("incomplete_submissions"),
        F.sum(delay).alias("_delay_sum"),
        F.count(delay).alias("_delay_n"),
    )
    return per_test.select(
        "test_id",
        "total_submissions",
        "completed_submissions",
        "incomplete_submissions",
        safe_percent("completed_submissions", "total_submissions").alias("completion_rate"),
        mean_seconds("_delay_sum", "_delay_n").alias("avg_submit_time"),
    )


def mean_seconds(micros_sum, count) -> F.Column:
    """Mean seconds from a sum of whole microseconds and a count; null when 0."""
    s = F.col(micros_sum) if isinstance(micros_sum, str) else micros_sum
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, s.cast("double") / (n.cast("double") * F.lit(1_000_000.0)))
