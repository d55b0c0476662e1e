"""Dashboard datasets built from the summary, funnel and submission facts.

An "attempt" is one test-summary row: one student's activity on one test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import micros_between, safe_percent
from examlens.operators import min_rank, top_k
from examlens.plans.facts import mean_seconds
from examlens.session import checkpoint_root


def avg_time_to_submit(f2: DataFrame, completed_only: bool = False) -> DataFrame:
    """Mean seconds from test start to submission over attempts with both times."""
    rows = f2.where(F.col("test_start_time").isNotNull() & F.col("test_submit_time").isNotNull())
    if completed_only:
        rows = rows.where(F.col("completion_status") == "completed")
    span = micros_between("test_start_time", "test_submit_time")
    return rows.agg(
        F.count(F.lit(1)).alias("attempts"),
        mean_seconds(F.sum(span), F.count(span)).alias("avg_seconds"),
    )


def overall_kpis(sessions: DataFrame, submissions: DataFrame, f2: DataFrame) -> DataFrame:
    """The headline tiles in one row.

    Sessions, submissions and attempts are stacked into one narrow frame and
    reduced by a single global aggregate (partial per task, then one merge),
    so no join is needed to put the tiles side by side.
    """
    null_long = F.lit(None).cast("long")
    null_str = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    stacked = (
        sessions.select(F.lit(0).alias("_src"), F.col("session_id").alias("_sid"), null_str.alias("_status"),
                        null_double.alias("_score"), null_long.alias("_span"))
        .unionByName(
            submissions.select(F.lit(1).alias("_src"), null_long.alias("_sid"),
                               F.col("completion_status").alias("_status"), null_double.alias("_score"),
                               null_long.alias("_span"))
        )
        .unionByName(
            f2.select(F.lit(2).alias("_src"), null_long.alias("_sid"), null_str.alias("_status"),
                      F.col("score").alias("_score"),
                      micros_between("test_start_time", "test_submit_time").alias("_span"))
        )
    )
    tiles = stacked.agg(
        F.count_distinct("_sid").alias("tests_started"),
        F.count_if(F.col("_status") == "completed").alias("tests_completed"),
        F.count_if(F.col("_status") != "completed").alias("tests_not_completed"),
        F.count_if(F.col("_src") == 1).alias("_subs"),
        F.avg("_score").alias("avg_score"),
        mean_seconds(F.sum("_span"), F.count("_span")).alias("avg_time_to_submit"),
    )
    return tiles.select(
        "tests_started",
        "tests_completed",
        "tests_not_completed",
        safe_percent("tests_completed", "_subs").alias("completion_rate"),
        "avg_score",
        "avg_time_to_submit",
    )


def student_performance(f2: DataFrame) -> DataFrame:
    """Per student: attempts, mean score and performance quartile (1 lowest).

    The quartile comes from the student's rank among all students with a
    score, ties sharing the lowest rank, so tied students share a quartile.
    Means are ranked to nine decimals, as the last digits depend on the order
    in which they were summed. The rank is computed without a global
    single-partition window.
    """
    per_student = (
        f2.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("attempts"), F.avg("score").alias("avg_score"))
    )
    checkpoint_root(f2.sparkSession)
    per_student = per_student.withColumn("_mean", F.round("avg_score", 9)).checkpoint()
    ranked = min_rank(per_student, "_mean", "_rank", total_col="_n")
    return ranked.select(
        "student_id",
        "attempts",
        "avg_score",
        (F.lit(1) + F.floor(F.lit(4) * (F.col("_rank") - 1) / F.col("_n"))).cast("int").alias("quartile"),
    )


def score_improvement(f2: DataFrame) -> DataFrame:
    """Each attempt with the student's previous attempt's test and score.

    Attempts are ordered per student by (start time, test id), nulls first.
    The window is partitioned by student, whose attempts are bounded by the
    number of tests.
    """
    order = Window.partitionBy("student_id").orderBy(
        F.asc_nulls_first("test_start_time"), F.asc_nulls_first("test_id")
    )
    rows = f2.where(F.col("student_id").isNotNull()).select("student_id", "test_id", "test_start_time", "score")
    with_prev = rows.select(
        "*",
        F.lag("test_id").over(order).alias("previous_test_id"),
        F.lag("score").over(order).alias("previous_score"),
    )
    return with_prev.withColumn("score_change", F.col("score") - F.col("previous_score"))


def attempts_per_test(f2: DataFrame, tests: DataFrame) -> DataFrame:
    """Attempts per test with the test's title as stored."""
    per_test = f2.where(F.col("test_id").isNotNull()).groupBy("test_id").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    return per_test.join(tests.select("test_id", "title"), "test_id", "left").select(
        "test_id", "title", "attempts"
    )


def most_attempted_test(f2: DataFrame, tests: DataFrame) -> DataFrame:
    """The test with the most attempts; the smallest id wins a tie."""
    return top_k(attempts_per_test(f2, tests), [F.desc("attempts"), F.asc("test_id")], 1).drop("rank_no")


def test_overview(
    tests: DataFrame, f2: DataFrame, f3: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Per test: title, attempts, starters, completions, completion rate,
    mean total time and mean score."""
    attempts = f2.where(F.col("test_id").isNotNull()).groupBy("test_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("total_time_spent").alias("avg_total_time_spent"),
        F.avg("score").alias("avg_score"),
    )
    joined = (
        tests.select("test_id", "title")
        .join(attempts, "test_id", "left")
        .join(f3.select("test_id", "students_started", "students_completed"), "test_id", "left")
        .join(funnel.select("test_id", "completion_rate"), "test_id", "left")
    )
    return joined.select(
        "test_id",
        "title",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "students_started",
        "students_completed",
        "completion_rate",
        "avg_total_time_spent",
        "avg_score",
    )


def completion_extremes(funnel: DataFrame) -> DataFrame:
    """Tests at the highest and the lowest completion rate, ties included.

    The extremes are one global row (max and min) joined back to the
    per-test rows on the rate itself; nothing is ranked in one partition.
    """
    rates = funnel.select("test_id", "completion_rate")
    bounds = rates.agg(F.max("completion_rate").alias("_hi"), F.min("completion_rate").alias("_lo"))
    highest = rates.join(bounds.select("_hi"), rates["completion_rate"] == F.col("_hi")).select(
        F.lit("highest").alias("extreme"), "test_id", "completion_rate"
    )
    lowest = rates.join(bounds.select("_lo"), rates["completion_rate"] == F.col("_lo")).select(
        F.lit("lowest").alias("extreme"), "test_id", "completion_rate"
    )
    return highest.unionByName(lowest)


def dashboard_filtered_attempts(
    f2: DataFrame,
    tests: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    student_id: int | None = None,
    test_name: str | None = None,
    completion_status: str | None = None,
    question_id: int | None = None,
    f1: DataFrame | None = None,
    question_attributes: DataFrame | None = None,
) -> DataFrame:
    """Attempts that pass every given dashboard filter, joined by AND.

    Dates are inclusive calendar dates on ``test_start_time``; names and
    statuses match exactly. A null in a filtered column fails that filter.

    Question-level filters need the interaction fact ``f1``: ``question_id``
    keeps attempts that answered that question, and ``question_attributes``
    (rows of ``question_id`` already filtered on attributes such as a
    calibrated difficulty band) keeps attempts that answered any of those
    questions. Both are semi joins, so an attempt is never repeated.
    """
    rows = f2.join(tests.select("test_id", "title"), "test_id", "left")
    if question_id is not None or question_attributes is not None:
        if f1 is None:
            raise ValueError("question filters need the interaction fact f1")
        touched = f1.select("student_id", "test_id", "question_id")
        if question_id is not None:
            touched = touched.where(F.col("question_id") == F.lit(question_id).cast("long"))
        if question_attributes is not None:
            touched = touched.join(question_attributes.select("question_id").distinct(), "question_id", "left_semi")
        rows = rows.join(touched.select("student_id", "test_id").distinct(), ["student_id", "test_id"], "left_semi")
    if date_from is not None:
        rows = rows.where(F.to_date("test_start_time") >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        rows = rows.where(F.to_date("test_start_time") <= F.lit(str(date_to)).cast("date"))
    if student_id is not None:
        rows = rows.where(F.col("student_id") == F.lit(student_id).cast("long"))
    if test_name is not None:
        rows = rows.where(F.col("title") == F.lit(test_name))
    if completion_status is not None:
        rows = rows.where(F.col("completion_status") == F.lit(completion_status))
    return rows.select(
        "student_id",
        "test_id",
        "title",
        "test_start_time",
        "test_submit_time",
        "completion_status",
        "total_sessions",
        "questions_answered",
        "total_time_spent",
        "score",
    )
