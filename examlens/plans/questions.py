"""Question-level metrics over the question-interaction fact.

Every function takes the interaction fact (see
:func:`examlens.plans.facts.question_interaction_fact`) and aggregates it per
``question_id``. The fact has one row per (student, test, question), so a
question's row count is the number of students who answered it under a test.
Per-question aggregation is partial: a popular question is combined map-side
before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions import micros_between, safe_percent
from examlens.operators import top_k
from examlens.plans.facts import mean_seconds


def _span_micros() -> F.Column:
    return micros_between("first_answer_time", "last_answer_time")


def avg_question_timeline(f1: DataFrame) -> DataFrame:
    """Mean seconds between first and last attempt per question.

    Durations are summed as whole microseconds and divided once, so the mean
    does not depend on row order or partitioning.
    """
    span = _span_micros()
    return f1.groupBy("question_id").agg(
        mean_seconds(F.sum(span), F.count(span)).alias("avg_time_spent_seconds")
    )


def _per_question(f1: DataFrame) -> DataFrame:
    span = _span_micros()
    return f1.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("is_correct")).alias("correct_attempts"),
        F.count_if(~F.coalesce(F.col("is_correct"), F.lit(False))).alias("incorrect_attempts"),
        F.count_if(F.col("revisited")).alias("revisits"),
        mean_seconds(F.sum(span), F.count(span)).alias("avg_time_spent"),
    )


def slowest_questions(f1: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions with the largest mean time between first and last attempt.

    A question with no measurable time (null mean) ranks first, as a
    descending sort with nulls first puts it; ties go to the smaller id.
    """
    per_q = _per_question(f1).select("question_id", "avg_time_spent")
    return top_k(per_q, [F.desc_nulls_first("avg_time_spent"), F.asc("question_id")], k)


def most_correct_questions(f1: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions with the highest share of correct final answers."""
    per_q = _per_question(f1).select(
        "question_id",
        "total_attempts",
        "correct_attempts",
        safe_percent("correct_attempts", "total_attempts").alias("accuracy_percent"),
    )
    return top_k(per_q, [F.desc_nulls_first("accuracy_percent"), F.asc("question_id")], k)


def most_incorrect_questions(f1: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions with the highest share of final answers not correct
    (wrong, cleared or unkeyed)."""
    per_q = _per_question(f1).select(
        "question_id",
        "total_attempts",
        "incorrect_attempts",
        safe_percent("incorrect_attempts", "total_attempts").alias("incorrect_percent"),
    )
    return top_k(per_q, [F.desc_nulls_first("incorrect_percent"), F.asc("question_id")], k)


def most_revisited_questions(f1: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions with the highest share of students who revisited them."""
    per_q = _per_question(f1).select(
        "question_id",
        "total_attempts",
        "revisits",
        safe_percent("revisits", "total_attempts").alias("revisit_rate_percent"),
    )
    return top_k(per_q, [F.desc_nulls_first("revisit_rate_percent"), F.asc("question_id")], k)


def top_revisit_counts(f1: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions revisited by the most students, by count."""
    per_q = _per_question(f1).select("question_id", "revisits")
    return top_k(per_q, [F.desc_nulls_first("revisits"), F.asc("question_id")], k)


def question_insights(f1: DataFrame) -> DataFrame:
    """Per question: attempts, correct answers, accuracy, revisits and mean time."""
    return _per_question(f1).select(
        "question_id",
        F.col("total_attempts").alias("attempts"),
        F.col("correct_attempts").alias("correct_answers"),
        safe_percent("correct_attempts", "total_attempts").alias("accuracy_percent"),
        F.col("revisits").alias("revisit_count"),
        "avg_time_spent",
    )


def question_topics(tags: DataFrame) -> DataFrame:
    """Each question's topics once, in lower case and without outer spaces;
    null and blank topics are left out."""
    topic = F.lower(F.trim("topic"))
    return tags.select("question_id", topic.alias("topic")).where("question_id IS NOT NULL AND topic != ''").distinct()


def filtered_question_insights(
    f1: DataFrame,
    tests: DataFrame,
    tags: DataFrame,
    date_from=None,
    date_to=None,
    test_name: str | None = None,
    student_id: int | None = None,
    question_id: int | None = None,
    topic: str | None = None,
    difficulty: str | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Question insights over the interactions that pass every given filter.

    Dates are inclusive and apply to the last answer. ``test_name`` matches
    titles exactly, ``topic`` whatever its case and outer spaces, and
    ``difficulty`` the ``difficulty_band`` in ``bands``. A null value fails
    its filter. All lookups are semi joins, so no interaction counts twice.
    """
    if date_from is not None:
        f1 = f1.where(F.to_date("last_answer_time") >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        f1 = f1.where(F.to_date("last_answer_time") <= F.lit(str(date_to)).cast("date"))
    if student_id is not None:
        f1 = f1.where(F.col("student_id") == F.lit(student_id).cast("long"))
    if question_id is not None:
        f1 = f1.where(F.col("question_id") == F.lit(question_id).cast("long"))
    if test_name is not None:
        f1 = f1.join(tests.where(F.col("title") == F.lit(test_name)).select("test_id"), "test_id", "left_semi")
    if topic is not None:
        named = question_topics(tags).where(F.col("topic") == F.lower(F.trim(F.lit(topic))))
        f1 = f1.join(named, "question_id", "left_semi")
    if difficulty is not None:
        if bands is None:
            raise ValueError("the difficulty filter needs the questions' difficulty bands")
        f1 = f1.join(bands.where(F.col("difficulty_band") == F.lit(difficulty)), "question_id", "left_semi")
    return question_insights(f1)


def avg_question_accuracy(f1: DataFrame) -> DataFrame:
    """The unweighted mean of per-question accuracy (percent, unrounded)."""
    per_q = _per_question(f1).select(
        (F.lit(100.0) * F.col("correct_attempts") / F.col("total_attempts")).alias("accuracy")
    )
    return per_q.agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg("accuracy").alias("avg_accuracy_percent"),
    )


def session_level_stats(f1: DataFrame) -> DataFrame:
    """Per student and test: total time on questions, questions touched and
    correct final answers."""
    micros = _span_micros()
    return f1.groupBy("student_id", "test_id").agg(
        F.when(F.count(micros) > 0, F.sum(micros).cast("double") / F.lit(1_000_000.0)).alias(
            "total_time_spent"
        ),
        F.count("question_id").alias("questions_touched"),
        F.count_if(F.col("is_correct")).alias("total_correct"),
    )


def accuracy_over_time(f1: DataFrame, by_student: bool = False) -> DataFrame:
    """Share of final answers correct per calendar day of the last answer,
    overall or per student."""
    student = F.col("student_id") if by_student else F.lit(None).cast("long")
    per_day = f1.groupBy(
        F.to_date("last_answer_time").alias("answer_date"), student.alias("student_id")
    ).agg(
        F.count(F.lit(1)).alias("final_answers"),
        F.count_if(F.col("is_correct")).alias("correct_answers"),
    )
    return per_day.select(
        "answer_date",
        "student_id",
        "final_answers",
        "correct_answers",
        safe_percent("correct_answers", "final_answers").alias("accuracy_percent"),
    )
