"""How well questions measure, how students stand by topic, and how long they
really take: analyses for the authors of tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import micros_between, safe_percent
from examlens.operators import dealt_by, distinct_rows, grouped_median
from examlens.plans.facts import SUMMARY_KEY, mean_seconds
from examlens.plans.questions import question_topics


def item_option_analysis(f1: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question and final option: how many students chose it, and whether
    those who did are strong in the rest of the test.

    ``discrimination`` correlates having chosen the option with the share of
    the student's other questions of the test that are correct. A strongly
    positive value on a wrong option hints at a wrong key. The correlation is
    put together from means and variances per option, so interactions are
    shuffled once by attempt and once, pre-aggregated, by question.
    """
    attempt = Window.partitionBy(*SUMMARY_KEY)
    right = F.coalesce(F.col("is_correct"), F.lit(False)).cast("long")
    others = F.count(F.lit(1)).over(attempt) - 1
    rows = f1.where("student_id IS NOT NULL AND test_id IS NOT NULL").select(
        "question_id",
        "final_answer_option",
        F.when(others > 0, (F.sum(right).over(attempt) - right) / others).alias("_rest"),
    )
    options = rows.groupBy("question_id", "final_answer_option").agg(
        F.count(F.lit(1)).alias("chosen"),
        F.count("_rest").alias("_n"),
        F.avg("_rest").alias("_mean"),
        F.var_pop("_rest").alias("_var"),
        F.min("_rest").alias("_min"),
        F.max("_rest").alias("_max"),
    )
    question = Window.partitionBy("question_id")
    n = F.sum("_n").over(question)
    mean = F.sum(F.col("_n") * F.col("_mean")).over(question) / n
    totals = options.select(
        "*",
        F.sum("chosen").over(question).alias("_answers"),
        n.alias("_all"),
        F.when(n > 0, mean).alias("_all_mean"),
        (F.min("_min").over(question) < F.max("_max").over(question)).alias("_varies"),
    )
    apart = F.col("_mean") - F.col("_all_mean")
    variance = F.sum(F.col("_n") * (F.col("_var") + apart * apart)).over(question) / F.col("_all")
    result = totals.withColumn("_variance", F.when(F.col("_all") > 0, variance))
    # The correlation of a yes-or-no value with a number, from group means.
    correlation = apart / F.sqrt("_variance") * F.sqrt(F.col("_n") / (F.col("_all") - F.col("_n")))
    defined = F.col("_varies") & (F.col("_n") > 0) & (F.col("_n") < F.col("_all"))
    return result.join(questions.select("question_id", "correct_option"), "question_id").select(
        "question_id",
        "final_answer_option",
        "chosen",
        safe_percent("chosen", "_answers").alias("chosen_percent"),
        (F.col("final_answer_option") == F.col("correct_option")).alias("is_key"),
        F.when(defined, F.round(correlation, 6)).alias("discrimination"),
    )


def student_topic_mastery(f1: DataFrame, tags: DataFrame) -> DataFrame:
    """Per student and topic: questions answered, how many correctly, and the
    accuracy of all students on the topic beside it.

    A question with several topics counts under each; one without, nowhere.
    """
    tagged = f1.where("student_id IS NOT NULL").join(question_topics(tags), "question_id").select("student_id", "topic", "is_correct")
    # A task that builds interactions meets a student and topic about once: counting
    # there would only fill its memory.
    per_student = (
        dealt_by(tagged, "student_id", "topic")
        .groupBy("student_id", "topic")
        .agg(
            F.count(F.lit(1)).alias("questions_answered"),
            F.count_if(F.col("is_correct")).alias("correct_answers"),
        )
    )
    per_topic = per_student.groupBy("topic").agg(
        safe_percent(F.sum("correct_answers"), F.sum("questions_answered")).alias("topic_accuracy_percent")
    )
    return per_student.join(per_topic, "topic").select(
        "student_id",
        "topic",
        "questions_answered",
        "correct_answers",
        safe_percent("correct_answers", "questions_answered").alias("accuracy_percent"),
        "topic_accuracy_percent",
    )


def question_response_times(answers: DataFrame, questions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per question: how many response times it has, their mean and median.

    A response time runs from the session's previous answer, or from the
    session's start for its first one. It is missing where the start is
    unknown or later than the answer.
    """
    timed = answers.select("answer_id", "question_id", "session_id", "timestamp").where(
        "session_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    # Copies of an answer have one session, so one shuffle serves all steps by session.
    timed = distinct_rows(dealt_by(timed, "session_id"), "answer_id")
    previous = F.lag("timestamp").over(Window.partitionBy("session_id").orderBy("timestamp", "answer_id"))
    starts = sessions.select("session_id", "start_time")
    since = F.coalesce("_previous", F.when(F.col("start_time") <= F.col("timestamp"), F.col("start_time")))
    times = (
        timed.withColumn("_previous", previous)
        .join(starts, "session_id", "left")
        .select("question_id", micros_between(since, "timestamp").alias("_micros"))
        .where("_micros IS NOT NULL")
        .join(questions.select("question_id"), "question_id", "left_semi")
    )
    # Equal times of a question become one row before anything else.
    counted = times.groupBy("question_id", "_micros").agg(F.count(F.lit(1)).alias("_rows"))
    means = counted.groupBy("question_id").agg(
        F.sum("_rows").alias("responses"),
        mean_seconds(F.sum(F.col("_micros") * F.col("_rows")), F.sum("_rows")).alias("avg_seconds"),
    )
    medians = grouped_median(counted, "question_id", "_micros", "_rows", width=1_000_000)
    return means.join(medians, "question_id").select(
        "question_id", "responses", "avg_seconds", (F.col("median") / F.lit(1_000_000.0)).alias("median_seconds")
    )
