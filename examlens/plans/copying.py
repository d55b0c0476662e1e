"""Signs of copying: the same wrong answers at nearly the same time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import micros_between
from examlens.functions.expressions import epoch
from examlens.plans.facts import SUMMARY_KEY
from examlens.session import checkpoint_root


def matching_wrong_answers(
    f1: DataFrame, max_gap: dt.timedelta = dt.timedelta(seconds=60), min_matches: int = 2
) -> DataFrame:
    """Pairs of students with the same wrong final option to at least
    ``min_matches`` questions of a test, each time at most ``max_gap`` apart.

    Time is cut into slots as long as the gap, so two answers can only match
    within a slot or across neighbouring ones. The join is an equality on test,
    question, option and slot: a large exam is spread over its slots, and
    students who answered at other times never meet.
    """
    gap = max_gap // dt.timedelta(microseconds=1)
    at = micros_between(epoch(), "last_answer_time")
    wrong = f1.where("NOT is_correct AND student_id IS NOT NULL AND test_id IS NOT NULL AND last_answer_time IS NOT NULL")
    checkpoint_root(f1.sparkSession)
    rows = wrong.select(
        *SUMMARY_KEY,
        "question_id",
        "final_answer_option",
        at.alias("at"),
        F.floor(F.call_function("div", at, F.lit(max(gap, 1)))).alias("slot"),
        F.count(F.lit(1)).over(Window.partitionBy(*SUMMARY_KEY)).alias("wrong"),
    ).checkpoint()
    same = ["test_id", "question_id", "final_answer_option", "slot"]
    one = rows.withColumn("next", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("slot", F.col("slot") + F.col("next"))
    one = one.select(*same, "next", F.struct("student_id", "wrong").alias("one"), F.col("at").alias("one_at"))
    other = rows.select(*same, F.struct("student_id", "wrong").alias("other"), F.col("at").alias("other_at"))
    # Within a slot each pair would be found twice, across slots once.
    once = F.when(F.col("next") == 0, F.col("one.student_id") < F.col("other.student_id")).otherwise(
        F.col("one.student_id") != F.col("other.student_id")
    )
    matches = one.join(other, same).where(once & (F.abs(F.col("one_at") - F.col("other_at")) <= gap))
    return (
        matches.select("test_id", F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
        .groupBy("test_id", "a", "b")
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(F.col("matches") >= min_matches)
        .select(
            "test_id",
            F.col("a.student_id").alias("student_a"),
            F.col("b.student_id").alias("student_b"),
            "matches",
            F.col("a.wrong").alias("wrong_a"),
            F.col("b.wrong").alias("wrong_b"),
        )
    )
