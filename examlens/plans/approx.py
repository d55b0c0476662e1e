"""Approximate distinct counts and quantiles for the dashboard.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
summary behind ``percentile_approx``), which aggregate partially per task
and merge fixed-size states, so a hot test or question costs no more than
any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimate; 2% keeps every
# estimate well inside a 10% error band while the sketch stays a few KB.
DISTINCT_RSD = 0.02
# Accuracy of percentile_approx: the rank error is at most n / accuracy, a
# tenth of the 1% rank tolerance the dashboard allows.
QUANTILE_ACCURACY = 1_000


def approx_students_per_test(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct students who started each test (0 when none is known)."""
    return (
        sessions.where(F.col("test_id").isNotNull())
        .groupBy("test_id")
        .agg(F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_students"))
    )


def approx_question_time_quantiles(f1: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of ``time_spent`` per question."""
    q = F.percentile_approx("time_spent", [0.5, 0.9], accuracy)
    per_q = (
        f1.where(F.col("time_spent").isNotNull())
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("values_n"), q.alias("_q"))
    )
    return per_q.select(
        "question_id",
        "values_n",
        F.col("_q")[0].alias("median_time_spent"),
        F.col("_q")[1].alias("p90_time_spent"),
    )


def approx_score_quartiles(f2: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartile cut-offs of attempt scores, for grading bands."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    agg = f2.agg(F.count("score").alias("scores_n"), q.alias("_q"))
    return agg.select(
        "scores_n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
