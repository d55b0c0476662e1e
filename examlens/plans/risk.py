"""Completion-risk model: flag active sittings likely to end without completion.

Features describe a sitting's first half hour (``early_minutes`` after its
session started): how many answers and distinct questions, what share of the
test it covered, how many answers were changed, how accurate the graded
ones were, and how long the gaps between answers were. The label is whether
the student's (student, test) pair has no submission with status
``completed``.

The model is trained on sittings already expired at ``as_of`` (their outcome
is known) with Spark ML's logistic regression, whose gradient is a
distributed tree aggregate, and applied to every sitting. Training rows are
split by a hash of the student so a held-out share measures accuracy on
students the model never saw.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions import micros_between, ntz
from examlens.operators import dealt_by, distinct_rows
from examlens.plans.facts import question_counts
from examlens.plans.sessions import DEFAULT_AS_OF
from examlens.session import checkpoint_root

FEATURES = [
    "early_answers",
    "early_questions",
    "early_coverage",
    "early_changes",
    "early_accuracy",
    "early_mean_gap",
]


def sitting_features(
    sessions: DataFrame, answers: DataFrame, questions: DataFrame, early_minutes: int = 30
) -> DataFrame:
    """One row per session with its early-behaviour features."""
    s = sessions.where("student_id IS NOT NULL AND test_id IS NOT NULL AND start_time IS NOT NULL").select(
        "session_id", "student_id", "test_id", "start_time", "expiry_time"
    )
    key = questions.select("question_id", "correct_option")
    a = answers.select("answer_id", "session_id", "question_id", "submitted_option", "timestamp").where(
        "session_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    # Copies of an answer have one session, so they meet where the session is joined.
    a = distinct_rows(dealt_by(a, "session_id"), "answer_id")
    offset = micros_between("start_time", "timestamp")
    early = (
        a.join(s.select("session_id", "start_time"), "session_id")
        .where((offset >= 0) & (offset < F.lit(early_minutes * 60 * 1_000_000)))
        .join(key, "question_id", "left")
    )
    correct = F.col("submitted_option") == F.col("correct_option")
    per_session = early.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("early_answers"),
        F.count_distinct("question_id").alias("early_questions"),
        F.count_if(correct).alias("_right"),
        F.count(correct).alias("_graded"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    sized = s.join(per_session, "session_id", "left").join(
        question_counts(questions).withColumnRenamed("questions_created", "_size"), "test_id", "left"
    )
    n = F.coalesce(F.col("early_answers"), F.lit(0))
    nq = F.coalesce(F.col("early_questions"), F.lit(0))
    return sized.select(
        "session_id",
        "student_id",
        "test_id",
        "start_time",
        "expiry_time",
        n.cast("double").alias("early_answers"),
        nq.cast("double").alias("early_questions"),
        F.coalesce(F.try_divide(nq, F.col("_size")), F.lit(0.0)).alias("early_coverage"),
        (n - nq).cast("double").alias("early_changes"),
        F.coalesce(F.try_divide(F.col("_right"), F.col("_graded")), F.lit(0.0)).alias("early_accuracy"),
        F.coalesce(
            micros_between("_first", "_last") / F.lit(1e6) / F.greatest(n - 1, F.lit(1)), F.lit(0.0)
        ).alias("early_mean_gap"),
    )


def completion_labels(submissions: DataFrame) -> DataFrame:
    """1.0 for (student, test) pairs without a completed submission, else 0.0."""
    return (
        submissions.where("student_id IS NOT NULL AND test_id IS NOT NULL")
        .groupBy("student_id", "test_id")
        .agg(F.count_if(F.col("completion_status") == "completed").alias("_done"))
        .select("student_id", "test_id", (F.col("_done") == 0).cast("double").alias("_label"))
    )


def completion_risk_model(
    sessions: DataFrame,
    answers: DataFrame,
    questions: DataFrame,
    submissions: DataFrame,
    as_of=DEFAULT_AS_OF,
    early_minutes: int = 30,
    threshold: float = 0.5,
    holdout_share: float = 0.2,
) -> DataFrame:
    """Risk of ending without completion for every sitting begun by ``as_of``,
    flagging those still active then.

    Columns: the session keys, ``state`` at ``as_of``, ``split`` (``train``,
    ``holdout`` or ``score``), the label where known, ``risk`` and
    ``flagged`` (active and at or above ``threshold``).
    """
    # Nothing that happened later is known at ``as_of``.
    sessions = sessions.where(F.col("start_time") <= ntz(as_of))
    answers = answers.where(F.col("timestamp") <= ntz(as_of))
    submissions = submissions.where(F.col("submit_time") <= ntz(as_of))
    feats = sitting_features(sessions, answers, questions, early_minutes)
    labelled = feats.join(completion_labels(submissions), ["student_id", "test_id"], "left").withColumn(
        "_label", F.coalesce(F.col("_label"), F.lit(1.0))
    )
    expired = F.coalesce(F.col("expiry_time") < ntz(as_of), F.lit(False))
    held = F.pmod(F.xxhash64("student_id"), F.lit(1000)) < F.lit(int(holdout_share * 1000))
    rows = labelled.withColumn("state", F.when(expired, "expired").otherwise("active")).withColumn(
        "split", F.when(~expired, "score").when(held, "holdout").otherwise("train")
    )
    # Scaling, fitting and scoring each read the features.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    train = assembler.transform(rows.where(F.col("split") == "train"))
    scaler_model = scaler.fit(train)
    lr = LogisticRegression(featuresCol="_x", labelCol="_label", maxIter=50, regParam=0.01)
    model = lr.fit(scaler_model.transform(train))
    scored = model.transform(scaler_model.transform(assembler.transform(rows)))
    risk_col = vector_to_array("probability")[1]
    return scored.select(
        "session_id",
        "student_id",
        "test_id",
        "state",
        "split",
        F.when(F.col("state") == "expired", F.col("_label")).alias("label"),
        *FEATURES,
        risk_col.alias("risk"),
        ((F.col("state") == "active") & (risk_col >= threshold)).alias("flagged"),
    )
