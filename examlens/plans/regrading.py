"""Regrade answers after the answer keys of some questions were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.operators.relational import rows_with_keys
from examlens.plans import facts
from examlens.session import checkpoint_root
from examlens.sources.store import FactStore


def with_corrected_keys(questions: DataFrame, corrections: DataFrame) -> DataFrame:
    """``questions`` with the ``correct_option`` that ``corrections`` gives for some."""
    new = corrections.select("question_id", F.struct("correct_option").alias("_new"))
    option = F.when(F.col("_new").isNotNull(), F.col("_new.correct_option")).otherwise(F.col("correct_option"))
    return questions.join(new, "question_id", "left").withColumn("correct_option", option).drop("_new")


def score_changes(answers: DataFrame, questions: DataFrame, sessions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Old and new score of each (student, test) with a kept answer to a corrected question."""
    new = corrections.select("question_id", F.struct("correct_option").alias("_new"))
    kept = (
        facts.graded_answers(answers, questions, ["student_id", "test_id", "session_id", "submitted_option"])
        .join(sessions.select("session_id"), "session_id")
        .join(new, "question_id", "left")
    )
    regraded = F.when(F.col("_new").isNull(), F.col("is_correct")).otherwise(
        F.col("submitted_option") == F.col("_new.correct_option")
    )

    def score(correct: str) -> F.Column:
        return F.try_divide(F.count_if(F.col(correct)), F.count(correct))

    return (
        kept.withColumn("_regraded", regraded)
        .groupBy(*facts.SUMMARY_KEY)
        .agg(
            F.count_distinct(F.when(F.col("_new").isNotNull(), F.col("question_id"))).alias("corrected_questions"),
            score("is_correct").alias("old_score"),
            score("_regraded").alias("new_score"),
        )
        .where("corrected_questions > 0")
        .withColumn("score_change", F.col("new_score") - F.col("old_score"))
    )


def regrade_corrected_keys(store: FactStore, tables, corrections: DataFrame) -> DataFrame:
    """Replace the stored interaction and summary rows that depend on a
    corrected answer key, and return how each score changes.

    ``corrections`` holds one row per corrected question: ``question_id`` and
    its new ``correct_option``. Only answers of students who answered one of
    these questions in a test are read again; other stored rows stay. A fact
    that was never stored is built whole.
    """
    answers, sessions = tables["answers"], tables["sessions"]
    questions = with_corrected_keys(tables["questions"], corrections)
    concerned = rows_with_keys(answers, corrections.where("question_id IS NOT NULL"), ["question_id"])
    checkpoint_root(store.spark)
    pairs = concerned.select(*facts.SUMMARY_KEY).distinct().checkpoint()
    attempts = rows_with_keys(answers, pairs, facts.SUMMARY_KEY)
    stored = {name: store.exists(name) for name in ("question_interaction_fact", "test_summary_fact")}
    store.replace(
        "question_interaction_fact",
        facts.question_interaction_fact(concerned if stored["question_interaction_fact"] else answers, questions),
    )
    store.replace(
        "test_summary_fact",
        facts.test_summary_fact(
            attempts if stored["test_summary_fact"] else answers, questions, sessions, tables["submissions"]
        ),
    )
    return score_changes(attempts, tables["questions"], sessions, corrections)
