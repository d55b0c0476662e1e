"""Dashboard datasets kept current from the interaction rows that changed.

Each dataset is stored as sums over interaction rows. A refresh compares the
interaction fact with the version that the sums were last made from: only data
that was replaced or added since is read, what it held is taken back and what it
holds now is added. The sums and the version they stand for are written in one
step, so a refresh can break off anywhere and be repeated, and any change of the
fact is followed, whichever job made it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions import micros_between, safe_percent
from examlens.operators.relational import null_safe_condition
from examlens.plans.facts import mean_seconds
from examlens.schemas import FACT_KEYS
from examlens.sources.store import FactStore

FACT = "question_interaction_fact"
SUMS = ["rows", "correct", "revisited", "micros", "timed"]
TOTALS = ["question_totals", "session_totals", "day_totals"]


def _measures(interactions: DataFrame, sign: int) -> DataFrame:
    """What each interaction row adds to the sums, times ``sign``."""
    span = micros_between("first_answer_time", "last_answer_time")

    def counted(condition: Column) -> Column:
        return F.when(condition, sign).otherwise(0).cast("long")

    return interactions.select(
        "student_id",
        "test_id",
        "question_id",
        F.to_date("last_answer_time").alias("answer_date"),
        F.lit(sign).cast("long").alias("rows"),
        counted(F.col("is_correct")).alias("correct"),
        counted(F.col("revisited")).alias("revisited"),
        (F.coalesce(span, F.lit(0)) * sign).alias("micros"),
        counted(span.isNotNull()).alias("timed"),
    )


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in SUMS])


def refresh_totals(store: FactStore, table: str) -> None:
    """Brings one of :data:`TOTALS` in line with the stored interaction fact."""
    keys, fact, before = FACT_KEYS[table], store.log(FACT), store.log(table).current()
    current = fact.current()
    since = before.marks.get(FACT) if before else None
    marks = {FACT: current.number}
    if since == current.number:
        return
    if since not in fact.numbers():  # never made, or the version it stands for is gone
        return store.overwrite(table, _summed(_measures(store.read(FACT), 1), keys), marks)
    gone, come = store.changes(FACT, since)
    changes = _summed(_measures(gone, -1).unionByName(_measures(come, 1)), keys)
    changes = changes.where(" OR ".join(f"{name} != 0" for name in SUMS)).checkpoint()
    stored = store.read(table)
    concerned = stored.join(changes, null_safe_condition(stored, changes, keys), "left_semi")
    store.replace(table, _summed(concerned.unionByName(changes), keys), keys, marks)


def refresh_dashboard_datasets(store: FactStore) -> None:
    """Brings the stored sums behind :func:`question_insights`,
    :func:`session_level_stats` and :func:`accuracy_over_time` up to date."""
    for table in TOTALS:
        refresh_totals(store, table)


def question_insights(store: FactStore) -> DataFrame:
    """Per question: attempts, correct answers, accuracy, revisits and mean time."""
    return store.read("question_totals").where("rows > 0").select(
        "question_id",
        F.col("rows").alias("attempts"),
        F.col("correct").alias("correct_answers"),
        safe_percent("correct", "rows").alias("accuracy_percent"),
        F.col("revisited").alias("revisit_count"),
        mean_seconds("micros", "timed").alias("avg_time_spent"),
    )


def session_level_stats(store: FactStore) -> DataFrame:
    """Per student and test: time on questions, questions touched and correct final answers."""
    return store.read("session_totals").where("rows > 0").select(
        "student_id",
        "test_id",
        F.when(F.col("timed") > 0, F.col("micros").cast("double") / 1_000_000.0).alias("total_time_spent"),
        F.col("rows").alias("questions_touched"),
        F.col("correct").alias("total_correct"),
    )


def accuracy_over_time(store: FactStore) -> DataFrame:
    """Share of final answers correct per day of the last answer."""
    return store.read("day_totals").where("rows > 0").select(
        "answer_date",
        F.lit(None).cast("long").alias("student_id"),
        F.col("rows").alias("final_answers"),
        F.col("correct").alias("correct_answers"),
        safe_percent("correct", "rows").alias("accuracy_percent"),
    )
