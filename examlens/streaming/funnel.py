"""Keep the funnel of every test current from sessions, answers and submissions
read as streams.

All three streams are reduced to steps: a student started, completed or dropped
a test, or answered one of its questions. A streaming de-duplication lets each
step through once, so re-delivered rows and late files change nothing, and the
steps of a batch can be added to the stored row of their student and test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.operators.relational import null_safe_condition
from examlens.plans.facts import SUMMARY_KEY, question_counts
from examlens.schemas import TEST_FUNNEL_FACT
from examlens.session import checkpoint_root
from examlens.sources.store import FactStore
from examlens.streaming.facts import file_stream, keep_state_in_rocksdb

TABLE = "test_funnel_stream"


def funnel_steps(sessions: DataFrame, answers: DataFrame, submissions: DataFrame) -> DataFrame:
    """The steps that students took in tests; rows with a null key are none."""
    no_question = F.lit(None).cast("long").alias("question_id")
    outcome = F.when(F.col("completion_status") == "completed", "completed").otherwise("dropped")
    steps = [
        sessions.select(F.lit("started").alias("step"), *SUMMARY_KEY, no_question),
        submissions.where("completion_status IS NOT NULL").select(outcome.alias("step"), *SUMMARY_KEY, no_question),
        answers.where("question_id IS NOT NULL").select(F.lit("answered").alias("step"), *SUMMARY_KEY, "question_id"),
    ]
    return reduce(DataFrame.unionByName, steps).where("student_id IS NOT NULL AND test_id IS NOT NULL")


def merge_steps(current: DataFrame, steps: DataFrame, batch_id: int) -> DataFrame:
    """The stored rows of the students and tests in ``steps``, with these added."""
    new = steps.groupBy(*SUMMARY_KEY).agg(
        *[(F.count_if(F.col("step") == step) > 0).alias(step) for step in ("started", "completed", "dropped")],
        F.count_if(F.col("step") == "answered").alias("questions_answered"),
    )
    old = current.select(*SUMMARY_KEY, F.struct("started", "completed", "dropped", "questions_answered").alias("_old"))
    return new.join(old, SUMMARY_KEY, "left").select(
        *SUMMARY_KEY,
        *[F.coalesce(F.col(step) | F.col(f"_old.{step}"), F.col(step)).alias(step)
          for step in ("started", "completed", "dropped")],
        (F.col("questions_answered") + F.coalesce("_old.questions_answered", F.lit(0))).alias("questions_answered"),
        F.lit(batch_id).alias("batch_id"),
    )


def funnel_of_students(tests: DataFrame, questions: DataFrame, students: DataFrame) -> DataFrame:
    """The funnel fact from one row per student and test; a test without any has zeros."""
    created = question_counts(questions)
    counts = students.join(created, "test_id", "left").groupBy("test_id").agg(
        F.count_if("started").alias("students_started"),
        F.count_if("completed").alias("students_completed"),
        F.count_if(F.col("questions_answered") == F.col("questions_created")).alias("students_answered_all"),
        F.count_if("dropped").alias("students_dropped_midway"),
    )
    funnel = tests.select("test_id").join(created, "test_id", "left").join(counts, "test_id", "left").na.fill(0)
    enrolled = F.col("students_started") + F.col("students_dropped_midway")
    return funnel.withColumn("students_enrolled", enrolled).select(*TEST_FUNNEL_FACT.names)


def stream_funnel_fact(
    spark: SparkSession,
    sources: dict[str, str],
    tests: DataFrame,
    questions: DataFrame,
    store: FactStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all new files of ``sources`` (the paths of sessions, answers and
    submissions), replace the stored funnel rows that change, and return the fact.

    A batch is merged into the rows of its students and tests only, which carry
    its id, so a batch that is replayed after a stop isn't added twice. The
    funnel is then counted from these rows, never from the raw history.
    """
    keep_state_in_rocksdb(spark)
    checkpoint_root(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        steps = batch.checkpoint()
        buckets = [r[0] for r in steps.select(store.bucket(TABLE)).distinct().collect()]
        current = store.read(TABLE, with_bucket=True).where(F.col("key_bucket").isin(buckets))
        if buckets and not current.where(F.col("batch_id") == batch_id).limit(1).count():
            store.replace(TABLE, merge_steps(current, steps, batch_id), SUMMARY_KEY)

    streams = {table: file_stream(spark, path, table, None, max_files_per_trigger) for table, path in sources.items()}
    query = (
        funnel_steps(streams["sessions"], streams["answers"], streams["submissions"])
        .dropDuplicates()
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    funnel, stored = funnel_of_students(tests, questions, store.read(TABLE)), store.read("test_funnel_fact")
    unchanged = null_safe_condition(funnel, stored, TEST_FUNNEL_FACT.names)
    store.replace("test_funnel_fact", funnel.join(stored, unchanged, "left_anti"))
    return store.read("test_funnel_fact")
