"""Keep the dashboard's test overview current from all activity tables read as
one stream, in whatever order their rows arrive.

New files land in one folder per table, ``table=<name>``. Each batch is added to
the stored histories. Students' summaries of a test are rebuilt when an answer
arrives, or a question or session that an earlier answer refers to, and the
overview rows of all tests that the batch concerns are then replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.plans import facts
from examlens.plans.dashboard import test_overview
from examlens.schemas import BASE_TABLES
from examlens.session import checkpoint_root
from examlens.sources.store import FactStore
from examlens.streaming.facts import Waiting, load_name, rebuild_summaries, run_to_the_end, semi

TABLES = ("tests", "questions", "sessions", "answers", "submissions")


def landed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of all tables, oldest file first, each with its ``table`` and the
    columns of every table."""
    fields = {f.name: f for table in TABLES for f in BASE_TABLES[table].fields}
    schema = T.StructType([*fields.values(), T.StructField("table", T.StringType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def overview_rows(store: FactStore, touched: DataFrame) -> DataFrame:
    """The overview of the tests in ``touched``, from stored summaries and histories."""
    tests = semi(store.read("tests_history").distinct(), touched)
    sessions = store.rows_of("sessions_history", touched).distinct()
    submissions = store.rows_of("submissions_history", touched).distinct()
    summaries = semi(store.read("test_summary_fact"), touched)
    # The overview shows who started and completed a test, which needs no answers.
    questions, answers = (store.spark.createDataFrame([], BASE_TABLES[table]) for table in ("questions", "answers"))
    funnel = facts.test_funnel_fact(tests, questions, sessions, answers, submissions)
    return test_overview(tests, summaries, funnel, facts.submission_funnel(submissions, sessions))


def stream_test_overview(
    spark: SparkSession, folder: str, store: FactStore, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all new files in ``folder`` and return the stored overview.

    Rows may arrive before the rows they refer to: an answer counts once its
    question and session are there, and a test is listed once its own row is.
    Repeated rows count once. A batch replayed after a stop changes nothing twice.
    """
    checkpoint_root(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        load = load_name(checkpoint, batch_id)
        batch = batch.checkpoint()
        new = {table: batch.where(F.col("table") == table).select(*BASE_TABLES[table].names) for table in TABLES}
        new = {table: rows for table, rows in new.items() if not rows.isEmpty()}
        for table, rows in new.items():
            store.append(f"{table}_history", rows, load)
        questions, sessions = (store.read(f"{table}_history").distinct() for table in ("questions", "sessions"))
        waiting = Waiting(store, "waiting_summaries", {"question_id": questions, "session_id": sessions})
        concerned = [rows.select("test_id") for table, rows in new.items() if table != "questions"]

        def rebuild(answers: DataFrame) -> None:
            rebuild_summaries(store, answers, questions, sessions)

        def released(answers: DataFrame) -> None:
            rebuild(answers)
            # Before they leave the waiting list, so that a stop in between loses no test.
            store.replace("test_overview", overview_rows(store, answers.select("test_id").distinct().checkpoint()))

        if "answers" in new:
            waiting.add(new["answers"], load)
            complete = waiting.complete(new["answers"]).checkpoint()
            if not complete.isEmpty():  # the others change no summary yet
                rebuild(complete)
        if "questions" in new or "sessions" in new:
            waiting.retry(released)
        if concerned:
            touched = reduce(DataFrame.unionByName, concerned).distinct().checkpoint()
            store.replace("test_overview", overview_rows(store, touched))

    run_to_the_end(landed_files(spark, folder, max_files_per_trigger), on_batch, checkpoint)
    return store.read("test_overview")
