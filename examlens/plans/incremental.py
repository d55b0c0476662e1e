"""Windowed loads, incremental refreshes, hour-by-hour backfill and the
scheduled entry point that keeps the three stored facts current.

Two ways of loading exist side by side:

* **Windowed appends** (``load_*_window``) reproduce the hourly jobs: build a
  fact from one window's answers and append it, so a key whose attempts span
  several windows gets one partial row per window. Loading a window again
  replaces its rows.
* **Refreshes** (``refresh_*``) rebuild every key touched in a window from
  full history and replace it in the stored fact, so the stored fact always
  equals a full rebuild and repeating a refresh changes nothing. Distinct
  counts cannot be added across windows, which is why keys are rebuilt
  rather than merged. Their answers come from the stored history (see
  :mod:`examlens.plans.history`), of which only the buckets of changed keys
  are read.

Every job appends one run-log row after its write: ``success``, or
``failed`` before the error is re-raised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions import elapsed_seconds, floor_hour
from examlens.operators import dealt_by, time_window
from examlens.operators.relational import null_safe_condition
from examlens.plans import facts
from examlens.plans.history import AnswerHistory
from examlens.plans.runs import FACT_PIPELINES, as_datetime, missed_stretches, next_run_window, run_rows, window_answer_count
from examlens.plans.sessions import DEFAULT_AS_OF
from examlens.sources.store import FactStore

def require_window(start, end) -> None:
    if start is None or end is None:
        raise ValueError("both start and end are required for a windowed run")


def window_name(start, end) -> str:
    """The name under which a window's rows are appended."""
    return "_to_".join(f"{as_datetime(bound):%Y%m%dT%H%M%S%f}" for bound in (start, end))


class RunRecorder:
    """Appends run-log rows to the store, numbering runs after the history.

    ``history`` is the run log the store started from (may be ``None``); the
    next ``run_id`` is one above the largest id seen in it or in the store.
    """

    def __init__(self, store: FactStore, history: DataFrame | None = None):
        self.store = store
        self.history = history

    def log(self) -> DataFrame:
        stored = self.store.read("run_log")
        return stored if self.history is None else self.history.unionByName(stored)

    def record(self, pipeline: str, kind: str, start, end, status: str) -> None:
        self.record_all([(pipeline, kind, as_datetime(start), as_datetime(end), status)])

    def record_all(self, finished: list[tuple]) -> None:
        """Log runs (pipeline, kind, start, end, status) in the order given."""
        def next_runs(stored: DataFrame) -> DataFrame:
            log = stored if self.history is None else self.history.unionByName(stored)
            last = log.agg(F.max("run_id")).first()[0] or 0
            return run_rows(self.store.spark, [(last + n, *run) for n, run in enumerate(finished, 1)])

        self.store.log_run(next_runs)


def recorded_run(recorder: RunRecorder, pipeline: str, kind: str, start, end, work) -> None:
    try:
        work()
    except Exception:
        recorder.record(pipeline, kind, start, end, "failed")
        raise
    recorder.record(pipeline, kind, start, end, "success")


def load_interaction_fact_window(
    store: FactStore, tables, start, end, recorder: RunRecorder | None = None
) -> DataFrame:
    """The hourly question-interaction job for ``[start, end)``: size the
    window, build its interaction rows, append them and record the run.

    An empty window writes nothing and still succeeds; any error records a
    failed run and is re-raised.
    """
    require_window(start, end)
    recorder = recorder or RunRecorder(store)
    built = {}

    def work():
        answers = tables["answers"]
        size = window_answer_count(answers, start, end).first()["row_count"]
        built["rows"] = facts.question_interaction_fact(answers, tables["questions"], start, end)
        if size:
            store.append("question_interaction_fact", built["rows"], window_name(start, end))

    recorded_run(recorder, "interaction_hourly", "scheduled", start, end, work)
    return built["rows"]


def load_summary_fact_window(
    store: FactStore, tables, start, end, recorder: RunRecorder | None = None
) -> DataFrame:
    """The hourly test-summary job for ``[start, end)``. Only answers are
    limited by the window; submissions are read over all time."""
    require_window(start, end)
    recorder = recorder or RunRecorder(store)
    built = {}

    def work():
        size = window_answer_count(tables["answers"], start, end).first()["row_count"]
        built["rows"] = facts.test_summary_fact(
            tables["answers"], tables["questions"], tables["sessions"], tables["submissions"], start, end
        )
        if size:
            store.append("test_summary_fact", built["rows"], window_name(start, end))

    recorded_run(recorder, "summary_hourly", "scheduled", start, end, work)
    return built["rows"]


def load_funnel_fact_window(
    store: FactStore, tables, start, end, recorder: RunRecorder | None = None
) -> DataFrame:
    """The hourly funnel job: funnel rows for tests starting in ``[start, end)``
    (counts over all time), replacing any stored row of the same test."""
    require_window(start, end)
    recorder = recorder or RunRecorder(store)
    built = {}

    def work():
        selected = time_window(tables["tests"].select("start_time"), "start_time", start, end)
        built["rows"] = facts.test_funnel_fact(
            tables["tests"], tables["questions"], tables["sessions"], tables["answers"], tables["submissions"],
            start, end,
        )
        if selected.limit(1).count():
            store.replace("test_funnel_fact", built["rows"])

    recorded_run(recorder, "funnel_hourly", "scheduled", start, end, work)
    return built["rows"]


def _semi(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(keys_df, null_safe_condition(df, keys_df, keys), "left_semi")


# Keeps the rows of a table whose time, in the named column, counts as changed.
Changed = Callable[[DataFrame, str], DataFrame]


# Finds all answers of the given keys; None if every key is to be built.
History = Callable[[DataFrame], DataFrame] | None


def since(start, end) -> Changed:
    return lambda df, ts: time_window(df, ts, start, end)


def _answers_of(tables, changed: DataFrame, end, history: History) -> DataFrame:
    """All answers before ``end`` of the changed keys."""
    if history is None:
        return time_window(tables["answers"], "timestamp", None, end)
    return _semi(time_window(history(changed), "timestamp", None, end), changed, changed.columns)


def rebuild_interaction_keys(tables, changed_in: Changed, end, history: History) -> DataFrame:
    """Interaction rows, from all answers before ``end``, of every key with a
    changed answer."""
    changed = changed_in(tables["answers"], "timestamp").select(*facts.INTERACTION_KEY).distinct()
    return facts.question_interaction_fact(_answers_of(tables, changed, end, history), tables["questions"])


def _scope(store: FactStore, tables, fact: str, changed: Changed, end) -> tuple[Changed, History]:
    """What to rebuild of ``fact`` and where its answers are looked up: a fact
    that was never stored is built from the whole table."""
    if store.exists(fact):
        return changed, AnswerHistory(store, tables["answers"])
    return since(None, end), None


def refresh_interaction_fact(store: FactStore, tables, start, end) -> DataFrame:
    """Rebuild every (student, test, question) touched in ``[start, end)`` from
    full history and replace it in the stored fact; returns the stored fact. A
    fact that was never stored is built from all history before ``end``."""
    changed, history = _scope(store, tables, "question_interaction_fact", since(start, end), end)
    store.replace("question_interaction_fact", rebuild_interaction_keys(tables, changed, end, history))
    return store.read("question_interaction_fact")


def rebuild_summary_pairs(tables, changed_in: Changed, end, history: History) -> DataFrame:
    """Summary rows, from answers before ``end`` and all sessions and
    submissions, of every pair with a changed answer or submission."""
    answers, submissions = tables["answers"], tables["submissions"]
    key = facts.SUMMARY_KEY
    changed = (
        changed_in(answers, "timestamp").select(*key)
        .unionByName(changed_in(submissions, "submit_time").select(*key))
        .distinct()
    )
    return facts.test_summary_fact(_answers_of(tables, changed, end, history), tables["questions"], tables["sessions"], submissions)


def refresh_summary_fact(store: FactStore, tables, start, end) -> DataFrame:
    """Rebuild each (student, test) pair touched by answers or submissions in
    ``[start, end)`` and replace it in the stored fact."""
    changed, history = _scope(store, tables, "test_summary_fact", since(start, end), end)
    store.replace("test_summary_fact", rebuild_summary_pairs(tables, changed, end, history))
    return store.read("test_summary_fact")


def funnel_history(tables, before) -> dict[str, DataFrame]:
    """Sessions, answers and submissions timestamped before ``before`` (rows
    with a null time are not history), with all tests and questions."""
    return {
        "tests": tables["tests"],
        "questions": tables["questions"],
        "sessions": time_window(tables["sessions"], "start_time", None, before),
        "answers": time_window(tables["answers"], "timestamp", None, before),
        "submissions": time_window(tables["submissions"], "submit_time", None, before),
    }


def rebuild_funnel_tests(tables, changed_in: Changed, end, history: History) -> DataFrame:
    """Funnel rows over history before ``end`` of every test with a changed
    session, answer or submission."""
    changed = (
        changed_in(tables["sessions"], "start_time").select("test_id")
        .unionByName(changed_in(tables["answers"], "timestamp").select("test_id"))
        .unionByName(changed_in(tables["submissions"], "submit_time").select("test_id"))
        .where(F.col("test_id").isNotNull())
        .distinct()
    )
    needed = {name: tables[name] for name in ("tests", "questions", "sessions", "submissions")}
    needed["answers"] = history(changed) if history else tables["answers"]
    h = {name: df.join(changed, "test_id", "left_semi") for name, df in funnel_history(needed, end).items()}
    return facts.test_funnel_fact(h["tests"], h["questions"], h["sessions"], h["answers"], h["submissions"])


def refresh_funnel_fact(store: FactStore, tables, start, end) -> DataFrame:
    """Recompute every test touched in ``[start, end)`` and replace its row."""
    changed, history = _scope(store, tables, "test_funnel_fact", since(start, end), end)
    store.replace("test_funnel_fact", rebuild_funnel_tests(tables, changed, end, history))
    return store.read("test_funnel_fact")


REFRESHERS = {
    "interaction_hourly": refresh_interaction_fact,
    "summary_hourly": refresh_summary_fact,
    "funnel_hourly": refresh_funnel_fact,
}


def scheduled_fact_refresh(
    store: FactStore, tables, run_log: DataFrame | None = None, as_of=None, start=None, end=None
) -> DataFrame:
    """The scheduled entry point: pick each fact pipeline's window from run
    history, refresh its stored fact for that window, and log the run.

    A failure records ``failed`` for that pipeline, which keeps its window
    start for the next attempt, and re-raises. Returns the run-log rows
    appended by this run.
    """
    recorder = RunRecorder(store, run_log)
    as_of = DEFAULT_AS_OF if as_of is None else as_of
    windows = (
        next_run_window(recorder.log(), as_of, FACT_PIPELINES, start, end)
        .where(F.col("pipeline_name").isin(FACT_PIPELINES))
        .collect()
    )
    appended = []
    for w in sorted(windows, key=lambda r: FACT_PIPELINES.index(r["pipeline_name"])):
        name = w["pipeline_name"]
        recorded_run(recorder, name, "scheduled", w["window_start"], w["window_end"],
                     lambda: REFRESHERS[name](store, tables, w["window_start"], w["window_end"]))
        appended.append((name, "scheduled", w["window_start"], w["window_end"], "success"))
    schema = "pipeline_name string, kind string, window_start timestamp_ntz, window_end timestamp_ntz, status string"
    return store.spark.createDataFrame(appended, schema)


REBUILDS = {
    "interaction_hourly": ("question_interaction_fact", rebuild_interaction_keys),
    "summary_hourly": ("test_summary_fact", rebuild_summary_pairs),
    "funnel_hourly": ("test_funnel_fact", rebuild_funnel_tests),
}


def _in_stretches(store: FactStore, stretches: list[tuple]) -> Changed:
    """Rows whose time falls into one of the stretches of whole hours."""
    hour = dt.timedelta(hours=1)
    missed = [(start + n * hour,) for start, end in stretches for n in range((end - start) // hour)]
    hours = store.spark.createDataFrame(missed, "_hour timestamp_ntz")
    return lambda df, ts: df.join(hours, floor_hour(ts) == hours["_hour"], "left_semi")


def recover_missed_runs(store: FactStore, tables, run_log: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replay the hours that each fact pipeline missed and log one backfill run
    per unbroken stretch; returns the logged rows.

    Every key touched in a missed hour is rebuilt from all history before
    ``as_of``, so later activity stays. A pipeline's stretches are replayed in
    one job. If that fails, each is tried alone; those that fail again are
    logged as failed, and the others still go through.
    """
    recorder = RunRecorder(store, run_log)
    found = missed_stretches(recorder.log(), as_of).where(F.col("pipeline_name").isin(FACT_PIPELINES)).collect()
    finished = []
    for pipeline in FACT_PIPELINES:
        fact, rebuild = REBUILDS[pipeline]
        stretches = sorted((r["window_start"], r["window_end"]) for r in found if r["pipeline_name"] == pipeline)

        def replay(some: list[tuple]) -> None:
            changed, history = _scope(store, tables, fact, _in_stretches(store, some), as_of)
            store.replace(fact, rebuild(tables, changed, as_of, history))

        def outcome(stretch: tuple) -> str:
            try:
                replay([stretch])
            except Exception:
                return "failed"
            return "success"

        if not stretches:
            continue
        try:
            replay(stretches)
            statuses = ["success"] * len(stretches)
        except Exception:
            statuses = [outcome(stretch) for stretch in stretches]
        runs = [(pipeline, "backfill", *stretch, status) for stretch, status in zip(stretches, statuses)]
        recorder.record_all(runs)
        finished += runs
    return run_rows(store.spark, [(None, *run) for run in finished]).drop("run_id")


def hourly_interaction_rows(answers: DataFrame, questions: DataFrame, start, end) -> DataFrame:
    """Interaction rows per clock hour: what hourly appends over ``[start, end)``
    would have stored, computed in one job by adding the hour to the key."""
    windowed = time_window(answers, "timestamp", start, end)
    graded = facts.graded_answers(windowed, questions).withColumn("window_start", floor_hour("timestamp"))
    per_key = graded.groupBy("window_start", *facts.INTERACTION_KEY).agg(
        F.min("timestamp").alias("first_answer_time"),
        F.max("timestamp").alias("last_answer_time"),
        F.count(F.lit(1)).alias("answer_count"),
        F.max_by("submitted_option", F.struct("timestamp", "answer_id")).alias("final_answer_option"),
        F.max("correct_option").alias("_key"),
    )
    return per_key.select(
        "window_start",
        *facts.INTERACTION_KEY,
        "first_answer_time",
        "last_answer_time",
        "answer_count",
        "final_answer_option",
        (F.col("final_answer_option") == F.col("_key")).alias("is_correct"),
        (F.col("answer_count") > 1).alias("revisited"),
        elapsed_seconds("first_answer_time", "last_answer_time").alias("time_spent"),
    )


def fact_backfill_by_hour(store: FactStore, tables, start, end, recorder: RunRecorder | None = None) -> DataFrame:
    """Replay the hourly interaction runs of ``[start, end)`` in one job and
    replace those hours in the stored hour-by-hour fact. Both bounds must be
    whole hours."""
    require_window(start, end)
    for bound in (as_datetime(start), as_datetime(end)):
        if bound != bound.replace(minute=0, second=0, microsecond=0):
            raise ValueError(f"backfill bounds must be whole hours, got {bound}")
    recorder = recorder or RunRecorder(store)
    rows = hourly_interaction_rows(tables["answers"], tables["questions"], start, end)
    recorded_run(recorder, "interaction_hourly", "backfill", start, end,
                 lambda: store.replace_range("question_interaction_fact_hourly", rows, "window_start", start, end))
    return rows


def compact_appended_interactions(store: FactStore) -> DataFrame:
    """Turn a stored interaction fact that hourly loads have appended to into one
    row per key, and return it.

    Rows of a key that begin in the same clock hour are loads of the same
    attempts, of which the one with the most is complete. Rows from different
    hours cover different attempts. No answers are read, and the new fact
    replaces the old one in one step.
    """
    fact = "question_interaction_fact"
    columns = [c for c in store.schema(fact).names if c not in facts.INTERACTION_KEY]
    # Dealt out by key once, the rows need no other shuffle for the hours of a key.
    loads = dealt_by(store.read(fact), *facts.INTERACTION_KEY).groupBy(*facts.INTERACTION_KEY, floor_hour("first_answer_time").alias("_hour"))
    hours = loads.agg(F.max_by(F.struct(*columns), "answer_count").alias("_row")).select(*facts.INTERACTION_KEY, "_hour", "_row.*")
    whole = hours.groupBy(*facts.INTERACTION_KEY).agg(
        F.min("first_answer_time").alias("first_answer_time"),
        F.max("last_answer_time").alias("last_answer_time"),
        F.sum("answer_count").alias("answer_count"),
        F.max_by(F.struct("final_answer_option", "is_correct"), "_hour").alias("_final"),
    )
    store.overwrite(fact, whole.select(
        *facts.INTERACTION_KEY,
        "first_answer_time",
        "last_answer_time",
        "answer_count",
        "_final.*",
        (F.col("answer_count") > 1).alias("revisited"),
        elapsed_seconds("first_answer_time", "last_answer_time").alias("time_spent"),
    ))
    return store.read(fact)
