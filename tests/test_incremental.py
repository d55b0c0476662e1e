"""Loads, refreshes and backfills: laws against full rebuilds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from examlens import jobs
from examlens.operators import time_window
from examlens.plans import facts, incremental
from examlens.plans.history import AnswerHistory
from examlens.sources import Tables
from examlens.sources.store import FactStore
from tests.edge_rows import t, write_edge_tables
from tests.oracle import rows


def same(a, b):
    cols = [c for c in a.columns]
    return rows(a.toPandas(), cols) == rows(b.select(*cols).toPandas(), cols)


@pytest.fixture
def env(spark, scratch):
    folder = write_edge_tables(spark, f"{scratch}/tables")
    return Tables(spark, folder), FactStore(spark, f"{scratch}/store", buckets=4)


HOURS = [t("09:00:00") + dt.timedelta(hours=i) for i in range(4)]


def test_hourly_refreshes_equal_a_full_rebuild(env):
    tb, store = env
    for lo, hi in zip(HOURS, HOURS[1:]):
        incremental.refresh_interaction_fact(store, tb, lo, hi)
        incremental.refresh_summary_fact(store, tb, lo, hi)
        incremental.refresh_funnel_fact(store, tb, lo, hi)
    end = HOURS[-1]
    before = time_window(tb.answers, "timestamp", None, end)
    assert same(store.read("question_interaction_fact"), facts.question_interaction_fact(before, tb.questions))
    assert same(store.read("test_summary_fact"),
                facts.test_summary_fact(before, tb.questions, tb.sessions, tb.submissions))
    h = incremental.funnel_history(tb, end)
    funnel = facts.test_funnel_fact(h["tests"], h["questions"], h["sessions"], h["answers"], h["submissions"])
    stored_funnel = store.read("test_funnel_fact")
    # Tests untouched by any window keep no row until they have activity.
    assert same(stored_funnel, funnel.join(stored_funnel.select("test_id"), "test_id", "left_semi"))
    snapshot = store.read("question_interaction_fact").toPandas()
    incremental.refresh_interaction_fact(store, tb, HOURS[-2], HOURS[-1])
    assert rows(store.read("question_interaction_fact").toPandas(), list(snapshot.columns)) == rows(
        snapshot, list(snapshot.columns))


def test_refreshes_read_only_the_history_of_changed_keys(env, spark):
    tb, store = env
    history = AnswerHistory(store, tb.answers)
    changed = tb.answers.where("answer_id = 10").select(*facts.INTERACTION_KEY)
    plan = history(changed)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in plan or "PartitionFilters: [key_bucket" in plan
    assert {r["answer_id"] for r in history(changed).collect()} == {10}
    assert {r["answer_id"] for r in history(changed.select("test_id")).collect()} == {10, 11}
    # Later answers are added, and those that are there already aren't read again.
    late = spark.createDataFrame([(99, 1, 2, 21, 105, "A", t("11:20:00"))], tb.answers.schema)
    again = AnswerHistory(store, late.unionByName(tb.answers))
    assert {r["answer_id"] for r in again(changed).collect()} == {10, 99}
    assert store.read("answers_history").count() == tb.answers.distinct().count() + 1


def test_windowed_load_appends_partial_rows_and_logs(env):
    tb, store = env
    incremental.load_interaction_fact_window(store, tb, t("10:00:00"), t("11:00:00"))
    incremental.load_interaction_fact_window(store, tb, t("11:00:00"), t("12:00:00"))
    incremental.load_interaction_fact_window(store, tb, t("05:00:00"), t("06:00:00"))
    stored = store.read("question_interaction_fact")
    # Key (1, 1, 12) has attempts in both hours, so it is stored twice.
    assert stored.where("student_id = 1 AND question_id = 12").count() == 2
    log = store.read("run_log").orderBy("run_id").collect()
    assert [(r["run_id"], r["status"]) for r in log] == [(1, "success"), (2, "success"), (3, "success")]
    with pytest.raises(ValueError):
        incremental.load_interaction_fact_window(store, tb, None, t("12:00:00"))


def test_failed_run_is_logged_and_raised(env, spark):
    tb, store = env
    broken = {"answers": tb.answers, "questions": tb.questions.drop("correct_option")}
    with pytest.raises(Exception):
        incremental.load_interaction_fact_window(store, broken, t("10:00:00"), t("11:00:00"))
    assert [r["status"] for r in store.read("run_log").collect()] == ["failed"]


def test_funnel_load_replaces_rows(env):
    tb, store = env
    incremental.load_funnel_fact_window(store, tb, t("10:00:00"), t("11:00:00"))
    incremental.load_funnel_fact_window(store, tb, t("10:00:00"), t("12:00:00"))
    assert sorted(r["test_id"] for r in store.read("test_funnel_fact").collect()) == [1, 2, 3]


def test_scheduled_refresh_is_repeatable(env):
    tb, store = env
    as_of = t("12:00:00")
    first = incremental.scheduled_fact_refresh(store, tb, None, as_of).collect()
    assert sorted(r["pipeline_name"] for r in first) == ["funnel_hourly", "interaction_hourly", "summary_hourly"]
    facts_before = {n: store.read(n).toPandas() for n in ["question_interaction_fact", "test_summary_fact"]}
    second = incremental.scheduled_fact_refresh(store, tb, None, as_of).collect()
    assert all(r["window_start"] == r["window_end"] == as_of for r in second)
    for name, pdf in facts_before.items():
        assert rows(store.read(name).toPandas(), list(pdf.columns)) == rows(pdf, list(pdf.columns))


def test_the_scheduled_job_fills_an_empty_store_and_keeps_it_current(env, spark, scratch):
    tb, store = env
    for as_of in (HOURS[1], HOURS[-1]):
        jobs.scheduled_fact_refresh(spark, f"{scratch}/tables", as_of=str(as_of), store_root=store.root)
    before = time_window(tb.answers, "timestamp", None, HOURS[-1])
    assert same(store.read("question_interaction_fact"), facts.question_interaction_fact(before, tb.questions))
    assert same(store.read("test_summary_fact"),
                facts.test_summary_fact(before, tb.questions, tb.sessions, tb.submissions))
    assert sorted(row["run_id"] for row in store.read("run_log").collect()) == [1, 2, 3, 4, 5, 6]


def test_backfill_by_hour_equals_hourly_windows(env):
    tb, store = env
    incremental.fact_backfill_by_hour(store, tb, HOURS[0], HOURS[-1])
    stored = store.read("question_interaction_fact_hourly")
    for lo, hi in zip(HOURS, HOURS[1:]):
        want = facts.question_interaction_fact(tb.answers, tb.questions, lo, hi)
        got = stored.where(F.col("window_start") == F.lit(lo)).drop("window_start")
        assert same(got, want)
    first_count = stored.count()
    incremental.fact_backfill_by_hour(store, tb, HOURS[0], HOURS[-1])
    assert store.read("question_interaction_fact_hourly").count() == first_count


def test_ensure_tables_creates_only_missing(env):
    tb, store = env
    incremental.load_interaction_fact_window(store, tb, t("10:00:00"), t("11:00:00"))
    created = store.ensure_tables(["question_interaction_fact", "test_summary_fact"])
    assert created == ["test_summary_fact"]
    assert store.read("test_summary_fact").count() == 0
    assert store.read("question_interaction_fact").count() > 0


def test_compaction_keeps_rows_and_merges_files(env, spark):
    
    tb, store = env
    for lo, hi in zip(HOURS, HOURS[1:]):
        incremental.refresh_summary_fact(store, tb, lo, hi)
    before = store.read("test_summary_fact").toPandas()
    files_before = len(store.read("test_summary_fact").inputFiles())
    store.compact("test_summary_fact")
    after = store.read("test_summary_fact").toPandas()
    files_after = len(store.read("test_summary_fact").inputFiles())
    assert rows(after, list(before.columns)) == rows(before, list(before.columns))
    assert files_after <= files_before


def test_ensure_tables_twice_creates_nothing_new(env):
    _, store = env
    assert "test_funnel_fact" in store.ensure_tables()
    assert store.ensure_tables() == []


def test_a_fact_that_was_never_stored_is_built_without_looking_up_its_keys(env):
    tb, store = env
    changed, history = incremental._scope(store, tb, "test_summary_fact", incremental.since(HOURS[0], HOURS[1]), HOURS[-1])
    for rebuild in (incremental.rebuild_interaction_keys, incremental.rebuild_summary_pairs):
        plan = rebuild(tb, changed, HOURS[-1], history)._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftSemi" not in plan
