"""Stored dashboard datasets, and cleaning up replaced versions."""

import pytest

from examlens.operators import time_window
from examlens.plans import datasets, facts, incremental, questions
from examlens.sources import Tables
from examlens.sources.store import FactStore
from tests.edge_rows import t, write_edge_tables
from tests.oracle import rows


def same(a, b):
    return rows(a.toPandas(), a.columns) == rows(b.select(*a.columns).toPandas(), a.columns)


@pytest.fixture
def env(spark, scratch):
    return Tables(spark, write_edge_tables(spark, f"{scratch}/tables")), FactStore(spark, f"{scratch}/store", buckets=4)


def test_datasets_follow_the_fact_without_reading_answers(env):
    tb, store = env
    for end in ("10:06:00", "10:41:00", "10:41:00", "11:30:00"):
        incremental.refresh_interaction_fact(store, tb, t("10:00:00"), t(end))
        datasets.refresh_dashboard_datasets(store)
        fact = facts.question_interaction_fact(time_window(tb.answers, "timestamp", None, t(end)), tb.questions)
        assert same(datasets.question_insights(store), questions.question_insights(fact))
    assert same(datasets.session_level_stats(store), questions.session_level_stats(fact))
    assert same(datasets.accuracy_over_time(store), questions.accuracy_over_time(fact))
    files = datasets.question_insights(store).inputFiles()
    assert files and all("question_totals" in path for path in files)


def test_changed_fact_rows_are_taken_back(env):
    tb, store = env
    fact = facts.question_interaction_fact(tb.answers, tb.questions)
    store.overwrite("question_interaction_fact", fact)
    datasets.refresh_dashboard_datasets(store)
    # Made up for the test: all rows move to other days, and one is removed.
    moved = fact.where("student_id != 3").selectExpr(
        *[f"{c} + interval 2 days AS {c}" if c.endswith("answer_time") else c for c in fact.columns]
    )
    store.overwrite("question_interaction_fact", moved)
    datasets.refresh_dashboard_datasets(store)
    assert same(datasets.question_insights(store), questions.question_insights(moved))
    assert same(datasets.accuracy_over_time(store), questions.accuracy_over_time(moved))


def test_clean_up_spares_readers_shared_data_and_other_jobs(env, spark):
    tb, store = env
    table = "question_interaction_fact"
    fact = facts.question_interaction_fact(tb.answers, tb.questions)
    other = FactStore(spark, store.root, buckets=4)
    other.overwrite(table, fact)
    store.overwrite(table, fact.where("student_id = 1"))
    store.replace(table, fact.where("student_id = 2"))
    with store.reading(table) as old:
        store.replace(table, fact.where("student_id = 3"))
        store.overwrite(table, fact)
        with pytest.raises(Exception):
            store.overwrite(table, fact.selectExpr("*", "1 AS extra").withColumn("time_spent", fact.time_spent / 0))
        assert store.remove_unused(table) == [2, 4]
        assert same(old, fact.where("student_id IN (1, 2)"))
    assert store.remove_unused(table) == [3]
    assert store.remove_unused(table) == []
    # What is left: the newest version, and the one that another job wrote.
    assert store.log(table).numbers() == [1, 5]
    assert same(store.read(table), fact)
    assert len({path.split("/")[-2] for path in store.replaced(table)}) == 1
