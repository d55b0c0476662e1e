"""What must hold for stored tables after loads, repairs and regrading."""

import pytest
from pyspark.sql import functions as F

from examlens.functions import floor_hour
from examlens.operators import time_window
from examlens.plans import facts, incremental, regrading, runs
from examlens.plans.audits import FOREIGN_KEYS
from examlens.plans.sessions import DEFAULT_AS_OF
from examlens.schemas import PRIMARY_KEYS
from examlens.sources import Tables
from examlens.sources.constrained import LOAD_ORDER, accepted_rows, is_json, load_with_constraints, quarantined_rows
from examlens.sources.store import FactStore
from tests.oracle import rows


def same(a, b):
    return rows(a.toPandas(), a.columns) == rows(b.select(*a.columns).toPandas(), a.columns)


def test_loaded_tables_keep_their_references(spark, sf001, scratch):
    tables = Tables(spark, sf001)
    first = load_with_constraints(spark, tables, scratch)
    assert first.count() > 0 and same(first, load_with_constraints(spark, tables, scratch))
    loaded = {name: accepted_rows(spark, scratch, name) for name in LOAD_ORDER}
    for child, column, parent, key in FOREIGN_KEYS:
        references = loaded[child].where(F.col(column).isNotNull())
        assert references.join(loaded[parent].select(F.col(key).alias(column)), column, "left_anti").count() == 0
    for name, df in loaded.items():
        rejected = quarantined_rows(spark, scratch, name).select(PRIMARY_KEYS[name])
        kept = df.select(PRIMARY_KEYS[name])
        assert same(kept.unionByName(rejected), tables[name].select(PRIMARY_KEYS[name]).distinct())


@pytest.mark.parametrize("text, valid", [
    ('{"A": "x"}', True), ("[]", True), ('"text"', True), ("1", True), (' {"A": [1, {}]} ', True),
    ('{"A": "x"', False), ("", False), (" ", False), ("{} {}", False), ("{}, {}", False), ("1] [2", False), ("1], [2", False),
    ("['A']", False), ("{'a': 'b'}", False), ('"a\tb"', False), ('"a\\tb\\""', True), ("[1.5e3, true, null]", True), ("NaN", False),
    ("{}]", False), ('1, "end": 0}', False), ("text", False),
])
def test_exactly_one_json_value(spark, text, valid):
    assert spark.createDataFrame([(text,)], "v string").select(is_json("v")).first()[0] is valid


def test_recovery_closes_every_gap_and_keeps_later_activity(spark, sf0001, scratch):
    tables, store = Tables(spark, sf0001), FactStore(spark, scratch, buckets=4)
    missed = runs.uncovered_run_hours(tables.run_log).where("pipeline_name = 'interaction_hourly'")
    history = time_window(tables.answers, "timestamp", None, DEFAULT_AS_OF)
    fact = facts.question_interaction_fact(history, tables.questions)
    touched = history.join(missed, floor_hour("timestamp") == F.col("hour_start"), "left_semi")
    # The store lacks every key that was answered in a missed hour.
    stale = fact.join(touched.select(*facts.INTERACTION_KEY).distinct(), facts.INTERACTION_KEY, "left_anti")
    assert 0 < stale.count() < fact.count()
    store.overwrite("question_interaction_fact", stale)
    appended = incremental.recover_missed_runs(store, tables, tables.run_log)
    assert appended.count() == store.read("run_log").count() > 0
    assert same(store.read("question_interaction_fact"), fact)
    assert incremental.recover_missed_runs(store, tables, tables.run_log).count() == 0


def test_regrading_equals_a_rebuild_under_the_new_keys(spark, sf0001, scratch):
    tables, store = Tables(spark, sf0001), FactStore(spark, scratch, buckets=4)
    t = tables
    store.overwrite("question_interaction_fact", facts.question_interaction_fact(t.answers, t.questions))
    store.overwrite("test_summary_fact", facts.test_summary_fact(t.answers, t.questions, t.sessions, t.submissions))
    # Made up for the test: every tenth question gets the key B.
    corrections = t.questions.where("question_id % 10 = 0").select("question_id", F.lit("B").alias("correct_option"))
    changes = regrading.regrade_corrected_keys(store, tables, corrections)
    assert changes.where("score_change != 0").count() > 0
    new = regrading.with_corrected_keys(t.questions, corrections)
    summary = facts.test_summary_fact(t.answers, new, t.sessions, t.submissions)
    assert same(store.read("question_interaction_fact"), facts.question_interaction_fact(t.answers, new))
    assert same(store.read("test_summary_fact"), summary)


def test_a_window_loaded_again_is_there_once(spark, sf0001, scratch):
    tables, store = Tables(spark, sf0001), FactStore(spark, scratch, buckets=4)
    first, second = ("2026-10-01", "2026-10-02"), ("2026-10-02", "2026-10-03")
    for window in (first, second, first):
        incremental.load_interaction_fact_window(store, tables, *window)
    parts = [facts.question_interaction_fact(tables.answers, tables.questions, *window) for window in (first, second)]
    assert same(store.read("question_interaction_fact"), parts[0].unionByName(parts[1]))
