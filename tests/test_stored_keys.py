"""A stored key keeps one row, and its bucket, whatever arrives later."""

import datetime as dt
from dataclasses import replace

import pytest

from examlens.plans.sessions import session_state_counts
from examlens.sources.store import FactStore
from examlens.sources.versions import ChangedMeanwhile, VersionLog


def interactions(store, *rows):
    """Rows of (test, day of the first answer) of one student and question."""
    schema = store.schema("question_interaction_fact")
    values = [
        {"student_id": 1, "test_id": test, "question_id": 3, "first_answer_time": dt.datetime(2026, 9, day)} for test, day in rows
    ]
    return store.spark.createDataFrame([tuple(v.get(name) for name in schema.names) for v in values], schema)


def stored(store):
    rows = store.read("question_interaction_fact").collect()
    return sorted((row["test_id"], row["first_answer_time"].day) for row in rows)


def test_another_bucket_count_keeps_one_row_for_each_key(spark, scratch):
    first = FactStore(spark, f"{scratch}/store", buckets=4)
    first.replace("question_interaction_fact", interactions(first, (1, 5), (2, 5), (3, 5)))
    other = FactStore(spark, f"{scratch}/store", buckets=64)
    other.replace("question_interaction_fact", interactions(other, (1, 6), (2, 6), (3, 6)))
    assert stored(first) == [(1, 6), (2, 6), (3, 6)]


def test_a_table_filed_by_test_and_student_keeps_one_row_for_each_key(spark, scratch, monkeypatch):
    store = FactStore(spark, f"{scratch}/store", buckets=4)
    with monkeypatch.context() as older:
        older.setattr("examlens.sources.store.FILED_BY", {})
        store.replace("question_interaction_fact", interactions(store, (1, 5), (2, 5), (3, 5)))
    version = VersionLog.version
    monkeypatch.setattr(VersionLog, "version", lambda log, number: replace(version(log, number), by_part=False))
    store.replace("question_interaction_fact", interactions(store, (1, 6), (2, 6), (3, 6)))
    assert stored(store) == [(1, 6), (2, 6), (3, 6)]


def test_a_change_that_dies_halfway_changes_nothing(spark, scratch, monkeypatch):
    store = FactStore(spark, f"{scratch}/store", buckets=1)
    store.replace("question_interaction_fact", interactions(store, (1, 5), (2, 5)))

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr("examlens.sources.versions.VersionLog.commit", die)
        with pytest.raises(KeyboardInterrupt):
            store.replace("question_interaction_fact", interactions(store, (1, 6)))
    assert stored(store) == [(1, 5), (2, 5)] and len(store.replaced("question_interaction_fact")) == 1
    store.replace("question_interaction_fact", interactions(store, (1, 6)))
    assert stored(store) == [(1, 6), (2, 5)]


def test_a_change_of_an_outdated_version_fails(spark, scratch):
    store = FactStore(spark, f"{scratch}/store")
    store.append("question_interaction_fact", interactions(store, (1, 5)))
    log = store.log("question_interaction_fact")
    before = log.current()
    store.append("question_interaction_fact", interactions(store, (2, 5)))
    with pytest.raises(ChangedMeanwhile):
        log.commit(before, [], 64)
    assert stored(store) == [(1, 5), (2, 5)]


def test_replayed_hours_clear_a_day_left_without_rows(spark, scratch):
    store, table = FactStore(spark, f"{scratch}/store"), "question_interaction_fact_hourly"
    schema = store.schema(table)
    rows = [tuple({"window_start": dt.datetime(2026, 9, day, 8)}.get(name) for name in schema.names) for day in (1, 2)]
    store.append(table, spark.createDataFrame(rows, schema))
    store.replace_range(table, spark.createDataFrame([], schema), "window_start", "2026-09-01 00:00:00", "2026-09-02 00:00:00")
    assert [row["window_start"].day for row in store.read(table).collect()] == [2]


def test_an_earlier_attempt_that_arrives_late_replaces_the_row(spark, scratch):
    store = FactStore(spark, f"{scratch}/store", buckets=4)
    schema = store.schema("question_interaction_fact")

    def row(day):
        values = {"student_id": 1, "test_id": 2, "question_id": 3, "first_answer_time": dt.datetime(2026, 9, day)}
        return spark.createDataFrame([tuple(values.get(name) for name in schema.names)], schema)

    store.replace("question_interaction_fact", row(5))
    store.replace("question_interaction_fact", row(2))
    (stored,) = store.read("question_interaction_fact").collect()
    assert stored["first_answer_time"].day == 2


def test_state_counts_of_no_sessions_are_one_row_of_zeros(spark):
    none = spark.createDataFrame([], "test_id long, state string, abandoned boolean")
    assert [tuple(row) for row in session_state_counts(none).collect()] == [(None, 0, 0, 0)]
