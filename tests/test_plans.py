"""Physical plans: native expressions only, filters at the scan, no all-pairs joins."""

import pytest

from examlens.plans import facts
from examlens.plans.assessment import question_response_times, student_topic_mastery
from examlens.plans.history import catch_up
from examlens.plans.incremental import compact_appended_interactions
from examlens.plans.questions import session_level_stats
from examlens.plans.risk import completion_risk_model
from examlens.sources import Tables
from examlens.sources.store import FactStore


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tb(spark, sf001):
    return Tables(spark, sf001)


def builders(tb):
    return {
        "interaction": facts.question_interaction_fact(tb.answers, tb.questions, "2026-11-02 00:00:00", "2026-11-02 01:00:00"),
        "summary": facts.test_summary_fact(tb.answers, tb.questions, tb.sessions, tb.submissions,
                                           "2026-11-02 00:00:00", "2026-11-03 00:00:00"),
        "funnel": facts.test_funnel_fact(tb.tests, tb.questions, tb.sessions, tb.answers, tb.submissions,
                                         "2026-10-01 00:00:00", "2026-11-01 00:00:00"),
    }


@pytest.mark.parametrize("name", ["interaction", "summary", "funnel"])
def test_no_python_and_no_cartesian(tb, name):
    text = plan(builders(tb)[name])
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in text


def test_window_bounds_reach_the_scan(tb):
    text = plan(builders(tb)["interaction"])
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_interaction_fact_prunes_unused_columns(tb):
    text = plan(builders(tb)["interaction"])
    schema = [line for line in text.splitlines() if "answers.parquet" in line][0]
    assert "session_id" not in schema


def test_scorecard_reads_the_answers_once(tb):
    text = plan(facts.test_scorecard(tb.answers, tb.questions, tb.sessions, tb.submissions))
    assert text.count("answers.parquet") == 1


@pytest.fixture
def shuffles(spark):
    """Counts the shuffles of a frame when no table is small enough to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield lambda df: plan(df).count("Exchange hashpartitioning")
    spark.conf.set(name, before)


def test_interaction_fact_shuffles_answers_and_questions_once(tb, shuffles):
    assert shuffles(facts.question_interaction_fact(tb.answers, tb.questions)) == 2


def test_session_stats_add_one_shuffle_to_the_fact(tb, shuffles):
    assert shuffles(session_level_stats(facts.question_interaction_fact(tb.answers, tb.questions))) == 3


def test_response_times_shuffle_answers_once_by_session(tb, shuffles):
    assert shuffles(question_response_times(tb.answers, tb.questions, tb.sessions)) == 15


def test_risk_is_scored_on_stored_features(tb):
    text = plan(completion_risk_model(tb.sessions, tb.answers, tb.questions, tb.submissions))
    assert "answers.parquet" not in text


def test_compaction_shuffles_the_appended_rows_once(spark, scratch, shuffles, monkeypatch):
    store, counted = FactStore(spark, scratch), []
    store.ensure_tables(["question_interaction_fact"])
    monkeypatch.setattr(store, "overwrite", lambda table, df: counted.append(shuffles(df)))
    compact_appended_interactions(store)
    assert counted == [1]


def test_summary_fact_does_not_multiply_the_answers(tb):
    assert "Expand" not in plan(facts.test_summary_fact(tb.answers, tb.questions, tb.sessions, tb.submissions))


def test_stored_keys_are_replaced_in_one_shuffle(spark, tb, scratch, shuffles, monkeypatch):
    store, counted = FactStore(spark, scratch, buckets=4), []
    fact = facts.question_interaction_fact(tb.answers, tb.questions)
    store.overwrite("question_interaction_fact", fact)
    monkeypatch.setattr(store, "_switch", lambda table, before, df, *_: counted.append(plan(df).count("Exchange ")))
    store.replace("question_interaction_fact", fact.limit(5))
    assert counted == [1]


def test_whole_facts_are_written_where_they_were_computed(spark, tb, scratch, shuffles, monkeypatch):
    store, written = FactStore(spark, scratch, buckets=4), []
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.parquet", lambda writer, path: written.append(shuffles(writer._df)))
    interactions = facts.question_interaction_fact(tb.answers, tb.questions)
    summaries = facts.test_summary_fact(tb.answers, tb.questions, tb.sessions, tb.submissions)
    store.overwrite("question_interaction_fact", interactions)
    store.overwrite("test_summary_fact", summaries)
    assert written == [shuffles(interactions), shuffles(summaries)]


def test_new_answers_enter_the_history_in_one_shuffle(spark, tb, scratch, monkeypatch):
    store, counted = FactStore(spark, scratch), []
    monkeypatch.setattr(store, "_written", lambda table, df, load: counted.append(plan(df).count("Exchange ")) or [])
    catch_up(store, tb.answers)
    assert counted == [1]


def test_topics_are_not_counted_in_the_tasks_that_build_interactions(spark):
    interactions = spark.createDataFrame([(1, 2, True)], "student_id long, question_id long, is_correct boolean")
    tags = spark.createDataFrame([(1, 2, "sets")], "tag_id long, question_id long, topic string")
    lines = plan(student_topic_mastery(interactions, tags)).splitlines()
    by_topic = [line for line in lines if "hashpartitioning(student_id" in line]
    assert by_topic and all("REPARTITION_BY_NUM" in line for line in by_topic)
