"""Invariants: results do not depend on row order or partitioning, and
counts add up across the facts."""

import pytest
from pyspark.sql import functions as F

from examlens.plans import facts
from examlens.sources import Tables
from tests.oracle import rows


@pytest.fixture(scope="module")
def tb(spark, sf001):
    return Tables(spark, sf001)


def _sorted(df):
    return rows(df.toPandas(), list(df.columns))


def test_facts_do_not_depend_on_partitioning(tb):
    shuffled = tb.answers.repartition(13, F.rand(seed=5)).sortWithinPartitions(F.rand(seed=6))
    base = facts.question_interaction_fact(tb.answers, tb.questions)
    again = facts.question_interaction_fact(shuffled, tb.questions)
    assert _sorted(base) == _sorted(again)
    s1 = facts.test_summary_fact(tb.answers, tb.questions, tb.sessions, tb.submissions)
    s2 = facts.test_summary_fact(shuffled, tb.questions, tb.sessions.repartition(3), tb.submissions.repartition(5))
    assert _sorted(s1) == _sorted(s2)


def test_attempts_add_up(tb):
    graded = facts.graded_answers(tb.answers, tb.questions)
    f1 = facts.question_interaction_fact(tb.answers, tb.questions)
    assert f1.agg(F.sum("answer_count")).first()[0] == graded.count()
    f2 = facts.test_summary_fact(tb.answers, tb.questions, tb.sessions, tb.submissions)
    kept = graded.join(tb.sessions.select("session_id"), "session_id").count()
    assert f2.agg(F.sum("questions_answered")).first()[0] == kept


def test_funnel_answered_all_matches_the_list(tb):
    f3 = facts.test_funnel_fact(tb.tests, tb.questions, tb.sessions, tb.answers, tb.submissions)
    listed = facts.students_answered_all(tb.answers, tb.questions).groupBy("test_id").count()
    got = {r["test_id"]: r["students_answered_all"] for r in f3.collect() if r["students_answered_all"]}
    assert got == {r["test_id"]: r["count"] for r in listed.collect()}
