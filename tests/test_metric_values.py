"""Metrics against values worked out by hand from the small edge-case tables."""

import datetime as dt

import pytest

from examlens.plans import assessment, audits, copying, dashboard, facts, questions, sessions
from examlens.schemas import BASE_TABLES, QUESTION_INTERACTION_FACT, TEST_SUMMARY_FACT
from tests.edge_rows import edge_tables, t


@pytest.fixture(scope="module")
def tb(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def f1(tb):
    return facts.question_interaction_fact(tb["answers"], tb["questions"])


@pytest.fixture(scope="module")
def f2(tb):
    return facts.test_summary_fact(tb["answers"], tb["questions"], tb["sessions"], tb["submissions"])


def values(df):
    """All rows, floats to six decimals, in the order of their text."""
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(rows, key=str)


def test_scorecard(tb):
    got = facts.test_scorecard(tb["answers"], tb["questions"], tb["sessions"], tb["submissions"])
    assert values(got) == [
        (1, 1, t("10:00:00"), t("11:01:00"), "completed", 1, 2, 2, 2, 1, 50.0, 3660.0, 1830.0),
        (2, 1, t("10:05:00"), t("10:45:00"), "completed", 2, 2, 2, 1, 1, 50.0, 2400.0, 1200.0),
        (3, 1, t("10:10:00"), None, None, 1, 2, 1, 1, 0, 0.0, None, None),
    ]


def test_submission_funnel_and_extremes(tb):
    funnel = facts.submission_funnel(tb["submissions"], tb["sessions"])
    assert values(funnel) == [(1, 3, 2, 1, 66.67, 2620.0), (2, 1, 0, 0, 0.0, 900.0)]
    assert values(dashboard.completion_extremes(funnel)) == [("highest", 1, 66.67), ("lowest", 2, 0.0)]


def test_headline_tiles(tb, f2):
    got = dashboard.overall_kpis(tb["sessions"], tb["submissions"], f2)
    assert values(got) == [(6, 2, 1, 50.0, 0.722222, 3030.0)]


def test_overview_of_tests(tb, f2):
    funnel = facts.test_funnel_fact(tb["tests"], tb["questions"], tb["sessions"], tb["answers"], tb["submissions"])
    outcomes = facts.submission_funnel(tb["submissions"], tb["sessions"])
    assert values(dashboard.test_overview(tb["tests"], f2, funnel, outcomes)) == [
        (1, "Algebra", 3, 3, 2, 66.67, 1920.0, 0.722222),
        (2, "Biology", 0, 2, 0, 0.0, None, None),
        (3, "Chemistry", 0, 0, 0, None, None, None),
    ]


def test_score_improvement_follows_start_times(spark):
    def attempt(student, test, start, score):
        return (student, test, start, None, None, 1, 1, 1, 0, 0.0, 0.0, score)

    f2 = spark.createDataFrame(
        [attempt(1, 8, t("11:00:00"), 0.75), attempt(1, 9, t("10:00:00"), 0.5), attempt(1, 7, None, None),
         attempt(None, 9, t("10:00:00"), 1.0)],
        TEST_SUMMARY_FACT,
    )
    assert values(dashboard.score_improvement(f2)) == [
        (1, 7, None, None, None, None, None),
        (1, 8, t("11:00:00"), 0.75, 9, 0.5, 0.25),
        (1, 9, t("10:00:00"), 0.5, 7, None, None),
    ]


def test_session_duration_and_late_answers(spark, tb):
    assert values(sessions.avg_session_duration(tb["sessions"], tb["answers"])) == [(5, 780.0)]
    # Session 102 expires at 10:35; an answer at that moment is late already.
    late = spark.createDataFrame(
        [(20, 2, 1, 12, 102, "B", t("10:40:00")), (21, 2, 1, 12, 102, "B", t("10:35:00"))], BASE_TABLES["answers"]
    )
    got = sessions.answers_after_session_expiry(tb["answers"].unionByName(late), tb["sessions"])
    assert values(got) == [(1, 2, 1, 300.0)]


def test_question_rankings(f1):
    assert values(questions.slowest_questions(f1)) == [(1, 11, 30.166667), (2, 12, 30.0), (3, 21, 0.0)]
    assert values(questions.most_incorrect_questions(f1)) == [(1, 11, 3, 2, 66.67), (2, 12, 2, 1, 50.0), (3, 21, 1, 0, 0.0)]
    assert values(questions.most_revisited_questions(f1)) == [(1, 11, 3, 3, 100.0), (2, 12, 2, 1, 50.0), (3, 21, 1, 0, 0.0)]
    assert values(questions.top_revisit_counts(f1)) == [(1, 11, 3), (2, 12, 1), (3, 21, 0)]


def test_audits(spark, tb):
    people = spark.createDataFrame(
        [(1, "A", "a@x"), (3, "B", "a@x"), (2, "C", "A@x"), (4, "D", None), (5, "E", None), (5, "F", "f@x")],
        BASE_TABLES["students"],
    )
    tables = tb | {"students": people.where("student_id != 3")}
    assert values(audits.duplicate_emails(people, tb["teachers"])) == [("students", "a@x", 2, [1, 3])]
    assert values(audits.primary_key_violations(tables)) == [("answers", 3, "repeated", 2), ("students", 5, "repeated", 2)]
    assert values(audits.orphan_references(tables)) == [
        ("answers", "student_id", 3, 3), ("sessions", "student_id", 3, 2), ("submissions", "student_id", 3, 1),
    ]


def test_options_against_the_rest_of_the_test(tb, f1):
    assert values(assessment.item_option_analysis(f1, tb["questions"])) == [
        (11, "A", 1, 33.33, True, -1.0),
        (11, "D", 1, 33.33, False, 1.0),
        (11, None, 1, 33.33, None, None),
        (12, "B", 1, 50.0, True, -1.0),
        (12, "C", 1, 50.0, False, 1.0),
        (21, "C", 1, 100.0, True, None),
    ]


def test_response_times(tb):
    got = assessment.question_response_times(tb["answers"], tb["questions"], tb["sessions"])
    assert values(got) == [(11, 6, 35.083333, 45.25), (12, 3, 1209.833333, 60.0)]


def test_equal_wrong_answers_close_in_time(spark):
    def wrong(student, question, time, option="B"):
        return (student, 1, question, time, time, 1, option, False, False, 0.0)

    f1 = spark.createDataFrame(
        [
            wrong(1, 1, t("10:00:59")), wrong(2, 1, t("10:01:59")), wrong(3, 1, t("10:01:59.000001")),
            wrong(1, 2, t("10:05:00")), wrong(2, 2, t("10:05:00")), wrong(3, 2, t("10:05:00"), "C"),
            wrong(3, 3, t("10:09:00")), wrong(None, 2, t("10:05:00")),
        ],
        QUESTION_INTERACTION_FACT,
    )
    assert values(copying.matching_wrong_answers(f1)) == [(1, 1, 2, 2, 2, 2)]
    one = copying.matching_wrong_answers(f1, dt.timedelta(seconds=60), 1)
    assert values(one) == [(1, 1, 2, 2, 2, 2), (1, 2, 3, 1, 2, 3)]
    assert values(copying.matching_wrong_answers(f1, dt.timedelta(0), 1)) == [(1, 1, 2, 1, 2, 2)]
