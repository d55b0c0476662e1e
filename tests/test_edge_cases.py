"""Hand-worked results on the small edge-case tables (see edge_rows.py)."""

import datetime as dt

import pytest

from examlens.plans import dashboard, facts, questions, runs, sessions
from tests.edge_rows import AS_OF, edge_tables, t


@pytest.fixture(scope="module")
def tb(spark):
    return edge_tables(spark)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_interaction_fact(tb):
    f1 = by_key(facts.question_interaction_fact(tb["answers"], tb["questions"]), "student_id", "test_id", "question_id")
    assert set(f1) == {(1, 1, 11), (1, 1, 12), (1, 2, 21), (2, 1, 11), (2, 1, 12), (3, 1, 11)}
    r = f1[(1, 1, 11)]
    assert (r["answer_count"], r["final_answer_option"], r["is_correct"], r["revisited"], r["time_spent"]) == (
        2, "A", True, True, 30.5)
    r = f1[(1, 1, 12)]
    assert (r["answer_count"], r["final_answer_option"], r["is_correct"], r["time_spent"]) == (2, "C", False, 60.0)
    # Tied timestamps: the larger answer id is the later attempt.
    r = f1[(2, 1, 11)]
    assert (r["answer_count"], r["final_answer_option"], r["is_correct"], r["time_spent"]) == (2, "D", False, 0.0)
    # A cleared final answer stays null, and so does its correctness.
    r = f1[(3, 1, 11)]
    assert (r["final_answer_option"], r["is_correct"], r["time_spent"]) == (None, None, 60.0)
    assert f1[(1, 2, 21)]["is_correct"] is True


def test_interaction_fact_window(tb):
    f1 = by_key(
        facts.question_interaction_fact(tb["answers"], tb["questions"], t("10:00:00"), t("11:00:00")),
        "student_id", "test_id", "question_id",
    )
    r = f1[(1, 1, 12)]
    assert (r["answer_count"], r["final_answer_option"], r["is_correct"]) == (1, "B", True)


def test_interaction_fact_lenient(tb):
    f1 = by_key(facts.question_interaction_fact(tb["answers"], tb["questions"], lenient=True),
                "student_id", "test_id", "question_id")
    r = f1[(3, 1, 11)]
    assert (r["final_answer_option"], r["is_correct"], r["answer_count"]) == ("A", True, 2)


def test_summary_fact(tb):
    f2 = by_key(facts.test_summary_fact(tb["answers"], tb["questions"], tb["sessions"], tb["submissions"]),
                "student_id", "test_id")
    assert set(f2) == {(1, 1), (2, 1), (3, 1)}
    r = f2[(1, 1)]
    assert (r["test_start_time"], r["test_submit_time"], r["completion_status"]) == (
        t("10:00:00"), t("11:01:00"), "completed")
    assert (r["total_sessions"], r["total_questions"], r["questions_answered"], r["questions_revisited"]) == (1, 2, 4, 2)
    assert (r["avg_time_per_question"], r["total_time_spent"], r["score"]) == (900.0, 3600.0, 0.5)
    r = f2[(2, 1)]
    assert (r["test_start_time"], r["test_submit_time"], r["completion_status"]) == (
        t("10:05:00"), t("10:45:00"), "completed")
    assert (r["total_sessions"], r["questions_answered"], r["total_time_spent"]) == (2, 3, 2100.0)
    assert r["score"] == pytest.approx(2 / 3)
    r = f2[(3, 1)]
    assert (r["test_submit_time"], r["completion_status"], r["score"]) == (None, None, 1.0)


def test_summary_fact_null_is_wrong(tb):
    f2 = by_key(facts.test_summary_fact(tb["answers"], tb["questions"], tb["sessions"], tb["submissions"],
                                        null_is_wrong=True), "student_id", "test_id")
    assert f2[(3, 1)]["score"] == 0.5


def test_funnel_fact(tb):
    f3 = by_key(facts.test_funnel_fact(tb["tests"], tb["questions"], tb["sessions"], tb["answers"], tb["submissions"]),
                "test_id")
    cols = ["questions_created", "students_enrolled", "students_started", "students_completed",
            "students_answered_all", "students_dropped_midway"]
    assert [f3[(1,)][c] for c in cols] == [2, 4, 3, 2, 2, 1]
    assert [f3[(2,)][c] for c in cols] == [1, 2, 2, 0, 1, 0]
    assert [f3[(3,)][c] for c in cols] == [0, 0, 0, 0, 0, 0]
    windowed = facts.test_funnel_fact(tb["tests"], tb["questions"], tb["sessions"], tb["answers"], tb["submissions"],
                                      t("10:00:00"), t("11:00:00"))
    assert sorted(r["test_id"] for r in windowed.collect()) == [1, 2]


def test_headline_counts(tb):
    assert sessions.tests_started(tb["sessions"]).first()[0] == 6
    assert sessions.tests_completed(tb["submissions"]).first()[0] == 2
    assert sessions.tests_not_completed(tb["submissions"]).first()[0] == 1
    expired = by_key(sessions.expired_sessions_by_test(tb["sessions"], tb["submissions"], AS_OF), "test_id")
    assert {k: v["expired_sessions"] for k, v in expired.items()} == {(1,): 1, (2,): 1}


def test_most_correct_questions(tb):
    f1 = facts.question_interaction_fact(tb["answers"], tb["questions"])
    top = [(r["question_id"], r["accuracy_percent"]) for r in questions.most_correct_questions(f1).orderBy("rank_no").collect()]
    assert top == [(21, 100.0), (12, 50.0), (11, 33.33)]


def test_session_monitor(tb):
    mon = by_key(sessions.session_monitor(tb["sessions"], tb["tests"], tb["submissions"], AS_OF), "session_id")
    # Expiring exactly at the as-of time is still active.
    assert mon[(105,)]["state"] == "active"
    assert mon[(104,)]["abandoned"] is True and mon[(106,)]["abandoned"] is True
    assert mon[(102,)]["abandoned"] is False


def test_next_run_window(tb):
    w = by_key(runs.next_run_window(tb["run_log"], AS_OF, names=["d"]), "pipeline_name")
    assert w[("a",)]["window_start"] == t("10:00:00")
    assert w[("b",)]["window_start"] == t("10:30:00")
    assert w[("c",)]["window_start"] == t("08:00:00")
    assert w[("d",)]["window_start"] == t("11:00:00")
    assert all(r["window_end"] == AS_OF for r in w.values())


def test_consecutive_failures(tb):
    alerts = runs.consecutive_failure_alerts(tb["run_log"]).collect()
    assert [(r["pipeline_name"], r["latest_run_id"], r["failed_runs"]) for r in alerts] == [("a", 3, 2)]


def test_student_quartiles_share_ties(spark):
    rows = [(s, 1, None, None, None, 1, 1, 1, 0, 0.0, 0.0, score)
            for s, score in [(1, 0.1), (2, 0.5), (3, 0.5), (4, 0.5), (5, 0.9), (6, None)]]
    from examlens.schemas import TEST_SUMMARY_FACT

    f2 = spark.createDataFrame(rows, TEST_SUMMARY_FACT)
    got = {r["student_id"]: r["quartile"] for r in dashboard.student_performance(f2).collect()}
    # ranks 1, 2, 2, 2, 5 of n = 5 -> quartiles 1, 1, 1, 1, 4; no score -> none
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 4, 6: None}


def test_dashboard_filters(tb):
    f2 = facts.test_summary_fact(tb["answers"], tb["questions"], tb["sessions"], tb["submissions"])
    rows = dashboard.dashboard_filtered_attempts(f2, tb["tests"], date_from=dt.date(2024, 6, 1),
                                                 test_name="Algebra", completion_status="completed").collect()
    assert sorted(r["student_id"] for r in rows) == [1, 2]
    assert dashboard.dashboard_filtered_attempts(f2, tb["tests"], test_name="algebra").count() == 0


def test_dashboard_question_filters(tb):
    f1 = facts.question_interaction_fact(tb["answers"], tb["questions"])
    f2 = facts.test_summary_fact(tb["answers"], tb["questions"], tb["sessions"], tb["submissions"])
    by_q = dashboard.dashboard_filtered_attempts(f2, tb["tests"], question_id=12, f1=f1).collect()
    assert sorted(r["student_id"] for r in by_q) == [1, 2]
    hard = tb["questions"].where("question_id = 11").select("question_id")
    by_attr = dashboard.dashboard_filtered_attempts(f2, tb["tests"], f1=f1, question_attributes=hard).collect()
    assert sorted(r["student_id"] for r in by_attr) == [1, 2, 3]
