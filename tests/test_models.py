"""Approximate metrics against exact values; models against held-out data."""

import math
import random

from pyspark.sql import functions as F

from examlens.plans import approx, facts, risk
from examlens.sources import Tables


def test_approx_students_within_ten_percent(spark, sf001):
    tb = Tables(spark, sf001)
    exact = {r["test_id"]: r["n"] for r in tb.sessions.where("test_id IS NOT NULL").groupBy("test_id")
             .agg(F.count_distinct("student_id").alias("n")).collect()}
    got = {r["test_id"]: r["approx_students"] for r in approx.approx_students_per_test(tb.sessions).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    tb = Tables(spark, sf001)
    f1 = facts.question_interaction_fact(tb.answers, tb.questions)
    got = {r["question_id"]: r for r in approx.approx_question_time_quantiles(f1).collect()}
    values = {}
    for r in f1.where("time_spent IS NOT NULL").select("question_id", "time_spent").collect():
        values.setdefault(r[0], []).append(r[1])
    for q, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[q]["values_n"] == n
        for p, col in [(0.5, "median_time_spent"), (0.9, "p90_time_spent")]:
            target = math.ceil(p * n)
            ok = [vs[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n + 1]
            assert got[q][col] in ok


def test_risk_model_beats_chance_on_held_out_sittings(spark, sf001):
    tb = Tables(spark, sf001)
    scored = risk.completion_risk_model(tb.sessions, tb.answers, tb.questions, tb.submissions).cache()
    held = [(r["risk"], r["label"]) for r in scored.where("split = 'holdout'").collect()]
    pos = [p for p, y in held if y == 1.0]
    neg = [p for p, y in held if y == 0.0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.6
    assert scored.where("flagged AND state <> 'active'").count() == 0


def test_approx_score_quartiles_within_rank_bound(spark, sf001):
    tb = Tables(spark, sf001)
    f2 = facts.test_summary_fact(tb.answers, tb.questions, tb.sessions, tb.submissions)
    got = approx.approx_score_quartiles(f2).first()
    vs = sorted(r[0] for r in f2.where("score IS NOT NULL").select("score").collect())
    n = len(vs)
    assert got["scores_n"] == n
    for p, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
        target = math.ceil(p * n)
        assert got[col] in [vs[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n + 1]
