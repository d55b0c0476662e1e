"""One scheduled job that refreshes every dashboard dataset from stored facts.

The three facts and the submission funnel are built once and written to the
store; every dataset is then computed from the stored facts (not from the
raw tables again) and written as its own Parquet table. The result lists
each dataset with its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.plans import dashboard, facts, questions, sessions
from examlens.sources.store import FactStore


def dashboard_datasets(f1: DataFrame, f2: DataFrame, f3: DataFrame, funnel: DataFrame, t) -> dict[str, DataFrame]:
    """Every dashboard dataset, keyed by name, from the facts and base tables."""
    monitor = sessions.session_monitor(t["sessions"], t["tests"], t["submissions"])
    return {
        "overall_kpis": dashboard.overall_kpis(t["sessions"], t["submissions"], f2),
        "avg_time_to_submit": dashboard.avg_time_to_submit(f2),
        "avg_time_to_submit_completed": dashboard.avg_time_to_submit(f2, completed_only=True),
        "student_performance": dashboard.student_performance(f2),
        "score_improvement": dashboard.score_improvement(f2),
        "attempts_per_test": dashboard.attempts_per_test(f2, t["tests"]),
        "most_attempted_test": dashboard.most_attempted_test(f2, t["tests"]),
        "test_overview": dashboard.test_overview(t["tests"], f2, f3, funnel),
        "completion_extremes": dashboard.completion_extremes(funnel),
        "funnel_view": funnel.drop("avg_submit_time"),
        "question_insights": questions.question_insights(f1),
        "most_incorrect_questions": questions.most_incorrect_questions(f1),
        "top_revisit_counts": questions.top_revisit_counts(f1),
        "avg_question_accuracy": questions.avg_question_accuracy(f1),
        "accuracy_over_time": questions.accuracy_over_time(f1),
        "slowest_questions": questions.slowest_questions(f1),
        "most_correct_questions": questions.most_correct_questions(f1),
        "most_revisited_questions": questions.most_revisited_questions(f1),
        "avg_question_timeline": questions.avg_question_timeline(f1),
        "session_level_stats": questions.session_level_stats(f1),
        "session_monitor": monitor,
        "session_state_counts": sessions.session_state_counts(monitor),
        "session_state_counts_by_test": sessions.session_state_counts(monitor, by_test=True),
        "avg_session_duration": sessions.avg_session_duration(t["sessions"], t["answers"]),
        "peak_submission_hour": sessions.peak_submission_hour(t["submissions"]),
        "expired_sessions_by_test": sessions.expired_sessions_by_test(t["sessions"], t["submissions"]),
    }


def refresh_dashboard(spark: SparkSession, tables, root: str) -> DataFrame:
    """Rebuild the stored facts, then write every dashboard dataset under
    ``<root>/dashboard/<name>``. Returns (dataset, rows) for each one."""
    store = FactStore(spark, root)
    store.overwrite("question_interaction_fact", facts.question_interaction_fact(tables["answers"], tables["questions"]))
    store.overwrite(
        "test_summary_fact",
        facts.test_summary_fact(tables["answers"], tables["questions"], tables["sessions"], tables["submissions"]),
    )
    store.overwrite(
        "test_funnel_fact",
        facts.test_funnel_fact(
            tables["tests"], tables["questions"], tables["sessions"], tables["answers"], tables["submissions"]
        ),
    )
    funnel_path = f"{root}/submission_funnel"
    facts.submission_funnel(tables["submissions"], tables["sessions"]).write.mode("overwrite").parquet(funnel_path)
    datasets = dashboard_datasets(
        store.read("question_interaction_fact"),
        store.read("test_summary_fact"),
        store.read("test_funnel_fact"),
        spark.read.parquet(funnel_path),
        tables,
    )
    inventory = []
    for name, df in datasets.items():
        path = f"{root}/dashboard/{name}"
        df.write.mode("overwrite").parquet(path)
        inventory.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"
        ))
    return reduce(DataFrame.unionByName, inventory)
