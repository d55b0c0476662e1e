"""The one-job dashboard refresh writes every dataset from the stored facts."""

from examlens.plans import refresh_all
from examlens.plans import questions as question_metrics
from examlens.plans import facts
from tests.edge_rows import write_edge_tables
from examlens.sources import Tables


def test_refresh_writes_every_dataset(spark, scratch):
    tb = Tables(spark, write_edge_tables(spark, f"{scratch}/tables"))
    inventory = {r["dataset"]: r["rows"] for r in refresh_all.refresh_dashboard(spark, tb, f"{scratch}/out").collect()}
    assert "question_insights" in inventory and "session_monitor" in inventory
    assert inventory["session_monitor"] == 6
    f1 = facts.question_interaction_fact(tb.answers, tb.questions)
    assert inventory["question_insights"] == question_metrics.question_insights(f1).count()
    stored = spark.read.parquet(f"{scratch}/out/dashboard/overall_kpis").first()
    assert stored["tests_started"] == 6
