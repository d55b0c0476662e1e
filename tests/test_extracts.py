"""The sample extract is complete: its tests' facts are those of the full tables."""

from examlens.jobs import SAMPLE_WEEK
from examlens.operators import time_window
from examlens.plans import facts
from examlens.plans.audits import orphan_references
from examlens.plans.extracts import CHILDREN_FIRST, sample_data_extract
from examlens.sources import Tables
from examlens.sources.csv import read_csv_extract


def test_facts_of_the_extracted_tests_are_the_same(spark, sf0001, scratch):
    full = Tables(spark, sf0001)
    sample_data_extract(full, *SAMPLE_WEEK, scratch)
    part = {table: read_csv_extract(spark, f"{scratch}/{table}", table) for table in CHILDREN_FIRST}
    chosen = time_window(full.tests, "start_time", *SAMPLE_WEEK).select("test_id")

    def found(tables, build, names):
        rows = build(*[tables[name] for name in names]).join(chosen, "test_id", "left_semi").collect()
        return sorted(map(str, rows))

    for build, names in (
        (facts.test_summary_fact, ["answers", "questions", "sessions", "submissions"]),
        (facts.test_funnel_fact, ["tests", "questions", "sessions", "answers", "submissions"]),
    ):
        rows = found(part, build, names)
        assert rows and rows == found(full, build, names)
    missing = ["child_table", "child_column", "missing_id"]
    assert orphan_references(part).select(missing).exceptAll(orphan_references(full).select(missing)).isEmpty()
