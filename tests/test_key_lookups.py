"""A few keys are found in a large table without shuffling it."""

from pyspark.sql import functions as F

from examlens.operators.relational import marked_by_key, rows_with_keys
from examlens.plans.regrading import regrade_corrected_keys
from examlens.sources import Tables
from examlens.sources.store import FactStore
from tests.edge_rows import write_edge_tables

KEYS = ["student_id", "test_id"]


def test_rows_of_a_few_keys_are_found_with_null_keys_and_copies(spark):
    rows = spark.createDataFrame([(1, 2, "a"), (1, 2, "a"), (None, 2, "b"), (2, None, "c"), (None, None, "d"), (3, 3, "e")],
                                 "student_id long, test_id long, name string")
    wanted = spark.createDataFrame([(1, 2), (None, 2), (None, None), (9, 9)], "student_id int, test_id int")
    assert sorted(row["name"] for row in rows_with_keys(rows, wanted, KEYS).collect()) == ["a", "a", "b", "d"]


def test_few_rows_with_other_keys_are_marked(spark):
    rows = spark.range(200_000).select(F.col("id").alias("student_id"), (F.col("id") % 7).alias("test_id"))
    marked = marked_by_key(rows, rows.where("student_id % 100 = 0"), KEYS, "wanted").where("wanted")
    assert marked.where("student_id % 100 = 0").count() == 2000
    assert marked.count() < 2200


def test_a_history_is_searched_without_shuffling_its_other_rows(spark, scratch):
    tables = Tables(spark, write_edge_tables(spark, f"{scratch}/tables"))
    store = FactStore(spark, f"{scratch}/store", buckets=4)
    store.append("answers_history", tables.answers)
    found = store.rows_of("answers_history", tables.answers.where("answer_id = 10").select(*KEYS))
    assert "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()
    assert 10 in {row["answer_id"] for row in found.collect()}


def test_regrading_drops_the_answers_of_other_students_before_any_shuffle(spark, scratch):
    tables = Tables(spark, write_edge_tables(spark, f"{scratch}/tables"))
    corrections = spark.createDataFrame([(12, "B")], "question_id long, correct_option string")
    changes = regrade_corrected_keys(FactStore(spark, f"{scratch}/store", buckets=4), tables, corrections)
    assert "strategy=broadcast" in changes._jdf.queryExecution().optimizedPlan().toString()
