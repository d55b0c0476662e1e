"""Sources: declared schemas, CSV extracts and a JDBC round trip."""

import datetime as dt
import uuid

import pytest

from examlens.operators import distinct_rows, mark_unique
from examlens.sources import SchemaMismatch, conform
from examlens.sources.csv import load_csv_extract, read_csv_extract, write_csv_extract
from examlens.sources.validated import load_answers_validated
from examlens.schemas import BASE_TABLES
from tests.edge_rows import t, write_edge_tables
from tests.oracle import rows


def test_conform_rejects_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "answer_id long, student_id string")
    with pytest.raises(SchemaMismatch):
        conform(df, BASE_TABLES["answers"], "answers")


def test_csv_round_trip_keeps_values(spark, scratch):
    # Made-up answers with padded, lower-case, empty and null options.
    odd = spark.createDataFrame(
        [(1, 1, 1, 11, 101, " B", t("10:00:00.000001")), (2, None, 1, 11, None, "", t("10:00:01")),
         (2, None, 1, 11, None, "", t("10:00:01")), (3, 2, None, None, 5, None, None), (4, 3, 1, 12, 6, 'a "q"', t("11:00:00"))],
        BASE_TABLES["answers"],
    )
    write_csv_extract(odd, f"{scratch}/csv")
    got = load_csv_extract(spark, f"{scratch}/csv", "answers", f"{scratch}/out")
    assert rows(got.toPandas(), got.columns) == rows(odd.toPandas(), got.columns)


def test_csv_fails_on_bad_values_and_missing_columns(spark, scratch):
    folder = f"{scratch}/bad"
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("answer_id,student_id,test_id,question_id,session_id,submitted_option,timestamp\n")
        fh.write('x1,1,1,1,1,"A",2024-06-01T10:00:00.000000\n')
    with pytest.raises(Exception):
        read_csv_extract(spark, f"{scratch}/bad.csv", "answers").collect()
    with open(f"{scratch}/short.csv", "w") as fh:
        fh.write("answer_id,student_id\n1,2\n")
    with pytest.raises(Exception):
        read_csv_extract(spark, f"{scratch}/short.csv", "answers").collect()
    assert folder


def test_validated_answers_drop_copies(spark, scratch):
    folder = write_edge_tables(spark, f"{scratch}/tables")
    got = load_answers_validated(spark, f"{folder}/answers.parquet", f"{scratch}/validated")
    assert got.count() == 11 and got.select("answer_id").distinct().count() == 11
    assert got.dropped_copies == 1


def test_the_mark_of_unique_keys_ends_with_a_union(spark, scratch):
    rows_ = mark_unique(spark.createDataFrame([(n, "x") for n in range(5)], "answer_id long, v string"), "answer_id")
    rows_.write.parquet(f"{scratch}/marked")
    stored = spark.read.parquet(f"{scratch}/marked")
    assert "Exchange" not in distinct_rows(stored, "answer_id")._jdf.queryExecution().executedPlan().toString()
    assert distinct_rows(stored.union(stored), "answer_id").count() == 5


def test_validated_answers_prune_day_folders(spark, scratch, sf001):
    from examlens.plans import facts
    from examlens.sources import Tables

    raw = Tables(spark, sf001)
    root = f"{scratch}/store"
    load_answers_validated(spark, raw.path("answers"), f"{root}/answers.parquet")
    raw.questions.write.parquet(f"{root}/questions.parquet")
    stored = Tables(spark, root)
    window = ("2026-11-02 00:00:00", "2026-11-02 06:00:00")
    got = facts.question_interaction_fact(stored.answers, stored.questions, *window)
    want = facts.question_interaction_fact(raw.answers, raw.questions, *window)
    assert rows(got.toPandas(), got.columns) == rows(want.toPandas(), want.columns)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(answer_date" in plan


def test_validated_answers_skip_the_dedup_shuffle(spark, scratch, sf001):
    from examlens.plans import facts
    from examlens.sources import Tables

    raw = Tables(spark, sf001)
    root = f"{scratch}/store"
    load_answers_validated(spark, raw.path("answers"), f"{root}/answers.parquet")
    raw.questions.write.parquet(f"{root}/questions.parquet")
    stored = Tables(spark, root)
    got = facts.graded_answers(stored.answers, stored.questions)
    want = facts.graded_answers(raw.answers, raw.questions)
    assert rows(got.toPandas(), got.columns) == rows(want.toPandas(), want.columns)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
