"""Integrity audits the Parquet store does not enforce on write.

Each audit returns the violations as rows, so a job can alert on a non-empty
result or store it for inspection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.operators import distinct_rows
from examlens.schemas import PRIMARY_KEYS

# Every foreign key of the base tables: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("tests", "teacher_id", "teachers", "teacher_id"),
    ("questions", "test_id", "tests", "test_id"),
    ("sessions", "test_id", "tests", "test_id"),
    ("answers", "test_id", "tests", "test_id"),
    ("submissions", "test_id", "tests", "test_id"),
    ("sessions", "student_id", "students", "student_id"),
    ("answers", "student_id", "students", "student_id"),
    ("submissions", "student_id", "students", "student_id"),
    ("answers", "question_id", "questions", "question_id"),
    ("answers", "session_id", "sessions", "session_id"),
]


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated and null values of one table's primary key.

    One aggregation per table: a repeated value gives a ``repeated`` row with
    its row count, and null keys together give one ``null`` row.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"),
        F.col("key_value").cast("long").alias("key_value"),
        F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("violation"),
        "row_count",
    )


def primary_key_violations(tables) -> DataFrame:
    """Null or repeated primary keys across every base table and the run log.

    ``tables`` maps a table name to its DataFrame (e.g. :class:`Tables`).
    """
    parts = [key_violations(tables[name], name, key) for name, key in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_emails(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Non-null emails held by more than one student (or teacher), compared exactly.

    Emails are counted first, and only the holders of repeated ones are listed.
    """

    def audit(df: DataFrame, table: str, id_col: str) -> DataFrame:
        named = df.where(F.col("email").isNotNull()).select("email", id_col)
        repeated = named.groupBy("email").agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        return (
            named.join(repeated, "email")
            .groupBy("email", "row_count")
            .agg(F.collect_list(id_col).alias("ids"))
            .select(
                F.lit(table).alias("table_name"),
                "email",
                "row_count",
                F.sort_array("ids").alias("ids"),
            )
        )

    return audit(students, "students", "student_id").unionByName(audit(teachers, "teachers", "teacher_id"))


def orphan_references(tables) -> DataFrame:
    """Every foreign-key value that points at no parent row, with the number
    of child rows carrying it.

    Each child table is scanned once: its foreign-key columns are unpivoted
    into (child_table, child_column, value) rows and counted per value, so
    the whole audit is one aggregation and one anti join against the parent
    keys, tagged with the references they serve. Repeated answer rows (same
    ``answer_id``) count once; null references are not orphans.
    """
    refs = []
    for child in dict.fromkeys(c for c, *_ in FOREIGN_KEYS):
        df = tables[child]
        if child == "answers":
            df = distinct_rows(df.select("answer_id", *[c for t, c, *_ in FOREIGN_KEYS if t == child]), "answer_id")
        columns = [c for t, c, *_ in FOREIGN_KEYS if t == child]
        pairs = F.array(*[F.struct(F.lit(c).alias("child_column"), F.col(c).alias("missing_id")) for c in columns])
        refs.append(df.select(F.lit(child).alias("child_table"), F.inline(pairs)))
    counted = (
        reduce(DataFrame.unionByName, refs)
        .where(F.col("missing_id").isNotNull())
        .groupBy("child_table", "child_column", "missing_id")
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    parents = []
    for parent in dict.fromkeys(p for *_, p, _ in FOREIGN_KEYS):
        served = [(c, col, key) for c, col, p, key in FOREIGN_KEYS if p == parent]
        tags = F.array(*[
            F.struct(F.lit(c).alias("child_table"), F.lit(col).alias("child_column"), F.col(key).alias("missing_id"))
            for c, col, key in served
        ])
        parents.append(tables[parent].select(F.inline(tags)))
    parents = reduce(DataFrame.unionByName, parents)
    return counted.join(parents, ["child_table", "child_column", "missing_id"], "left_anti").select(
        "child_table", "child_column", F.col("missing_id").cast("long").alias("missing_id"), "orphan_rows"
    )
