"""Declared schemas of the base tables, the run log and the three stored facts.

A base table's first column is its primary key. Every other column is
nullable, foreign keys included, because the operational store only enforces
the primary key. Integer ids are 64-bit and timestamps carry no time zone
(UTC by convention).
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
}

BASE_TABLES: dict[str, T.StructType] = {
    "teachers": _schema("teacher_id BIGINT, name STRING, email STRING"),
    "tests": _schema(
        "test_id BIGINT, teacher_id BIGINT, title STRING, start_time TIMESTAMP_NTZ, deadline TIMESTAMP_NTZ"
    ),
    "questions": _schema(
        "question_id BIGINT, test_id BIGINT, sequence_no BIGINT, question_text STRING, "
        "options STRING, correct_option STRING"
    ),
    "students": _schema("student_id BIGINT, name STRING, email STRING"),
    "sessions": _schema(
        "session_id BIGINT, student_id BIGINT, test_id BIGINT, start_time TIMESTAMP_NTZ, "
        "expiry_time TIMESTAMP_NTZ, status STRING"
    ),
    "answers": _schema(
        "answer_id BIGINT, student_id BIGINT, test_id BIGINT, question_id BIGINT, session_id BIGINT, "
        "submitted_option STRING, timestamp TIMESTAMP_NTZ"
    ),
    "submissions": _schema(
        "submission_id BIGINT, student_id BIGINT, test_id BIGINT, submit_time TIMESTAMP_NTZ, "
        "completion_status STRING"
    ),
    "run_log": _schema(
        "run_id BIGINT, pipeline_name STRING, kind STRING, window_start TIMESTAMP_NTZ, "
        "window_end TIMESTAMP_NTZ, status STRING"
    ),
}

# Tables that describe others and that the operational store does not constrain.
TAG_TABLES: dict[str, T.StructType] = {
    "question_topics": _schema("tag_id BIGINT, question_id BIGINT, topic STRING"),
}

# Stored copies of the answers may be partitioned by the calendar day of
# their timestamp in this column; window filters on the timestamp then also
# prune those day folders.
DAY_PARTITIONS: dict[str, tuple[str, str]] = {"answers": ("answer_date", "timestamp")}
DAY_COLUMN_OF: dict[str, str] = {ts: day for day, ts in DAY_PARTITIONS.values()}

PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in BASE_TABLES.items()}

QUESTION_INTERACTION_FACT = _schema(
    "student_id BIGINT, test_id BIGINT, question_id BIGINT, first_answer_time TIMESTAMP_NTZ, "
    "last_answer_time TIMESTAMP_NTZ, answer_count BIGINT, final_answer_option STRING, "
    "is_correct BOOLEAN, revisited BOOLEAN, time_spent DOUBLE"
)

TEST_SUMMARY_FACT = _schema(
    "student_id BIGINT, test_id BIGINT, test_start_time TIMESTAMP_NTZ, test_submit_time TIMESTAMP_NTZ, "
    "completion_status STRING, total_sessions BIGINT, total_questions BIGINT, questions_answered BIGINT, "
    "questions_revisited BIGINT, avg_time_per_question DOUBLE, total_time_spent DOUBLE, score DOUBLE"
)

TEST_FUNNEL_FACT = _schema(
    "test_id BIGINT, questions_created BIGINT, students_enrolled BIGINT, students_started BIGINT, "
    "students_completed BIGINT, students_answered_all BIGINT, students_dropped_midway BIGINT"
)

HOURLY_INTERACTION_FACT = T.StructType(
    [T.StructField("window_start", T.TimestampNTZType(), True)] + QUESTION_INTERACTION_FACT.fields
)

# An answer that a stream can't count yet, as its question or session is unknown.
WAITING_ANSWERS = _schema("student_id BIGINT, test_id BIGINT, question_id BIGINT, session_id BIGINT")

TEST_OVERVIEW = _schema(
    "test_id BIGINT, title STRING, attempts BIGINT, students_started BIGINT, students_completed BIGINT, "
    "completion_rate DOUBLE, avg_total_time_spent DOUBLE, avg_score DOUBLE"
)

# Sums over interaction rows, from which dashboard datasets are computed. They
# can be kept current by adding new rows and taking replaced ones back.
_SUMS = "rows BIGINT, correct BIGINT, revisited BIGINT, micros BIGINT, timed BIGINT"
QUESTION_TOTALS = _schema(f"question_id BIGINT, {_SUMS}")
SESSION_TOTALS = _schema(f"student_id BIGINT, test_id BIGINT, {_SUMS}")
DAY_TOTALS = _schema(f"answer_date DATE, {_SUMS}")

# Attempts by start date, title, outcome and block of student ids, with a bitmap
# of the students in each.
TILE_CUBE = T.StructType(
    _schema(
        "start_date DATE, title STRING, outcome STRING, id_block BIGINT, attempts BIGINT, scored BIGINT, "
        "score_sum DOUBLE, timed BIGINT, micros BIGINT"
    ).fields + [T.StructField("students", T.BinaryType(), True)]
)

# How far each student came in each test, as the funnel stream maintains it.
STREAMED_FUNNEL_STUDENTS = _schema(
    "student_id BIGINT, test_id BIGINT, started BOOLEAN, completed BOOLEAN, dropped BOOLEAN, "
    "questions_answered BIGINT, batch_id BIGINT"
)

FACT_TABLES: dict[str, T.StructType] = {
    "question_interaction_fact": QUESTION_INTERACTION_FACT,
    "test_summary_fact": TEST_SUMMARY_FACT,
    "test_funnel_fact": TEST_FUNNEL_FACT,
}

FACT_KEYS: dict[str, list[str]] = {
    "question_interaction_fact": ["student_id", "test_id", "question_id"],
    "test_summary_fact": ["student_id", "test_id"],
    "test_funnel_fact": ["test_id"],
    "test_overview": ["test_id"],
    "question_totals": ["question_id"],
    "session_totals": ["student_id", "test_id"],
    "day_totals": ["answer_date"],
}

RUN_METADATA = _schema("pipeline_name STRING, last_run_time TIMESTAMP_NTZ, status STRING")
