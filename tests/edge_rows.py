"""Small hand-written tables with the awkward cases every job must handle.

All rows are made up for the tests. All times are on 2024-06-01; the
as-of time is 12:00:00. Students are 1, 2 and 3.
"""

from __future__ import annotations

import datetime as dt

from examlens.schemas import BASE_TABLES


def t(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec = float(s)
    return dt.datetime(2024, 6, 1, int(h), int(m), int(sec), int(round((sec - int(sec)) * 1_000_000)))


AS_OF = t("12:00:00")

ROWS = {
    "teachers": [(1, "T", "t@x")],
    "students": [(1, "A", "a@x"), (2, "B", "b@x"), (3, "C", "c@x")],
    "tests": [
        (1, 1, "Algebra", t("10:00:00"), t("13:00:00")),
        (2, 1, "Biology", t("10:30:00"), t("13:00:00")),
        (3, 1, "Chemistry", t("11:00:00"), t("13:00:00")),
    ],
    "questions": [
        (11, 1, 1, "q11", "{}", "A"),
        (12, 1, 2, "q12", "{}", "B"),
        (21, 2, 1, "q21", "{}", "C"),
    ],
    "sessions": [
        (101, 1, 1, t("10:00:00"), t("11:30:00"), "active"),
        (102, 2, 1, t("10:05:00"), t("10:35:00"), "expired"),
        (103, 2, 1, t("10:40:00"), t("11:10:00"), "expired"),
        (104, 3, 1, t("10:10:00"), t("10:40:00"), "expired"),
        (105, 1, 2, t("10:30:00"), t("12:00:00"), "active"),
        (106, 3, 2, t("10:35:00"), t("11:05:00"), "expired"),
    ],
    "answers": [
        (1, 1, 1, 11, 101, "B", t("10:00:00")),
        (2, 1, 1, 11, 101, "A", t("10:00:30.5")),
        (3, 1, 1, 12, 101, "B", t("10:59:00")),
        (4, 1, 1, 12, 101, "C", t("11:00:00")),
        (5, 2, 1, 11, 102, "A", t("10:06:00")),
        (6, 2, 1, 11, 102, "D", t("10:06:00")),
        (7, 2, 1, 12, 103, "B", t("10:41:00")),
        (8, 3, 1, 11, 104, "A", t("10:11:00")),
        (9, 3, 1, 11, 104, None, t("10:12:00")),
        (10, 1, 2, 21, None, "C", t("10:31:00")),
        (11, 3, 2, None, 106, "A", t("10:36:00")),
        # A re-delivered copy of answer 3.
        (3, 1, 1, 12, 101, "B", t("10:59:00")),
    ],
    "submissions": [
        (1, 1, 1, t("11:01:00"), "completed"),
        (2, 2, 1, t("10:35:00"), "timeout"),
        (3, 2, 1, t("10:45:00"), "completed"),
        (4, 3, 2, t("10:50:00"), None),
    ],
    "run_log": [
        (1, "a", "scheduled", t("09:00:00"), t("10:00:00"), "success"),
        (2, "a", "scheduled", t("10:00:00"), t("11:00:00"), "failed"),
        (3, "a", "scheduled", t("10:00:00"), t("11:30:00"), "failed"),
        (4, "b", "scheduled", t("09:00:00"), t("10:30:00"), "success"),
        (5, "b", "backfill", t("05:00:00"), t("06:00:00"), "success"),
        (6, "c", "scheduled", t("08:00:00"), t("09:00:00"), "failed"),
    ],
}


def edge_tables(spark) -> dict:
    return {name: spark.createDataFrame(rows, BASE_TABLES[name]) for name, rows in ROWS.items()}


def write_edge_tables(spark, folder: str) -> str:
    for name, df in edge_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
