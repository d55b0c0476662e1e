"""A small, complete copy of the data: a few whole tests and all they refer to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.operators import distinct_rows, time_window
from examlens.plans.audits import FOREIGN_KEYS
from examlens.schemas import BASE_TABLES, PRIMARY_KEYS
from examlens.sources.csv import read_csv_extract, write_csv_extract

# Each table stands after all that refer to it, so one pass finds all parents.
CHILDREN_FIRST = ("answers", "submissions", "sessions", "questions", "tests", "students", "teachers")


def sample_data_extract(tables, start, end, path: str) -> DataFrame:
    """Write the tests that start in ``[start, end)`` as CSV, one extract per
    table under ``path``, and list the rows written: ``table_name``, ``key_value``.

    The questions, sessions, answers and submissions of these tests come along,
    then every row that an extracted row refers to, and what that refers to.
    Those bring no rows of their own. Copies of an answer are written once;
    null references and those without a parent stay as they are.
    """
    chosen = time_window(tables["tests"], "start_time", start, end).select("test_id")
    written: dict[str, DataFrame] = {}
    for table in CHILDREN_FIRST:
        rows, key = tables[table], PRIMARY_KEYS[table]
        own = [rows.join(chosen, "test_id", "left_semi")] if "test_id" in rows.columns else []
        references = [written[child].select(F.col(column).alias(key)) for child, column, parent, _ in FOREIGN_KEYS if parent == table]
        if references:
            ids = reduce(DataFrame.union, [*references, *(df.select(key) for df in own)])
            found = rows.join(ids.distinct(), key, "left_semi")
        else:
            found = own[0]
        found = found.select(BASE_TABLES[table].fieldNames())
        write_csv_extract(distinct_rows(found, key) if table == "answers" else found, f"{path}/{table}")
        # Read back, so that the large tables aren't searched again for each parent.
        written[table] = read_csv_extract(tables.spark, f"{path}/{table}", table)
    listed = [df.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("key_value")) for table, df in written.items()]
    return reduce(DataFrame.union, listed)
