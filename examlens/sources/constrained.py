"""Load the base tables under the constraints of the source database."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.operators import distinct_rows
from examlens.plans.audits import FOREIGN_KEYS
from examlens.schemas import BASE_TABLES, PRIMARY_KEYS
from examlens.sources.versions import VersionLog

# Parents come before the tables that refer to them.
LOAD_ORDER = ["teachers", "students", "tests", "questions", "sessions", "answers", "submissions"]
ACCEPTED, QUARANTINED = "accepted", "quarantined"

# What JSON text consists of: strings without control characters, numbers,
# three names, and marks with white space around them.
JSON_PARTS = (
    r'''"[^"\\\x00-\x1f]*+(?:\\[^\x00-\x1f][^"\\\x00-\x1f]*+)*+"'''
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|[\[\]{}:, \t\n\r]++"
)


def is_json(text: str) -> F.Column:
    """Whether the column holds exactly one JSON value.

    Spark's functions ignore what follows a value, so the text is tried as the
    only element of a list and as the first member of an object. Text that goes
    on after its value can complete one of the two, but not both. They also read
    more than JSON allows, such as single quotes, so all parts are checked too.
    """
    parts_only = F.regexp_replace(text, JSON_PARTS, "") == ""
    in_list = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1
    members = F.json_object_keys(F.concat(F.lit('{"value":'), F.col(text), F.lit(',"end":0}')))
    return F.coalesce(parts_only & in_list & (members == F.array(F.lit("value"), F.lit("end"))), F.lit(False))


def _stored(spark: SparkSession, target: str, table: str) -> DataFrame:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BASE_TABLES[table].fields)
    faults = "faults array<struct<column_name: string, reason: string>>"
    (folder,) = VersionLog(spark, f"{target}/{table}").current().folders
    return spark.read.schema(f"{columns}, {faults}, outcome string").parquet(f"{target}/{table}/{folder}")


def accepted_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The loaded rows of ``table``: every reference in them has its parent."""
    return _stored(spark, target, table).where(F.col("outcome") == ACCEPTED).select(*BASE_TABLES[table].names)


def quarantined_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The rejected rows of ``table``, whole, with their ``faults``."""
    return _stored(spark, target, table).where(F.col("outcome") == QUARANTINED).drop("outcome")


def _judged(tables, table: str, target: str) -> DataFrame:
    """The rows of ``table`` with what is wrong with each (an empty list if nothing)."""
    key, names = PRIMARY_KEYS[table], BASE_TABLES[table].names
    rows = tables[table].select(*names)
    spark = rows.sparkSession
    if table == "answers":
        rows = distinct_rows(rows, key)
    reasons: dict[str, F.Column] = {}
    if "email" in names:
        first = rows.where("email IS NOT NULL").groupBy("email").agg(F.min(key).alias("_first"))
        rows = rows.join(first, "email", "left")
        reasons["email"] = F.when(F.col(key) > F.col("_first"), F.lit("repeated"))
    if "options" in names:
        reasons["options"] = F.when(F.col("options").isNotNull() & ~is_json("options"), F.lit("invalid"))
    for _, column, parent, parent_key in (reference for reference in FOREIGN_KEYS if reference[0] == table):
        known = (
            _stored(spark, target, parent)
            .groupBy(F.col(parent_key).alias(column))
            .agg(F.max(F.col("outcome") == ACCEPTED).alias(f"_{column}"))
        )
        rows = rows.join(known, column, "left")
        reasons[column] = F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit("no parent")).when(
            ~F.col(f"_{column}"), F.lit("rejected parent")
        )
    faults = [
        F.when(reason.isNotNull(), F.struct(F.lit(column).alias("column_name"), reason.alias("reason")))
        for column, reason in reasons.items()
    ]
    return rows.select(*names, F.array_compact(F.array(*faults)).alias("faults"))


def load_with_constraints(spark: SparkSession, tables, target: str) -> DataFrame:
    """Store the seven base tables in ``target``, parents first, and return one
    row per rejected row and column at fault.

    A row is rejected for an email that a row with a lower id has, for options
    that aren't JSON, and for a reference to a missing or rejected parent. Each
    table is written once, split into accepted and quarantined rows (see
    :func:`accepted_rows` and :func:`quarantined_rows`). A further load, also one
    after a failure, replaces each table once its new rows are complete.
    """
    for table in LOAD_ORDER:
        outcome = F.when(F.size("faults") == 0, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
        judged = _judged(tables, table, target).withColumn("outcome", outcome)
        log, folder = VersionLog(spark, f"{target}/{table}"), f"version=v{uuid.uuid4().hex}"
        judged.write.partitionBy("outcome").parquet(f"{target}/{table}/{folder}")
        log.commit(log.current(), [folder], 1)
    rejected = [
        quarantined_rows(spark, target, table).select(
            F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("key_value"), F.inline("faults")
        )
        for table in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, rejected)
