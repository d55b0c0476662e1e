"""Validated load of the raw answers: declared schema, one row per answer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.schemas import BASE_TABLES, DAY_PARTITIONS
from examlens.operators.relational import mark_unique
from examlens.sources.tables import read_table

log = logging.getLogger(__name__)


def load_answers_validated(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read raw answers under the declared schema, drop re-delivered copies,
    store one row per ``answer_id`` as Parquet at ``target`` and return it.

    A missing column or a column of another type fails the load before any
    data is read. Values are kept as delivered. The number of dropped copies
    is logged and returned in the result's ``dropped_copies`` attribute.

    The stored copy is partitioned by the day of ``timestamp`` and sorted by
    time within each day, so the hourly jobs reading it through
    :class:`Tables` list only their window's days and skip row groups
    outside the window. Its ``answer_id`` is marked unique in the file
    schema, so the fact builders skip their own de-duplication shuffle.
    """
    day, ts = DAY_PARTITIONS["answers"]
    raw = read_table(spark, source, "answers")
    (
        mark_unique(raw.distinct(), "answer_id")
        .withColumn(day, F.to_date(ts))
        # Cluster by day; adaptive execution splits a day too large for one
        # task (an exam day) and merges small ones.
        .hint("rebalance", day)
        .sortWithinPartitions(ts)
        .write.mode("overwrite")
        .partitionBy(day)
        .parquet(target)
    )
    stored = read_table(spark, target, "answers")
    counts = raw.selectExpr("count(1) AS n").first()["n"], stored.count()
    dropped = counts[0] - counts[1]
    log.info("answers: %d rows read, %d copies dropped, %d stored", counts[0], dropped, counts[1])
    result = stored.select(*[f.name for f in BASE_TABLES["answers"].fields])
    result.dropped_copies = dropped
    return result
