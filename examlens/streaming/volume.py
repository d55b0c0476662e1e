"""Hourly answer volume maintained by a streaming aggregation.

The answers table is read as a stream of files. Each answer with a
timestamp falls into the clock hour holding it and is unpivoted into three
(hour, measure, id) rows: its answer id, student id and test id. A streaming
de-duplication on (hour, measure, id) keeps each distinct value once, and a
streaming count per (hour, measure) then gives the hour's distinct answers,
students and tests. Re-delivered copies of an answer share its hour, so they
are dropped too.

No group is ever collected: the de-duplication state is keyed by the value
itself and spreads over all state partitions, and the count state is one
number per hour and measure. There is no watermark, so an answer arriving
days late still updates its hour; the state lives in RocksDB. Updated hours
are upserted into a stored table by ``foreachBatch``, and the checkpoint
makes a restart resume with the same state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.functions import floor_hour
from examlens.operators.relational import null_safe_condition
from examlens.sources.versions import VersionLog
from examlens.streaming.facts import ROCKSDB_PROVIDER, file_stream

VOLUME_SCHEMA = (
    "hour_start timestamp_ntz, hour_end timestamp_ntz, answers bigint, students bigint, tests bigint"
)
MEASURES = ["answers", "students", "tests"]


def hourly_distinct_counts(answers: DataFrame) -> DataFrame:
    """The streaming aggregation: (hour_start, measure, n) per hour and measure."""
    ids = F.array(
        F.struct(F.lit("answers").alias("measure"), F.col("answer_id").alias("id")),
        F.struct(F.lit("students").alias("measure"), F.col("student_id").alias("id")),
        F.struct(F.lit("tests").alias("measure"), F.col("test_id").alias("id")),
    )
    values = (
        answers.where(F.col("timestamp").isNotNull())
        .select(floor_hour("timestamp").alias("hour_start"), F.inline(ids))
        .where(F.col("id").isNotNull())
        .dropDuplicates(["hour_start", "measure", "id"])
    )
    return values.groupBy("hour_start", "measure").agg(F.count(F.lit(1)).alias("n"))


def stream_hourly_answer_volume(
    spark: SparkSession,
    answers_source: str,
    target: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available answer files, upsert updated hours into the
    table at ``target``, and return that table. Each batch switches it to a new
    version in one step, so a batch that dies halfway is just done again."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(provider, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(provider):
        spark.conf.set(provider, ROCKSDB_PROVIDER)

    log = VersionLog(spark, target)

    def read_target() -> DataFrame:
        version = log.current()
        if version is None:
            return spark.createDataFrame([], VOLUME_SCHEMA)
        return spark.read.schema(VOLUME_SCHEMA).parquet(f"{target}/{version.folders[0]}")

    def on_batch(updated: DataFrame, batch_id: int) -> None:
        # Only the measures that changed arrive; the others keep their value.
        changed = updated.groupBy("hour_start").pivot("measure", MEASURES).agg(F.first("n"))
        before, current = log.current(), read_target()
        merged = changed.alias("u").join(current.alias("c"), "hour_start", "left").select(
            "hour_start",
            F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")).alias("hour_end"),
            *[
                F.coalesce(F.col(f"u.{m}"), F.col(f"c.{m}"), F.lit(0)).cast("long").alias(m)
                for m in MEASURES
            ],
        )
        kept = current.join(merged, null_safe_condition(current, merged, ["hour_start"]), "left_anti")
        folder = f"version=v{uuid.uuid4().hex}"
        kept.unionByName(merged).write.parquet(f"{target}/{folder}")
        log.commit(before, [folder], buckets=1)

    query = (
        hourly_distinct_counts(file_stream(spark, answers_source, "answers", glob, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_target()
