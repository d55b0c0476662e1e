"""Run-history operators: load windows, job status, alerts and coverage gaps.

The run log holds one row per fact-loading run (``run_id`` increases in the
order runs happened), with the exact window it loaded and its outcome.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import ceil_hour, floor_hour, ntz
from examlens.operators import time_window
from examlens.plans.sessions import DEFAULT_AS_OF
from examlens.schemas import BASE_TABLES

FACT_PIPELINES = ["interaction_hourly", "summary_hourly", "funnel_hourly"]


def window_answer_count(answers: DataFrame, start, end) -> DataFrame:
    """Distinct answers with ``start <= timestamp < end`` (used to size a run)."""
    rows = time_window(answers, "timestamp", start, end).select("answer_id")
    return rows.agg(F.count_distinct("answer_id").alias("row_count"))


def next_run_window(
    run_log: DataFrame,
    as_of=DEFAULT_AS_OF,
    names: Iterable[str] = (),
    start=None,
    end=None,
) -> DataFrame:
    """The next load window of every pipeline in the log plus ``names``.

    With both overrides every pipeline gets ``[start, end)``. Otherwise the
    window ends at ``as_of`` and starts at the latest successful scheduled
    end, else the earliest failed scheduled start (so a failure is retried
    rather than skipped), else one hour before ``as_of``. Backfills and runs
    without a kind or status never move the cursor.
    """
    spark = run_log.sparkSession
    extra = list(dict.fromkeys(names))
    known = run_log.select("pipeline_name").distinct()
    if extra:
        known = known.unionByName(spark.createDataFrame([(n,) for n in extra], "pipeline_name string")).distinct()
    scheduled = F.col("kind") == "scheduled"
    cursor = run_log.groupBy("pipeline_name").agg(
        F.max(F.when(scheduled & (F.col("status") == "success"), F.col("window_end"))).alias("_done"),
        F.min(F.when(scheduled & (F.col("status") == "failed"), F.col("window_start"))).alias("_retry"),
    )
    as_of_col = ntz(as_of)
    if start is not None and end is not None:
        window_start, window_end = ntz(start), ntz(end)
    else:
        window_start = F.coalesce(F.col("_done"), F.col("_retry"), F.timestamp_add("HOUR", F.lit(-1), as_of_col))
        window_end = as_of_col
    return known.join(cursor, "pipeline_name", "left").select(
        "pipeline_name",
        window_start.alias("window_start"),
        window_end.alias("window_end"),
    )


def current_run_status(run_log: DataFrame) -> DataFrame:
    """Each pipeline's most recent run (largest ``run_id``) and run counts."""
    latest = F.max_by(F.struct("run_id", "kind", "window_start", "window_end", "status"), "run_id")
    per_name = run_log.groupBy("pipeline_name").agg(
        latest.alias("_last"),
        F.count(F.lit(1)).alias("runs_total"),
        F.count_if(F.col("status") == "failed").alias("runs_failed"),
    )
    return per_name.select(
        "pipeline_name",
        F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.kind").alias("kind"),
        F.col("_last.window_start").alias("window_start"),
        F.col("_last.window_end").alias("window_end"),
        F.col("_last.status").alias("status"),
        "runs_total",
        "runs_failed",
    )


def top_n_per_group(
    df: DataFrame, group: str, order: str, n: int, rank_col: str, salt_buckets: int = 16
) -> DataFrame:
    """The ``n`` rows with the largest ``order`` per ``group``, numbered from 1.

    Two stages so a group holding a large share of all rows is never sorted
    in one task: first the top ``n`` within (group, hash bucket of the
    ordering value), then the top ``n`` among those at most
    ``n * salt_buckets`` candidates per group. ``order`` must be unique
    within a group.
    """
    bucket = F.pmod(F.xxhash64(order), F.lit(salt_buckets))
    by_bucket = Window.partitionBy(group, "_salt").orderBy(F.desc(order))
    candidates = (
        df.withColumn("_salt", bucket)
        .withColumn("_r", F.row_number().over(by_bucket))
        .where(F.col("_r") <= n)
        .drop("_salt", "_r")
    )
    by_group = Window.partitionBy(group).orderBy(F.desc(order))
    return candidates.withColumn(rank_col, F.row_number().over(by_group).cast("int")).where(
        F.col(rank_col) <= n
    )


def latest_runs_per_job(run_log: DataFrame, n: int = 2) -> DataFrame:
    """The newest ``n`` runs of every pipeline, of any kind or outcome."""
    top = top_n_per_group(run_log, "pipeline_name", "run_id", n, "run_rank")
    return top.select("pipeline_name", "run_rank", "run_id", "kind", "window_start", "window_end", "status")


def consecutive_failure_alerts(run_log: DataFrame, n: int = 2) -> DataFrame:
    """Pipelines whose ``n`` most recent runs all failed (a null status is no failure)."""
    top = top_n_per_group(run_log, "pipeline_name", "run_id", n, "_rank")
    per_name = top.groupBy("pipeline_name").agg(
        F.max("run_id").alias("latest_run_id"),
        F.count(F.lit(1)).alias("_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
    )
    return per_name.where((F.col("_runs") == n) & (F.col("failed_runs") == n)).select(
        "pipeline_name", "latest_run_id", "failed_runs"
    )


def deliver_alerts(alerts: DataFrame, channel: str) -> int:
    """Append alert rows, stamped with the time they were raised, to the
    Parquet table at ``channel`` (the table an alerting service polls).

    Returns the number of rows delivered; the rows themselves never pass
    through the driver.
    """
    stamped = alerts.withColumn("raised_at", F.localtimestamp())
    stamped.write.mode("append").parquet(channel)
    return alerts.count()


def latest_run_metadata(run_log: DataFrame) -> DataFrame:
    """One metadata row per pipeline from its run with the largest ``run_id``:
    the upserts of every run applied in run order collapse to this."""
    latest = F.max_by(F.struct("window_end", "status"), "run_id")
    return run_log.groupBy("pipeline_name").agg(latest.alias("_m")).select(
        "pipeline_name",
        F.col("_m.window_end").alias("last_run_time"),
        F.col("_m.status").alias("status"),
    )


def uncovered_run_hours(run_log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clock hours of each pipeline's active period that no successful run covered.

    The period runs from the first window start (floored to the hour) to the
    earlier of ``as_of`` and the last window end (ceiled). A successful run
    covers the whole hours inside its window. Both sides are expanded to one
    row per (pipeline, hour) and compared with an anti join, which
    distributes on the hour as well as the pipeline.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    span = run_log.groupBy("pipeline_name").agg(
        floor_hour(F.min("window_start")).alias("_from"),
        ceil_hour(F.least(F.max("window_end"), ntz(as_of))).alias("_to"),
    )
    hours = span.where(F.col("_to") > F.col("_from")).select(
        "pipeline_name",
        F.explode(F.sequence("_from", F.timestamp_add("HOUR", F.lit(-1), F.col("_to")), one_hour)).alias(
            "hour_start"
        ),
    )
    success = run_log.where(F.col("status") == "success").select(
        "pipeline_name",
        ceil_hour("window_start").alias("_a"),
        floor_hour("window_end").alias("_b"),
    )
    covered = success.where(F.col("_b") > F.col("_a")).select(
        "pipeline_name",
        F.explode(F.sequence("_a", F.timestamp_add("HOUR", F.lit(-1), F.col("_b")), one_hour)).alias("hour_start"),
    )
    return hours.join(covered, ["pipeline_name", "hour_start"], "left_anti")


def missed_stretches(run_log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each pipeline's uncovered hours, adjoining ones joined into stretches."""
    # Hours that follow each other keep the same distance from their number.
    number = F.row_number().over(Window.partitionBy("pipeline_name").orderBy("hour_start"))
    return (
        uncovered_run_hours(run_log, as_of)
        .withColumn("_stretch", F.timestamp_add("HOUR", -number, F.col("hour_start")))
        .groupBy("pipeline_name", "_stretch")
        .agg(F.min("hour_start").alias("window_start"), F.max("hour_start").alias("_last"))
        .select("pipeline_name", "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("_last")).alias("window_end"))
    )


def run_rows(spark, rows: list[tuple]) -> DataFrame:
    """Run-log rows ``(run_id, pipeline_name, kind, window_start, window_end, status)``."""
    return spark.createDataFrame(rows, BASE_TABLES["run_log"])


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))
