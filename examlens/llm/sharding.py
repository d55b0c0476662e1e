"""Shards of nearly equal size that keep groups of rows together.

Longest-processing-time scheduling: groups go, largest first, to the shard with
the least in it, which a heap finds. Groups of one size are interchangeable, so
the schedule only needs to know how many there are of each size. That is little
even for a huge corpus: with T bytes in all, sizes take fewer than sqrt(2 T)
different values.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.llm.storage import stored


def _filled(loads: list[int], size: int, count: int) -> list[int]:
    """How many of ``count`` equal items each shard surely gets: those that end
    well below the level which all of them together would reach."""
    order, below, level = sorted(loads), 0, 0
    for shards, load in enumerate(order, 1):
        below += load
        level = (below + size * count) // shards
        if shards == len(order) or level <= order[shards]:
            break
    return [max(0, (level - load) // size - 1) for load in loads]


def scheduled(runs: Iterable[tuple[int, int]], shards: int) -> list[list[int]]:
    """For each run (size, count) of equal groups, largest size first, how many
    of them each shard gets. Of equally full shards the first one is next."""
    heap, taken = [(0, shard) for shard in range(shards)], []
    for size, count in runs:
        loads = [load for load, _ in sorted(heap, key=lambda entry: entry[1])]
        counts = _filled(loads, size, count) if count > 4 * shards else [0] * shards
        if any(counts):
            heap = [(load + size * more, shard) for shard, (load, more) in enumerate(zip(loads, counts, strict=True))]
            heapq.heapify(heap)
        for _ in range(count - sum(counts)):
            load, shard = heap[0]
            counts[shard] += 1
            heapq.heapreplace(heap, (load + size, shard))
        taken.append(counts)
    return taken


def _group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """``groups`` (``group``, ``load``) with the ``shard`` of each."""
    spark = groups.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = groups.repartitionByRange(tasks, F.desc("load"), "group")
    ranged = stored(ranged.withColumn("range", F.spark_partition_id()))
    runs = ranged.groupBy("load", "range").agg(F.count("*").alias("count")).toPandas()
    runs = runs.sort_values(["load", "range"], ascending=[False, True])
    taken = pd.DataFrame(scheduled(zip(runs["load"].tolist(), runs["count"].tolist(), strict=True), shards))
    runs["ends"] = taken.cumsum(axis=1).to_numpy().tolist() if len(runs) else []
    ends = spark.createDataFrame(runs[["load", "range", "ends"]], "load long, range int, ends array<long>")
    place = F.row_number().over(Window.partitionBy("load", "range").orderBy("group"))
    placed = ranged.withColumn("place", place).join(ends, ["load", "range"])
    return placed.select("group", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each ``shard`` from 0, task by task."""
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("task", F.shiftright("at", 33))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "task").agg(F.count("*").alias("count"))
    counts = counts.select("shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "task").orderBy("at"))
    return rows.withColumn("place", place).join(counts, ["shard", "task"]).withColumn("slot", F.col("first") + F.col("place") - 1)


def balanced_shards(rows: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place there, gapless
    from 0.

    Rows with equal ``group`` share a shard; null is a group of its own. Shards
    get nearly equal sums of ``size``, a whole number from 1: they differ by no
    more than the largest group, and mostly by far less, as small groups come
    last. All columns are kept, whatever their names, but for ``shard`` and
    ``slot``. An empty table gives none.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")])
    rows = stored(rows.select(row.alias("row"), group.alias("group"), size.cast("long").alias("size")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("load"))
    placed = _group_shards(groups, shards)
    joined = rows.join(placed.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    return _with_slots(joined.select("row", "shard")).select("row.*", "shard", "slot")
