"""Top-k, a distributed rank over one ordered column, and exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.session import checkpoint_root


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject), so only ``k`` rows per partition move; the
    numbering window then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def min_rank(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows whose ``value`` is smaller.

    Rows with a null ``value`` get a null rank and are not counted. This is
    SQL ``rank()`` over a global ascending order, but without funnelling every
    row through one task:

    1. collapse rows to distinct values with their multiplicity, so a value
       held by a third of all rows becomes a single row;
    2. range-partition the distinct values and count each range;
    3. prefix-sum the per-range totals (one row per range) and, inside each
       range, the multiplicities before each value;
    4. join the rank back on the value. The value side is unique, so a hot
       value only skews the probe side, which adaptive execution splits.

    With ``total_col`` the number of ranked (non-null) rows is added too; it
    is null on rows whose value is null, which have no rank.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_mult"))
        .repartitionByRange(n, value)
        .withColumn("_range", F.spark_partition_id())
    )
    # Materialise the ranged values once: the range ids must be stable
    # between the per-range totals and the in-range prefix sums.
    checkpoint_root(spark)
    values = values.checkpoint(eager=True)
    totals = values.groupBy("_range").agg(F.sum("_mult").alias("_range_rows"))
    # One row per range: these windows run over at most ``n`` rows.
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_rows").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_range_rows").over(Window.partitionBy()).alias("_total"),
    )
    in_range = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        values.withColumn("_before", F.coalesce(F.sum("_mult").over(in_range), F.lit(0)))
        .join(offsets, "_range")
        .select(
            value,
            (F.col("_offset") + F.col("_before") + 1).alias(rank_col),
            F.col("_total").alias(total_col or "_total"),
        )
    )
    out = df.join(ranked, value, "left")
    return out if total_col else out.drop("_total")


def grouped_median(df: DataFrame, group: str, value: str, rows: str, width: int) -> DataFrame:
    """The exact ``median`` of whole-number values per ``group``: the middle
    value, or the mean of the two middle ones.

    ``df`` holds each value of a group once, with its number of ``rows``. Values
    are first counted in ranges ``width`` long. Running totals over the ranges
    show which of them hold the middle, and only their values are put in order,
    so a large group is never sorted, or kept in memory, as a whole.
    """
    df = df.withColumn("_range", F.floor(F.col(value) / F.lit(width)))
    in_order = Window.partitionBy(group).orderBy("_range")
    ranges = (
        df.groupBy(group, "_range")
        .agg(F.sum(rows).alias("_size"))
        .select(
            group,
            "_range",
            (F.sum("_size").over(in_order) - F.col("_size")).alias("_before"),
            "_size",
            F.sum("_size").over(Window.partitionBy(group)).alias("_total"),
        )
        .select("*", F.expr("(_total - 1) div 2").alias("_low"), F.expr("_total div 2").alias("_high"))
        .where("_low < _before + _size AND _high >= _before")
    )
    inside = Window.partitionBy(group, "_range").orderBy(value)
    found = (
        df.join(ranges, [group, "_range"])
        .withColumn("_end", F.col("_before") + F.sum(rows).over(inside))
        .withColumn("_start", F.col("_end") - F.col(rows))
        .where("_low < _end AND _high >= _start")
    )
    # One value holds both middle places, or two hold one each.
    return found.groupBy(group).agg(((F.min(value) + F.max(value)) / F.lit(2.0)).alias("median"))
