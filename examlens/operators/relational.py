"""Filters, de-duplication, ordered last value and keyed replacement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions import ntz
from examlens.schemas import DAY_COLUMN_OF


def time_window(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Keep ``start <= ts < end``; a missing bound leaves that side open.

    The bounds are typed literals, so Catalyst pushes them into the Parquet
    scan. A null timestamp is outside every bounded window. When the frame
    also carries the day partition of ``ts``, the same bounds are applied to
    the day, so only the window's day folders are listed and read.
    """
    day = DAY_COLUMN_OF.get(ts)
    has_day = day is not None and day in df.columns
    if start is not None:
        df = df.where(F.col(ts) >= ntz(start))
        if has_day:
            df = df.where(F.col(day) >= F.to_date(ntz(start)))
    if end is not None:
        df = df.where(F.col(ts) < ntz(end))
        if has_day:
            df = df.where(F.col(day) <= F.to_date(ntz(end)))
    return df


UNIQUE = "unique"


def mark_unique(df: DataFrame, key: str) -> DataFrame:
    """Record in ``key``'s column metadata that it holds no repeated value.

    The mark travels with the column through filters and projections and is
    stored in Parquet files written from the frame, so a de-duplicated copy
    is not de-duplicated again by every job that reads it. It counts only while
    the rows come from one source: a union or join can repeat them.
    """
    return df.withColumn(key, F.col(key).alias(key, metadata={UNIQUE: True}))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables where rows sharing a key are exact copies.

    Planned as a hash aggregate over the whole row (no aggregation buffers),
    which is cheaper than keeping the first value of every column per key.
    Copies hash alike and are bounded per key, so the exchange cannot be
    skewed by a hot student, test or question. A key marked unique (see
    :func:`mark_unique`) needs no shuffle at all.
    """
    if df.schema[key].metadata.get(UNIQUE) and df._jdf.queryExecution().analyzed().collectLeaves().length() == 1:
        return df
    return df.distinct()


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """The rows, with all that share ``keys`` in one task, for several steps in a row
    that need them together.

    They go to as many tasks as the session sets for shuffles. Adaptive execution
    would join small ones by their compressed size, which says little about the
    memory that their rows take.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys)


def order_key(ts: str, tiebreak: str) -> Column:
    """Ordering of attempts by (timestamp, id), null timestamps first.

    Struct comparison puts a null field before any value, which gives the
    null-first order without a sentinel.
    """
    return F.struct(F.col(ts), F.col(tiebreak))


def last_value(value, ts: str, tiebreak: str, skip_nulls: bool = False) -> Column:
    """``value`` of the last row by (ts, tiebreak) in each group.

    It keeps a null value from the last row unless ``skip_nulls`` is set, in
    which case it takes the last row whose value is non-null. ``max_by`` is a
    partial aggregate, so a hot group is combined before the shuffle.
    """
    value = F.col(value) if isinstance(value, str) else value
    key = order_key(ts, tiebreak)
    if skip_nulls:
        key = F.when(value.isNotNull(), key)
    return F.max_by(value, key)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


DIGESTS = 1 << 25


def marked_by_key(df: DataFrame, wanted: DataFrame, keys: list[str], mark: str) -> DataFrame:
    """``df`` with a column ``mark`` that is true for every row whose ``keys`` are in
    ``wanted``, and for few others.

    An exact join then needs only these rows, so a large table isn't shuffled to find
    a few of its keys. The keys are compared by digests, which fill at most half a
    million rows of 64 bits: they can always be broadcast.
    """
    def digest(key: Column) -> Column:
        return F.pmod(key, F.lit(DIGESTS))

    typed = F.xxhash64(*[F.col(k).cast(df.schema[k].dataType) for k in keys])
    words = wanted.select(digest(typed).alias("_digest")).groupBy(F.shiftright("_digest", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_digest % 64 AS int)))").alias("_bits")
    )
    digests = df.withColumn("_digest", digest(F.xxhash64(*keys)))
    joined = digests.join(F.broadcast(words), F.shiftright("_digest", 6) == words["_word"], "left")
    known = F.coalesce(F.getbit("_bits", F.col("_digest") % 64) == 1, F.lit(False))
    return joined.withColumn(mark, known).select(*df.columns, mark)


def rows_with_keys(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a large table whose ``keys``, compared null-safely, are in ``wanted``.
    ``wanted`` is evaluated twice."""
    likely = marked_by_key(df, wanted, keys, "_wanted").where("_wanted").drop("_wanted")
    return likely.join(wanted, null_safe_condition(likely, wanted, keys), "left_semi")


def replace_keys(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``current`` whose key they lack.

    Keys compare null-safely, so a null key is replaced like any other value.
    Both inputs must share a schema; columns are matched by name.
    """
    kept = current.join(updates, null_safe_condition(current, updates, keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))
