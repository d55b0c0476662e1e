"""Stored fact tables on plain Parquet: append, keyed replacement and a run log.

Layout: ``<root>/<table>/version=<id>/key_bucket=<b>/part-*.parquet``. The
bucket of a fact is a hash of a part of its key (:data:`FILED_BY`), so a key never
changes bucket whatever arrives later. It is the part by which the fact's rows are
dealt out to be computed: a whole fact is then written where its rows are. The
hour-by-hour fact is bucketed by the day of its hour, so replaying hours rewrites
only those days.
Histories hold the base tables' rows as they arrived, so that single keys can be
rebuilt without reading everything; their buckets form a grid of tests and
students, which can also be searched by test alone.

Every change writes new folders and then switches the table to them in one
step (see :mod:`examlens.sources.versions`). A job that dies halfway changes
nothing, and readers never see a part of a change. Folders that a change has
replaced stay on disk for those who still read them.
:meth:`FactStore.remove_unused` deletes those that the same job wrote, and
:meth:`FactStore.replaced` lists all others for whoever looks after the storage.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.functions import ntz
from examlens.operators.relational import dealt_by, null_safe_condition, rows_with_keys
from examlens.schemas import (
    BASE_TABLES,
    DAY_TOTALS,
    FACT_KEYS,
    FACT_TABLES,
    HOURLY_INTERACTION_FACT,
    QUESTION_TOTALS,
    RUN_METADATA,
    SESSION_TOTALS,
    STREAMED_FUNNEL_STUDENTS,
    TEST_OVERVIEW,
    TILE_CUBE,
    WAITING_ANSWERS,
)
from examlens.session import checkpoint_root
from examlens.sources.versions import LOG, ChangedMeanwhile, Version, VersionLog

BUCKET = "key_bucket"
TASK = "_task"  # of rows that are dealt out for writing

SCHEMAS: dict[str, T.StructType] = {
    **FACT_TABLES,
    "question_interaction_fact_hourly": HOURLY_INTERACTION_FACT,
    "test_funnel_stream": STREAMED_FUNNEL_STUDENTS,
    "test_overview": TEST_OVERVIEW,
    "question_totals": QUESTION_TOTALS,
    "session_totals": SESSION_TOTALS,
    "day_totals": DAY_TOTALS,
    "tile_cube": TILE_CUBE,
    "waiting_interactions": WAITING_ANSWERS,
    "waiting_summaries": WAITING_ANSWERS,
    **{f"{table}_history": BASE_TABLES[table] for table in ("tests", "questions", "sessions", "answers", "submissions")},
    "run_log": BASE_TABLES["run_log"],
    "run_metadata": RUN_METADATA,
}

# The part of the key by which the large facts are computed and filed.
FILED_BY = {"question_interaction_fact": ["question_id"], "test_summary_fact": ["student_id", "test_id"]}
# Tables whose bucket is a hash of their whole key.
KEYED = {"question_totals", "session_totals", "day_totals"}
# Histories filed by test and student.
GRIDS = {"sessions_history", "answers_history", "submissions_history"}


def _days_between(start, end) -> list[int]:
    """Day numbers (days since 1970-01-01) from ``start``'s day to ``end``'s."""
    lo, hi = (v if isinstance(v, dt.datetime) else dt.datetime.fromisoformat(str(v)) for v in (start, end))
    epoch = dt.date(1970, 1, 1)
    return list(range((lo.date() - epoch).days, (hi.date() - epoch).days + 1))


class FactStore:
    """A folder of stored tables.

    ``buckets`` sets how many key buckets a new table is split into; choose it
    so one bucket of the largest fact is a few hundred MB. A somewhat smaller number
    is taken if it divides the session's shuffle partitions, as each task then
    holds rows of one bucket. A table that exists keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        even = max(n for n in range(1, buckets + 1) if self._tasks() % n == 0)
        self.buckets = even if 2 * even > buckets else buckets
        # Folders that this object wrote, by table, and the thread that still writes them.
        self._own: dict[tuple[str, str], int | None] = {}

    def _tasks(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> T.StructType:
        return SCHEMAS[table]

    def log(self, table: str) -> VersionLog:
        return VersionLog(self.spark, self.path(table))

    def _buckets(self, version: Version | None) -> int:
        return version.buckets if version else self.buckets

    def _filed_by(self, table: str, version: Version | None) -> list[str]:
        """The columns of :data:`FILED_BY`, none for a table that was filed before they were used."""
        return FILED_BY.get(table, []) if version is None or version.by_part else []

    def bucket(self, table: str) -> F.Column:
        """The bucket of a row of ``table``, from the columns of its key."""
        if table == "question_interaction_fact_hourly":
            return F.datediff(F.to_date("window_start"), F.lit("1970-01-01").cast("date"))
        version = self.log(table).current()
        buckets = self._buckets(version)
        if self._filed_by(table, version):
            return F.pmod(F.hash(*FILED_BY[table]), F.lit(buckets)).cast("int")
        if table in GRIDS:
            side = isqrt(buckets)
            return (F.pmod(F.xxhash64("test_id"), side) * side + F.pmod(F.xxhash64("student_id"), side)).cast("int")
        if table in KEYED:
            return F.pmod(F.xxhash64(*FACT_KEYS[table]), F.lit(buckets)).cast("int")
        # The student splits an exam that many take.
        pair = {"test_id", "student_id"} <= set(self.schema(table).names)
        key = F.xxhash64("test_id", "student_id") if pair else F.xxhash64("test_id")
        return F.pmod(key, F.lit(buckets)).cast("int")

    def _bucketed(self, table: str) -> bool:
        return table in FACT_TABLES or table in GRIDS | KEYED or table in ("question_interaction_fact_hourly", "test_funnel_stream")

    def rows_of(self, table: str, keys: DataFrame) -> DataFrame:
        """The rows of a history whose test, or test and student, is in ``keys``
        (``test_id``, or both, and any other columns); only their buckets are read.
        Keys compare null-safely and are evaluated several times, so pass stored ones."""
        side = isqrt(self._buckets(self.log(table).current()))
        if "student_id" in keys.columns:
            buckets = [r[0] for r in keys.select(self.bucket(table)).distinct().collect()]
        else:
            rows = keys.select(F.pmod(F.xxhash64("test_id"), side)).distinct().collect()
            buckets = [r[0] * side + column for r in rows for column in range(side)]
        rows = self.read(table, with_bucket=True).where(F.col(BUCKET).isin(buckets)).drop(BUCKET)
        return rows_with_keys(rows, keys, keys.columns)

    def exists(self, table: str) -> bool:
        """Whether the table was ever written (an empty table counts)."""
        return self.log(table).current() is not None

    def ensure_tables(self, tables: list[str] | None = None) -> list[str]:
        """Create every missing stored table empty, under its declared schema,
        and leave existing ones alone. Returns the tables it created."""
        created = []
        for table in tables or list(SCHEMAS):
            if not self.exists(table):
                self.overwrite(table, self.spark.createDataFrame([], self.schema(table)))
                created.append(table)
        return created

    def read(self, table: str, with_bucket: bool = False) -> DataFrame:
        """The table's current rows; an empty frame if it was never written."""
        return self._rows(table, self.log(table).current(), with_bucket)

    def _rows(self, table: str, version: Version | None, with_bucket: bool = False) -> DataFrame:
        schema = self.schema(table)
        if self._bucketed(table):
            schema = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType(), True)])
        if version and version.folders:
            paths = [f"{self.path(table)}/{folder}" for folder in version.folders]
            df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths)
        else:
            df = self.spark.createDataFrame([], schema)
        return df.select(*(schema.names if with_bucket else self.schema(table).names))

    def _dealt(self, table: str, df: DataFrame, keys: list[str]) -> DataFrame:
        """Rows with their bucket, dealt out so that each task holds few buckets and
        all rows of a key: steps by key and the write then need no other shuffle."""
        tasks = self._tasks()
        parts = -(-tasks // self._buckets(self.log(table).current()))
        place = F.coalesce(F.col(BUCKET), F.lit(0)) * parts + F.pmod(F.hash(*keys), F.lit(parts))
        return df.withColumn(TASK, F.pmod(place, F.lit(tasks)).cast("int")).repartitionById(tasks, F.col(TASK))

    def _as_filed(self, table: str, before: Version | None, df: DataFrame) -> DataFrame:
        """All rows of a table, each task with those of one bucket. Spark leaves this
        shuffle out if the rows were computed in the same tasks."""
        columns = self._filed_by(table, before)
        if not columns or self._tasks() % self._buckets(before):
            return df
        return dealt_by(df, *columns).withColumn(TASK, F.lit(0))

    def _written(self, table: str, df: DataFrame, load: str = "") -> list[str]:
        """Writes ``df`` to new folders, which aren't part of the table yet."""
        folder = f"version=v{load}{uuid.uuid4().hex}"
        self._own[table, folder] = threading.get_ident()
        if not self._bucketed(table):
            df.write.option("compression", "zstd").parquet(f"{self.path(table)}/{folder}")
            return [folder]
        # Few files in each bucket folder; adaptive execution splits a bucket
        # that is too large across tasks.
        rows = df.drop(TASK) if TASK in df.columns else df.hint("rebalance", BUCKET)
        rows.write.option("compression", "zstd").partitionBy(BUCKET).parquet(f"{self.path(table)}/{folder}")
        return [f"{folder}/{name}" for name in self.log(table).folders(folder) if name.startswith(BUCKET)]

    @contextmanager
    def _writing(self) -> Iterator[None]:
        """What this thread writes in the block is finished, or broken off, when it ends."""
        try:
            yield
        finally:
            for key in [key for key, thread in self._own.items() if thread == threading.get_ident()]:
                self._own[key] = None

    def _switch(
        self, table: str, before: Version | None, df: DataFrame, buckets: list[int | None] | None = None,
        marks: dict[str, int] | None = None,
    ) -> None:
        """Puts ``df`` in the place of the given buckets, or of all rows."""
        kept = []
        if before and buckets is not None:
            gone = tuple(f"/{BUCKET}={'__HIVE_DEFAULT_PARTITION__' if b is None else b}" for b in buckets)
            kept = [folder for folder in before.folders if not folder.endswith(gone)]
        with self._writing():
            self.log(table).commit(before, kept + self._written(table, df), self._buckets(before), marks)

    @contextmanager
    def reading(self, table: str, number: int | None = None) -> Iterator[DataFrame]:
        """The rows of a version, by default the current one, that no clean-up
        touches until the block ends."""
        log = self.log(table)
        with log.reading(log.numbers()[-1] if number is None else number) as version:
            yield self._rows(table, version)

    def changes(self, table: str, since: int) -> tuple[DataFrame, DataFrame]:
        """The rows of the folders that went since version ``since``, and those of
        the folders that came. Rows that were only copied are in both."""
        log = self.log(table)
        old, new = log.version(since), log.current()
        return tuple(
            self._rows(table, replace(a, folders=tuple(sorted(set(a.folders) - set(b.folders))))) for a, b in ((old, new), (new, old))
        )

    def remove_unused(self, table: str) -> list[int]:
        """Deletes the versions of a table that are neither the newest nor being
        read, and what broken writes left; returns the numbers of the versions
        that went.

        Only data that this store object wrote is deleted, and none that a
        remaining version shares or that is still being written.
        """
        log = self.log(table)
        read, newest = log.read_now(), log.current()
        own = {folder for (name, folder), thread in self._own.items() if name == table and thread is None}
        gone = [n for n in log.numbers() if n not in read and newest and n != newest.number
                and all(folder.split("/")[0] in own for folder in log.version(n).folders)]
        log.remove([f"{LOG}/{n}" for n in gone])  # nobody starts to read them from here on
        used = {folder for folders in log.read_now().values() for folder in folders}
        used |= {folder for n in log.numbers() for folder in log.version(n).folders}
        for folder in own:
            inner = [f"{folder}/{name}" for name in log.folders(folder)] if self._bucketed(table) else []
            kept = [name for name in [folder, *inner] if name in used]
            log.remove([name for name in inner if name not in used] if kept else [folder])
            if not kept:
                del self._own[table, folder]
        return gone

    def replaced(self, table: str) -> list[str]:
        """Paths under the table that are no part of it any more, or not yet:
        a clean-up job may delete those older than any running job."""
        log = self.log(table)
        version = log.current()
        found = [name for name in log.folders("") if name.startswith("version=")] if version else []
        if self._bucketed(table):
            found = [f"{name}/{inner}" for name in found for inner in log.folders(name) if inner.startswith(BUCKET)]
        return [f"{self.path(table)}/{name}" for name in sorted(set(found) - set(version.folders if version else ()))]

    def _conformed(self, df: DataFrame, table: str) -> DataFrame:
        schema = self.schema(table)
        out = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        if self._bucketed(table):
            out = out.withColumn(BUCKET, self.bucket(table))
        return out

    def append(
        self, table: str, df: DataFrame, load: str = "", marks: dict[str, int] | None = None, copies_of: list[str] | None = None
    ) -> None:
        """Append rows as they are (an hourly load adds one partial row per key).

        Rows that an earlier append with the same ``load`` name added go in the
        same step, so a load can be repeated. Rows that were rewritten since, by
        :meth:`compact` or :meth:`replace`, no longer carry the name. ``marks``
        are kept with the table and say how far a source was read. ``copies_of``
        names columns in which equal rows agree, and adds equal rows once.
        """
        name = f"{load}_" if load else ""
        rows = self._conformed(df, table)
        if copies_of:
            rows = self._dealt(table, rows, copies_of).distinct()
        with self._writing():
            added = self._written(table, rows, name)
            while True:
                before = self.log(table).current()
                kept = [f for f in (before.folders if before else ()) if not (name and f.startswith(f"version=v{name}"))]
                try:
                    return self.log(table).commit(before, kept + added, self._buckets(before), marks)
                except ChangedMeanwhile:  # appended rows fit any version
                    continue

    def replace(
        self, table: str, updates: DataFrame, keys: list[str] | None = None, marks: dict[str, int] | None = None
    ) -> None:
        """Replace the rows whose key appears in ``updates`` and insert the rest.

        Keys compare null-safely. The updates are materialised once, their
        bucket ids (at most ``buckets``) are read back, and only those bucket
        folders of the current table are scanned and rewritten. A bucket
        depends on the key alone, so a key never leaves its bucket.
        """
        keys = keys or FACT_KEYS[table]
        before = self.log(table).current()
        new = self._conformed(updates, table)
        if before is None:
            return self._switch(table, before, self._as_filed(table, before, new), marks=marks)
        checkpoint_root(self.spark)
        new = new.checkpoint(eager=True)
        touched = None
        current = self._rows(table, before, with_bucket=self._bucketed(table))
        if self._bucketed(table):
            touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
            current = current.where(F.col(BUCKET).isin(touched))
        if touched == [] or new.isEmpty():
            if marks:
                self.log(table).commit(before, list(before.folders), before.buckets, marks)
            return
        if touched is None:
            kept = current.join(new, null_safe_condition(current, new, keys), "left_anti")
            return self._switch(table, before, kept.unionByName(new.select(*kept.columns)), touched, marks)
        both = current.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        renewed = F.max("_new").over(Window.partitionBy(BUCKET, TASK, *keys))
        rows = self._dealt(table, both, keys).withColumn("_renewed", renewed).where("_new OR NOT _renewed")
        self._switch(table, before, rows.drop("_new", "_renewed"), touched, marks)

    def replace_range(self, table: str, updates: DataFrame, column: str, start, end) -> None:
        """Replace every row with ``start <= column < end`` by ``updates``.

        Used to replay a range of hours: only the range's day buckets are read
        and rewritten, with their rows outside the range. A day that has no row
        any more goes.
        """
        before = self.log(table).current()
        new = self._conformed(updates, table)
        days = _days_between(start, end)
        current = self._rows(table, before, with_bucket=True).where(F.col(BUCKET).isin(days))
        in_range = (F.col(column) >= ntz(start)) & (F.col(column) < ntz(end))
        self._switch(table, before, current.where(~in_range).unionByName(new.select(*current.columns)), days)

    def compact(self, table: str, buckets: list[int] | None = None) -> None:
        """Rewrite a table (all of it, or the given buckets) into fewer, larger
        files. Frequent small refreshes and stream batches each add files;
        compaction keeps scans cheap. The rows do not change."""
        before = self.log(table).current()
        if before is None:
            return
        current = self._rows(table, before, with_bucket=True)
        if buckets is not None:
            current = current.where(F.col(BUCKET).isin(buckets))
        self._switch(table, before, current, buckets)

    def overwrite(self, table: str, df: DataFrame, marks: dict[str, int] | None = None) -> None:
        """Write ``df`` as the table's whole content (for a first load)."""
        before = self.log(table).current()
        self._switch(table, before, self._as_filed(table, before, self._conformed(df, table)), marks=marks)

    def upsert_metadata(self, updates: DataFrame) -> None:
        """Keyed upsert of the one-row-per-pipeline metadata table."""
        before = self.log("run_metadata").current()
        current, new = self._rows("run_metadata", before), self._conformed(updates, "run_metadata")
        kept = current.join(new, null_safe_condition(current, new, ["pipeline_name"]), "left_anti")
        self._switch("run_metadata", before, kept.unionByName(new))

    def log_run(self, next_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Append the run-log rows that ``next_rows`` makes from the stored log.
        If another job logs a run at the same time, they are made again, so
        numbers taken from the log stay unique."""
        while True:
            before = self.log("run_log").current()
            rows = self._conformed(next_rows(self._rows("run_log", before)), "run_log")
            with self._writing():
                folders = [*(before.folders if before else ()), *self._written("run_log", rows)]
                try:
                    return self.log("run_log").commit(before, folders, self._buckets(before))
                except ChangedMeanwhile:
                    continue
