"""Scans of the base tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from examlens.schemas import BASE_TABLES, DAY_PARTITIONS, TAG_TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it under another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and project the declared columns in order.

    Extra columns are ignored. A missing column or a column of another type
    raises :class:`SchemaMismatch` before any data is read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one base table stored as Parquet at ``path`` under its declared schema.

    A copy partitioned by day (see ``DAY_PARTITIONS``) keeps its day column
    after the declared ones, so window filters can prune the day folders.
    """
    schema = (BASE_TABLES | TAG_TABLES)[table]
    raw = spark.read.parquet(path)
    df = conform(raw, schema, table)
    day = DAY_PARTITIONS.get(table, (None,))[0]
    if day and day in raw.columns:
        df = raw.select(*df.columns, day)
    return df


class Tables:
    """The base tables of one extract, stored as ``<root>/<table>.parquet``.

    Frames are created lazily and reused, so a job that reads ``answers`` for
    several outputs plans one scan per use and lets Catalyst prune columns and
    push filters into each.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def stream_path(self, table: str) -> str:
        """A glob naming exactly this table's path, for a file-stream source:
        it matches a single Parquet file as well as a folder of part files."""
        return f"{self.root}/{{{table}{self.suffix}}}"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.path(table), table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table in BASE_TABLES or table in TAG_TABLES:
            return self[table]
        raise AttributeError(table)
