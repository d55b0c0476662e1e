"""CSV extracts of the base tables: write and load under the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlens.schemas import BASE_TABLES

# Text layout of an extract: a header line, quoted strings, nulls as empty
# unquoted fields and timestamps as ISO text to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


NULL_MARKER = "\u0000"


# Tables with names or texts that people write, which may hold line breaks. Their
# files can't be split, so each is read by one task; the large tables are cut into
# blocks.
MULTILINE = {"teachers", "students", "tests", "questions"}


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as a CSV extract (one folder of part files)."""
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a CSV extract of ``table`` under its declared schema.

    The schema is never inferred. The header must name exactly the declared
    columns (``enforceSchema`` off), and a value that does not parse as its
    declared type fails the load (``FAILFAST``) instead of becoming null.
    Quoted empty strings stay empty strings; empty unquoted fields are null.
    Only tables of :data:`MULTILINE` may hold line breaks; elsewhere one fails
    the load.
    """
    return (
        spark.read.schema(BASE_TABLES[table])
        .options(**CSV_OPTIONS)
        .option("multiLine", str(table in MULTILINE).lower())
        # An unquoted empty field is parsed as this marker and then read as
        # null, while a quoted empty field stays an empty string.
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def load_csv_extract(spark: SparkSession, path: str, table: str, target: str) -> DataFrame:
    """Load a CSV extract and store it as Parquet at ``target``; returns the stored table."""
    read_csv_extract(spark, path, table).write.mode("overwrite").parquet(target)
    return spark.read.schema(BASE_TABLES[table]).parquet(target)
