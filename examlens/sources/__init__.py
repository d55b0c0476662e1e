"""Sources and sinks: Parquet tables, CSV extracts, JDBC and stored facts."""

from examlens.sources.tables import SchemaMismatch, Tables, conform, read_table

__all__ = ["SchemaMismatch", "Tables", "conform", "read_table"]
