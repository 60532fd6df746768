"""Sources and sinks: Parquet tables, text files, versioned snapshots and JDBC."""

from podium.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
