"""Parameterized SQL kept in files, run over registered tables.

Teams keep queries such as "votes of one speaker" as SQL text with named
markers (``:speaker_id``). The text is read once on the Spark driver and
run with bound parameters, so values are never pasted into SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.sources.tables import read_table


def register_tables(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose tables of a folder as temporary views under their names."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def read_sql_text(spark: SparkSession, path: str) -> str:
    """SQL text of a file on any Hadoop file system (one small file)."""
    rows = spark.read.option("wholetext", "true").text(path).collect()
    return rows[0][0] if rows else ""


def run_sql_file(spark: SparkSession, path: str, params: dict[str, object] | None = None) -> DataFrame:
    """Run the SQL in ``path`` with named parameters bound by Spark."""
    return spark.sql(read_sql_text(spark, path), args=params or {})
