"""Reading the conference tables from a folder of Parquet files.

Every table is read with its declared schema, so a file with a drifted
type fails at the scan instead of deep inside a job. Reads are lazy:
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.schemas import TABLES
from podium.sources.snapshots import complete_versions, read_latest


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).sessions`` reads one table.

    With ``versions``, a table that a job has refreshed below that folder is
    read from its latest complete version instead.
    """

    def __init__(self, spark: SparkSession, base_dir: str, versions: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.versions = versions

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if self.versions and complete_versions(self.spark, f"{self.versions}/{name}"):
            return read_latest(self.spark, f"{self.versions}/{name}", TABLES[name])
        return read_table(self.spark, self.base_dir, name)


def table_stream_path(base_dir: str, name: str) -> str:
    """A stream source path for ``<base_dir>/<name>.parquet``.

    Spark's file stream source needs a folder or a glob, not a single file;
    bracketing the last character gives a glob that matches only that file
    (or every file of a folder of that name).
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[{path[-1]}]"
