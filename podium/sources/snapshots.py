"""Versioned table snapshots and append-only tables on any Hadoop file system.

A refreshed table is written as a complete new version folder next to the
older ones (``<root>/v=00000001``, ``v=00000002``, ...). Spark marks a folder
complete with ``_SUCCESS`` only when the write job commits, and readers pick
the highest complete version, so they see the old or the new table, never a
mix. A new version never overwrites the folder it was computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next complete version under ``root``; return its path.

    The write fails rather than merges if another writer took the same
    version number first.
    """
    spark = df.sparkSession
    versions = complete_versions(spark, root)
    path = version_path(root, (versions[-1] + 1) if versions else 1)
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the highest complete version under ``root``."""
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table; the new files appear when the job commits."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table that may not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_by_schema(df: DataFrame, schema, path: str) -> None:
    """Append rows conformed to ``schema``: columns matched by name, cast to
    the declared types, missing nullable columns filled with null."""
    present = set(df.columns)
    conformed = df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])
    append(conformed, path)
