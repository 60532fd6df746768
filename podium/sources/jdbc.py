"""JDBC tables: parallel reads, batched appends and keyed updates.

The conference database is reached through Spark's JDBC data source. Reads
split on a numeric key so every executor pulls its own range; appends use
batched inserts. Spark's JDBC writer has no update mode, so a keyed update
first writes the new values to a staging table in parallel and then runs
one set-based ``UPDATE`` through a caller-supplied statement runner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, *, options: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a table or an aliased subquery ``(SELECT ...) t`` over JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; filters and projections on the result are
    pushed into them.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, *, options: dict[str, str] | None = None,
                batch_size: int = 5_000) -> None:
    """Append rows with batched inserts, one connection per partition."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def keyed_update_statement(target: str, staging: str, key: str, column: str, quote: str = '"') -> str:
    """A set-based update of ``target.column`` from ``staging`` on ``key``.

    Rows of ``target`` without a staging row keep their value; staging keys
    absent from ``target`` change nothing (an update, never an insert).
    ``quote`` encloses names (see ``name_quote``).
    """
    key, column = f"{quote}{key}{quote}", f"{quote}{column}{quote}"
    return (f"UPDATE {target} SET {column} = (SELECT s.{column} FROM {staging} s "
            f"WHERE s.{key} = {target}.{key}) WHERE {key} IN (SELECT {key} FROM {staging})")


def name_quote(url: str) -> str:
    """The sign around names: MySQL and MariaDB read double quotes as text."""
    return "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'



def update_by_key_jdbc(updates: DataFrame, url: str, target: str, key: str, column: str,
                       run_statement: Callable[[str], None], *, staging: str | None = None,
                       options: dict[str, str] | None = None) -> None:
    """Overwrite ``column`` on the rows of ``target`` whose ``key`` has an update.

    ``updates`` holds one row per key. It is written in parallel to a new
    staging table, then ``run_statement`` executes the single keyed
    ``UPDATE`` and drops the staging table again. The
    runner is the caller's database access (a connection pool, a client
    library), so no private Spark handle is needed.
    """
    staging = staging or f"{target}_staging_{uuid.uuid4().hex[:12]}"
    (updates.select(key, column).dropDuplicates([key]).write.format("jdbc").mode("errorifexists")
     .option("url", url).option("dbtable", staging).options(**(options or {})).save())
    try:
        run_statement(keyed_update_statement(target, staging, key, column, name_quote(url)))
    finally:
        # The staging table was created by this call, so this call drops it.
        run_statement(f"DROP TABLE {staging}")
