"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from podium.session import fresh_work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 1000  # rows with whole texts that a Python task gets at a time


def written(table: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``table`` below the shared checkpoint folder and read it back.

    The result depends on files only: a lost executor costs a reread, not the
    work that made the rows. ``batch_rows`` bounds the rows that Python tasks
    get at a time during this write, for tables whose rows are large.
    """
    spark = table.sparkSession
    path, before = fresh_work_dir(spark, label), spark.conf.get(BATCH_ROWS)
    try:
        spark.conf.set(BATCH_ROWS, str(batch_rows or before))
        table.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(table.schema).parquet(path)
