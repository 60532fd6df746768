"""Joins whose tasks get a fixed share of the rows, however large the tables are.

Left to itself, a session deals the rows of a join to about as many tasks as it has
cores, and each task sorts its part of every table in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

ROWS_PER_TASK = 500_000
FEW_KEYS = 100_000  # so many can be sent to every task


def shares(*n_rows: int) -> int:
    """How many tasks to deal tables of these sizes to, when they meet in one join."""
    return sum(n_rows) // ROWS_PER_TASK + 1


def rows_with_keys(rows: DataFrame, wanted: DataFrame, keys: list[str], n_wanted: int, n_shares: int) -> DataFrame:
    """The ``rows`` whose ``keys`` occur in ``wanted`` (about ``n_wanted`` rows), dealt by them to ``n_shares`` tasks.

    Few wanted keys go to the rows, so that a large table is read but not shuffled for them.
    """
    if n_wanted <= FEW_KEYS:
        return rows.join(F.broadcast(wanted.select(keys)), keys, "left_semi").repartition(n_shares, *keys)
    return rows.repartition(n_shares, *keys).join(wanted.select(keys).repartition(n_shares, *keys), keys, "left_semi")
