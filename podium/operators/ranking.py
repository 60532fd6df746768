"""Top-n lists, globally and per group, with deterministic tie breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task
    keeps its own best ``n`` and only those meet, so no full sort or shuffle
    of the input happens. The rank window then sees at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k.

    Two steps keep a huge group from landing in one task: rows are first
    spread over ``salt_buckets`` sub-groups by a hash of the whole row and
    each sub-group keeps its best ``k``; the final ranking then sees at most
    ``k * salt_buckets`` rows per group. The order must be total (end with a
    unique column) for the result to be deterministic.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = (df.withColumn("_salt", salt)
             .withColumn("_local_rank", F.row_number().over(local))
             .where(F.col("_local_rank") <= k)
             .drop("_local_rank", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (pre.withColumn(rank_col, F.row_number().over(final).cast("int"))
               .where(F.col(rank_col) <= k))
