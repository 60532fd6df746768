"""Approximate aggregates for the largest groups.

Distinct counts per key merge per-task HyperLogLog sketches, so a session with a
tenth of all rows is no burden for one task. A sketch of few values holds just these, so
millions of small sessions need little memory. Medians of votes come from per-value counts (exact and cheap
for small-integer votes), with Spark's quantile sketch as the alternative. Heavy hitters are ranked by plain counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from podium.operators.activity import with_window
from podium.operators.ranking import top_n

DISTINCT_RSD = 0.01


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct values per key, with relative error ``rsd``; exact for keys with few values."""
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, registers)).alias(out))


def approx_median_rating_per_session(participant_session: DataFrame, method: str = "counts",
                                     accuracy: int = 10_000) -> DataFrame:
    """Median vote per session.

    ``method="counts"`` (default): votes are small integers with few distinct
    values per session, so votes are counted per (session, value) with
    partial aggregation, and the median is the smallest value whose
    cumulative count reaches half the votes; the window that accumulates
    sees only one session's distinct values. This is exact, so it meets any
    rank-error bound, and costs no per-session sketch.
    ``method="sketch"``: ``percentile_approx`` with rank error ``1 / accuracy``,
    for values with many distinct levels.
    """
    votes = participant_session.where(F.col("rating").isNotNull())
    if method == "sketch":
        return votes.groupBy("session_id").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("rating", 0.5, accuracy).cast("int").alias("median_rating"))
    per_value = votes.groupBy("session_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("session_id").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("session_id")
    ranked = (per_value.withColumn("cum", F.sum("c").over(upto)).withColumn("n", F.sum("c").over(whole))
              .where(F.col("cum") * 2 >= F.col("n")))
    return ranked.groupBy("session_id").agg(F.min("n").alias("n"), F.min("rating").cast("int").alias("median_rating"))


def approx_active_sessions_per_hour(activity: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = with_window(activity.where(F.col("session_id").isNotNull()), "1 hour")
    return rows.groupBy("window_start").agg(F.approx_count_distinct("session_id", rsd).alias("approx_sessions"))


def approx_top_active_sessions(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with most activity rows.

    Rows are counted inside each task before the shuffle, so even the busiest
    session sends one number a task; the counts are exact.
    """
    counts = activity.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("approx_count"))
    return top_n(counts, [F.desc("approx_count"), F.asc("session_id")], k).select("rank", "session_id", "approx_count")
