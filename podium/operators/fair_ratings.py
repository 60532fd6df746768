"""Session ratings corrected for how generous their voters are.

Every session and every user has an effect on a vote; together with the mean
they should explain the votes, while large effects cost a penalty. The best
effects solve a linear system with one unknown a session, once the users'
are expressed through them. It is solved by conjugate gradients: each step
joins the votes to the sessions' current values and sums them by user and
back by session, so no task or driver ever holds the system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from podium.session import fresh_work_dir

PENALTY = 10.0
PRECISION = 1e-10
MOST_STEPS = 500


def through_users(parts: DataFrame, penalty: float) -> DataFrame:
    """Sum ``part`` by user, shrink it, and sum it back by session.

    The rows stay with their user's sum, so they are shuffled to the users only once.
    """
    user = Window.partitionBy("user_id")
    effect = F.sum("part").over(user) / (F.sum("n").over(user) + penalty)
    return parts.select("session_id", (F.col("n") * effect).alias("back")).groupBy("session_id").agg(F.sum("back").alias("back"))


def fair_session_ratings(votes: DataFrame, penalty: float = PENALTY, precision: float = PRECISION) -> DataFrame:
    """session_id, n_votes and fair_rate: the mean of all votes plus the session's effect."""
    spark, work = votes.sparkSession, fresh_work_dir(votes.sparkSession, "fair-ratings")

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    rated = votes.where("rating is not null and session_id is not null")
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    pairs = saved(rated.groupBy("session_id", "user_id").agg(
        F.count("*").alias("n"), (F.sum("rating") - F.count("*") * F.lit(mean)).alias("above")), "pairs")

    sessions = pairs.groupBy("session_id").agg(F.sum("n").alias("n_votes"), F.sum("above").alias("above"))
    state = saved(sessions.join(through_users(pairs.withColumn("part", F.col("above")), penalty), "session_id").select(
        "session_id", "n_votes", F.lit(0.0).alias("effect"), (F.col("above") - F.col("back")).alias("rest"),
        ((F.col("above") - F.col("back")) / (F.col("n_votes") + penalty)).alias("way")), "start")
    weight = F.col("n_votes") + penalty
    error = state.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0] or 0.0
    for step in range(MOST_STEPS):
        if error <= precision ** 2:
            return state.select("session_id", "n_votes", (F.col("effect") + mean).alias("fair_rate"))
        parts = pairs.join(state.select("session_id", "way"), "session_id").withColumn("part", F.col("n") * F.col("way"))
        moved = saved(state.join(through_users(parts, penalty), "session_id").withColumn(
            "pull", weight * F.col("way") - F.col("back")).drop("back"), f"step-{step}")
        length = error / moved.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        moved = moved.withColumn("effect", F.col("effect") + length * F.col("way")).withColumn(
            "rest", F.col("rest") - length * F.col("pull"))
        before, error = error, moved.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0]
        state = moved.withColumn("way", F.col("rest") / weight + error / before * F.col("way")).drop("pull")
    raise ArithmeticError(f"the effects did not settle within {MOST_STEPS} steps")
