"""Ratings: mean votes, keyed write-back of stored rates, drift and rankings.

Votes are averaged with Spark's partial aggregation, so a session holding
a large share of all votes is summed inside each task before the shuffle
and never gathered in one place. Stored rates are written back with a keyed
update: rows without votes keep their stored value, and votes for unknown
ids never add rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from podium.functions.parsing import field, split_fields, strict_integer
from podium.operators.ranking import top_n, top_n_per_group


def vote_stats(votes: DataFrame, key: str, mean_col: str = "mean_rating",
               count_col: str = "n_ratings", ids: Iterable[int] | None = None) -> DataFrame:
    """Per key: unrounded mean and count of the non-null ratings.

    Repeated rows all count and no range check applies. Keys with only null
    ratings give no row. ``ids`` restricts the keys; the filter reaches the scan.
    """
    rows = votes.where(F.col("rating").isNotNull())
    if ids is not None:
        rows = rows.where(F.col(key).isin(sorted(set(ids))))
    return rows.groupBy(key).agg(F.avg("rating").alias(mean_col),
                                 F.count("rating").alias(count_col))


def rating_pairs_from_text(rows: DataFrame, layout: str, column: str = "value") -> DataFrame:
    """(key, rating) pairs from comma-joined text rows, as exported by the database.

    ``layout="session"``: rows need at least three fields (user, session,
    rating) and yield fields 2 and 3; ``layout="speaker"``: exactly two
    fields (speaker, rating). Rows that do not fit, or whose fields are not
    integers, are dropped. Output ``key, rating`` feeds ``vote_stats``.
    """
    fields = split_fields(F.col(column))
    if layout == "session":
        fits, key_at, rating_at = F.size(fields) >= 3, 1, 2
    elif layout == "speaker":
        fits, key_at, rating_at = F.size(fields) == 2, 0, 1
    else:
        raise ValueError("layout is 'session' or 'speaker'")
    pairs = rows.where(fits).select(strict_integer(field(fields, key_at)).alias("key"),
                                    strict_integer(field(fields, rating_at), "int").alias("rating"))
    return pairs.where(F.col("key").isNotNull() & F.col("rating").isNotNull())


def session_mean_rating(participant_session: DataFrame) -> DataFrame:
    return vote_stats(participant_session, "session_id", "session_rate")


def speaker_mean_rating(speaker_ratings: DataFrame) -> DataFrame:
    return vote_stats(speaker_ratings, "speaker_id", "speaker_rate")


def update_by_key(target: DataFrame, updates: DataFrame, target_key: str, update_key: str,
                  column: str, new_column: str) -> DataFrame:
    """Overwrite ``column`` on target rows that have an update; keep all others.

    ``updates`` must hold at most one row per key. It is a left join, so no
    row is added or lost and the target's column order is kept.
    """
    new = updates.select(F.col(update_key).alias("_key"), F.col(new_column).alias("_new"))
    joined = target.join(new, F.col(target_key) == F.col("_key"), "left")
    return joined.select(*[
        (F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c))
        for c in target.columns
    ])


def refresh_session_ratings(sessions: DataFrame, participant_session: DataFrame,
                            ids: Iterable[int] | None = None) -> DataFrame:
    """Sessions with ``session_rate`` set to the mean vote where votes exist."""
    means = vote_stats(participant_session, "session_id", ids=ids)
    return update_by_key(sessions, means, "id", "session_id", "session_rate", "mean_rating")


def refresh_speaker_ratings(speaker: DataFrame, speaker_ratings: DataFrame,
                            ids: Iterable[int] | None = None) -> DataFrame:
    """Speakers with ``speaker_rate`` set to the mean vote where votes exist."""
    means = vote_stats(speaker_ratings, "speaker_id", ids=ids)
    return update_by_key(speaker, means, "speaker_id", "speaker_id", "speaker_rate", "mean_rating")


def rating_drift(target: DataFrame, key: str, stored_col: str, votes: DataFrame, vote_key: str,
                 eps: float = 0.05) -> DataFrame:
    """Rows whose stored rate is null or off the mean vote by more than ``eps``."""
    stats = vote_stats(votes, vote_key).withColumnRenamed(vote_key, "_vote_key")
    joined = target.select(key, stored_col).join(stats, F.col(key) == F.col("_vote_key"), "inner")
    drifted = F.col(stored_col).isNull() | (F.abs(F.col(stored_col) - F.col("mean_rating")) > F.lit(eps))
    return joined.where(drifted).select(
        F.col(key), F.col(stored_col).alias("stored_rate"),
        F.col("mean_rating").alias("computed_rate"), F.col("n_ratings"))


def top_sessions(sessions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest stored rates, nulls last, ties to the lower id."""
    ranked = top_n(sessions.select("id", "session_rate"),
                   [F.desc_nulls_last("session_rate"), F.asc("id")], n)
    return ranked.select("rank", "id", "session_rate")


def top_speakers(speaker: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest stored speaker rates, nulls last, ties to the lower id."""
    ranked = top_n(speaker, [F.desc_nulls_last("speaker_rate"), F.asc("speaker_id")], n)
    return ranked.select("rank", "speaker_id", "first_name", "last_name", "speaker_rate")


def top_speakers_by_votes(speaker: DataFrame, speaker_ratings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best mean votes among known speakers, ignoring stored rates."""
    stats = vote_stats(speaker_ratings, "speaker_id")
    candidates = speaker.select("speaker_id", "first_name", "last_name").join(stats, "speaker_id")
    ranked = top_n(candidates, [F.desc("mean_rating"), F.asc("speaker_id")], n)
    return ranked.select("rank", "speaker_id", "first_name", "last_name", "mean_rating", "n_ratings")


def session_leaderboard_per_event(sessions: DataFrame, participant_session: DataFrame,
                                  k: int = 3) -> DataFrame:
    """Best ``k`` sessions of each event by current mean vote."""
    stats = vote_stats(participant_session, "session_id")
    candidates = (sessions.where(F.col("event_id").isNotNull())
                  .select(F.col("id").alias("session_id"), "event_id")
                  .join(stats, "session_id"))
    ranked = top_n_per_group(candidates, ["event_id"],
                             [F.desc("mean_rating"), F.asc("session_id")], k)
    return ranked.select("event_id", "rank", "session_id", "mean_rating", "n_ratings")


def vote_totals(votes: DataFrame) -> DataFrame:
    """Per session: count and sum of non-null ratings, the mergeable form of a mean."""
    return (votes.where(F.col("rating").isNotNull()).groupBy("session_id")
            .agg(F.count("rating").alias("n_ratings"), F.sum("rating").cast("bigint").alias("rating_sum")))


def merge_totals(totals: DataFrame, increments: DataFrame) -> DataFrame:
    """Upsert per-session totals: existing keys add up, new keys are inserted."""
    a, b = totals.alias("a"), increments.alias("b")
    merged = a.join(b, F.col("a.session_id") == F.col("b.session_id"), "full_outer").select(
        F.coalesce(F.col("a.session_id"), F.col("b.session_id")).alias("session_id"),
        (F.coalesce(F.col("a.n_ratings"), F.lit(0)) + F.coalesce(F.col("b.n_ratings"), F.lit(0))).alias("n_ratings"),
        (F.coalesce(F.col("a.rating_sum"), F.lit(0)) + F.coalesce(F.col("b.rating_sum"), F.lit(0))).alias("rating_sum"))
    return merged


def with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("session_rate", F.col("rating_sum") / F.col("n_ratings"))
