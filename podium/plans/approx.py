"""Approximate aggregates over registrations and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators import approx as X
from podium.sources.tables import Tables


def approx_distinct_attendees_per_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_distinct_per_key(Tables(spark, base_dir).participant_session, "session_id", "user_id",
                                     "approx_attendees")


def approx_distinct_users_per_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_distinct_per_key(Tables(spark, base_dir).participant_event, "event_id", "user_id",
                                     "approx_users")


def approx_median_rating_per_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_median_rating_per_session(Tables(spark, base_dir).participant_session)


def approx_top_active_sessions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return X.approx_top_active_sessions(Tables(spark, base_dir).session_activity, k)


def approx_active_sessions_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_active_sessions_per_hour(Tables(spark, base_dir).session_activity)
