"""Rating jobs: mean votes, write-back of stored rates, drift and rankings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from podium.operators import fair_ratings, ratings as R
from podium.plans.jobs import merge_vote_runs, split_into_runs
from podium.schemas import TABLES
from podium.session import fresh_work_dir
from podium.sources.snapshots import read_latest, write_version
from podium.sources.tables import Tables


def session_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean vote and vote count per session id found in the votes."""
    return R.session_mean_rating(Tables(spark, base_dir).participant_session)


SESSION_MEAN_RATING_SQL = """
SELECT session_id, avg(rating)::DOUBLE AS session_rate, count(rating) AS n_ratings
FROM participant_session WHERE rating IS NOT NULL GROUP BY session_id
"""


def speaker_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.speaker_mean_rating(Tables(spark, base_dir).speaker_ratings)


SPEAKER_MEAN_RATING_SQL = """
SELECT speaker_id, avg(rating)::DOUBLE AS speaker_rate, count(rating) AS n_ratings
FROM speaker_ratings WHERE rating IS NOT NULL GROUP BY speaker_id
"""


def _write_back(spark: SparkSession, df: DataFrame, table: str, target_root: str | None) -> DataFrame:
    """Write a refreshed table as a new complete version and read it back.

    Jobs given the same ``target_root`` read that version from then on.
    """
    root = f"{target_root or fresh_work_dir(spark, 'refreshed')}/{table}"
    write_version(df, root)
    return read_latest(spark, root, TABLES[table])


def refresh_session_ratings(spark: SparkSession, base_dir: str, ids: Iterable[int] | None = None,
                            target_root: str | None = None) -> DataFrame:
    """Recompute stored session rates from votes and write the table back."""
    t = Tables(spark, base_dir, target_root)
    return _write_back(spark, R.refresh_session_ratings(t.sessions, t.participant_session, ids), "sessions", target_root)


REFRESH_SESSION_RATINGS_SQL = """
SELECT s.id, s.title, s.event_id, s.start_time, s.end_time, coalesce(m.r, s.session_rate) AS session_rate
FROM sessions s LEFT JOIN (
  SELECT session_id, avg(rating)::DOUBLE AS r FROM participant_session
  WHERE rating IS NOT NULL GROUP BY session_id) m ON m.session_id = s.id
"""

# The ids a launcher passes when none are given.
DEFAULT_SESSION_IDS = (1, 2, 3)


def refresh_session_ratings_for_ids(spark: SparkSession, base_dir: str,
                                    ids: Iterable[int] = DEFAULT_SESSION_IDS,
                                    target_root: str | None = None) -> DataFrame:
    """Refresh only the listed sessions; all others keep their stored rate."""
    return refresh_session_ratings(spark, base_dir, ids, target_root)


REFRESH_SESSION_RATINGS_FOR_IDS_SQL = """
SELECT s.id, s.title, s.event_id, s.start_time, s.end_time, coalesce(m.r, s.session_rate) AS session_rate
FROM sessions s LEFT JOIN (
  SELECT session_id, avg(rating)::DOUBLE AS r FROM participant_session
  WHERE rating IS NOT NULL AND session_id IN (1, 2, 3) GROUP BY session_id) m ON m.session_id = s.id
"""


def refresh_speaker_ratings(spark: SparkSession, base_dir: str, ids: Iterable[int] | None = None,
                            target_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, target_root)
    return _write_back(spark, R.refresh_speaker_ratings(t.speaker, t.speaker_ratings, ids), "speaker", target_root)


REFRESH_SPEAKER_RATINGS_SQL = """
SELECT s.speaker_id, s.first_name, s.last_name, coalesce(m.r, s.speaker_rate) AS speaker_rate
FROM speaker s LEFT JOIN (
  SELECT speaker_id, avg(rating)::DOUBLE AS r FROM speaker_ratings
  WHERE rating IS NOT NULL GROUP BY speaker_id) m ON m.speaker_id = s.speaker_id
"""


def refresh_speaker_rating_for_id(spark: SparkSession, base_dir: str, speaker_id: int = 1,
                                  target_root: str | None = None) -> DataFrame:
    """The launched form: refresh one speaker given on the command line."""
    return refresh_speaker_ratings(spark, base_dir, [speaker_id], target_root)


REFRESH_SPEAKER_RATING_FOR_ID_SQL = """
SELECT s.speaker_id, s.first_name, s.last_name, coalesce(m.r, s.speaker_rate) AS speaker_rate
FROM speaker s LEFT JOIN (
  SELECT speaker_id, avg(rating)::DOUBLE AS r FROM speaker_ratings
  WHERE rating IS NOT NULL AND speaker_id = 1 GROUP BY speaker_id) m ON m.speaker_id = s.speaker_id
"""


def session_rating_drift(spark: SparkSession, base_dir: str, eps: float = 0.05) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.rating_drift(t.sessions, "id", "session_rate", t.participant_session, "session_id", eps)


SESSION_RATING_DRIFT_SQL = """
SELECT s.id, s.session_rate AS stored_rate, m.r AS computed_rate, m.n AS n_ratings
FROM sessions s JOIN (
  SELECT session_id, avg(rating)::DOUBLE AS r, count(rating) AS n FROM participant_session
  WHERE rating IS NOT NULL GROUP BY session_id) m ON m.session_id = s.id
WHERE s.session_rate IS NULL OR abs(s.session_rate - m.r) > 0.05
"""


def speaker_rating_drift(spark: SparkSession, base_dir: str, eps: float = 0.05) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.rating_drift(t.speaker, "speaker_id", "speaker_rate", t.speaker_ratings, "speaker_id", eps)


SPEAKER_RATING_DRIFT_SQL = """
SELECT s.speaker_id, s.speaker_rate AS stored_rate, m.r AS computed_rate, m.n AS n_ratings
FROM speaker s JOIN (
  SELECT speaker_id, avg(rating)::DOUBLE AS r, count(rating) AS n FROM speaker_ratings
  WHERE rating IS NOT NULL GROUP BY speaker_id) m ON m.speaker_id = s.speaker_id
WHERE s.speaker_rate IS NULL OR abs(s.speaker_rate - m.r) > 0.05
"""


def top_sessions(spark: SparkSession, base_dir: str, n: int = 5, target_root: str | None = None) -> DataFrame:
    return R.top_sessions(Tables(spark, base_dir, target_root).sessions, n)


TOP_SESSIONS_SQL = """
SELECT (row_number() OVER (ORDER BY session_rate DESC NULLS LAST, id))::INT AS rank, id, session_rate
FROM sessions ORDER BY session_rate DESC NULLS LAST, id LIMIT 5
"""


def top_speakers(spark: SparkSession, base_dir: str, n: int = 3, target_root: str | None = None) -> DataFrame:
    return R.top_speakers(Tables(spark, base_dir, target_root).speaker, n)


TOP_SPEAKERS_SQL = """
SELECT (row_number() OVER (ORDER BY speaker_rate DESC NULLS LAST, speaker_id))::INT AS rank,
       speaker_id, first_name, last_name, speaker_rate
FROM speaker ORDER BY speaker_rate DESC NULLS LAST, speaker_id LIMIT 3
"""


def top_speakers_by_votes(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.top_speakers_by_votes(t.speaker, t.speaker_ratings, n)


TOP_SPEAKERS_BY_VOTES_SQL = """
WITH m AS (SELECT speaker_id, avg(rating)::DOUBLE AS mean_rating, count(rating) AS n_ratings
           FROM speaker_ratings WHERE rating IS NOT NULL GROUP BY speaker_id)
SELECT (row_number() OVER (ORDER BY m.mean_rating DESC, s.speaker_id))::INT AS rank,
       s.speaker_id, s.first_name, s.last_name, m.mean_rating, m.n_ratings
FROM speaker s JOIN m USING (speaker_id) ORDER BY m.mean_rating DESC, s.speaker_id LIMIT 3
"""


def session_leaderboard_per_event(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.session_leaderboard_per_event(t.sessions, t.participant_session, k)


SESSION_LEADERBOARD_PER_EVENT_SQL = """
WITH m AS (SELECT session_id, avg(rating)::DOUBLE AS mean_rating, count(rating) AS n_ratings
           FROM participant_session WHERE rating IS NOT NULL GROUP BY session_id),
c AS (SELECT s.event_id, s.id AS session_id, m.mean_rating, m.n_ratings,
             row_number() OVER (PARTITION BY s.event_id ORDER BY m.mean_rating DESC, s.id) AS rk
      FROM sessions s JOIN m ON m.session_id = s.id WHERE s.event_id IS NOT NULL)
SELECT event_id, rk::INT AS rank, session_id, mean_rating, n_ratings FROM c WHERE rk <= 3
"""


def merge_session_rating_totals(spark: SparkSession, base_dir: str, n_runs: int = 4, root: str | None = None) -> DataFrame:
    """Merge the votes into a persistent totals table run by run.

    The votes are taken as ``n_runs`` arrivals (split by a hash of the row)
    and merged one after another; each merged run is recorded with its
    totals version, so a rerun with the same ``root`` merges only missing runs.
    """
    votes = Tables(spark, base_dir).participant_session
    root = root or fresh_work_dir(spark, "session_rating_totals")
    return merge_vote_runs(spark, split_into_runs(votes, n_runs), root)


MERGE_SESSION_RATING_TOTALS_SQL = """
SELECT session_id, count(rating) AS n_ratings, sum(rating)::BIGINT AS rating_sum,
       (sum(rating) / count(rating))::DOUBLE AS session_rate
FROM participant_session WHERE rating IS NOT NULL GROUP BY session_id
"""


def fair_session_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session ratings corrected for their voters' generosity; few votes pull towards the mean."""
    return fair_ratings.fair_session_ratings(Tables(spark, base_dir).participant_session)
