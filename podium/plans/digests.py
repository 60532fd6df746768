"""Digest jobs: top sessions and speakers, recipients and outbox messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators import digests as D
from podium.operators import reports as P
from podium.operators.outbox import read_outbox, write_outbox
from podium.session import fresh_work_dir
from podium.sources.snapshots import write_version
from podium.sources.tables import Tables

DEFAULT_RUN_KEY = "2025-06-09"


def session_speaker_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.session_speaker_rows(t.session_speaker_info, t.speaker)


SESSION_SPEAKER_ROWS_SQL = """
SELECT i.session_id, i.title, i.session_rate, i.speaker_id, s.first_name, s.last_name
FROM session_speaker_info i JOIN speaker s ON s.speaker_id = i.speaker_id
"""


def nest_session_speakers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.nest_session_speakers(D.session_speaker_rows(t.session_speaker_info, t.speaker))


def top_sessions_with_speakers(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.top_sessions_with_speakers(t.sessions, t.session_speaker_info, t.speaker, n)


def digest_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.digest_recipients(t.users, t.user_info)


DIGEST_RECIPIENTS_SQL = """
SELECT i.user_id, u.first_name, u.last_name, u.email FROM users u JOIN user_info i ON u.id = i.user_id
"""


def _send(spark: SparkSession, messages: DataFrame, kind: str, run_key: str, outbox: str | None) -> DataFrame:
    """Write twice-safe to the outbox and return this run's stored messages."""
    outbox = outbox or fresh_work_dir(spark, "outbox")
    write_outbox(messages, outbox)
    stored = read_outbox(spark, outbox, kind, run_key, messages.schema)
    return stored.select(*messages.columns)


def top_sessions_digest(spark: SparkSession, base_dir: str, n: int = 5, run_key: str = DEFAULT_RUN_KEY,
                        outbox: str | None = None, target_root: str | None = None) -> DataFrame:
    """Session digest for every recipient, appended to the outbox."""
    t = Tables(spark, base_dir, target_root)
    messages = D.session_digest_messages(t.sessions, t.session_speaker_info, t.speaker, t.users, t.user_info,
                                         run_key, n)
    return _send(spark, messages, "session_digest", run_key, outbox).drop("run_key")


def top_speakers_digest(spark: SparkSession, base_dir: str, n: int = 3, run_key: str = DEFAULT_RUN_KEY,
                        outbox: str | None = None, target_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, target_root)
    messages = D.speaker_digest_messages(t.speaker, t.users, t.user_info, run_key, n)
    return _send(spark, messages, "speaker_digest", run_key, outbox).drop("run_key")


def speaker_session_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.speaker_session_load(t.speaker, t.session_speaker_info, t.sessions, t.speaker_ratings)


SPEAKER_SESSION_LOAD_SQL = """
WITH p AS (SELECT d.speaker_id, count(*) AS n_sessions, avg(s.session_rate) AS mean_session_rate
           FROM (SELECT DISTINCT speaker_id, session_id FROM session_speaker_info) d
           JOIN sessions s ON s.id = d.session_id GROUP BY d.speaker_id),
v AS (SELECT speaker_id, count(rating) AS n_votes FROM speaker_ratings GROUP BY speaker_id)
SELECT s.speaker_id, coalesce(p.n_sessions, 0) AS n_sessions, p.mean_session_rate,
       coalesce(v.n_votes, 0) AS n_votes
FROM speaker s LEFT JOIN p USING (speaker_id) LEFT JOIN v USING (speaker_id)
"""


def rebuild_session_speaker_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh copied titles and rates, written as a new complete table version."""
    t = Tables(spark, base_dir)
    root = fresh_work_dir(spark, "session_speaker_info")
    path = write_version(P.rebuild_session_speaker_info(t.session_speaker_info, t.sessions), root)
    return spark.read.parquet(path)


REBUILD_SESSION_SPEAKER_INFO_SQL = """
SELECT i.session_id, CASE WHEN s.id IS NOT NULL THEN s.title ELSE i.title END AS title,
       CASE WHEN s.id IS NOT NULL THEN s.session_rate ELSE i.session_rate END AS session_rate, i.speaker_id
FROM session_speaker_info i LEFT JOIN sessions s ON s.id = i.session_id
"""


NEST_SESSION_SPEAKERS_SQL = """
WITH r AS (SELECT i.session_id, i.title, i.session_rate, i.speaker_id, s.first_name, s.last_name
           FROM session_speaker_info i JOIN speaker s ON s.speaker_id = i.speaker_id),
g AS (SELECT session_id,
             arg_min({'title': title, 'session_rate': session_rate},
                     (title, -coalesce(session_rate, '-inf'::DOUBLE))) AS c,
             list_sort(list({'speaker_id': speaker_id, 'first_name': first_name, 'last_name': last_name})) AS speakers
      FROM r GROUP BY session_id)
SELECT session_id, c.title AS title, c.session_rate AS session_rate, speakers,
       array_to_string(list_transform(speakers, lambda x: coalesce(x.first_name, '') || '''' || coalesce(x.last_name, '')),
                       ', ') AS label_speakers
FROM g
"""

TOP_SESSIONS_WITH_SPEAKERS_SQL = f"""
WITH top AS (SELECT id, (row_number() OVER (ORDER BY session_rate DESC NULLS LAST, id))::INT AS rank
             FROM sessions ORDER BY session_rate DESC NULLS LAST, id LIMIT 5),
n AS ({NEST_SESSION_SPEAKERS_SQL})
SELECT top.rank, n.session_id, n.title, n.session_rate, n.speakers,
       'sessionTitle=''' || coalesce(n.title, '') || ''', presented by ' || n.label_speakers AS label
FROM n JOIN top ON top.id = n.session_id
"""
