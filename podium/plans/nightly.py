"""Runs of several jobs, each on the tables that the one before left.

The nightly run imports registrations, refreshes all ratings and sends both digests;
the day's run erases users, imports registrations and notifies those who remain.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.operators import digests as D
from podium.operators import ratings as R
from podium.operators import registrations as G
from podium.operators import reports as P
from podium.plans import attendance, digests, notifications
from podium.plans.jobs import append_once, finished_steps, record_step
from podium.plans.ratings import REFRESH_SESSION_RATINGS_SQL, REFRESH_SPEAKER_RATINGS_SQL
from podium.plans.registrations import IMPORT_REGISTRATIONS_SQL
from podium.schemas import TABLES
from podium.session import fresh_work_dir
from podium.sources.snapshots import write_version
from podium.sources.tables import Tables
from podium.streaming.sinks import committed_batches, read_batches, write_batch


def _import_once(spark: SparkSession, t: Tables, root: str, run_key: str) -> None:
    """Import the registration lines, unless a run with this key has done so.

    A key's night number is recorded first, so a run that stopped midway
    supersedes its own unfinished output and adds nothing twice.
    """
    nights = finished_steps(spark, root)
    if run_key not in nights:
        nights[run_key] = max(nights.values(), default=-1) + 1
        record_step(spark, root, run_key, nights[run_key])
    night = nights[run_key]
    if night in committed_batches(spark, f"{root}/participant_session", "night="):  # written last
        return
    classified = G.classify_registration_lines(t.registration_lines, t.users).persist()
    try:
        write_batch(G.rejected_lines(classified), f"{root}/rejects", night, key="night")
        targets = G.fan_out(G.accepted_registrations(classified))
        for name in ("participant", "participant_event", "participant_session"):
            write_batch(targets[name], f"{root}/{name}", night, key="night")
    finally:
        classified.unpersist()


def nightly_conference_run(spark: SparkSession, base_dir: str, run_key: str = digests.DEFAULT_RUN_KEY, n_sessions: int = 5,
                           n_speakers: int = 3, target_root: str | None = None, outbox: str | None = None) -> DataFrame:
    """Run all steps, each on what the one before left; return the digest messages.

    Imported rows gather below ``target_root``/imports. The refreshed sessions,
    speaker and session_speaker_info tables are new versions below ``target_root``,
    where jobs given that folder find them. A rerun with the same key adds
    neither votes nor messages.
    """
    root = target_root or fresh_work_dir(spark, "nightly")
    outbox = outbox or f"{root}/outbox"
    t = Tables(spark, base_dir, root)
    _import_once(spark, t, f"{root}/imports", run_key)
    imported = read_batches(spark, f"{root}/imports/participant_session", TABLES["participant_session"], key="night")
    votes = t.participant_session.unionByName(imported.select("user_id", "session_id", "rating"))
    write_version(R.refresh_session_ratings(t.sessions, votes), f"{root}/sessions")
    write_version(R.refresh_speaker_ratings(t.speaker, t.speaker_ratings), f"{root}/speaker")
    write_version(P.rebuild_session_speaker_info(t.session_speaker_info, t.sessions), f"{root}/session_speaker_info")

    best_sessions = D.top_sessions_with_speakers(t.sessions, t.session_speaker_info, t.speaker, n_sessions).select(
        "rank", F.col("session_id").alias("id"), F.col("session_rate").alias("rate"))
    best_speakers = R.top_speakers(t.speaker, n_speakers).select(
        "rank", F.col("speaker_id").alias("id"), F.col("speaker_rate").alias("rate"))

    def sent(messages: DataFrame, best: DataFrame) -> DataFrame:
        top = sorted(best.collect())  # as many rows as the digest names
        return messages.select("kind", "user_id", "email", F.array(*[F.lit(r.id) for r in top]).cast("array<bigint>").alias("item_ids"),
                               F.lit(top[0].rate if top else None).cast("double").alias("best_rate"))

    return sent(digests.top_sessions_digest(spark, base_dir, n_sessions, run_key, outbox, root), best_sessions).unionByName(
        sent(digests.top_speakers_digest(spark, base_dir, n_speakers, run_key, outbox, root), best_speakers))


NIGHTLY_CONFERENCE_RUN_SQL = f"""
WITH imported AS ({IMPORT_REGISTRATIONS_SQL}),
votes AS (SELECT session_id, rating FROM participant_session UNION ALL SELECT session_id, 5 FROM imported),
s AS ({REFRESH_SESSION_RATINGS_SQL.replace("FROM participant_session", "FROM votes")}),
top AS (SELECT id, session_rate AS rate FROM s ORDER BY rate DESC NULLS LAST, id LIMIT 5),
named AS (SELECT * FROM top WHERE id IN (SELECT session_id FROM session_speaker_info JOIN speaker USING (speaker_id))),
k AS (SELECT speaker_id AS id, speaker_rate AS rate FROM ({REFRESH_SPEAKER_RATINGS_SQL}) ORDER BY rate DESC NULLS LAST, id LIMIT 3),
d AS (SELECT 'session_digest' AS kind, coalesce(list(id ORDER BY rate DESC NULLS LAST, id), []) AS item_ids,
             first(rate ORDER BY rate DESC NULLS LAST, id) AS best_rate FROM named
      UNION ALL
      SELECT 'speaker_digest', coalesce(list(id ORDER BY rate DESC NULLS LAST, id), []),
             first(rate ORDER BY rate DESC NULLS LAST, id) FROM k)
SELECT kind, id AS user_id, email, item_ids, best_rate FROM users, d WHERE id IN (SELECT user_id FROM user_info)
"""


def erase_import_and_notify(spark: SparkSession, base_dir: str, ids: Iterable[int] | None = None, as_of: str = notifications.DEFAULT_AS_OF,
                            event_id: int = 1, run_key: str = digests.DEFAULT_RUN_KEY, target_root: str | None = None) -> DataFrame:
    """Erase users, import registrations, then send reminders and an announcement.

    The changed tables and the outbox are below ``target_root``. Returns one row per kind, user
    and event with a message. A rerun with the same key adds neither registrations nor messages.
    """
    root = target_root or fresh_work_dir(spark, "day")
    outbox = f"{root}/outbox"
    attendance.erase_users(spark, base_dir, ids, root, outbox)
    t = Tables(spark, base_dir, root)
    classified = G.classify_registration_lines(t.registration_lines, t.users).persist()
    try:
        targets = G.fan_out(G.accepted_registrations(classified))
        for name in ("participant", "participant_event", "participant_session"):
            append_once(targets[name], root, name, run_key)
        write_version(G.rejected_lines(classified), f"{root}/rejects")
    finally:
        classified.unpersist()
    reminders = notifications.event_reminders(spark, base_dir, as_of, run_key, outbox, root)
    announced = notifications.event_announcements(spark, base_dir, event_id, run_key, outbox, root)
    reminded = reminders.groupBy("user_id", "event_id", "email").agg(F.count_distinct("session_id").alias("n_sessions"))
    announced = announced.select("user_id", "event_id", "email").distinct().withColumn("n_sessions", F.lit(None).cast("long"))
    return reminded.withColumn("kind", F.lit("reminder")).unionByName(announced.withColumn("kind", F.lit("announcement"))).select(
        "kind", "user_id", "event_id", "email", "n_sessions")


ERASE_IMPORT_AND_NOTIFY_SQL = f"""
WITH u AS (SELECT * FROM users WHERE lower(dtype) IS DISTINCT FROM 'guest'),
imported AS (SELECT i.* FROM ({IMPORT_REGISTRATIONS_SQL}) i JOIN u ON u.id = i.user_id),
regs AS (SELECT user_id, session_id FROM participant_session UNION ALL SELECT user_id, session_id FROM imported),
members AS (SELECT id FROM participant UNION SELECT user_id FROM imported)
SELECT 'reminder' AS kind, u.id AS user_id, e.id AS event_id, u.email, count(DISTINCT s.id) AS n_sessions
FROM regs r JOIN u ON u.id = r.user_id JOIN sessions s ON s.id = r.session_id JOIN conf_events e ON e.id = s.event_id
WHERE e.start_day <= DATE '2025-06-10' GROUP BY ALL
UNION ALL
SELECT 'announcement', u.id, e.id, u.email, NULL FROM u JOIN members m ON m.id = u.id, conf_events e WHERE e.id = 1
"""
