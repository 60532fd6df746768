"""Report jobs over registrations, votes and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators import reports as P
from podium.sources.tables import Tables


def event_attendance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.event_attendance_summary(t.conf_events, t.participant_event, t.participant_session, t.sessions)


EVENT_ATTENDANCE_SUMMARY_SQL = """
WITH r AS (SELECT event_id, count(DISTINCT user_id) AS n FROM participant_event GROUP BY event_id),
s AS (SELECT x.event_id, count(*) AS regs, count(DISTINCT p.user_id) AS att
      FROM participant_session p JOIN sessions x ON x.id = p.session_id GROUP BY x.event_id)
SELECT e.id AS event_id, e.capacity, coalesce(r.n, 0) AS registered_users, coalesce(s.regs, 0) AS session_registrations,
       coalesce(s.att, 0) AS session_attendees,
       CASE WHEN e.capacity IS NULL THEN NULL ELSE coalesce(r.n, 0) > e.capacity END AS over_capacity
FROM conf_events e LEFT JOIN r ON r.event_id = e.id LEFT JOIN s ON s.event_id = e.id
"""


def session_overlap_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.session_overlap_conflicts(t.participant_session, t.sessions)


def user_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.user_activity_profile(t.users, t.participant_session, t.participant_event)


USER_ACTIVITY_PROFILE_SQL = """
WITH s AS (SELECT user_id, count(DISTINCT session_id) AS n_sessions, count(rating) AS n_votes,
                  avg(rating)::DOUBLE AS mean_vote FROM participant_session GROUP BY user_id),
e AS (SELECT user_id, count(DISTINCT event_id) AS n_events FROM participant_event GROUP BY user_id)
SELECT u.id AS user_id, coalesce(s.n_sessions, 0) AS n_sessions, coalesce(s.n_votes, 0) AS n_votes, s.mean_vote,
       coalesce(e.n_events, 0) AS n_events
FROM users u LEFT JOIN s ON s.user_id = u.id LEFT JOIN e ON e.user_id = u.id
"""


def session_rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.session_rating_distribution(Tables(spark, base_dir).participant_session)


SESSION_RATING_DISTRIBUTION_SQL = """
SELECT session_id, rating, count(*) AS n,
       (count(*) / sum(count(*)) OVER (PARTITION BY session_id))::DOUBLE AS share
FROM participant_session WHERE rating IS NOT NULL GROUP BY session_id, rating
"""


def event_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.event_rating_summary(t.conf_events, t.sessions, t.participant_session)


EVENT_RATING_SUMMARY_SQL = """
WITH m AS (SELECT session_id, count(rating) AS n, sum(rating) AS s, avg(rating) AS a
           FROM participant_session WHERE rating IS NOT NULL GROUP BY session_id),
x AS (SELECT ss.event_id, ss.id, m.n, m.s, m.a FROM sessions ss LEFT JOIN m ON m.session_id = ss.id
      WHERE ss.event_id IS NOT NULL),
g AS (SELECT event_id, count(*) AS n_sessions, count(n) AS n_rated_sessions, sum(n) AS n_votes,
             (sum(s) / sum(n))::DOUBLE AS mean_vote,
             arg_max(id, (a, -id)) FILTER (WHERE n IS NOT NULL) AS best_session_id
      FROM x GROUP BY event_id)
SELECT e.id AS event_id, coalesce(g.n_sessions, 0) AS n_sessions, coalesce(g.n_rated_sessions, 0) AS n_rated_sessions,
       coalesce(g.n_votes, 0)::BIGINT AS n_votes, g.mean_vote, g.best_session_id
FROM conf_events e LEFT JOIN g ON g.event_id = e.id
"""


def shared_email_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.shared_email_addresses(Tables(spark, base_dir).users)


def session_engagement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.session_engagement_summary(t.sessions, t.session_activity, t.participant_session)


SESSION_ENGAGEMENT_SUMMARY_SQL = """
WITH a AS (SELECT session_id, count(DISTINCT seq) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
           FROM session_activity WHERE session_id IS NOT NULL GROUP BY session_id),
p AS (SELECT session_id, count(*) AS n_registrations, count(rating) AS n_votes, avg(rating)::DOUBLE AS mean_rating
      FROM participant_session GROUP BY session_id)
SELECT s.id, coalesce(a.n_events, 0) AS n_events, a.first_ts, a.last_ts, coalesce(p.n_registrations, 0) AS n_registrations,
       coalesce(p.n_votes, 0) AS n_votes, p.mean_rating
FROM sessions s LEFT JOIN a ON a.session_id = s.id LEFT JOIN p ON p.session_id = s.id
"""


SHARED_EMAIL_ADDRESSES_SQL = r"""
WITH n AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM users WHERE email IS NOT NULL)
SELECT email, count(*) AS n_users, list_sort(list(id)) AS user_ids FROM n WHERE email <> ''
GROUP BY email HAVING count(*) >= 2
"""

SESSION_OVERLAP_CONFLICTS_SQL = r"""
WITH t AS (
  SELECT id,
    CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_matches(end_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') END AS e
  FROM sessions),
ok AS (SELECT * FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
us AS (SELECT DISTINCT p.user_id, p.session_id, ok.s, ok.e FROM participant_session p JOIN ok ON ok.id = p.session_id)
SELECT a.user_id, a.session_id AS session_a, b.session_id AS session_b,
       floor(epoch_us(least(a.e, b.e)) / 60000000 - epoch_us(greatest(a.s, b.s)) / 60000000)::BIGINT AS overlap_minutes
FROM us a JOIN us b ON a.user_id = b.user_id AND a.session_id < b.session_id AND a.s < b.e AND b.s < a.e
"""


def speaker_rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per speaker, how many votes of each value they received."""
    return P.rating_distribution(Tables(spark, base_dir).speaker_ratings, "speaker_id")


SPEAKER_RATING_DISTRIBUTION_SQL = """
SELECT speaker_id, rating, count(*) AS n,
       (count(*) / sum(count(*)) OVER (PARTITION BY speaker_id))::DOUBLE AS share
FROM speaker_ratings WHERE rating IS NOT NULL GROUP BY speaker_id, rating
"""


def undeliverable_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipients of digests or announcements whose address cannot be mailed."""
    t = Tables(spark, base_dir)
    return P.undeliverable_recipients(t.users, t.user_info, t.participant)


UNDELIVERABLE_RECIPIENTS_SQL = r"""
WITH a AS (SELECT DISTINCT user_id AS id, 'digest' AS audience FROM user_info
           UNION SELECT DISTINCT id, 'announcement' FROM participant),
p AS (SELECT u.id AS user_id, a.audience, u.email,
             CASE WHEN u.email IS NULL THEN 'missing'
                  WHEN regexp_replace(u.email, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
                  WHEN NOT regexp_matches(regexp_replace(u.email, '^\s+|\s+$', '', 'g'),
                                          '^[^@\s]+@[^@\s]+\.[^@\s]+$') THEN 'malformed' END AS problem
      FROM users u JOIN a ON a.id = u.id)
SELECT * FROM p WHERE problem IS NOT NULL
"""
