"""Notification jobs: due events, schedules, reminders, announcements, outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.functions.text import csv_line
from podium.functions.times import parse_schedule_time
from podium.operators import digests as D
from podium.operators import notifications as N
from podium.operators.outbox import OUTBOX_COLUMNS, read_outbox, write_outbox
from podium.plans.digests import DEFAULT_RUN_KEY
from podium.session import fresh_work_dir
from podium.sources.files import write_text_lines
from podium.sources.snapshots import append, read_or_empty
from podium.sources.tables import Tables

DEFAULT_AS_OF = N.DEFAULT_AS_OF

# Jobs that take a ``target_root`` read the tables that other jobs have changed below that folder.


def events_due(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return N.events_due(Tables(spark, base_dir).conf_events, as_of)


EVENTS_DUE_SQL = """
SELECT * FROM conf_events WHERE start_day <= CAST(TIMESTAMP '2025-06-09 09:00:00' + INTERVAL 1 DAY AS DATE)
"""


def parse_schedule_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed session times and the first problem that makes a schedule unusable."""
    s = Tables(spark, base_dir).sessions.select(
        "id", parse_schedule_time("start_time").alias("start_ts"), parse_schedule_time("end_time").alias("end_ts"))
    problem = (F.when(F.col("start_ts").isNull(), "bad_start").when(F.col("end_ts").isNull(), "bad_end")
               .when(F.col("end_ts") <= F.col("start_ts"), "end_not_after_start"))
    return s.withColumn("problem", problem)


def attendee_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return N.attendee_schedule(t.participant_session, t.sessions, t.conf_events, t.users)


def event_reminders(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                    run_key: str = DEFAULT_RUN_KEY, outbox: str | None = None, target_root: str | None = None) -> DataFrame:
    """Reminder rows for due events; their messages go to the outbox, once each."""
    t = Tables(spark, base_dir, target_root)
    reminders = N.event_reminders(t.participant_session, t.sessions, t.conf_events, t.users, as_of)
    write_outbox(N.reminder_messages(reminders, run_key), outbox or fresh_work_dir(spark, "outbox"))
    return reminders


def event_reminders_next_day_only(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                                  target_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, target_root)
    reminders = N.event_reminders(t.participant_session, t.sessions, t.conf_events, t.users, as_of,
                                  not_before_today=True)
    return reminders.select("user_id", "email", "greeting_name", "event_id", "start_day", "session_id")


def participant_contacts(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, target_root)
    return N.participant_contacts(t.users, t.participant)


PARTICIPANT_CONTACTS_SQL = """
SELECT p.id AS user_id, u.first_name, u.last_name, u.email FROM participant p JOIN users u ON u.id = p.id
"""


def event_announcements(spark: SparkSession, base_dir: str, event_id: int = 1, run_key: str = DEFAULT_RUN_KEY,
                        outbox: str | None = None, target_root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, target_root)
    rows = N.event_announcements(t.conf_events, t.users, t.participant, event_id)
    write_outbox(N.announcement_messages(rows, run_key), outbox or fresh_work_dir(spark, "outbox"))
    return rows


def write_outbox_twice(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                       run_key: str = DEFAULT_RUN_KEY) -> DataFrame:
    """Write the reminders to an empty outbox, write them again, return the outbox.

    The second write finds every message id already stored and adds nothing.
    """
    t = Tables(spark, base_dir)
    messages = N.reminder_messages(N.event_reminders(t.participant_session, t.sessions, t.conf_events, t.users,
                                                     as_of), run_key)
    outbox = fresh_work_dir(spark, "outbox")
    write_outbox(messages, outbox)
    write_outbox(messages, outbox)
    return read_outbox(spark, outbox, schema=messages.schema).select(
        "message_id", "kind", "run_key", "user_id", "email", "greeting_name", "event_title", "start_day",
        "subject", "body")


MESSAGE_KINDS = ["reminder", "announcement", "session_digest", "speaker_digest"]


def daily_outbox_run(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, event_id: int = 1,
                     run_key: str = DEFAULT_RUN_KEY, outbox: str | None = None, target_root: str | None = None) -> DataFrame:
    """Reminders, one announcement and both digests into one outbox; count per kind.

    The counts come from the outbox partitions of this run key, so a rerun
    reports the same numbers and adds nothing. They are also appended to a
    run log next to the outbox.
    """
    t = Tables(spark, base_dir, target_root)
    outbox = outbox or fresh_work_dir(spark, "outbox")
    reminders = N.reminder_messages(
        N.event_reminders(t.participant_session, t.sessions, t.conf_events, t.users, as_of), run_key)
    announcements = N.announcement_messages(
        N.event_announcements(t.conf_events, t.users, t.participant, event_id), run_key)
    sessions_digest = D.session_digest_messages(t.sessions, t.session_speaker_info, t.speaker, t.users,
                                                t.user_info, run_key, 5)
    speakers_digest = D.speaker_digest_messages(t.speaker, t.users, t.user_info, run_key, 3)
    combined = (reminders.select(*OUTBOX_COLUMNS).unionByName(announcements.select(*OUTBOX_COLUMNS))
                .unionByName(sessions_digest.select(*OUTBOX_COLUMNS))
                .unionByName(speakers_digest.select(*OUTBOX_COLUMNS)))
    write_outbox(combined, outbox)
    kinds = spark.createDataFrame([(k,) for k in MESSAGE_KINDS], "kind string")
    stored = read_outbox(spark, outbox, run_key=run_key).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    counts = kinds.join(stored, "kind", "left").select(
        "kind", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_messages"))
    logged = read_or_empty(spark, f"{outbox}_runs", "kind string, n_messages bigint, run_key string")
    if logged.where(F.col("run_key") == run_key).isEmpty():
        append(counts.withColumn("run_key", F.lit(run_key)), f"{outbox}_runs")
    return counts


# Fields of an exported reminder line, in order.
EXPORT_FIELDS = ["user_id", "email", "event_id", "event_title", "start_day", "session_id", "session_title",
                 "start_time"]


def export_reminders_text(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                          folder: str | None = None, target_root: str | None = None) -> DataFrame:
    """Reminder rows as comma-separated text lines, written to a new folder."""
    t = Tables(spark, base_dir, target_root)
    r = N.event_reminders(t.participant_session, t.sessions, t.conf_events, t.users, as_of)
    formatted = r.select(
        "user_id", "email", "event_id", "event_title", F.date_format("start_day", "yyyy-MM-dd").alias("start_day"),
        "session_id", "session_title",
        # Parsed times have whole seconds, so the text form is exactly yyyy-MM-dd HH:mm:ss,
        # produced without any session time zone.
        F.col("start_time").cast("string").alias("start_time"))
    lines = formatted.select(csv_line(*EXPORT_FIELDS).alias("line"))
    folder = folder or fresh_work_dir(spark, "reminder_export")
    write_text_lines(lines, folder)
    # A quoted field may hold a line feed, so the lines are returned as
    # computed rather than split again from the files.
    return lines


def _strict_time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


PARSE_SCHEDULE_TIMES_SQL = f"""
WITH p AS (SELECT id, {_strict_time_sql('start_time')} AS start_ts, {_strict_time_sql('end_time')} AS end_ts
           FROM sessions)
SELECT id, start_ts, end_ts,
       CASE WHEN start_ts IS NULL THEN 'bad_start' WHEN end_ts IS NULL THEN 'bad_end'
            WHEN end_ts <= start_ts THEN 'end_not_after_start' END AS problem
FROM p
"""

ATTENDEE_SCHEDULE_SQL = f"""
SELECT p.user_id, u.first_name, u.email, e.id AS event_id, e.title AS event_title, e.start_day,
       s.id AS session_id, s.title AS session_title,
       {_strict_time_sql('s.start_time')} AS start_time, {_strict_time_sql('s.end_time')} AS end_time
FROM participant_session p JOIN sessions s ON s.id = p.session_id JOIN conf_events e ON e.id = s.event_id
JOIN users u ON u.id = p.user_id
"""

EVENT_REMINDERS_NEXT_DAY_ONLY_SQL = """
SELECT p.user_id, u.email, coalesce(upper(substr(u.first_name, 1, 1)) || substr(u.first_name, 2), '') AS greeting_name,
       e.id AS event_id, e.start_day, s.id AS session_id
FROM participant_session p JOIN sessions s ON s.id = p.session_id JOIN conf_events e ON e.id = s.event_id
JOIN users u ON u.id = p.user_id
WHERE e.start_day >= DATE '2025-06-09' AND e.start_day <= DATE '2025-06-10'
"""
