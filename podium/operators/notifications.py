"""Reminders and announcements: who should hear about which event.

``as_of`` is an argument (a wall-clock time without zone), never the
machine clock, so a run can be repeated exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.functions.text import capitalize_first, fill_template
from podium.functions.times import due_by, on_or_after_day_of, parse_schedule_time
from podium.operators.outbox import with_message_ids
from podium.operators.shares import shares

DEFAULT_AS_OF = "2025-06-09 09:00:00"


def events_due(conf_events: DataFrame, as_of: str = DEFAULT_AS_OF, not_before_today: bool = False) -> DataFrame:
    """Events starting no later than one day after ``as_of``.

    There is no lower bound unless ``not_before_today``: then the event must
    also start on or after the calendar day of ``as_of``.
    """
    cond = due_by("start_day", as_of)
    if not_before_today:
        cond = cond & on_or_after_day_of("start_day", as_of)
    return conf_events.where(cond)


def attendee_schedule(participant_session: DataFrame, sessions: DataFrame, conf_events: DataFrame,
                      users: DataFrame) -> DataFrame:
    """One row per registration whose session, event and user all exist.

    Repeated registrations repeat. The event side is joined first so that a
    filtered event list (due events) shrinks the sessions before the large
    registration table is touched. Users meet their registrations in tasks that each
    get a fixed share of both tables, however large these are.
    """
    n_shares = shares(participant_session.count(), users.count())
    events = conf_events.select(F.col("id").alias("event_id"), F.col("title").alias("event_title"), "start_day")
    event_sessions = sessions.select(
        F.col("id").alias("session_id"), "event_id", F.col("title").alias("session_title"),
        parse_schedule_time("start_time").alias("start_time"),
        parse_schedule_time("end_time").alias("end_time")).join(events, "event_id")
    people = users.select(F.col("id").alias("user_id"), "first_name", "email")
    return (participant_session.select("user_id", "session_id")
            .join(event_sessions, "session_id").repartition(n_shares, "user_id")
            .join(people.repartition(n_shares, "user_id"), "user_id")
            .select("user_id", "first_name", "email", "event_id", "event_title", "start_day",
                    "session_id", "session_title", "start_time", "end_time"))


# Our reminder wording; the body names no session, only the event.
REMINDER_SUBJECT = "Your conference starts soon"
REMINDER_TEMPLATE = (
    "Dear [name],\n"
    "\n"
    "this is a reminder that [event] begins on [day].\n"
    "We look forward to welcoming you.")


def reminder_rows(schedule: DataFrame) -> DataFrame:
    """Reminder fields for each schedule row; repeats kept."""
    greeting = capitalize_first("first_name")
    body = fill_template(REMINDER_TEMPLATE, {
        "[name]": greeting, "[event]": F.col("event_title"),
        "[day]": F.date_format("start_day", "yyyy-MM-dd")})
    return schedule.select("user_id", "email", greeting.alias("greeting_name"), "event_id", "event_title",
                           "start_day", "session_id", "session_title", "start_time", "end_time",
                           F.lit(REMINDER_SUBJECT).alias("subject"), body.alias("body"))


def event_reminders(participant_session: DataFrame, sessions: DataFrame, conf_events: DataFrame,
                    users: DataFrame, as_of: str = DEFAULT_AS_OF, not_before_today: bool = False) -> DataFrame:
    """Reminders for every registration of a due event."""
    due = events_due(conf_events, as_of, not_before_today)
    return reminder_rows(attendee_schedule(participant_session, sessions, due, users))


def reminder_messages(reminders: DataFrame, run_key: str) -> DataFrame:
    """Reminders as outbox messages; equal messages share one id."""
    fields = reminders.select("user_id", "email", "greeting_name", "event_title", "start_day", "subject", "body")
    return with_message_ids(fields, "reminder", run_key)


def participant_contacts(users: DataFrame, participant: DataFrame) -> DataFrame:
    """Past participants with names and addresses; repeated ids repeat. Tasks get fixed shares of both tables."""
    n_shares = shares(participant.count(), users.count())
    people = users.select(F.col("id").alias("user_id"), "first_name", "last_name", "email").repartition(n_shares, "user_id")
    return participant.select(F.col("id").alias("user_id")).repartition(n_shares, "user_id").join(people, "user_id")


# Our announcement wording.
ANNOUNCEMENT_SUBJECT = "A new conference you may like"
ANNOUNCEMENT_TEMPLATE = (
    "Hello [name],\n"
    "\n"
    "we are hosting [title] in [location] from [day].\n"
    "[description]\n"
    "\n"
    "We would be glad to see you again.")


def event_announcements(conf_events: DataFrame, users: DataFrame, participant: DataFrame,
                        event_id: int = 1) -> DataFrame:
    """Announce one event to every past participant (repeats kept).

    The event is one scalar value computed once; an unknown id gives null
    and therefore no rows.
    """
    event = (conf_events.where(F.col("id") == F.lit(event_id))
             .agg(F.min(F.struct("id", "title", "description", "start_day", "location")).alias("e"))
             .scalar())
    body = fill_template(ANNOUNCEMENT_TEMPLATE, {
        "[name]": F.col("first_name"), "[title]": event["title"], "[location]": event["location"],
        "[day]": F.date_format(event["start_day"], "yyyy-MM-dd"), "[description]": event["description"]})
    return (participant_contacts(users, participant)
            .where(event.isNotNull())
            .select("user_id", "email", "first_name", event["id"].alias("event_id"),
                    F.lit(ANNOUNCEMENT_SUBJECT).alias("subject"), body.alias("body")))


def announcement_messages(announcements: DataFrame, run_key: str) -> DataFrame:
    fields = announcements.select("user_id", "email", "first_name", "event_id", "subject", "body")
    return with_message_ids(fields, "announcement", run_key)
