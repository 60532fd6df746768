"""Digests: the best-rated sessions and speakers, sent to every recipient.

The digest itself is one small row (the top n entries); it is computed once
as a scalar subquery and projected onto the recipients. Recipients are
never shuffled or gathered for it, and nothing is paired with a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.functions.text import fill_template, full_name, speaker_label
from podium.operators.outbox import with_message_ids
from podium.operators.ratings import top_sessions, top_speakers


def session_speaker_rows(session_speaker_info: DataFrame, speaker: DataFrame) -> DataFrame:
    """Assignments of known speakers with their names; repeats stay."""
    names = speaker.select("speaker_id", "first_name", "last_name")
    return session_speaker_info.join(names, "speaker_id").select(
        "session_id", "title", "session_rate", "speaker_id", "first_name", "last_name")


def _speaker_list_label(speakers: str = "speakers"):
    return F.array_join(F.transform(F.col(speakers), lambda s: speaker_label(s["first_name"], s["last_name"])), ", ")


def nest_session_speakers(rows: DataFrame) -> DataFrame:
    """One row per session with its speakers ordered by id (repeats kept).

    Title and rate are copies and may disagree between rows; they are
    taken together from one row: the smallest title, and among rows with
    that title the highest rate (null only if all are null), so the choice
    does not depend on row order. The per-session list is built with
    partial aggregation, so the shuffle carries per-task lists, not rows.
    """
    choice = F.struct(F.col("title"), -F.coalesce(F.col("session_rate"), F.lit(float("-inf"))))
    nested = rows.groupBy("session_id").agg(
        F.min_by(F.struct("title", "session_rate"), choice).alias("_copy"),
        F.array_sort(F.collect_list(F.struct("speaker_id", "first_name", "last_name"))).alias("speakers"))
    return nested.select("session_id", F.col("_copy.title").alias("title"),
                         F.col("_copy.session_rate").alias("session_rate"), "speakers",
                         _speaker_list_label().alias("label_speakers"))


def top_sessions_with_speakers(sessions: DataFrame, session_speaker_info: DataFrame,
                               speaker: DataFrame, n: int = 5) -> DataFrame:
    """Top-n sessions by stored rate that have known speakers, with their speakers.

    The limit comes first: a top session without speakers keeps its slot
    and is dropped, so fewer than ``n`` rows may come back. The top list has
    at most ``n`` rows, so it is broadcast into the semi-join.
    """
    top = top_sessions(sessions, n).select("rank", F.col("id").alias("session_id"))
    rows = session_speaker_rows(session_speaker_info, speaker).join(
        F.broadcast(top.select("session_id")), "session_id", "left_semi")
    nested = nest_session_speakers(rows)
    label = F.concat(F.lit("sessionTitle='"), F.coalesce(F.col("title"), F.lit("")),
                     F.lit("', presented by "), F.col("label_speakers"))
    return (nested.join(F.broadcast(top), "session_id")
            .select("rank", "session_id", "title", "session_rate", "speakers", label.alias("label")))


def digest_recipients(users: DataFrame, user_info: DataFrame) -> DataFrame:
    """Users joined to ``user_info``; a repeated id repeats the recipient."""
    return users.join(user_info, users["id"] == user_info["user_id"]).select(
        user_info["user_id"], "first_name", "last_name", "email")


def digest_audience(users: DataFrame, user_info: DataFrame) -> DataFrame:
    """Each user listed in ``user_info`` once, however often the id repeats."""
    listed = user_info.select(F.col("user_id").alias("id"))
    return users.join(listed, "id", "left_semi").select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email")


# Our digest wording; [recipient] and the list token are filled per row.
SESSION_DIGEST_SUBJECT = "This season's best-rated sessions"
SESSION_DIGEST_TEMPLATE = (
    "Hello [recipient],\n"
    "\n"
    "Attendees rated these sessions highest: [sessions].\n"
    "\n"
    "Thank you for being part of our conferences.")

SPEAKER_DIGEST_SUBJECT = "This season's best-rated speakers"
SPEAKER_DIGEST_TEMPLATE = (
    "Hello [recipient],\n"
    "\n"
    "Attendees rated these speakers highest: [speakers].\n"
    "\n"
    "Thank you for being part of our conferences.")


def session_digest(top_with_speakers: DataFrame):
    """The digest as one struct value: session ids and labels in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "session_id", "label")))
    one_row = top_with_speakers.agg(F.struct(
        F.transform(ordered, lambda e: e["session_id"]).alias("session_ids"),
        F.array_join(F.transform(ordered, lambda e: e["label"]), " and ").alias("labels")).alias("d"))
    return one_row.scalar()


def session_digest_messages(sessions: DataFrame, session_speaker_info: DataFrame, speaker: DataFrame,
                            users: DataFrame, user_info: DataFrame, run_key: str, n: int = 5) -> DataFrame:
    """One session digest per recipient, ready for the outbox."""
    digest = session_digest(top_sessions_with_speakers(sessions, session_speaker_info, speaker, n))
    audience = digest_audience(users, user_info)
    body = fill_template(SESSION_DIGEST_TEMPLATE, {
        "[recipient]": full_name("first_name", "last_name"),
        "[sessions]": digest["labels"]})
    messages = audience.select("user_id", "email", F.lit(SESSION_DIGEST_SUBJECT).alias("subject"),
                               digest["session_ids"].alias("session_ids"), body.alias("body"))
    return with_message_ids(messages, "session_digest", run_key).select(
        "message_id", "kind", "run_key", "user_id", "email", "subject", "session_ids", "body")


def speaker_digest(speaker: DataFrame, n: int = 3):
    """The speaker list as one text value, labels joined in rank order."""
    ranked = top_speakers(speaker, n)
    ordered = F.array_sort(F.collect_list(F.struct(
        "rank", speaker_label("first_name", "last_name").alias("label"))))
    return ranked.agg(F.array_join(F.transform(ordered, lambda e: e["label"]), " and ").alias("d")).scalar()


def speaker_digest_messages(speaker: DataFrame, users: DataFrame, user_info: DataFrame,
                            run_key: str, n: int = 3) -> DataFrame:
    """One speaker digest per recipient, ready for the outbox."""
    digest = speaker_digest(speaker, n)
    audience = digest_audience(users, user_info)
    body = fill_template(SPEAKER_DIGEST_TEMPLATE, {
        "[recipient]": full_name("first_name", "last_name"), "[speakers]": digest})
    messages = audience.select("user_id", "email", F.lit(SPEAKER_DIGEST_SUBJECT).alias("subject"),
                               digest.alias("digest"), body.alias("body"))
    return with_message_ids(messages, "speaker_digest", run_key).select(
        "message_id", "kind", "run_key", "user_id", "email", "subject", "digest", "body")
