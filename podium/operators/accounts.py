"""User accounts: merging those of one person, and all that is stored about one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from podium.functions.parsing import line_owner
from podium.functions.text import strip_whitespace
from podium.operators.shares import rows_with_keys, shares


def shared_accounts(users: DataFrame) -> DataFrame:
    """One row per address (trimmed, lower case) with two or more accounts: the lowest id stays.

    ``first_name`` and ``last_name`` are the first ones, by id, that are not
    blank; null if all are.
    """
    named = lambda c: F.min_by(c, F.when(strip_whitespace(c) != "", F.col("id"))).alias(c)
    address = F.lower(strip_whitespace("email"))
    return (users.where(address != "").groupBy(address.alias("_address"))
            .agg(F.min("id").alias("user_id"), F.array_sort(F.collect_set("id")).alias("_ids"), named("first_name"), named("last_name"))
            .where(F.size("_ids") > 1)
            .select("user_id", F.expr("slice(_ids, 2, size(_ids))").alias("merged_ids"), "first_name", "last_name"))


def merged_users(users: DataFrame, groups: DataFrame, replaced: DataFrame) -> DataFrame:
    """The users that stay, blank names filled from the accounts merged into them."""
    names = groups.select(F.col("user_id").alias("_kept"), F.col("first_name").alias("_first"), F.col("last_name").alias("_last"))
    joined = users.join(replaced, users["id"] == replaced["old_id"], "left_anti").join(names, F.col("id") == F.col("_kept"), "left")
    fill = lambda c, other: F.when(F.coalesce(strip_whitespace(c), F.lit("")) == "", F.coalesce(other, c)).otherwise(F.col(c)).alias(c)
    return joined.select("id", "dtype", fill("first_name", "_first"), fill("last_name", "_last"), "email")


def with_new_ids(rows: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    """``rows`` with merged ids in ``column`` replaced; no row is dropped."""
    joined = rows.join(replaced, rows[column] == replaced["old_id"], "left")
    return joined.withColumn(column, F.coalesce("new_id", column)).select(rows.columns)


def user_records(users: DataFrame, user_info: DataFrame, participant: DataFrame, participant_session: DataFrame,
                 participant_event: DataFrame, sessions: DataFrame, registration_lines: DataFrame) -> DataFrame:
    """One row per user with everything stored about them; lists without entries are empty.

    What the tables hold is put together first, so that one cut to the users in question
    and one grouping serve them all, in tasks with a fixed share of the rows. Lists are as
    long as one person's data, which is what the record is for.
    """
    titles = sessions.select(F.col("id").alias("session_id"), "title")
    parts = [participant_session.join(titles, "session_id", "left").select("user_id", F.struct("session_id", "rating", "title").alias("_vote")),
             participant_event.select("user_id", F.col("event_id").alias("_event")),
             registration_lines.select(line_owner().alias("user_id"), F.struct("line_id", "line").alias("_line")),
             user_info.select("user_id", F.lit(True).alias("_told")),
             participant.select(F.col("id").alias("user_id"), F.lit(True).alias("_attends"))]
    stored = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    n_users = users.count()
    n_shares = shares(n_users, *[t.count() for t in (participant_session, participant_event, registration_lines, user_info, participant)])
    people = users.withColumnRenamed("id", "user_id")
    listed = lambda entry, name: F.sort_array(F.collect_list(entry)).alias(name)
    found = rows_with_keys(stored, people, ["user_id"], n_users, n_shares).groupBy("user_id").agg(
        listed("_vote", "_votes"), listed("_event", "_events"), listed("_line", "_lines"),
        F.max("_told").alias("_told"), F.max("_attends").alias("_attends"))
    out = people.repartition(n_shares, "user_id").join(found, "user_id", "left")
    return out.select(
        "user_id", "dtype", "first_name", "last_name", "email",
        F.coalesce("_told", F.lit(False)).alias("gets_digests"), F.coalesce("_attends", F.lit(False)).alias("is_participant"),
        F.expr("coalesce(transform(_votes, v -> struct(v.session_id, v.title, v.rating)), array())").alias("registrations"),
        F.expr("coalesce(_events, array())").alias("event_ids"),
        F.expr("coalesce(_lines.line, array())").alias("lines"))
