"""Dashboards and integrity checks over the conference tables.

All reports are aggregations with partial (map-side) combining and joins on
keys; exact distinct counts use Spark's two-level distinct aggregation,
which first spreads a large group over (key, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.functions.text import strip_whitespace
from podium.functions.times import ntz_micros, parse_schedule_time


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def duplicate_registrations(participant_session: DataFrame) -> DataFrame:
    """(user, session) pairs that occur in more than one row."""
    return (participant_session.groupBy("user_id", "session_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rating").alias("n_distinct_ratings"),
                 F.max(F.col("rating").isNull()).alias("has_null_rating"))
            .where(F.col("n_rows") > 1))


# Link columns and the parent column each should point at.
REFERENCE_CHECKS = [
    ("user_info", "user_id", "users", "id"),
    ("participant", "id", "users", "id"),
    ("participant_session", "user_id", "users", "id"),
    ("participant_event", "user_id", "users", "id"),
    ("participant_event", "event_id", "conf_events", "id"),
    ("sessions", "event_id", "conf_events", "id"),
    ("participant_session", "session_id", "sessions", "id"),
    ("session_speaker_info", "session_id", "sessions", "id"),
    ("session_activity", "session_id", "sessions", "id"),
    ("speaker_ratings", "speaker_id", "speaker", "speaker_id"),
    ("session_speaker_info", "speaker_id", "speaker", "speaker_id"),
]


def orphan_reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link column: all rows, rows with null, rows pointing at no parent.

    Checks are grouped by parent table: the link values of every column
    pointing at one parent are unioned with their column name and joined
    once to that parent's distinct keys, so each parent is read once. One
    aggregate per parent then counts per column.
    """
    by_parent: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for child, column, parent, parent_column in REFERENCE_CHECKS:
        by_parent.setdefault((parent, parent_column), []).append((child, column))
    parts = []
    for (parent, parent_column), links in by_parent.items():
        values = None
        for child, column in links:
            tagged = tables[child].select(F.lit(f"{child}.{column}").alias("column_name"),
                                          F.col(column).alias("_value"))
            values = tagged if values is None else values.unionByName(tagged)
        keys = (tables[parent].select(F.col(parent_column).alias("_parent"))
                .where(F.col("_parent").isNotNull()).distinct())
        values = values.groupBy("column_name", "_value").agg(F.count(F.lit(1)).alias("_rows"))  # a hot key is one row
        joined = values.join(keys, F.col("_value") == F.col("_parent"), "left")
        parts.append(joined.groupBy("column_name").agg(
            F.sum("_rows").alias("n_rows"),
            F.sum(F.when(F.col("_value").isNull(), F.col("_rows")).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.col("_value").isNotNull() & F.col("_parent").isNull(), F.col("_rows")).otherwise(0)).alias("n_orphan")))
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    # Every checked column gets a row, also when its table is empty.
    spark = counted.sparkSession
    names = spark.createDataFrame([(f"{c}.{col}",) for c, col, _, _ in REFERENCE_CHECKS], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", _zero("n_rows"), _zero("n_null"), _zero("n_orphan"))


def event_attendance_summary(conf_events: DataFrame, participant_event: DataFrame,
                             participant_session: DataFrame, sessions: DataFrame) -> DataFrame:
    registered = participant_event.groupBy("event_id").agg(F.count_distinct("user_id").alias("registered_users"))
    session_events = sessions.select(F.col("id").alias("session_id"), "event_id").where(F.col("event_id").isNotNull())
    regs = (participant_session.select("session_id", "user_id").join(session_events, "session_id")
            .groupBy("event_id").agg(F.count(F.lit(1)).alias("session_registrations"),
                                     F.count_distinct("user_id").alias("session_attendees")))
    out = (conf_events.select(F.col("id").alias("event_id"), "capacity")
           .join(registered, "event_id", "left").join(regs, "event_id", "left"))
    return out.select("event_id", "capacity", _zero("registered_users"), _zero("session_registrations"),
                      _zero("session_attendees"),
                      F.when(F.col("capacity").isNotNull(),
                             F.coalesce(F.col("registered_users"), F.lit(0)) > F.col("capacity")).alias("over_capacity"))


def user_activity_profile(users: DataFrame, participant_session: DataFrame, participant_event: DataFrame) -> DataFrame:
    sessions_per_user = participant_session.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("n_sessions"), F.count("rating").alias("n_votes"),
        F.avg("rating").alias("mean_vote"))
    events_per_user = participant_event.groupBy("user_id").agg(F.count_distinct("event_id").alias("n_events"))
    out = (users.select(F.col("id").alias("user_id"))
           .join(sessions_per_user, "user_id", "left").join(events_per_user, "user_id", "left"))
    return out.select("user_id", _zero("n_sessions"), _zero("n_votes"), "mean_vote", _zero("n_events"))


def session_rating_distribution(participant_session: DataFrame) -> DataFrame:
    """Votes per (session, value) and their share of the session's votes.

    The session total is a second aggregate over the already-small
    per-value counts, not over the votes.
    """
    return rating_distribution(participant_session, "session_id")


def event_rating_summary(conf_events: DataFrame, sessions: DataFrame, participant_session: DataFrame) -> DataFrame:
    stats = (participant_session.where(F.col("rating").isNotNull()).groupBy("session_id")
             .agg(F.count("rating").alias("_n"), F.sum("rating").alias("_sum")))
    event_sessions = (sessions.where(F.col("event_id").isNotNull())
                      .select(F.col("id").alias("session_id"), "event_id")
                      .join(stats, "session_id", "left"))
    per_event = event_sessions.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count("_n").alias("n_rated_sessions"),
        F.sum("_n").alias("n_votes"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_vote"),
        F.max(F.when(F.col("_n").isNotNull(),
                     F.struct((F.col("_sum") / F.col("_n")).alias("m"), (-F.col("session_id")).alias("neg_id"))
                     )).alias("_best"))
    out = conf_events.select(F.col("id").alias("event_id")).join(per_event, "event_id", "left")
    return out.select("event_id", _zero("n_sessions"), _zero("n_rated_sessions"), _zero("n_votes"), "mean_vote",
                      (-F.col("_best.neg_id")).alias("best_session_id"))


def shared_email_addresses(users: DataFrame) -> DataFrame:
    """Normalized addresses (trimmed, lower case) held by two or more users."""
    normalized = F.lower(strip_whitespace("email"))
    return (users.where(F.col("email").isNotNull()).select("id", normalized.alias("email"))
            .where(F.col("email") != "")
            .groupBy("email").agg(F.count(F.lit(1)).alias("n_users"),
                                  F.array_sort(F.collect_list("id")).alias("user_ids"))
            .where(F.col("n_users") >= 2))


def speaker_session_load(speaker: DataFrame, session_speaker_info: DataFrame, sessions: DataFrame,
                         speaker_ratings: DataFrame) -> DataFrame:
    presented = (session_speaker_info.select("speaker_id", "session_id").distinct()
                 .join(sessions.select(F.col("id").alias("session_id"), "session_rate"), "session_id")
                 .groupBy("speaker_id").agg(F.count(F.lit(1)).alias("n_sessions"),
                                            F.avg("session_rate").alias("mean_session_rate")))
    votes = speaker_ratings.groupBy("speaker_id").agg(F.count("rating").alias("n_votes"))
    out = speaker.select("speaker_id").join(presented, "speaker_id", "left").join(votes, "speaker_id", "left")
    return out.select("speaker_id", _zero("n_sessions"), "mean_session_rate", _zero("n_votes"))


def session_engagement_summary(sessions: DataFrame, session_activity: DataFrame,
                               participant_session: DataFrame) -> DataFrame:
    activity = (session_activity.where(F.col("session_id").isNotNull()).groupBy("session_id")
                .agg(F.count_distinct("seq").alias("n_events"), F.min("ts").alias("first_ts"),
                     F.max("ts").alias("last_ts")))
    regs = participant_session.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_registrations"), F.count("rating").alias("n_votes"),
        F.avg("rating").alias("mean_rating"))
    out = (sessions.select(F.col("id").alias("session_id")).join(activity, "session_id", "left")
           .join(regs, "session_id", "left"))
    return out.select(F.col("session_id").alias("id"), _zero("n_events"), "first_ts", "last_ts",
                      _zero("n_registrations"), _zero("n_votes"), "mean_rating")


def rebuild_session_speaker_info(session_speaker_info: DataFrame, sessions: DataFrame) -> DataFrame:
    """Refresh copied title and rate from ``sessions``; unknown sessions keep theirs."""
    current = sessions.select(F.col("id").alias("_sid"), F.col("title").alias("_title"),
                              F.col("session_rate").alias("_rate"), F.lit(True).alias("_known"))
    joined = session_speaker_info.join(current, F.col("session_id") == F.col("_sid"), "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.select("session_id",
                         F.when(known, F.col("_title")).otherwise(F.col("title")).alias("title"),
                         F.when(known, F.col("_rate")).otherwise(F.col("session_rate")).alias("session_rate"),
                         "speaker_id")


def session_overlap_conflicts(participant_session: DataFrame, sessions: DataFrame,
                              bucket_minutes: int = 60) -> DataFrame:
    """Users registered for two sessions whose schedules overlap.

    A range self-join on time buckets of several widths, each twice the one
    before. A session is filed under the narrowest width that is no shorter
    than itself, in the two buckets at most that it touches. It looks for
    others of the same user there and under every greater width in use, so a
    session of centuries costs as few rows as one of an hour, and a user's
    sessions are never paired all against all. A pair is reported from the
    bucket where its common interval starts, so it appears once.
    """
    times = sessions.select(F.col("id").alias("session_id"),
                            parse_schedule_time("start_time").alias("s"),
                            parse_schedule_time("end_time").alias("e")).where(
        F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > F.col("s")))
    width = F.lit(bucket_minutes * 60 * 1_000_000)
    times = times.select("session_id", ntz_micros("s").alias("s"), ntz_micros("e").alias("e")).withColumn(
        "level", F.greatest(F.ceil(F.log2((F.col("e") - F.col("s")) / width)), F.lit(0)).cast("int"))
    levels = F.array(*[F.lit(r[0]) for r in times.select("level").distinct().collect()]).cast("array<int>")  # 40 at most

    def bucket(micros, level):
        return F.floor(micros / (width * F.pow(F.lit(2), level))).cast("bigint")

    filed = times.select("*", F.explode(F.filter(levels, lambda wide: wide >= F.col("level"))).alias("wide"))
    filed = filed.select("*", F.explode(F.sequence(bucket(F.col("s"), F.col("wide")), bucket(F.col("e") - 1, F.col("wide")))).alias("b"))
    per_user = participant_session.select("user_id", "session_id").distinct().join(filed, "session_id")
    a, b = per_user.alias("a"), per_user.where("level = wide").alias("b")
    start, end = F.greatest("a.s", "b.s"), F.least("a.e", "b.e")
    first = (F.col("a.level") < F.col("b.level")) | (F.col("a.session_id") < F.col("b.session_id"))
    pairs = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.wide") == F.col("b.wide"))
                   & (F.col("a.b") == F.col("b.b")) & first & (start < end) & (bucket(start, F.col("a.wide")) == F.col("a.b")))
    return pairs.select(F.col("a.user_id").alias("user_id"), F.least("a.session_id", "b.session_id").alias("session_a"),
                        F.greatest("a.session_id", "b.session_id").alias("session_b"),
                        F.floor((end - start) / F.lit(60_000_000)).cast("bigint").alias("overlap_minutes"))


def rating_distribution(votes: DataFrame, key: str) -> DataFrame:
    """Votes per (key, value) and their share of the key's votes."""
    per_value = (votes.where(F.col("rating").isNotNull())
                 .groupBy(key, "rating").agg(F.count(F.lit(1)).alias("n")))
    totals = per_value.groupBy(key).agg(F.sum("n").alias("_total"))
    return (per_value.join(totals, key)
            .select(key, "rating", "n", (F.col("n") / F.col("_total")).alias("share")))


# A usable address after trimming: something, one @, a dotted domain, no spaces.
ADDRESS_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def undeliverable_recipients(users: DataFrame, user_info: DataFrame, participant: DataFrame) -> DataFrame:
    """Digest and announcement recipients whose address cannot be mailed.

    One row per audience and user: ``missing`` (null), ``blank`` (only
    spaces) or ``malformed`` (not ``name@domain.tld`` once trimmed).
    """
    audiences = (user_info.select(F.col("user_id").alias("id"), F.lit("digest").alias("audience"))
                 .unionByName(participant.select("id", F.lit("announcement").alias("audience"))).distinct())
    trimmed = strip_whitespace("email")
    problem = (F.when(F.col("email").isNull(), "missing").when(trimmed == "", "blank")
               .when(~trimmed.rlike(ADDRESS_PATTERN), "malformed"))
    return (users.select("id", "email").join(audiences, "id")
            .select(F.col("id").alias("user_id"), "audience", "email", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
