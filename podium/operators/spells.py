"""Spells of activity: a session's rows without a quiet gap between them.

Rows of one session in the same slot of time, as long as the gap, are always less than
a gap apart. Each slot therefore shrinks to its first and last time and a count before
anything is shuffled, which leaves even the busiest session with one small row a
slot. Slots add up in any order, so a stream can keep them as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

GAP_SECONDS = 600


def activity_slots(activity: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """session_id, slot, first_ts, last_ts, n_events from rows without copies; null sessions are ignored."""
    slot = F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000))
    return activity.where("session_id is not null").groupBy("session_id", slot.alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_events"))


def spells_of_slots(slots: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """session_id, first_ts, last_ts, n_events per spell; ``slots`` may hold a slot several times."""
    slots = slots.groupBy("session_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_events").alias("n_events"))
    order = Window.partitionBy("session_id").orderBy("slot")
    quiet = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(order))
    opens = F.coalesce(quiet >= gap_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = slots.withColumn("opens", opens).withColumn("spell", F.sum("opens").over(order))
    return numbered.groupBy("session_id", "spell").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_events").alias("n_events")).drop("spell")
