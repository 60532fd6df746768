"""Places, agendas and audiences: who gets in, what they can attend, what they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from podium.functions.times import ntz_micros, parse_schedule_time
from podium.operators.outbox import with_message_ids

PLACE_BLOCK = 1_000_000  # line ids that one task numbers at a time
PAIRS_AT_A_TIME = 1_000_000  # that one task ranks


def event_waiting_list(accepted: DataFrame, conf_events: DataFrame) -> DataFrame:
    """Number each event's registrants by arrival; those past its capacity wait.

    A popular event is numbered in blocks of line ids, each shifted by the
    registrants in the blocks before it, so no task sees a whole event.
    """
    events = conf_events.select(F.col("id").alias("event_id"), "capacity").dropDuplicates(["event_id"])
    first = (accepted.groupBy("event_id", "user_id").agg(F.min("line_id").alias("line_id"))
             .withColumn("block", F.floor(F.col("line_id") / PLACE_BLOCK)))
    earlier = Window.partitionBy("event_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = first.groupBy("event_id", "block").count().select(
        "event_id", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift"))
    inside = F.row_number().over(Window.partitionBy("event_id", "block").orderBy("line_id"))
    return (first.withColumn("inside", inside).join(shifts, ["event_id", "block"]).join(events, "event_id")
            .withColumn("place", F.col("shift") + F.col("inside"))
            .select("event_id", "user_id", "line_id", "place",
                    F.when(F.col("place") > F.col("capacity"), "waiting").otherwise("admitted").alias("status")))


def _without_clashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by user and end, keep each that starts after the last kept one ended."""
    user, free_from, position = None, 0, 0
    for batch in batches:
        positions = []
        for owner, start, end in zip(batch["user_id"].tolist(), batch["start"].tolist(), batch["end"].tolist()):
            if owner != user:
                user, free_from, position = owner, start, 0
            taken = start >= free_from
            if taken:
                free_from, position = end, position + 1
            positions.append(position if taken else 0)
        yield batch.assign(position=positions).query("position > 0")[["user_id", "position", "session_id", "start", "end"]]


def personal_agendas(participant_session: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """As many of each user's registered sessions as fit without overlap.

    Taking the session that ends first among those that still fit gives the
    longest agenda. Sorted rows stream through the tasks, which remember only
    the last session taken.
    """
    times = sessions.select(F.col("id").alias("session_id"), ntz_micros(parse_schedule_time("start_time")).alias("start"),
                            ntz_micros(parse_schedule_time("end_time")).alias("end")).where("end > start")
    taken = (participant_session.select("user_id", "session_id").distinct()
             .join(times.dropDuplicates(["session_id"]), "session_id")
             .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
             .repartition("user_id").sortWithinPartitions("user_id", "end", "session_id")
             .mapInPandas(_without_clashes, "user_id long, position int, session_id long, start long, end long"))
    moment = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    return taken.select("user_id", "position", "session_id", moment("start").alias("start_ts"), moment("end").alias("end_ts"))


def agenda_messages(agendas: DataFrame, sessions: DataFrame, users: DataFrame, run_key: str) -> DataFrame:
    """One message per user that lists their agenda in order."""
    titles = sessions.select(F.col("id").alias("session_id"), "title").dropDuplicates(["session_id"])
    line = F.concat_ws("  ", F.date_format("start_ts", "yyyy-MM-dd HH:mm"), F.trim("title"))
    bodies = (agendas.join(titles, "session_id").groupBy("user_id")
              .agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
              .select("user_id", F.lit("Your agenda").alias("subject"), F.array_join("lines.line", "\n").alias("body")))
    people = users.select(F.col("id").alias("user_id"), "email").dropDuplicates(["user_id"])
    return with_message_ids(bodies.join(people, "user_id").select("user_id", "email", "subject", "body"), "agenda", run_key)


def _most_similar(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The first ``k`` rows of each session with their rank; rows come in any order.

    What can't be among them is dropped as soon as ``PAIRS_AT_A_TIME`` rows have gathered.
    """
    def best(tables: list[pa.RecordBatch | pa.Table]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.concat_tables([t if isinstance(t, pa.Table) else pa.Table.from_batches([t]) for t in tables])
        session, other, similarity = (rows[c].to_numpy() for c in ("session_id", "related_session_id", "similarity"))
        order = np.lexsort((other, -similarity, session))
        session = session[order]
        first = np.flatnonzero(np.append(True, session[1:] != session[:-1]))
        rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        return rows.take(pa.array(order[rank < k])), rank[rank < k] + 1

    held, new = [], 0
    for batch in batches:
        held.append(batch)
        new += batch.num_rows
        if new >= PAIRS_AT_A_TIME:
            held, new = [best(held)[0]], 0
    if any(t.num_rows for t in held):
        rows, rank = best(held)
        yield from rows.add_column(1, "rank", pa.array(rank.astype(np.int32))).to_batches()


def related_sessions(participant_session: DataFrame, k: int = 5, block_sessions: int = 256) -> DataFrame:
    """For each session, the ``k`` others with the most similar audience (Jaccard).

    Only sessions that share a user are ever compared; pairs are counted
    inside each task before they are shuffled. The sessions of a busy user are
    dealt to blocks of about ``block_sessions``, and each pair of blocks is
    joined by itself, so that one user's pairs spread over many tasks. Pairs far
    outnumber registrations, so these carry the sizes of their session's audience, and a
    counted pair is shuffled only once more, to be ranked.
    """
    chosen = participant_session.select("user_id", "session_id").where("session_id is not null").distinct()
    sizes = chosen.groupBy("session_id").agg(F.count("user_id").alias("n"))
    blocks = chosen.groupBy("user_id").agg(F.ceil(F.count("*") / block_sessions).cast("int").alias("blocks"))
    dealt = chosen.join(sizes, "session_id").join(blocks, "user_id").select(
        "user_id", F.struct("session_id", "n").alias("one"), "blocks",
        F.pmod(F.xxhash64("session_id"), "blocks").cast("int").alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (dealt.select("user_id", "one", "block", every.alias("other_block"))
             .join(dealt.select("user_id", F.col("one").alias("other"), F.col("block").alias("other_block"), every.alias("block")),
                   ["user_id", "block", "other_block"])
             .where("one.session_id < other.session_id").groupBy("one", "other").agg(F.count("*").alias("n_common")))
    similarity = F.col("n_common") / (F.col("one.n") + F.col("other.n") - F.col("n_common"))
    directions = F.explode(F.array(*[F.struct(F.col(f"{a}.session_id").alias("session_id"), F.col(f"{b}.session_id").alias("related_session_id"))
                                     for a, b in (("one", "other"), ("other", "one"))]))
    both = pairs.select(directions.alias("pair"), "n_common", similarity.alias("similarity")).select(
        "pair.*", "n_common", "similarity").repartition("session_id")
    return both.mapInArrow(lambda batches: _most_similar(batches, k),
                           "session_id long, rank int, related_session_id long, n_common long, similarity double")
