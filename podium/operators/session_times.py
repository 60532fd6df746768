"""Session times told from live activity, where the schedule text is unusable.

Attendees are active from a while before a session starts to a while after
it ends, at an even rate. Where activity begins and ends is read from its
2nd and 98th percentile, strays left out; how far that lies from the true start
and end is learned from the sessions whose times are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from podium.functions.times import ntz_micros, parse_schedule_time

TAIL = 0.02
MIN_ROWS = 50
LAYOUT = "yyyy-MM-dd HH:mm:ss"


def lenient_time(text: str) -> Column:
    """A time written with a space or ``T``, with or without seconds; null for anything else."""
    spaced = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return parse_schedule_time(F.regexp_replace(spaced, r"^([0-9-]{10} [0-9]{2}:[0-9]{2})\z", "$1:00"))


def activity_edges(session_activity: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per session with enough activity: the seconds (UTC) at which it begins and ends.

    Rows are first counted per session and second, so that a crowded session is
    no larger a group than its seconds. Strays, rows further outside the middle half than 0.9 times
    its length, are left out: evenly spread activity ends at 0.5. With n rows spread evenly, a percentile lies
    a known share of the whole span inside its edge, by which it is moved outwards.
    """
    seconds = (session_activity.where("session_id is not null").select("seq", "session_id", F.unix_seconds("ts").alias("second"))
               .distinct().groupBy("session_id", "second").agg(F.count("*").alias("n")))
    middle = seconds.groupBy("session_id").agg(
        F.sum("n").alias("rows"), F.percentile("second", [0.25, 0.75], F.col("n")).alias("half")).where(F.col("rows") >= min_rows)
    margin = 0.9 * (F.col("half")[1] - F.col("half")[0])
    near = seconds.join(middle, "session_id").where(
        F.col("second").between(F.col("half")[0] - margin, F.col("half")[1] + margin))
    tails = near.groupBy("session_id").agg(F.sum("n").alias("n"), F.percentile("second", [TAIL, 1 - TAIL], F.col("n")).alias("tails"))
    inside = (TAIL * (F.col("n") - 1) + 1) / (F.col("n") + 1)
    reach = inside / (1 - 2 * inside) * (F.col("tails")[1] - F.col("tails")[0])
    return tails.select("session_id", (F.col("tails")[0] - reach).alias("begins"), (F.col("tails")[1] + reach).alias("ends"))


def session_times(sessions: DataFrame, session_activity: DataFrame, withheld: Column | None = None) -> DataFrame:
    """Every session with its start and end and where each comes from: ``text``, ``activity`` or null.

    The texts of ``withheld`` sessions are not used, neither for their own times
    nor to learn from, so that the estimates can be compared with them.
    """
    hidden = F.coalesce(withheld, F.lit(False)) if withheld is not None else F.lit(False)
    read = sessions.select("id", *[F.when(~hidden, lenient_time(f"{side}_time")).alias(side) for side in ("start", "end")])
    edges = activity_edges(session_activity)
    rows = read.join(edges, read["id"] == edges["session_id"], "left")
    offsets = rows.agg(F.median(ntz_micros(F.col("start")) / 1e6 - F.col("begins")).alias("lead"), F.median(ntz_micros(F.col("end")) / 1e6 - F.col("ends")).alias("lag"))
    rows = rows.join(F.broadcast(offsets))  # one row

    def estimate(edge: str, offset: str) -> Column:
        minutes = F.round((F.col(edge) + F.coalesce(offset, F.lit(0.0))) / 60).cast("int")
        return F.timestamp_add("MINUTE", minutes, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    out = ["id"]
    for side, edge, offset in (("start", "begins", "lead"), ("end", "ends", "lag")):
        out += [F.coalesce(side, estimate(edge, offset)).alias(f"{side}_ts"),
                F.when(F.col(side).isNotNull(), "text").when(F.col(edge).isNotNull(), "activity").alias(f"{side}_source")]
    return rows.select(*out)


def with_repaired_times(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """The sessions table with unusable time texts replaced where a time was found."""
    known = times.select(F.col("id").alias("_id"), "start_ts", "end_ts")
    repaired = lambda side: F.when(lenient_time(f"{side}_time").isNull() & F.col(f"{side}_ts").isNotNull(), F.date_format(
        f"{side}_ts", LAYOUT)).otherwise(F.col(f"{side}_time")).alias(f"{side}_time")
    return sessions.join(known, F.col("id") == F.col("_id"), "left").select(
        *[repaired(c[:-5]) if c in ("start_time", "end_time") else c for c in sessions.columns])
