"""Schedule times stored as text, and event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Session times are local wall-clock text in exactly this layout.
SCHEDULE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_schedule_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null for anything else.

    The text must match the layout exactly and name a real date and time
    (``2025-02-30``, hour 24 or second 60 give null). No time zone is involved.
    """
    t = F.col(text) if isinstance(text, str) else text

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    return F.when(t.rlike(SCHEDULE_PATTERN),
                  F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                           part(12, 2), part(15, 2), part(18, 2)))


def due_by(start_day: Column | str, as_of: str) -> Column:
    """``start_day`` taken as midnight is at or before ``as_of`` plus one day."""
    d = F.col(start_day) if isinstance(start_day, str) else start_day
    limit = F.to_date(F.lit(as_of).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
    return d <= limit


def on_or_after_day_of(start_day: Column | str, as_of: str) -> Column:
    d = F.col(start_day) if isinstance(start_day, str) else start_day
    return d >= F.to_date(F.lit(as_of).cast("timestamp_ntz"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_micros(c: Column) -> Column:
    """Microseconds of a ``timestamp_ntz`` since 1970-01-01 00:00, as wall-clock
    arithmetic: no session time zone (and no daylight-saving jump) applies."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
