"""Typed schemas of the conference tables and of the records jobs emit.

All identifiers are 64-bit integers. Session times are stored as text on
purpose: they come from hand-edited schedules and are parsed by
``podium.functions.times``.
"""

from pyspark.sql import types as T

L, S, I, D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLES: dict[str, T.StructType] = {
    "conf_events": _struct(("id", L), ("title", S), ("description", S), ("start_day", T.DateType()),
                           ("end_day", T.DateType()), ("location", S), ("capacity", I)),
    "sessions": _struct(("id", L), ("title", S), ("event_id", L), ("start_time", S), ("end_time", S),
                        ("session_rate", D)),
    "users": _struct(("id", L), ("dtype", S), ("first_name", S), ("last_name", S), ("email", S)),
    "user_info": _struct(("user_id", L)),
    "participant": _struct(("id", L)),
    "participant_session": _struct(("user_id", L), ("session_id", L), ("rating", I)),
    "participant_event": _struct(("event_id", L), ("user_id", L)),
    "speaker": _struct(("speaker_id", L), ("first_name", S), ("last_name", S), ("speaker_rate", D)),
    "speaker_ratings": _struct(("speaker_id", L), ("rating", I)),
    "session_speaker_info": _struct(("session_id", L), ("title", S), ("session_rate", D), ("speaker_id", L)),
    "registration_lines": _struct(("line_id", L), ("file_name", S), ("line", S)),
    "session_activity": _struct(("seq", L), ("ts", T.TimestampType()), ("session_id", L)),
}

# One accepted registration line.
REGISTRATION = _struct(("line_id", L), ("file_name", S), ("user_id", L), ("session_id", L),
                       ("chair_number", I), ("zone", S), ("event_id", L))

# One rejected input line and why.
REJECT = _struct(("line_id", L), ("file_name", S), ("line", S), ("reason", S))

# Registration file layout by field position, as accepted by the generic loader.
REGISTRATION_FILE = _struct(("id", L), ("name", S), ("surname", S), ("email", S), ("session_id", L),
                            ("chair_number", I), ("zone", S), ("event_id", L))

SPEAKER_ENTRY = T.StructType([T.StructField("speaker_id", L), T.StructField("first_name", S),
                              T.StructField("last_name", S)])
