"""Rejected registration lines whose meaning is still plain.

Spreadsheets quote fields that hold commas, pad fields with spaces, write
whole numbers as ``12.0`` or leave out the event, which the session tells.
The import rejects such lines; here they are read leniently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from podium.functions.parsing import BYTE_ORDER_MARK, field, strict_integer
from podium.operators.registrations import CHAIR_NUMBER, EVENT_ID, SESSION_ID, USER_ID, ZONE

# A field in double quotes; two of them inside stand for one. Possessive, so that
# no text, however long, makes the matcher backtrack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_WELL_FORMED = rf'^(?:,(?:{_QUOTED}|[^",][^,]*+)?+)++\z'
_PADDING = r"^[ \t\r]+|[ \t\r]+\z"


def quoted_fields(line: Column) -> Column:
    """The fields of a line that may quote them, without white space around
    them; null if a quote stays open or text follows a closing one."""
    text = F.concat(F.lit(","), F.regexp_replace(F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", ""), r"[, \t\r]+\z", ""))
    found = F.regexp_extract_all(text, F.lit(rf",({_QUOTED}|[^,]*+)"), F.lit(1))

    def plain(value: Column) -> Column:
        inner = F.when(value.startswith('"'), F.replace(F.substr(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"')))
        return F.regexp_replace(F.coalesce(inner, value), _PADDING, "")

    return F.when(text.rlike(_WELL_FORMED), F.transform(found, plain))


def recover_registrations(rejects: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every rejected line with its typed fields and ``recovered``, which tells whether they are all sound.

    A line with seven fields takes the event of its session. The user must be
    known, as in the import.
    """
    fields = F.col("_fields")

    def number(position: int, kind: str = "bigint") -> Column:
        return strict_integer(F.regexp_replace(field(fields, position), r"\.0\z", ""), kind)

    parsed = rejects.withColumn("_fields", quoted_fields(F.col("line"))).select(
        "line_id", "file_name", "line", "reason", F.size(fields).alias("_n"), number(USER_ID).alias("user_id"),
        number(SESSION_ID).alias("session_id"), number(CHAIR_NUMBER, "int").alias("chair_number"),
        field(fields, ZONE).alias("zone"), number(EVENT_ID).alias("event_id"))
    sound = F.col("_n") > ZONE
    for name in ("user_id", "session_id", "chair_number"):
        sound = sound & F.col(name).isNotNull()
    # Lines that are lost already need no partner: they take their own number as key, not a shared null.
    parsed = parsed.withColumn("_sound", F.coalesce(sound, F.lit(False)))
    candidates = parsed.where("_sound")
    known = users.select(F.col("id").alias("_user")).join(
        candidates.select(F.col("user_id").alias("_user")).distinct(), "_user", "left_semi").distinct()
    events = sessions.groupBy(F.col("id").alias("_session")).agg(F.min("event_id").alias("_event"))
    spread = lambda name: F.when(F.col("_sound"), F.col(name)).otherwise(F.col("line_id"))
    joined = (parsed.withColumn("_user_key", spread("user_id")).withColumn("_session_key", spread("session_id"))
              .join(known, (F.col("_user_key") == F.col("_user")) & F.col("_sound"), "left")
              .join(events, (F.col("_session_key") == F.col("_session")) & F.col("_sound"), "left"))
    ends_before_event = F.col("_n") == EVENT_ID
    event = F.when(ends_before_event, F.col("_event")).otherwise(F.col("event_id"))
    return joined.withColumn("event_id", event).select(
        "line_id", "file_name", "line", "reason", "user_id", "session_id", "chair_number", "zone", "event_id",
        (F.col("_sound") & F.col("_user").isNotNull() & F.col("event_id").isNotNull()).alias("recovered"))
