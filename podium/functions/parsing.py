"""Strict parsing of comma-separated fields.

Fields are split on every comma with no quoting and no trimming, and an
integer field must be an optional sign followed by ASCII digits that fit
the target type. ``try_cast`` alone would accept padded text like ``" 5"``,
so a pattern check guards it; with ANSI mode on, nothing here can throw.
Patterns end in ``\\z`` because Java's ``$`` also matches before a final
line terminator, which would let ``"5\\r"`` pass as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
BYTE_ORDER_MARK = "\ufeff"  # U+FEFF, the byte-order mark some exports start with


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and all trailing commas."""
    without_bom = F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(line)
    return F.regexp_replace(without_bom, r",+\z", "")


def split_fields(cleaned: Column) -> Column:
    """Split on ',' keeping empty inner fields (limit -1)."""
    return F.split(cleaned, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, null when the line is shorter."""
    return F.get(fields, position)


def strict_integer(text: Column, spark_type: str = "bigint") -> Column:
    """Parse an integer field strictly; null when it does not fit the rules."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(spark_type))


def line_owner(line: str = "line") -> Column:
    """The user id that a registration line starts with; null if it starts with none."""
    return strict_integer(F.regexp_replace(F.substring_index(line, ",", 1), f"^{BYTE_ORDER_MARK}", ""), "bigint")


def typed_field(text: Column, data_type) -> Column:
    """Convert one text field to ``data_type``: integers strictly, text as is,
    anything else with ``try_cast``. Null marks a field that does not fit."""
    name = data_type.simpleString()
    if name in ("tinyint", "smallint", "int", "bigint"):
        return strict_integer(text, name)
    if name == "string":
        return text
    return text.try_cast(data_type)
