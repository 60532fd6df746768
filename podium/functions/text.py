"""Text helpers for messages: templates, name rendering and CSV fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def blank_if_null(c: Column | str) -> Column:
    """Null renders as empty text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Fill a ``[token]`` template in one pass.

    The template is split once, on the Spark driver, into literal pieces and
    the tokens named in ``values``; the result is a single ``concat`` of
    literals and columns. Every occurrence of a known token is replaced, a
    null value renders as empty text, tokens that are not in ``values`` stay
    as written, and substituted values are never scanned again.
    """
    if not values:
        return F.lit(template)
    pattern = re.compile("|".join(re.escape(token) for token in sorted(values, key=len, reverse=True)))
    parts: list[Column] = []
    pos = 0
    for match in pattern.finditer(template):
        if match.start() > pos:
            parts.append(F.lit(template[pos:match.start()]))
        parts.append(blank_if_null(values[match.group(0)]))
        pos = match.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only
    removes spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; null parts are empty."""
    return F.concat(blank_if_null(first), F.lit(" "), blank_if_null(last))


# Speaker names are rendered as given name, an apostrophe, family name.
SPEAKER_NAME_SEPARATOR = "'"


def speaker_label(first: Column | str, last: Column | str, sep: str = SPEAKER_NAME_SEPARATOR) -> Column:
    """``first'last`` with null parts as empty text."""
    return F.concat(blank_if_null(first), F.lit(sep), blank_if_null(last))


def capitalize_first(c: Column | str) -> Column:
    """Upper-case only the first character; null becomes ''.

    Unlike ``initcap`` the rest is left alone, so ``mcDonald van`` becomes
    ``McDonald van``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.upper(F.substring(c, 1, 1)), F.substr(c.cast("string"), F.lit(2))), F.lit(""))


def csv_field(c: Column | str) -> Column:
    """One CSV field: null is empty; text holding a comma, quote, CR or LF is
    quoted with inner quotes doubled; anything else is kept as is."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_line(*cols: Column | str) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])
