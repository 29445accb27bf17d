"""Expressions over raw CSV export lines.

Export lines are split the way a plain ``String.split(",")`` on the JVM splits them: at every comma,
ignoring quotes, trimming nothing, and dropping trailing empty fields.  So ``9,,x,,`` has the fields
``["9", "", "x"]``, a line of only commas has no fields and an empty line has one empty field.  A quoted
comma therefore shifts every later field; that is the behaviour of the export jobs and it is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First field that marks a header line, compared exactly (case-sensitive).
HEADER_MARKER = "id"

# A decimal literal: optional sign, digits with an optional fraction or a bare fraction, optional exponent;
# surrounding white space is allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def strip_trailing_commas(line: Column) -> Column:
    """``line`` without its trailing commas (the text the fields are cut from)."""
    return F.rtrim(line, F.lit(","))


def _no_fields(line: Column) -> Column:
    # a non-empty line made only of commas has no fields at all
    return (strip_trailing_commas(line) == "") & (line != "")


def split_fields(line: Column) -> Column:
    """``ARRAY<STRING>`` of the comma-separated fields of ``line``, trailing empty fields dropped."""
    return F.when(_no_fields(line), F.array().cast("array<string>")).otherwise(
        F.split(strip_trailing_commas(line), ",", -1)
    )


def field_count(line: Column) -> Column:
    """Number of fields of ``line``, counted without building the field list."""
    body = strip_trailing_commas(line)
    commas = F.length(body) - F.length(F.replace(body, F.lit(","), F.lit("")))
    return F.when(_no_fields(line), F.lit(0)).otherwise(commas + 1)


def field_at(line: Column, pos: int) -> Column:
    """Field ``pos`` (zero-based) of ``line``, or null when the line has no such field."""
    prefix = F.substring_index(strip_trailing_commas(line), ",", pos + 1)
    return F.when(field_count(line) > pos, F.substring_index(prefix, ",", -1))


def first_field(line: Column) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(line, ",", 1)


def is_header_line(line: Column, marker: str = HEADER_MARKER) -> Column:
    """True when the line's first field equals ``marker`` exactly."""
    return F.coalesce(first_field(line) == F.lit(marker), F.lit(False))


def is_header(fields: Column, marker: str = HEADER_MARKER) -> Column:
    """True when the first of ``fields`` equals ``marker`` exactly; false for lines without fields."""
    return F.coalesce(F.get(fields, 0) == F.lit(marker), F.lit(False))


def is_number(text: Column) -> Column:
    """True when ``text`` is a decimal literal after trimming; false for null or empty text."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(text: Column) -> Column:
    """``text`` as a double when it is a decimal literal, else null."""
    return F.when(is_number(text), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def quote_record(fields: Column) -> Column:
    """CSV record with every field in double quotes and inner quotes doubled; no fields gives ``""``."""
    quoted = F.transform(fields, lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")
