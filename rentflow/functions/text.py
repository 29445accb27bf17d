"""Text normalisation for city names and numbers printed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, in code point order.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680\u2000\u2001\u2002\u2003"
    "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(text: Column) -> Column:
    """``text`` without leading and trailing white space (a plain trim, no regular expression)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def city_key(text: Column) -> Column:
    """Trimmed, lower-cased city; null when the result is empty or the input is null."""
    key = F.lower(strip_ws(text))
    return F.when(key != "", key)


def jvm_double_text(value: Column) -> Column:
    """A double as the JVM prints it (``1333.3333333333333``, ``1.25E7``, ``NaN``)."""
    return value.cast("double").cast("string")
