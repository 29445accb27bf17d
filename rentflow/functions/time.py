"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def floor_micros(ts: Column, width_micros: int) -> Column:
    """Start of the ``width_micros``-wide bucket, aligned to the epoch, that holds ``ts``."""
    bucket = F.floor(F.unix_micros(ts) / F.lit(width_micros)) * F.lit(width_micros)
    return F.timestamp_micros(bucket.cast("long"))


def days_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional days of 86,400 seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))


def utc_instant(text: str) -> Column:
    """The instant ``text`` (ISO date or date-time, read as UTC unless it names an offset) as a timestamp.

    Built from epoch microseconds, so it does not depend on the session time zone.
    """
    moment = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("long"))
