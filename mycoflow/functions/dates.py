"""Calendar helpers that work in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fractions kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
