"""Column expressions for parsing text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int64(text: Column) -> Column:
    """ASCII digits that fit a signed 64-bit integer, else null.

    A plain cast would trim white space and accept a sign, so the digits are
    checked first; ``try_cast`` turns overflow into null.
    """
    return F.when(text.rlike("\\A[0-9]+\\z"), text.try_cast("bigint"))


def before_first(text: Column, sep: str) -> Column:
    """The part of ``text`` before the first ``sep``, or all of it."""
    return F.substring_index(text, sep, 1)


def after_first(text: Column, sep: str) -> Column:
    """The part of ``text`` after the first ``sep``, or null when it has none."""
    pos = F.instr(text, sep)
    return F.when(pos > 0, text.substr(pos + len(sep), F.length(text)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
