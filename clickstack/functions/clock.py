"""UTC calendar parts of epoch times, computed from whole seconds.

The date, hour and weekday come from integer arithmetic on epoch seconds, so
they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Feature column order of the weekdays.
WEEKDAYS_FROM_MONDAY = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


# First and last millisecond of the years 1 to 9999, whose dates can be written.
FIRST_MS, LAST_MS = -62135596800000, 253402300799999


def epoch_seconds(epoch_ms: Column) -> Column:
    """Epoch milliseconds cut to whole seconds (fraction dropped, toward zero).

    A time outside the years 1 to 9999, such as one in microseconds, is NULL.
    """
    ms = epoch_ms.cast("long")
    seconds = ((ms - ms % F.lit(1000)) / F.lit(1000)).cast("long")
    return F.when(ms.between(FIRST_MS, LAST_MS), seconds)


def utc_days(seconds: Column) -> Column:
    """Days since 1970-01-01 of an epoch-second value."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(utc_days(seconds))


def utc_day_text(seconds: Column, pattern: str = "yyyyMMdd") -> Column:
    """UTC calendar day as text; formatting a DATE does not depend on the zone."""
    return F.date_format(utc_date(seconds), pattern)


def utc_hour(seconds: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(seconds / F.lit(SECONDS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(seconds: Column) -> Column:
    """English three-letter UTC weekday, 'Mon' to 'Sun'."""
    return F.date_format(utc_date(seconds), "E")


def utc_datetime_text(seconds: Column) -> Column:
    """UTC 'yyyy-MM-dd HH:mm:ss' text, built from a zone-free TIMESTAMP_NTZ."""
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    midnight = utc_date(seconds).cast("timestamp_ntz")
    local = midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second_of_day)
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(seconds)
