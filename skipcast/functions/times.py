"""Timestamp, date part and age functions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The range of a 64-bit nanosecond timestamp, in epoch seconds and in whole years. Values outside
# these ranges are data errors, such as milliseconds passed as seconds.
MAX_EPOCH_SECONDS = 9_223_372_036
RELEASE_YEARS = (1678, 2261)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_ZONE_PATTERN}?\z"

# 1 January 1970 was a Thursday, and Monday is day 0.
_EPOCH_WEEKDAY = 3


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[T ]hh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]``, defaulting to UTC.

    Returns null for any other format and for invalid dates or times.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp_ltz")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(in_range, seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)


def hour_of_day(timestamp: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    return (second_of_day / SECONDS_PER_HOUR).cast("int")


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(epoch_day(timestamp) + _EPOCH_WEEKDAY, F.lit(7)).cast("int")


def age_days(release_year: Column, timestamp: Column) -> Column:
    """Return the whole days from 1 July of the release year to ``timestamp``, clipped at 0.

    Only the release year is known, so the date is approximated as mid-year.
    """
    year = F.when(release_year.between(*RELEASE_YEARS), release_year).cast("int")
    days = epoch_day(timestamp) - F.unix_date(F.make_date(year, F.lit(7), F.lit(1)))
    return F.when(days < 0, 0).otherwise(days)
