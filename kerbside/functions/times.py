"""UTC date and time helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from kerbside.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing `timestamp`, counted from the Unix epoch."""
    return floor_div(unix_seconds(timestamp), period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate `timestamp` to the start of its UTC hour, day or other fixed-length period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def truncate_to_second(timestamp: Column | str) -> Column:
    """Drop the fractional seconds from `timestamp`."""
    return timestamp_seconds(unix_seconds(timestamp))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return epoch_day_to_date(period_number(timestamp, DAY))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, truncated toward zero: 1 for 119 seconds and -1 for -90 seconds."""
    return call_function(
        "div", micros_between(start, end), lit(MINUTE * MICROS_PER_SECOND)
    )
