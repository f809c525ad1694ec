"""Arithmetic on the plant's timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` use the session time zone and give wrong
results at daylight saving transitions. These helpers are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.functions.text import as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_TIME_OF_DAY_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timestamp_literal(time: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain literal would be interpreted in a time zone."""
    return F.lit(time and time.isoformat()).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return as_column(day).cast("timestamp_ntz")


def week_start(time: Column | str) -> Column:
    """Return the Monday of the week containing ``time``."""
    return F.date_sub(day_of(time), F.weekday(day_of(time)))


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    return F.timestamp_add("HOUR", F.hour(time), start_of_day(day_of(time)))


def is_time_of_day(text: Column | str) -> Column:
    """Return whether the whole of ``text`` is a valid ``H:M:S`` time in ASCII digits."""
    return as_column(text).rlike(_TIME_OF_DAY_PATTERN)


def combine_date_and_time(day: Column | str, time_str: Column | str) -> Column:
    """Combine ``day`` and ``time_str`` into a timestamp. ``time_str`` must satisfy :func:`is_time_of_day`."""
    hours = F.substring_index(time_str, ":", 1).try_cast("tinyint")
    minutes = F.substring_index(F.substring_index(time_str, ":", 2), ":", -1).try_cast(
        "tinyint"
    )
    seconds = F.substring_index(time_str, ":", -1).try_cast("tinyint")
    return F.timestamp_add(
        "SECOND", hours * 3600 + minutes * 60 + seconds, start_of_day(day)
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds, without loss of precision."""
    return (
        (as_column(end) - as_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(time: Column | str) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), time)


def time_bucket(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing ``time``. ``bucket_size`` must be a whole number of seconds."""
    return F.floor(
        whole_seconds_between(timestamp_literal(datetime.min), time)
        / bucket_size.total_seconds()
    )
