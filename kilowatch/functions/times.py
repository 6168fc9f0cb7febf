"""Expressions for UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `date_format` and `unix_micros` convert these through the session time zone,
which shifts them at DST transitions. Nothing in this module depends on the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

# Length of the ISO 8601 prefix that identifies each calendar period.
PERIODS = {"hour": 13, "day": 10, "month": 7}

# By default Spark writes JSON timestamps with only millisecond precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_NO_SECONDS_PATTERN = r"[T ]\d\d?:\d\d(?!:)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(time: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{time.isoformat(' ')}'")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND_INTERVAL))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1e6


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND_INTERVAL) * micros


def to_utc_ntz(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`."""
    return from_epoch_micros(F.unix_micros(instant))


def time_bucket_index(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket that contains `time`."""
    micros = epoch_micros(time)
    bucket_micros = F.lit(to_micros(bucket_size))
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start time of a bucket from `time_bucket_index`."""
    return from_epoch_micros(bucket_index * to_micros(bucket_size))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def parse_time(text: Column) -> Column:
    """Parse a string as a UTC timestamp, returning null if it is invalid.

    The format is `YYYY-MM-DD`, `T` or a space, `hh:mm:ss`, up to six decimals and an optional `Z`,
    `+hh:mm` or `-hh:mm`. The date and time must exist. Leading and trailing spaces are ignored.
    """
    trimmed = F.trim(text)
    zoned = F.when(
        trimmed.rlike(_TIMESTAMP_PATTERN + r"\z"), F.concat(trimmed, F.lit("Z"))
    ).when(trimmed.rlike(_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), trimmed)
    return to_utc_ntz(zoned.try_cast("timestamp_ltz"))


def parse_time_lenient(text: Column) -> Column:
    """Parse like `parse_time`, but also accept times without seconds and dates (as midnight)."""
    trimmed = F.trim(text)
    zoned = to_utc_ntz(
        F.regexp_replace(trimmed, _NO_SECONDS_PATTERN, "$0:00").try_cast(
            "timestamp_ltz"
        )
    )
    return (
        F.when(~trimmed.rlike(r"^\d{4}-\d\d?-\d"), None)
        .when(trimmed.rlike(rf":[\d.]+ ?{_UTC_OFFSET_PATTERN}\z"), zoned)
        .otherwise(trimmed.try_cast("timestamp_ntz"))
    )


def format_iso_time(time: Column) -> Column:
    """Format a timestamp as meters do: ISO 8601 with six decimals, omitted if all zero."""
    text = F.overlay(time.cast("string"), F.lit("T"), PERIODS["day"] + 1)
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def format_period(time: Column, period: str) -> Column:
    """Format the timestamp's hour, day or month as a string that sorts chronologically."""
    text = (
        format_iso_time(time) if period == "hour" else time.cast("date").cast("string")
    )
    return text.substr(1, PERIODS[period])


def calendar_buckets(time: Column) -> dict[str, Column]:
    """Extract the hour (0-23), weekday (1 Sunday to 7 Saturday) and month (1-12) of a timestamp."""
    return {"hour": F.hour(time), "weekday": F.dayofweek(time), "month": F.month(time)}
