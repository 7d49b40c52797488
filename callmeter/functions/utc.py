"""UTC date and time helpers that use epoch arithmetic to be independent of session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit((as_utc(dt) - EPOCH) // MICROSECOND))


def window_start(as_of: datetime, lookback: timedelta) -> datetime:
    """Return `as_of - lookback`, rounded up to a whole minute."""
    earliest = as_utc(as_of) - lookback
    return earliest + (EPOCH - earliest) % MINUTE


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // MICROSECOND)


def _floored_micros(timestamp: Column | str, period: timedelta) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(period // MICROSECOND))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other period."""
    return F.timestamp_micros(_floored_micros(timestamp, period))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    return F.call_function(
        "div", _floored_micros(timestamp, period), F.lit(period // MICROSECOND)
    )


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period at `index`; the inverse of `period_number`."""
    return F.timestamp_micros(index.cast("long") * (period // MICROSECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def minute_of_hour(timestamp: Column | str) -> Column:
    """Return the UTC minute of a timestamp (0 to 59)."""
    return F.pmod(period_number(timestamp, MINUTE), F.lit(60)).cast("int")


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the UTC time of day as HH:mm, such as '09:05'."""
    return F.concat_ws(
        ":",
        _pad_two_digits(hour_of_day(timestamp)),
        _pad_two_digits(minute_of_hour(timestamp)),
    )


def format_date_hour(timestamp: Column | str) -> Column:
    """Format the UTC date and hour as a sortable, path-safe string, such as '2024-01-02T09'."""
    return F.concat_ws(
        "T", utc_date(timestamp).cast("string"), _pad_two_digits(hour_of_day(timestamp))
    )
