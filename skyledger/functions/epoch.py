"""UTC date and time helpers for epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skyledger.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59. Timestamps sent in milliseconds fall outside this range.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Return whether the epoch seconds fall within the years 1 to 9999."""
    return as_column(seconds).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def valid_epoch_or_null(seconds: ColumnOrName) -> Column:
    """Replace out-of-range epoch seconds with null."""
    return when(is_valid_epoch(seconds), as_column(seconds))


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return timestamp_seconds(valid_epoch_or_null(seconds))


def period_number(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the given time, counted from the epoch."""
    return floor(as_column(seconds) / period_seconds)


def period_start(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``."""
    return period_number(seconds, period_seconds) * period_seconds


def epoch_day_to_date(epoch_day: ColumnOrName) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(as_column(epoch_day).cast("int"))


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return epoch_day_to_date(period_number(valid_epoch_or_null(seconds), DAY))


def timestamp_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(unix_seconds(timestamp))


def utc_hour(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return timestamp_seconds(period_start(valid_epoch_or_null(seconds), HOUR))
