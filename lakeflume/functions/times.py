"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of days since the Unix epoch (1970-01-01)."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Subtracting timestamps would apply the session's DST rules."""
    return F.unix_micros(end) - F.unix_micros(start)
