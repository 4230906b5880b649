"""Date arithmetic. Timestamps are truncated in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    quarter,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def start_of_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, _SECONDS_PER_HOUR))


def calendar_age(birth_date: Column | str, as_of: date) -> Column:
    """Return the age reached in the year of `as_of`, whether or not the birthday has passed."""
    return lit(as_of.year) - year(birth_date)


def quarters_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar quarter boundaries between two dates."""
    return (year(end) - year(start)) * 4 + quarter(end) - quarter(start)
