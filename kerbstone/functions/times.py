"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to `timestamp`, rounded down."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div",
        epoch_micros - pmod(epoch_micros, to_micros(period)),
        lit(to_micros(period)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(epoch_period_index(timestamp, DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_period_index(timestamp, HOUR), 24).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_micros(epoch_period_index(timestamp, HOUR) * to_micros(HOUR))


def is_weekend(date: Column | str) -> Column:
    """Return whether `date` is a Saturday or a Sunday."""
    return weekday(date) >= 5
