"""UTC date and time helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

_MICROS_PER_HOUR = 3_600_000_000


def period_start(timestamp: Column, hours: int) -> Column:
    """Truncate a timestamp to the start of its `hours`-long period, aligned to midnight UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(hours * _MICROS_PER_HOUR)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = unix_micros(period_start(timestamp, 24)) / (24 * _MICROS_PER_HOUR)
    return date_from_unix_date(F.round(epoch_days).cast("int"))


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`, for use in filters that can be pushed down to the scan."""
    return datetime.combine(day, time.min, timezone.utc)
