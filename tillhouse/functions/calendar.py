"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def week_start(date: Column | str = "dt") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on ``date``."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def ingestion_timestamp(timestamp: datetime | None) -> Column:
    """Return the ``ingested_at`` value: ``timestamp`` if given, otherwise the write time."""
    return F.current_timestamp() if timestamp is None else F.lit(timestamp)
