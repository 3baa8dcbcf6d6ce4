"""Date and time expressions for TIMESTAMP_NTZ columns. All are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    datediff,
    extract,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    to_date,
    trunc,
    unix_date,
)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days: 0 on the same day, 1 from 23:59 to 00:01."""
    return datediff(to_date(end), to_date(start))


def truncate_to_second(timestamp: Column) -> Column:
    """Drop the fractional seconds from ``timestamp``."""
    fraction = extract(lit("SECOND"), timestamp) % 1
    return timestamp - make_dt_interval(secs=fraction)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return lit(day).cast("timestamp_ntz")


def is_in_days(day: Column, days: Collection[date | None]) -> Column:
    """Check whether ``day`` is in ``days``. A None entry matches null dates."""
    is_listed = day.isin([value for value in days if value is not None])
    return is_listed | day.isNull() if None in days else is_listed


def refresh_timestamp(as_of: datetime | None = None) -> Column:
    """Return the build timestamp, which is constant within a query. Pass ``as_of`` for a reproducible build."""
    return current_timestamp() if as_of is None else lit(as_of).cast("timestamp")


def seconds_since_epoch(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, rounded down, without time zone conversion."""
    midnight_seconds = unix_date(to_date(timestamp)).cast("bigint") * 86_400
    return (
        midnight_seconds
        + hour(timestamp) * 3_600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. ``duration`` must be whole seconds."""
    return floor(seconds_since_epoch(timestamp) / int(duration.total_seconds()))
