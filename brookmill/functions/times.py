"""UTC time arithmetic and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_date,
    unix_micros,
    when,
)

from brookmill.functions.columns import integer_divide

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The only accepted timestamp format, e.g. 2024-03-09T00:04:59.999Z.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def add_duration(instant: Column, duration: timedelta) -> Column:
    """Add an exact duration to ``instant``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_start(instant: Column, duration: timedelta) -> Column:
    """Round ``instant`` down to the start of its epoch-aligned period of the given duration."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def period_index(instant: Column, duration: timedelta) -> Column:
    """Return the index of the period containing ``instant``, counted from the epoch."""
    return integer_divide(
        unix_micros(period_start(instant, duration)), to_micros(duration)
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at which ``day`` starts in UTC."""
    return timestamp_micros(unix_date(day) * to_micros(DAY))


def is_on_utc_day(instant: Column, day: date) -> Column:
    """Check whether ``instant`` falls on a UTC date, using a range to allow Parquet predicate pushdown."""
    start = datetime.combine(day, time(), UTC)
    return (instant >= lit(start)) & (instant < lit(start + DAY))


def format_utc(instant: Column, pattern: str) -> Column:
    """Format a timestamp in UTC, unlike ``date_format``, which always uses the session time zone."""
    return to_csv(struct(instant), {"timeZone": "UTC", "timestampFormat": pattern})


def format_iso_timestamp(instant: Column) -> Column:
    """Text like ``2024-03-09T00:04:59.999Z``, cut to milliseconds."""
    return format_utc(instant, _TIMESTAMP_FORMAT)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse the output of ``format_iso_timestamp``. Return null for any other format or an invalid date or time."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def explode_reporting_periods(instant: Column) -> Column:
    """Explode ``instant`` into three (grain, period) rows: hourly, daily and all-time."""
    periods = {
        "hour": format_utc(instant, "yyyy-MM-dd'T'HH"),
        "day": format_utc(instant, "yyyy-MM-dd"),
        "all": lit("all"),
    }
    structs = [
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return inline(array(*structs))
