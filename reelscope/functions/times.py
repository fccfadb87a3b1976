"""Publish timestamp parsing and UTC calendar fields, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Time-of-day labels. Their code-point order determines the model's label encoding.
EARLY_MORNING = "凌晨"
MORNING = "早上"
MIDDAY = "中午"
EVENING = "晚上"

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def parse_publish_time(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp with ``Z`` or an offset. Return null for anything else."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_period(hour: Column) -> Column:
    """Map an hour to its time-of-day label. A null hour maps to evening."""
    return (
        when(hour <= 6, EARLY_MORNING)
        .when(hour <= 12, MORNING)
        .when(hour <= 18, MIDDAY)
        .otherwise(EVENING)
    )
