"""Date and time arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofweek, lit, substring, timestamp_add

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal; ``F.lit`` would use the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add ``seconds`` to a timestamp, first rounding it half away from zero to whole seconds."""
    return timestamp_add("SECOND", F.round(seconds).cast("bigint"), timestamp)


def add_days(timestamp: Column, days: Column) -> Column:
    """Add whole days to a timestamp, preserving the time of day."""
    return timestamp_add("DAY", days, timestamp)


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY
