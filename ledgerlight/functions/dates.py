"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, trunc, year

from ledgerlight.schemas import DAY, INSTANT


def timestamp_ntz_literal(value: str | date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. ``lit`` alone would interpret the value as local time."""
    return lit(str(value)).cast(INSTANT)


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast(DAY)


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_calendar_date(column), "month")


def month_number(column: str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return year(column) * 12 + month(column)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since the Unix epoch."""
    return (timestamp - timestamp_ntz_literal("1970-01-01")).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return _interval_to_micros(timestamp - timestamp_ntz_literal("1970-01-01"))


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed between two TIMESTAMP_NTZ columns."""
    return _interval_to_micros(col(end) - col(start))


def _interval_to_micros(interval: Column) -> Column:
    return (interval.cast("decimal(20,6)") * 1_000_000).cast("long")
