"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, so daylight saving
transitions affect their results. These helpers are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: str | date | datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def is_before(column: str, end: str | date | datetime) -> Column:
    """Return whether the timestamp is strictly before ``end``, or null if the timestamp is null."""
    return F.col(column) < timestamp_ntz_literal(end)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def day_of(column: str) -> Column:
    """Return the date part of the timestamp."""
    return F.col(column).cast("date")


def hour_of(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return day_of(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def week_of(column: str) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return F.date_sub(day_of(column), F.weekday(day_of(column)))
