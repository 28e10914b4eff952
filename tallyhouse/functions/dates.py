"""Date and time expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.settings import Period


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def hour_index(timestamp_col: str) -> Column:
    """Return whole hours since the epoch for a timestamp without time zone."""
    return F.unix_date(F.col(timestamp_col).cast("date")) * 24 + F.hour(timestamp_col)


def date_sequence(period: Period) -> Column:
    """Return an array of all dates in the period."""
    return F.sequence(F.lit(period.first), F.lit(period.last))


def weekly_date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` in steps of seven days."""
    return F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))


def within(date_col: str, period: Period) -> Column:
    """Check whether the date falls within the period, inclusive."""
    return F.col(date_col).between(period.first, period.last)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
