"""Date and time expressions. Timestamps are always evaluated in UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC weekday of a timestamp, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(utc_date(instant))


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return months since year zero, so subtracting two values gives the difference in calendar months."""
    return F.year(day) * 12 + F.month(day)


def month_label(day: Column | str) -> Column:
    """Format a date as a dashboard month label, such as Sep'24."""
    return F.date_format(day, "MMM''yy")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day` (or before, if negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
