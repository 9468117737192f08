"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(moment: Column | str, hours: int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of the given number of hours."""
    return F.floor(F.unix_seconds(moment) / (hours * 3_600))


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(moment, 24).cast("int"))


def utc_monday(moment: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(moment), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def display_date(day: date) -> str:
    """Format a date as DD.MM.YYYY for report names and email subjects."""
    return f"{day:%d.%m.%Y}"
