"""Parsing and formatting of the calendar date formats found in text."""

import re
from contextlib import suppress
from datetime import date

MONTHS = "January February March April May June July August September October November December".split()
MONTH_NUMBERS = {
    variant: number
    for number, name in enumerate(MONTHS, 1)
    for variant in (name, name[:3])
}
# Order matters: an ambiguous value, such as 10/11/2020 or 15 May 2020, is parsed with the first matching format.
DATE_FORMATS = (
    "{year}-{month:02}-{day:02}",
    "{year}/{month:02}/{day:02}",
    "{day:02}.{month:02}.{year}",
    "{day}.{month}.{year}",
    "{month:02}/{day:02}/{year}",
    "{month}/{day}/{year}",
    "{day:02}/{month:02}/{year}",
    "{day}/{month}/{year}",
    "{day} {month_name} {year}",
    "{day} {month_name:.3} {year}",
    "{day:02} {month_name} {year}",
    "{day:02} {month_name:.3} {year}",
    "{month_name} {day}, {year}",
    "{month_name:.3} {day}, {year}",
    "{month_name} {day:02}, {year}",
    "{month_name:.3} {day:02}, {year}",
)
FORMAT_FIELDS = {
    date_format: re.findall("year|month|day", date_format)
    for date_format in DATE_FORMATS
}

MONTH_PATTERN = f"(?:{'|'.join(MONTH_NUMBERS)})"
DATE_PATTERN = "|".join(
    [
        "[0-9]{4}[/-][0-9]{2}[/-][0-9]{2}",
        "[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        "[0-9]{1,2} " + MONTH_PATTERN + " [0-9]{4}",
        MONTH_PATTERN + " [0-9]{1,2}, [0-9]{4}",
    ]
)


def spell(value: date, date_format: str) -> str:
    """Format a date using one of the ``DATE_FORMATS``."""
    return date_format.format(
        year=value.year,
        month=value.month,
        day=value.day,
        month_name=MONTHS[value.month - 1],
    )


def read(value: str) -> tuple[date, str] | None:
    """Parse a ``DATE_PATTERN`` match into its date and format, or return None if it is not a valid date."""
    numbers = [
        MONTH_NUMBERS.get(part) or int(part) for part in re.findall(r"\w+", value)
    ]
    for date_format, fields in FORMAT_FIELDS.items():
        with suppress(ValueError):
            parsed = date(**dict(zip(fields, numbers)))
            if spell(parsed, date_format) == value:
                return parsed, date_format
    return None
