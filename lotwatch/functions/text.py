"""Parse numbers and substrings from raw text. Unparseable input yields null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

THIN_SPACE = "\N{THIN SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def or_default(value: Column | str, default: str | int | float | bool) -> Column:
    """Return the value, or ``default`` if it is null."""
    return F.coalesce(value, F.lit(default))


def replace(text: Column | str, old: str, new: str = "") -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(text, F.lit(old), F.lit(new))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of a regular expression, or null if there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def contains_any(text: Column, *substrings: str) -> Column:
    """Return whether the text contains any of the literal substrings."""
    return text.rlike("|".join(re.escape(substring) for substring in substrings))


def pieces(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping empty strings."""
    return F.split(text, re.escape(separator))


def piece(text: Column | str, separator: str, index: int) -> Column:
    """Split the text and return the part at a zero-based index, or null if out of range."""
    return F.get(pieces(text, separator), index)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def number(text: Column | str) -> Column:
    """Parse all digits in the text as a single bigint; null if there are none or more than 18."""
    digits = extract_digits(text)
    return F.when(F.octet_length(digits).between(1, 18), digits.cast("long"))


def plain_integer(text: Column | str) -> Column:
    """Parse the text as an int if it is 1 to 9 digits after trimming spaces; null otherwise."""
    return first_match(F.trim(text), r"^[0-9]{1,9}\z").cast("int")


def leading_count(text: Column | str) -> Column:
    """Parse the first number, allowing spaces as thousands separators; 0 if the text is null or has no digits."""
    number_text = first_match(
        text, f"[0-9]++(?:[ {NO_BREAK_SPACE}{THIN_SPACE}][0-9]++)*+"
    )
    return number(or_default(number_text, "0"))


def plain_spaces(text: Column | str) -> Column:
    """Replace no-break spaces with regular spaces and remove thin spaces."""
    return replace(replace(text, THIN_SPACE), NO_BREAK_SPACE, " ")


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name."""
    return F.lower(F.trim(name))


def decimal_comma(value: Column) -> Column:
    """Format a double in its shortest fixed-point form, with a decimal comma and at least one decimal place; '' for null."""
    shortest = value.cast("string")
    fixed_point = F.regexp_replace(
        value.try_cast("decimal(38,18)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    formatted = F.coalesce(
        F.when(shortest.contains("E"), fixed_point), shortest, F.lit("")
    )
    return replace(formatted, ".", ",")
