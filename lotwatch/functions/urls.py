"""Column helpers for building and classifying source site URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.text import contains_any, piece
from lotwatch.vocabulary import SOURCE_B_HOST


def to_absolute_url(href: Column) -> Column:
    """Convert a relative link from source B to an absolute URL."""
    return F.concat(F.lit(SOURCE_B_HOST), href)


def with_parameter(url: Column, name: str, value: str) -> Column:
    """Append the query parameter ``name=value`` unless ``name`` already appears anywhere in the URL."""
    separator = F.when(url.contains("?"), "&").otherwise("?")
    return F.when(url.contains(name), url).otherwise(
        F.concat(url, separator, F.lit(f"{name}={value}"))
    )


def with_query_from(url: Column, source_url: Column) -> Column:
    """Replace the query string of ``url`` with that of ``source_url``."""
    return F.concat(
        F.substring_index(url, "?", 1), F.regexp_extract(source_url, r"(?s)\?.*", 0)
    )


def is_car_section(url: Column) -> Column:
    """Check whether a source A URL lists cars rather than commercial vehicles."""
    return piece(url, "/", 4).eqNullSafe("cars")


def is_car_search(url: Column) -> Column:
    """Check whether a source B URL lists cars rather than commercial vehicles."""
    return url.contains("avtomobili")


def is_cabinet(url: Column) -> Column:
    """Check whether the URL is a cabinet page, i.e. a dealer's or agency's own list of ads."""
    return contains_any(url, "cabinet", "agency")


def is_dealer_list(url: Column) -> Column:
    """Check whether the URL is a cabinet or public dealer page that the detail job can collect ads from."""
    return is_cabinet(url) | url.contains("diler")
