"""Row-level Column expressions for the manually edited task sheets."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.dates import display_date
from lotwatch.functions.text import or_default, pieces
from lotwatch.vocabulary import SITE_NAMES, YES


def is_active() -> Column:
    """Return whether the task is enabled. The check is case-insensitive but does not trim whitespace."""
    return F.lower("active").eqNullSafe(YES)


def site_source(site: Column | str) -> Column:
    """Map a site name to its source, or null if the site is unknown."""
    return F.coalesce(
        *[
            F.when(F.lower(site).isin(*names), source)
            for source, names in SITE_NAMES.items()
        ]
    )


def parse_start_urls(links: Column | str) -> Column:
    """Split a detail task's links into an array of start URLs."""
    return pieces(links, ", ")


def recipients(emails: Column | str) -> Column:
    """Normalize a comma-separated recipient list by trimming entries and dropping empty ones."""
    trimmed = F.transform(pieces(emails, ","), lambda entry: F.trim(entry))
    return F.array_join(F.array_remove(trimmed, ""), ",")


def comparison_name(client: Column | str, site: Column | str, run_date: date) -> Column:
    """Build the report name for a comparison or an oil listing."""
    return F.format_string(
        f"Сравнение %s (%s) {display_date(run_date)}",
        or_default(client, ""),
        F.lower(site),
    )


def detail_name(name: Column | str, run_date: date) -> Column:
    """Build the file name for an export of full ads."""
    return F.format_string(
        f"Объявления %s {display_date(run_date)}", or_default(name, "")
    )
