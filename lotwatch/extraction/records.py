"""Transformations that convert extracted page values into rows, shared by all page layouts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_entries(pages: DataFrame, entries: Column | str) -> DataFrame:
    """Explode an array into one row per ``entry``, with its 1-based position in the page as ``entry_no``."""
    exploded = pages.select("*", F.posexplode(entries).alias("entry_no", "entry"))
    return exploded.withColumn("entry_no", (F.col("entry_no") + 1).cast("long"))


def as_offers(
    df: DataFrame, fields: Mapping[str, Column], required_columns: Sequence[str]
) -> DataFrame:
    """Add the offer fields and ``extract_ok``. If any required column is null, all offer fields are set to null.

    Invalid records are kept because they still occupy a position in the site's listing order.
    """
    offers = df.withColumns(dict(fields))
    validated = offers.withColumn(
        "extract_ok",
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns)),
    )
    return validated.withColumns(
        {name: F.when(F.col("extract_ok"), F.col(name)) for name in fields}
    )
