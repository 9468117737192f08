"""Feature helpers shared across models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.offers import has_complete_variant, is_priced
from lotwatch.functions.text import or_default
from lotwatch.operators.feed import earliest_per_link


def is_used() -> Column:
    """Return whether the ad's condition contains a number (kilometres or engine hours)."""
    return or_default(F.col("condition").rlike("[0-9]"), False)


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, otherwise 0.0."""
    return F.when(condition, 1.0).otherwise(0.0)


def get_initial_offers(sightings: DataFrame, cutoff: date) -> DataFrame:
    """Return each ad's earliest priced sighting if its variant is complete; ``is_early`` flags those before the cutoff."""
    ads = earliest_per_link(sightings.filter(is_priced())).filter(
        has_complete_variant()
    )
    return ads.withColumn("is_early", utc_date("captured_at") < F.lit(cutoff))
