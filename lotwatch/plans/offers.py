"""Jobs that clean, rank and validate raw offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators import quality, ranking, summary
from lotwatch.plans.inputs import load_offer_feed
from lotwatch.sources.journal import publish
from lotwatch.sources.schemas import RANKED_COLUMNS
from lotwatch.sources.storage import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from lotwatch.vocabulary import VARIANT


def rank_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each scrape's offers and rank them by arrival order, both overall and per variant."""
    return ranking.rank_offers(load_offer_feed(spark, data_dir)).select(*RANKED_COLUMNS)


def best_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's cheapest offer per scrape and variant, with the dealer's stock and price rank."""
    return ranking.best_offers(load_offer_feed(spark, data_dir))


def ad_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, timestamped observation per ad and scrape, the base dataset for historical analysis."""
    header_columns = ["captured_at", "source", "region", "mark", "search_url"]
    offer_columns = [
        *VARIANT,
        "dealer",
        "price",
        "full_price",
        "condition",
        "in_stock",
        "services",
        "tags",
        "photos",
    ]
    sightings = load_offer_feed(spark, data_dir).numbered_sightings()
    return sightings.select(
        "scrape_id",
        "link",
        "sighting_no",
        *header_columns,
        "position_total",
        *offer_columns,
    )


def dealer_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dealer and market-wide price ranges and stock per variant, as input to the summary report."""
    return summary.compute_price_ranges(load_offer_feed(spark, data_dir).sightings())


def offer_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write invalid and valid offers to separate outputs and return one row per validation error."""
    feed, output = load_offer_feed(spark, data_dir), resolve_output_folder(
        spark, output
    )
    validated = materialize(quality.with_faults(feed))
    is_invalid = F.size("reasons") > 0
    invalid_offers, valid_offers, input_count = run_concurrently(
        spark,
        lambda: publish(validated.filter(is_invalid), f"{output}/faulty"),
        lambda: publish(
            validated.filter(~is_invalid).drop("reasons"), f"{output}/sound"
        ),
        feed.distinct().count,
    )
    output_count = invalid_offers.count() + valid_offers.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{output_count} offers were written to {output}, but {input_count} were delivered."
        )
    return invalid_offers.select(
        "scrape_id", "arrival_seq", F.explode("reasons").alias("reason"), "link"
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily missing-field rates for offers and flag likely changes to a site's markup."""
    return quality.check_extraction_health(load_offer_feed(spark, data_dir))
