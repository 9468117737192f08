"""Market-wide analytics using exact aggregations and sketch-based approximations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotwatch.analytics import (
    comparables,
    estimates,
    history,
    market,
    networks,
    rivalry,
)
from lotwatch.plans.inputs import RUN_DATE, load_offer_feed
from lotwatch.sources.journal import publish
from lotwatch.sources.storage import resolve_output_folder
from lotwatch.sources.tables import Tables


def cross_source_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dealer's prices across the two sources for the same variant and day."""
    return market.cross_source_prices(load_offer_feed(spark, data_dir).sightings())


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how ads rank in search results for each paid service or badge."""
    return market.promotion_effect(load_offer_feed(spark, data_dir))


def market_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market size, leading dealer and concentration by region and make, with subtotals."""
    return market.market_shares(load_offer_feed(spark, data_dir).sightings())


def regional_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's regional median prices with its overall median."""
    return market.regional_price_spread(load_offer_feed(spark, data_dir).sightings())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bait prices, typos and concatenated price ranges that would distort a comparison."""
    return market.price_outliers(load_offer_feed(spark, data_dir))


def used_vehicle_comparables(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Compare each used vehicle's price with the nearest competitor ads by year and mileage."""
    return comparables.nearest_rivals(
        load_offer_feed(spark, data_dir).sightings(), count
    )


def market_days_supply(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, days: int = 14
) -> DataFrame:
    """Compute days of supply per model and region from ad removals in the lookback window before ``run_date``."""
    return history.days_supply(
        load_offer_feed(spark, data_dir),
        run_date - timedelta(days),
        run_date - timedelta(1),
    )


def dealer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer names into networks based on shared contact codes or spelling."""
    tables = Tables(spark, data_dir)
    return networks.dealer_networks(
        tables["offers_raw"], tables["collected"], tables["lookup_fetches"]
    )


def dealer_pressure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dealers by price pressure using PageRank; undercutting highly ranked dealers carries more weight."""
    return rivalry.dealer_pagerank(load_offer_feed(spark, data_dir))


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ad and dealer counts per week, region and make."""
    tables = Tables(spark, data_dir)
    return estimates.market_size(tables["offers_raw"], tables["scrapes"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per model and year across all observations."""
    return estimates.price_quantiles(load_offer_feed(spark, data_dir).sightings())


def approx_rolling_ads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write compact sketches per region and day, and use them to estimate daily, weekly and total distinct ads."""
    tables = Tables(spark, data_dir)
    sketches = estimates.daily_sketches(tables["offers_raw"], tables["scrapes"])
    return estimates.estimate_rolling_ad_counts(
        publish(sketches, f"{resolve_output_folder(spark, output)}/daily_sketches")
    )


def frequent_dealer_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent dealer-model pairs (heavy hitters) using bounded memory."""
    return estimates.frequent_dealer_models(Tables(spark, data_dir)["offers_raw"])
