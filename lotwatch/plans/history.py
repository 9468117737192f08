"""Historical analysis of ads, prices and stock across scrapes."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.analytics import history, rivalry
from lotwatch.plans.inputs import load_offer_feed
from lotwatch.vocabulary import VARIANT


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's price changes between observations."""
    return history.price_changes(load_offer_feed(spark, data_dir)).drop(*VARIANT)


def scrape_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning, retained, repriced and removed ads between consecutive scrapes of a search."""
    return history.scrape_diff(load_offer_feed(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like price index per search, unaffected by new and removed ads."""
    return history.price_index(load_offer_feed(spark, data_dir))


def ad_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's time on the market and its first and last prices."""
    return history.ad_lifetimes(load_offer_feed(spark, data_dir)).drop("mark")


def ad_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve per make: the share of ads still listed after each number of days."""
    return history.survival_curves(
        history.ad_lifetimes(load_offer_feed(spark, data_dir))
    )


def dealer_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's listed stock per calendar day, forward-filling from each search's last scrape."""
    return history.dealer_stock_daily(load_offer_feed(spark, data_dir))


def price_leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's price leaders and how long each remained the cheapest dealer."""
    return rivalry.price_leader_streaks(load_offer_feed(spark, data_dir))


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dealer pairs where one cuts prices soon after the other on the same variant."""
    return rivalry.price_followers(load_offer_feed(spark, data_dir))
