"""Streaming jobs. Each processes the available files and resumes where it stopped when rerun with the same output."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.sources.storage import resolve_output_folder
from lotwatch.sources.tables import Tables
from lotwatch.streaming.delivery import DeliveryReady
from lotwatch.streaming.ledger import ScrapeLedger
from lotwatch.streaming.lookups import LookupUpsert
from lotwatch.streaming.offers import OfferIngest, OfferVolume
from lotwatch.streaming.pages import CategoryTotals, LinkFetchMatch
from lotwatch.streaming.prices import PriceDrops, UndercutAlerts
from lotwatch.streaming.spells import AdSpells


def stream_offer_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean incoming offers and append each to a date-partitioned store exactly once."""
    return OfferIngest(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_offer_volume(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Monitor offer volume and extraction failures per source and region over sliding windows of capture time."""
    return OfferVolume(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_undercut_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit alerts from incoming offers for each variant where a competitor undercuts the client."""
    return UndercutAlerts(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_price_drops(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the set of ads whose latest price is lower than their previous price."""
    return PriceDrops(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_ad_spells(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize each ad's incoming observations into continuous listing periods."""
    return AdSpells(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_lookup_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert incoming lookup results into the contact table, keeping the latest result."""
    return LookupUpsert(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_category_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the latest ad count for each category URL as its pages arrive."""
    return CategoryTotals(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_link_fetch_match(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Match incoming list page links to incoming ad pages to find ads not fetched within an hour."""
    return LinkFetchMatch(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_delivery_ready(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Queue a recipient list's daily bundle as soon as scrapes for all its tasks have arrived."""
    return DeliveryReady(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_scrape_ledger(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reconcile the header and offer streams to handle late headers without data loss and detect missing deliveries."""
    return ScrapeLedger(
        Tables(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()
