"""Lookup jobs that enrich source A ads with contact codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators import enrichment
from lotwatch.operators.feed import OfferFeed
from lotwatch.plans.inputs import EXCLUDED_DEALER, load_offer_feed
from lotwatch.sources.contacts import ContactStore
from lotwatch.sources.journal import publish
from lotwatch.sources.lookup_file import read_lookup_file
from lotwatch.sources.snapshots import OfferFilter, with_partition_columns
from lotwatch.sources.storage import (
    materialize_table,
    resolve_output_folder,
    run_concurrently,
)
from lotwatch.sources.tables import Tables
from lotwatch.vocabulary import SOURCE_A

OFFER_COLUMNS = ("scrape_id", "arrival_seq", "link", "dealer")


def _select_lookup_offers(feed: OfferFeed, wanted: OfferFilter) -> DataFrame:
    filtered_feed = feed.only(
        with_partition_columns(feed.scrapes).filter(
            (F.col("source") == SOURCE_A) & wanted.on_scrape()
        )
    )
    offers = filtered_feed.with_headers(
        filtered_feed.distinct().filter(wanted.on_offer() & F.col("link").isNotNull())
    )
    return materialize_table(offers.select(*OFFER_COLUMNS, "captured_at"))


def _load_offers_and_contacts(
    tables: Tables, store: ContactStore, wanted: OfferFilter, archive: str | None
) -> tuple[DataFrame, DataFrame]:
    """Ingest the ``collected`` table into the store, then return the offers to enrich and their stored contacts."""
    feed = load_offer_feed(tables.spark, tables.folder, archive)
    files = tables.files("collected")
    offers, _ = run_concurrently(
        tables.spark,
        lambda: _select_lookup_offers(feed, wanted),
        lambda: store.take_in(tables["collected"], files),
    )
    return offers, materialize_table(store.look_up(offers))


def incremental_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    excluded_dealer: str = EXCLUDED_DEALER,
    wanted: OfferFilter = OfferFilter(),
    archive: str | None = None,
) -> DataFrame:
    """Enrich offers with contacts, skipping already collected links and the excluded dealer ('' for none).

    ``origin`` reflects the ``collected`` table supplied to each run. The job maintains a bucketed copy of that table,
    so later runs read only new files, and appends each newly fetched link to the copy once. Links whose lookups all
    failed are not recorded and remain pending. If ``archive`` is set, only offers for the requested dates are read.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    store = ContactStore(spark, output)
    offers, stored_contacts = _load_offers_and_contacts(tables, store, wanted, archive)
    enriched = enrichment.enrich(
        offers, stored_contacts, tables["lookup_fetches"], excluded_dealer
    )
    published = publish(
        enriched.select(*OFFER_COLUMNS, "origin", "contact"), f"{output}/enriched"
    )
    fetched_contacts = (
        published.filter(F.col("origin") == "fetched")
        .select("link", "contact")
        .distinct()
    )
    store.record(fetched_contacts.join(stored_contacts, "link", "left_anti"))
    return published


def pending_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    excluded_dealer: str = EXCLUDED_DEALER,
) -> DataFrame:
    """Write the backlog for the next lookup run: ads still missing a contact, with their failed attempts."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    fetches = tables["lookup_fetches"]
    offers, stored_contacts = _load_offers_and_contacts(
        tables, ContactStore(spark, output), OfferFilter(), None
    )
    enriched = enrichment.enrich(offers, stored_contacts, fetches, excluded_dealer)
    return publish(
        enrichment.find_pending_lookups(enriched, fetches), f"{output}/pending"
    )


def collected_file_import(
    spark: SparkSession, path: str, *, output: str | None = None
) -> DataFrame:
    """Import the legacy lookup file, or a directory of its parts, keeping the latest contact per link."""
    return publish(
        enrichment.get_latest_contacts(read_lookup_file(spark, path)),
        f"{resolve_output_folder(spark, output)}/contacts",
    )
