"""Jobs that extract offers, links and statuses from saved pages."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.extraction import car_ads, cards, items, links
from lotwatch.extraction.requested import RequestedPages
from lotwatch.operators.comparison import PRICE_COLUMNS
from lotwatch.sources.journal import publish
from lotwatch.sources.storage import resolve_output_folder
from lotwatch.sources.tables import Tables
from lotwatch.vocabulary import VARIANT


def model_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one list page URL per model for each requested make search on source A."""
    tables = Tables(spark, data_dir)
    return cards.extract_model_urls(tables["list_pages"], tables["scrapes"])


def card_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the variant, dealer and prices from each card on source A list pages."""
    tables = Tables(spark, data_dir)
    return cards.card_offers(tables["list_pages"], tables["scrapes"]).selectExpr(
        "page_id",
        "entry_no AS card_no",
        "extract_ok",
        "link",
        *VARIANT,
        "dealer",
        *PRICE_COLUMNS,
    )


def card_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VAT, condition, availability, paid promotion, badges and photo count for each successfully parsed card."""
    tables = Tables(spark, data_dir)
    parsed_cards = cards.card_offers(tables["list_pages"], tables["scrapes"]).filter(
        "extract_ok"
    )
    return parsed_cards.selectExpr(
        "page_id",
        "entry_no AS card_no",
        "with_nds",
        "condition",
        "in_stock",
        "services",
        "tags",
        "photos",
    )


def commercial_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commercial vehicle offers from source B list pages."""
    tables = Tables(spark, data_dir)
    vehicle_columns = ["mark_model", "modification", "year", "dealer"]
    offer_columns = [
        "price_with_discount AS price_text",
        "with_nds",
        "link",
        "condition",
        "in_stock",
        "photos",
    ]
    offers = items.extract_commercial_offers(tables["list_pages"], tables["scrapes"])
    return offers.selectExpr(
        "page_id", "entry_no AS item_no", "extract_ok", *vehicle_columns, *offer_columns
    )


def ad_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ad pages as live, failed, missing or withdrawn."""
    return car_ads.ad_page_status(Tables(spark, data_dir)["ad_pages"])


def ad_page_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the car offer from each live source B ad page, or an empty record if a required field is missing."""
    tables = Tables(spark, data_dir)
    live_ads = car_ads.car_ads(tables["ad_pages"], tables["scrapes"]).filter(
        "status = 'live'"
    )
    return live_ads.select(
        "page_id",
        "extract_ok",
        "link",
        *VARIANT,
        "dealer",
        *PRICE_COLUMNS,
        "condition",
        "in_stock",
        "photos",
    )


def list_page_links(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract ad links from car list, dealer and account pages. Write unsupported detail scrapes separately."""
    tables = Tables(spark, data_dir)
    publish(
        links.unsupported_scrapes(tables["scrapes"]),
        f"{resolve_output_folder(spark, output)}/unsupported",
    )
    return links.list_page_links(tables["list_pages"], tables["scrapes"])


def page_offers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract offers from all on-demand scrapes into one raw offer table, and write failed extractions separately."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    pages = RequestedPages(tables["list_pages"], tables["ad_pages"], tables["scrapes"])
    publish(pages.failed_extractions(), f"{output}/failed_extractions")
    return publish(pages.offers(), f"{output}/offers")


def crawl_frontier(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the list pages and ad pages that each scrape still needs to fetch after an interrupted crawl."""
    tables = Tables(spark, data_dir)
    missing_pages = links.crawl_frontier(
        tables["list_pages"], tables["ad_pages"], tables["scrapes"]
    )
    return publish(missing_pages, f"{resolve_output_folder(spark, output)}/frontier")


def scrape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incomplete scrapes by comparing the number of ads found with the total reported by the site."""
    tables = Tables(spark, data_dir)
    return links.scrape_coverage(tables["list_pages"], tables["scrapes"])
