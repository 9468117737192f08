"""Parse the commercial vehicle and motor oil list pages of source B, where each ad is an item element."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.extraction.markup import Element, attribute, each, record, tag_name, text
from lotwatch.extraction.pages import read_list_pages
from lotwatch.extraction.records import as_offers, explode_entries
from lotwatch.functions.offers import format_yes_no
from lotwatch.functions.text import (
    extract_digits,
    first_match,
    number,
    or_default,
    piece,
)
from lotwatch.functions.urls import to_absolute_url, is_car_search
from lotwatch.vocabulary import IN_STOCK, REQUEST_JOB, SOURCE_B, TO_ORDER

# List page selectors. Items after the local list are from other cities.
LOCAL_LIST = Element(fragment="items-items")
OTHER_CITIES = Element(fragment="items-extraTitle")
NEXT_LINK = (Element(fragment="styles-module-listItem_arrow_next"), Element("a"))
ITEM = Element("div", attribute=("data-marker", "item"))
TITLE = Element("h3", attribute=("itemprop", "name"))
ANCHOR = Element("a", attribute=("itemprop", "url"))
PRICE = Element(attribute=("data-marker", "item-price"))
SELLER = (Element(fragment="iva-item-sellerInfo"), Element("p"))

_COMMON_FIELDS = {
    "title": text(TITLE),
    "href": attribute("href", ANCHOR),
    "price": text(PRICE),
    "seller": text(*SELLER),
}

VEHICLE_ITEMS = each(
    LOCAL_LIST,
    ITEM,
    take=record(
        **_COMMON_FIELDS,
        anchor=tag_name(ANCHOR),
        hint=attribute("title", ANCHOR),
        params=text(Element(attribute=("data-marker", "item-specific-params"))),
        badge=text(Element(fragment="SnippetBadge-title")),
    ),
)
OIL_ITEMS = each(
    ITEM,
    take=record(
        **_COMMON_FIELDS,
        geo=text(Element(fragment="geo-root")),
        description=attribute(
            "content", Element("meta", attribute=("itemprop", "description"))
        ),
    ),
)


def _parse_offer_fields(item: Column) -> dict[str, Column]:
    params = or_default(item["params"], "")
    is_used = params.contains("моточас")
    return {
        "mark_model": F.substring_index(item["title"], ",", 1),
        "complectation": F.lit(""),
        "modification": F.lower(
            F.when(is_used, or_default(piece(params, ",", 1), "")).otherwise(params)
        ),
        "year": F.substring_index(item["title"], ",", -1),
        "dealer": or_default(item["seller"], ""),
        "price_with_discount": extract_digits(item["price"]),
        "price_no_discount": extract_digits(item["price"]),
        "with_nds": format_yes_no(item["price"].contains("с НДС")),
        "link": to_absolute_url(item["href"]),
        "condition": F.when(is_used, piece(params, ",", 0)).otherwise("новый"),
        "in_stock": F.when(item["badge"].contains(IN_STOCK), IN_STOCK).otherwise(
            or_default(item["badge"], TO_ORDER)
        ),
        "services": F.lit(""),
        "tags": F.lit(""),
        "photos": number(first_match(item["hint"], "(?s)».*")).try_cast("int"),
    }


def offers_from_items(pages: DataFrame) -> DataFrame:
    """Return one raw offer per element of the ``items`` column."""
    required_columns = ["entry.title", "entry.price", "entry.anchor"]
    return as_offers(
        explode_entries(pages, "items"),
        _parse_offer_fields(F.col("entry")),
        required_columns,
    )


def extract_commercial_offers(list_pages: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Extract raw offers for requested commercial vehicle searches, whose list pages contain the full offer."""
    scrape_filter = (
        (F.col("job") == REQUEST_JOB)
        & (F.col("source") == SOURCE_B)
        & ~is_car_search(F.col("url"))
    )
    return offers_from_items(
        read_list_pages(list_pages, scrapes.filter(scrape_filter), items=VEHICLE_ITEMS)
    )


def extract_oil_ads(list_pages: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Extract oil ads from the given scrapes, including ads from other cities. Unparseable prices default to 0."""
    item = F.col("entry")
    return explode_entries(
        read_list_pages(list_pages, scrapes, items=OIL_ITEMS), "items"
    ).select(
        "scrape_id",
        "page_no",
        "entry_no",
        "entry.title",
        or_default(item["seller"], "").alias("dealer"),
        or_default(number(item["price"]), 0).alias("price"),
        "entry.geo",
        to_absolute_url(item["href"]).alias("link"),
        "entry.description",
    )
