"""Parse the list pages of source A, where each offer is displayed as a card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.extraction.markup import (
    Element,
    attribute,
    each,
    outer_html,
    is_present,
    record,
    text,
)
from lotwatch.extraction.pages import (
    read_first_pages,
    read_list_pages,
    with_search_metadata,
)
from lotwatch.extraction.records import as_offers, explode_entries
from lotwatch.functions.offers import format_modification, format_yes_no
from lotwatch.functions.text import (
    NO_BREAK_SPACE,
    contains_any,
    first_match,
    number,
    or_default,
    replace,
)
from lotwatch.functions.urls import is_car_section, with_parameter, with_query_from
from lotwatch.vocabulary import (
    IN_STOCK,
    LIST_SEPARATOR,
    PREMIUM,
    REQUEST_JOB,
    SEARCH_BOOST,
    SOURCE_A,
)

# List page selectors. A second card list shows other regions and is ignored.
CARD_LIST = Element("div", token="ListingCars_outputType_list")
CARD = Element("div", token="ListingItem")
TITLE = Element("a", token="ListingItemTitle__link")
CABINET_ROW = Element("div", token="Listing__item")
CABINET_TITLE = Element("a", token="OfferSnippetRoyalSpec__title")
MODEL_LINK = Element(token="ListingPopularMMM__itemName")
NEXT_LINK = Element(token="ListingPagination__next")
DISABLED_TOKEN = "Button_disabled"
TOTAL = Element(token="ButtonWithLoader__content")

CARDS = each(
    CARD_LIST,
    CARD,
    take=record(
        title=text(TITLE),
        href=attribute("href", TITLE),
        summary=each(
            Element(token="ListingItemTechSummaryDesktop__column"),
            take=each(
                Element(token="ListingItemTechSummaryDesktop__cell"), take=text()
            ),
        ),
        prices=each(Element(token="ListingItem__price"), take=text()),
        has_vat_note=is_present(Element(token="ListingItem__withNds")),
        year=text(Element(token="ListingItem__year")),
        mileage=text(Element(token="ListingItem__kmAge")),
        stock=text(Element(token="ListingItem__stock")),
        seller=text(Element(token="ListingItem__salonName")),
        place=outer_html(Element(token="ListingItem__placeBlock")),
        badges=each(Element(token="Badge"), take=text()),
        more_photos=text(Element(token="BrazzersMore__text")),
        thumbnails=each(Element(token="Brazzers__page"), take=is_present()),
    ),
)

# CSS classes that identify each paid service in a card's location block.
SERVICE_ICON_CLASSES = {
    PREMIUM: (
        "IconSvg_vas-premium",
        "IconSvg_vas-icon-top-small",
        "IconSvg_name_SvgVasIconTopSmall",
    ),
    SEARCH_BOOST: (
        "IconSvg_vas-icon-fresh",
        "IconSvg_name_SvgVasIconFresh",
        "MetroListPlace__content ",
    ),
}


def _parse_offer_fields(card: Column, page_url: Column) -> dict[str, Column]:
    tech_specs = F.get(card["summary"], 0)
    equipment = F.get(card["summary"], 1)
    engine, gearbox, body = (F.get(tech_specs, index) for index in range(3))
    car_modification = format_modification(body, engine, gearbox, F.get(equipment, 0))
    mileage = card["mileage"]
    more_photos = card["more_photos"]
    services = [
        F.when(contains_any(card["place"], *classes), service)
        for service, classes in SERVICE_ICON_CLASSES.items()
    ]
    return {
        "mark_model": card["title"],
        # On a used vehicle's card this cell contains the colour.
        "complectation": F.when(
            card["href"].contains("new"), F.get(equipment, 1)
        ).otherwise(""),
        "modification": F.when(is_car_section(page_url), car_modification).otherwise(
            F.array_join(tech_specs, " / ")
        ),
        "year": card["year"],
        "dealer": or_default(card["seller"], ""),
        "price_with_discount": F.get(card["prices"], 0),
        "price_no_discount": F.coalesce(
            F.get(card["prices"], 1), F.get(card["prices"], 0)
        ),
        "with_nds": format_yes_no(card["has_vat_note"]),
        "link": card["href"],
        "condition": F.when(
            mileage.contains("км"), first_match(mileage, "[0-9]+")
        ).otherwise(mileage),
        "in_stock": or_default(replace(card["stock"], NO_BREAK_SPACE, " "), IN_STOCK),
        "services": F.concat_ws(LIST_SEPARATOR, *services),
        "tags": F.array_join(card["badges"], LIST_SEPARATOR),
        "photos": F.nvl2(
            more_photos, number(more_photos).try_cast("int"), F.size(card["thumbnails"])
        ),
    }


def offers_from_cards(pages: DataFrame) -> DataFrame:
    """Return one raw offer per element of the ``cards`` column."""
    entries = explode_entries(pages, "cards")
    fields = _parse_offer_fields(F.col("entry"), F.col("url"))
    required_columns = [
        "mark_model",
        "complectation",
        "modification",
        "year",
        "price_with_discount",
        "link",
        "entry.mileage",
    ]
    return as_offers(entries, fields, required_columns)


def card_offers(list_pages: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Extract raw offers from the latest version of each source A list page."""
    return offers_from_cards(
        read_list_pages(
            list_pages, scrapes.filter(F.col("source") == SOURCE_A), cards=CARDS
        )
    )


def extract_model_urls(list_pages: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Expand each requested search for a make into one list URL per model, preserving the search's filters.

    If the page lists no models, the search URL itself is returned with ``model_no`` 0.
    """
    requested = scrapes.filter(
        (F.col("job") == REQUEST_JOB) & (F.col("source") == SOURCE_A)
    )
    pages = read_first_pages(
        list_pages, requested, hrefs=each(MODEL_LINK, take=attribute("href"))
    )
    models = with_search_metadata(pages, requested).select(
        "scrape_id",
        "search_url",
        F.posexplode_outer(F.array_compact("hrefs")).alias("index", "href"),
    )
    list_url = with_parameter(
        with_query_from(F.col("href"), F.col("search_url")), "output_type", "list"
    )
    return models.select(
        "scrape_id",
        or_default(F.col("index") + 1, 0).cast("long").alias("model_no"),
        F.coalesce(list_url, "search_url").alias("model_url"),
    ).withColumn("commercial", ~is_car_section(F.col("model_url")))
