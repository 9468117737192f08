"""Rank the offers within each scrape and select each dealer's cheapest offer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import has_complete_variant, is_for_order, is_in_stock
from lotwatch.functions.text import or_default
from lotwatch.operators.feed import OfferFeed, clean_offers, per_scrape
from lotwatch.operators.groups import first_with_totals, number_rows
from lotwatch.sources.schemas import RANKED_COLUMNS
from lotwatch.sources.snapshots import PARTITION_COLUMNS
from lotwatch.vocabulary import SCRAPE_VARIANT

RAW_VARIANT_COLUMNS = ("raw_modification", "raw_year")

# Price ties are broken by the sort order of the listing sheet.
CHEAPEST_FIRST = ("price_with_discount", *RAW_VARIANT_COLUMNS, "position_total")


@per_scrape
def rank_offers(feed: OfferFeed) -> DataFrame:
    """Clean the deduplicated offers and add their positions within the scrape and within their variant.

    ``position_actual`` is computed on the variant before normalization. The original values are kept in
    ``raw_modification`` and ``raw_year`` for downstream sorts. Offers without a header have a null region
    and capture time.
    """
    numbered = number_rows(
        feed.numbered(),
        SCRAPE_VARIANT,
        ["arrival_seq"],
        "position_actual",
        split=feed.hot_scrape,
    )
    raw_offers = numbered.withColumns(
        {
            "position_actual": F.when(has_complete_variant(), F.col("position_actual")),
            "raw_modification": F.col("modification"),
            "raw_year": F.col("year"),
        }
    )
    ranked = feed.with_headers(clean_offers(raw_offers), "left")
    return ranked.select(
        *RANKED_COLUMNS, *RAW_VARIANT_COLUMNS, "captured_at", *PARTITION_COLUMNS
    )


def best_per_dealer(ranked: DataFrame, *, split: bool) -> DataFrame:
    """Return each dealer's cheapest offer per scrape and variant, with the dealer's stock counts and price rank.

    Zero counts are returned as null. Incomplete variants keep one row per dealer, with null counts and rank.
    """
    stock_counts = {
        "stock": F.sum(F.when(is_in_stock(), 1)),
        "for_order": F.sum(F.when(is_for_order(), 1)),
    }
    offers = ranked.select(*RANKED_COLUMNS, *RAW_VARIANT_COLUMNS)
    cheapest = first_with_totals(
        offers, [*SCRAPE_VARIANT, "dealer"], CHEAPEST_FIRST, **stock_counts
    )
    price_ranked = number_rows(
        cheapest, SCRAPE_VARIANT, CHEAPEST_FIRST, "position_price", split=split
    )
    has_variant_and_dealer = has_complete_variant() & F.col("dealer").isNotNull()
    result = price_ranked.withColumns(
        {
            "stock": F.when(has_variant_and_dealer, F.col("stock")),
            "for_order": F.when(has_variant_and_dealer, F.col("for_order")),
            "position_price": F.when(has_complete_variant(), F.col("position_price")),
            "complectation": or_default("complectation", ""),
        }
    )
    return result.select(*RANKED_COLUMNS, "stock", "for_order", "position_price")


@per_scrape
def best_offers(feed: OfferFeed) -> DataFrame:
    """Rank a feed's offers and keep each dealer's cheapest."""
    return best_per_dealer(rank_offers(feed), split=feed.hot_scrape)
