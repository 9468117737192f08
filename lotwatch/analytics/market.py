"""Market-level analytics: market shares, regional and cross-source prices, outliers and promotion effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.offers import has_complete_variant, has_named_dealer, is_priced
from lotwatch.functions.text import normalize_name, pieces
from lotwatch.operators.feed import OfferFeed, clean_offers, latest_per_link, per_scrape
from lotwatch.operators.groups import has_hot_group, number_rows, with_aggregates
from lotwatch.operators.joins import null_safe_join
from lotwatch.operators.medians import build_histogram, compute_medians
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import LIST_SEPARATOR, SOURCE_A, SOURCE_B, VARIANT

TOP_POSITIONS = 3

# Aggregation levels of the market report and their grouping columns, ordered by grouping id.
GROUPING_SETS = {
    "region_mark": ["region", "mark"],
    "region": ["region"],
    "mark": ["mark"],
    "all": [],
}

# A price is an outlier if its deviation from the variant's median exceeds both the MAD and median-based thresholds.
OUTLIER_MAD_MULTIPLIER = 6
OUTLIER_MEDIAN_FRACTION = 0.5
OUTLIER_MIN_OFFERS = 20


def cross_source_prices(sightings: DataFrame) -> DataFrame:
    """Compare each dealer's lowest price per variant across the two sources, where both were scraped that day."""
    market_keys = ["day", "region", "mark"]
    offer_keys = [*market_keys, "dealer_key", *VARIANT]
    is_source_a = F.col("source") == SOURCE_A
    is_source_b = F.col("source") == SOURCE_B
    ads = (
        sightings.filter(
            is_priced()
            & has_complete_variant()
            & has_named_dealer()
            & (is_source_a | is_source_b)
        )
        .withColumns(
            {"day": utc_date("captured_at"), "dealer_key": normalize_name("dealer")}
        )
        .groupBy(*offer_keys, "source", "link")
        .agg(F.min("price").alias("price"))
    )
    offers = materialize(
        ads.groupBy(*offer_keys).agg(
            F.min(F.when(is_source_a, F.col("price"))).alias("price_a"),
            F.min(F.when(is_source_b, F.col("price"))).alias("price_b"),
            F.count_if(is_source_a).alias("ads_a"),
            F.count_if(is_source_b).alias("ads_b"),
        )
    )
    source_coverage = offers.groupBy(*market_keys).agg(
        F.expr("max(ads_a) > 0 AND max(ads_b) > 0").alias("on_both")
    )
    comparable_offers = null_safe_join(
        offers, source_coverage.filter("on_both"), market_keys, "left_semi"
    )
    return comparable_offers.withColumn(
        "difference", F.col("price_b") - F.col("price_a")
    )


def _split_labels(column: str) -> Column:
    labels = F.array_distinct(F.array_remove(pieces(column, LIST_SEPARATOR), ""))
    return F.when(F.size(labels) > 0, labels).otherwise(F.array(F.lit("")))


@per_scrape
def _rank_within_model(feed: OfferFeed) -> DataFrame:
    """Add each sighting's position (``place``) and the ad count (``listed``) within its scrape and model."""
    partition_keys = ["scrape_id", "mark_model"]
    ads = (
        feed.sightings()
        .filter("mark_model IS NOT NULL")
        .select(*partition_keys, "arrival_seq", "source", "services", "tags")
    )
    ranked_ads = number_rows(
        ads, partition_keys, ["arrival_seq"], "place", split=feed.hot_scrape
    )
    return with_aggregates(
        ranked_ads, partition_keys, split=feed.hot_scrape, listed=F.count("*")
    )


def promotion_effect(feed: OfferFeed) -> DataFrame:
    """Compute the mean ad position within a model's listings (0 = top, 1 = bottom) per paid service and tag.

    Ads with no services or no tags are grouped under the empty label.
    """
    return (
        _rank_within_model(feed)
        .filter("listed > 1")
        .withColumnsRenamed({"services": "service", "tags": "tag"})
        .unpivot(["source", "place", "listed"], ["service", "tag"], "kind", "joined")
        # Label lists have low cardinality, so pre-aggregate before exploding them.
        .groupBy("source", "kind", "joined")
        .agg(
            F.count("*").alias("ads"),
            F.sum((F.col("place") - 1) / (F.col("listed") - 1)).alias("depth"),
            F.count_if(F.col("place") <= TOP_POSITIONS).alias("on_top"),
        )
        .withColumn("label", F.explode(_split_labels("joined")))
        .groupBy("source", "kind", "label")
        .agg(
            F.sum("ads").alias("sightings"),
            (F.sum("depth") / F.sum("ads")).alias("mean_depth"),
            (F.sum("on_top") / F.sum("ads")).alias("top3_share"),
        )
    )


def market_shares(sightings: DataFrame) -> DataFrame:
    """Compute market size, top dealer and Herfindahl index by region and mark, with subtotals and a grand total."""
    grouping_level = F.get(F.lit(list(GROUPING_SETS)), F.grouping_id().cast("int"))
    dealer_counts = (
        latest_per_link(sightings)
        .filter(has_named_dealer())
        .groupingSets(
            [["dealer", *columns] for columns in GROUPING_SETS.values()],
            "dealer",
            "region",
            "mark",
        )
        .agg(grouping_level.alias("level"), F.count("*").alias("ads"))
    )
    total_ads = F.sum("ads")
    return dealer_counts.groupBy("level", "region", "mark").agg(
        total_ads.alias("ads"),
        F.count("*").alias("dealers"),
        F.min_by("dealer", F.struct(-F.col("ads"), "dealer")).alias("top_dealer"),
        (F.max("ads") / total_ads).alias("top_share"),
        (F.sum(F.pow("ads", 2)) / F.pow(total_ads, 2)).alias("concentration"),
    )


def regional_price_spread(sightings: DataFrame) -> DataFrame:
    """Compare regional median prices with the overall median for variants sold in multiple regions."""
    ads = latest_per_link(sightings.filter(is_priced())).filter(
        has_complete_variant() & F.col("region").isNotNull()
    )
    price_histogram = materialize(build_histogram(ads, [*VARIANT, "region"], "price"))
    split = has_hot_group(price_histogram, VARIANT)
    regional_medians = compute_medians(
        price_histogram, [*VARIANT, "region"], "median_price", split=split
    ).withColumnRenamed("weight", "ads")
    overall_medians = compute_medians(
        price_histogram, VARIANT, "overall_median", split=split
    )
    # Each window partition has only one row per region.
    region_rank = F.rank().over(Window.partitionBy(*VARIANT).orderBy("median_price"))
    return (
        regional_medians.join(overall_medians, list(VARIANT))
        .filter("ads < weight")
        .select(*VARIANT, "region", "ads", "median_price", "overall_median")
        .withColumns(
            {
                "ratio": F.expr("median_price / overall_median"),
                "region_rank": region_rank.cast("long"),
            }
        )
    )


def price_outliers(feed: OfferFeed) -> DataFrame:
    """Detect price outliers within each variant using the median absolute deviation (``spread``)."""
    offer_cols = ["scrape_id", "position_total", "link", "price_with_discount"]
    cleaned_offers = clean_offers(feed.numbered()).fillna("", ["complectation"])
    offers = materialize(cleaned_offers.select(*offer_cols, *VARIANT)).filter(
        has_complete_variant()
    )
    price_histogram = materialize(
        build_histogram(offers, VARIANT, "price_with_discount")
    )
    split = has_hot_group(price_histogram, VARIANT)
    medians = compute_medians(
        price_histogram, VARIANT, "median_price", split=split
    ).filter(F.col("weight") >= OUTLIER_MIN_OFFERS)
    abs_deviation = F.abs(F.col("value") - F.col("median_price"))
    deviation_histogram = null_safe_join(
        price_histogram, medians.drop("weight"), VARIANT
    ).withColumn("value", abs_deviation)
    variant_stats = compute_medians(
        deviation_histogram, [*VARIANT, "median_price"], "spread", split=split
    )
    deviation = F.col("price_with_discount") - F.col("median_price")
    return (
        null_safe_join(offers, variant_stats, VARIANT)
        .filter(
            F.abs(deviation)
            > F.greatest(
                OUTLIER_MAD_MULTIPLIER * F.col("spread"),
                OUTLIER_MEDIAN_FRACTION * F.col("median_price"),
            )
        )
        .select(
            *offer_cols,
            "median_price",
            "spread",
            F.when(deviation < 0, "low").otherwise("high").alias("side")
        )
    )
