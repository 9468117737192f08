"""Approximate metrics over the full history, using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date, utc_monday
from lotwatch.functions.offers import has_named_dealer, is_priced
from lotwatch.operators.joins import null_safe_join

# A theta sketch keeps the 2^14 smallest hashes: 128 KB for a standard error of 0.8%. Unlike HyperLogLog's
# streaming estimate, its result is unaffected by row order or duplicates.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 1_000

# With this many counters a pair's count is overestimated by less than 0.05% of all offers.
FREQUENT_COUNTERS = 10_000
FREQUENT_SHARE = 0.002


def _estimate_distinct_count(column: Column | str) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_BITS))


def market_size(offers: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Count scrapes exactly and estimate distinct ads and named dealers per week, region and mark."""
    market_keys = ["week", "region", "mark"]
    scrape_metadata = scrapes.select(
        "scrape_id", utc_monday("captured_at").alias("week"), "region", "mark"
    )
    offers_with_link = offers.filter(F.col("link").isNotNull())
    scrapes_with_ads = scrape_metadata.join(
        offers_with_link.select("scrape_id").distinct(), "scrape_id", "left_semi"
    )
    estimates = (
        null_safe_join(offers_with_link, scrape_metadata, ["scrape_id"])
        .groupBy(*market_keys)
        .agg(
            _estimate_distinct_count("link").alias("ads"),
            _estimate_distinct_count(F.when(has_named_dealer(), F.col("dealer"))).alias(
                "dealers"
            ),
        )
    )
    return null_safe_join(
        scrapes_with_ads.groupBy(*market_keys).agg(F.count("*").alias("scrapes")),
        estimates,
        market_keys,
    )


def price_quantiles(sightings: DataFrame) -> DataFrame:
    """Compute the exact price range and approximate quantiles (at most 0.1% rank error) per model and year."""
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sightings.filter(is_priced())
        .filter("mark_model IS NOT NULL AND year IS NOT NULL")
        .groupBy("mark_model", "year")
        .agg(
            F.count("*").alias("sightings"),
            F.min("price").alias("min_price"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("price").alias("max_price"),
        )
    )


def daily_sketches(offers: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Build a theta sketch of the distinct links per region and capture day."""
    scrape_metadata = scrapes.select(
        "scrape_id", "region", utc_date("captured_at").alias("day")
    )
    offers_with_link = null_safe_join(
        offers.filter(F.col("link").isNotNull()), scrape_metadata, ["scrape_id"]
    )
    return offers_with_link.groupBy("region", "day").agg(
        F.theta_sketch_agg("link", SKETCH_BITS).alias("sketch")
    )


def estimate_rolling_ad_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct ad counts per region from daily sketches."""
    region_window = Window.partitionBy("region").orderBy(F.unix_date("day"))
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS)
    return sketches.select(
        "region",
        "day",
        F.theta_sketch_estimate("sketch").alias("ads_day"),
        F.theta_sketch_estimate(
            merged_sketch.over(region_window.rangeBetween(-6, 0))
        ).alias("ads_week"),
        F.theta_sketch_estimate(merged_sketch.over(region_window)).alias("ads_to_date"),
    )


def frequent_dealer_models(offers: DataFrame) -> DataFrame:
    """Find heavy hitters: dealer and model pairs that account for at least 0.2% of distinct offers.

    Counts are approximate, so pairs just below the threshold may appear as false positives.
    """
    valid_offers = offers.filter(has_named_dealer() & F.col("mark_model").isNotNull())
    distinct_offers = valid_offers.select(
        "scrape_id", "arrival_seq", "dealer", "mark_model"
    ).distinct()
    max_pairs = int(2 / FREQUENT_SHARE)
    top_pairs = F.expr(
        f"approx_top_k(to_json(struct(dealer, mark_model)), {max_pairs}, {FREQUENT_COUNTERS})"
    )
    return (
        distinct_offers.agg(top_pairs.alias("top"), F.count("*").alias("total"))
        .select(F.inline("top"), "total")
        .filter(F.col("count") >= FREQUENT_SHARE * F.col("total"))
        .withColumn("pair", F.from_json("item", "dealer string, mark_model string"))
        .selectExpr("pair.dealer", "pair.mark_model", "count AS offers", "total")
    )
