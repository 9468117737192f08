"""Ad history across scrapes: price changes, turnover, lifetimes and inventory."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.dates import MICROS_PER_DAY, micros_between, utc_date
from lotwatch.functions.offers import (
    has_named_dealer,
    is_for_order,
    is_in_stock,
    is_priced,
)
from lotwatch.functions.text import or_default
from lotwatch.operators.feed import SCRAPE_ORDER, OfferFeed
from lotwatch.operators.groups import with_window_columns, previous, running_sum
from lotwatch.vocabulary import VARIANT

# Ads are tracked separately per search. An ad has at most one sighting per scrape of a search.
SEARCH_AD_KEYS = ("search_url", "link")

# A scrape is forward-filled for this many days, unless a newer one supersedes it.
FORWARD_FILL_DAYS = 6


def price_changes(feed: OfferFeed) -> DataFrame:
    """Return each priced sighting whose price differs from the ad's previous known price, with its variant."""
    priced_sightings = (
        feed.sightings()
        .filter(is_priced())
        .select(*SEARCH_AD_KEYS, *SCRAPE_ORDER, *VARIANT, "dealer", "price")
    )
    previous_sighting = previous("captured_at", "price")
    with_previous = with_window_columns(
        priced_sightings,
        SEARCH_AD_KEYS,
        SCRAPE_ORDER,
        split=feed.hot_search,
        before=previous_sighting,
    )
    return with_previous.filter("price <> before.price").selectExpr(
        "scrape_id",
        "link",
        "search_url",
        "dealer",
        "captured_at",
        "before.captured_at AS previous_at",
        "before.price AS old_price",
        "price AS new_price",
        "price - before.price AS change",
        "(price - before.price) / before.price AS change_share",
        *VARIANT,
    )


def _compute_ad_turnover(feed: OfferFeed) -> DataFrame:
    """Compute each scrape's ad turnover and mean log price change relative to the previous scrape."""
    scrape_keys = ["search_url", "scrape_no", "scrape_id", "captured_at", "previous_id"]
    sightings = feed.sightings(feed.timeline).select(*scrape_keys, "link", "price")
    with_previous = with_window_columns(
        sightings,
        SEARCH_AD_KEYS,
        ["scrape_no"],
        split=feed.hot_search,
        before=previous("scrape_no", "price"),
    )
    is_retained = F.col("before.scrape_no") == F.col("scrape_no") - 1
    price_ratio = F.when(is_retained, F.col("price") / F.col("before.price"))
    return with_previous.groupBy(*scrape_keys).agg(
        F.count("*").alias("ads"),
        F.count_if(is_retained).alias("kept"),
        F.count_if(~is_retained).alias("returned"),
        F.count_if(F.col("before").isNull()).alias("fresh"),
        F.count_if(price_ratio != 1).alias("repriced"),
        F.count(price_ratio).alias("matched"),
        or_default(F.avg(F.log(price_ratio)), 0.0).alias("log_step"),
    )


def scrape_diff(feed: OfferFeed) -> DataFrame:
    """Count each scrape's retained, relisted, new, repriced and removed ads relative to the previous scrape."""
    turnover = with_window_columns(
        _compute_ad_turnover(feed),
        ["search_url"],
        ["scrape_no"],
        split=feed.hot_search,
        before=previous("ads"),
    )
    count_cols = ["ads", "kept", "returned", "fresh", "repriced"]
    removed_count = or_default(F.col("before.ads") - F.col("kept"), 0)
    return turnover.select(
        "scrape_id",
        "search_url",
        "previous_id",
        *count_cols,
        removed_count.alias("gone"),
    )


def price_index(feed: OfferFeed) -> DataFrame:
    """Compute a chained price index (base 100) per search, using only ads priced in two consecutive scrapes."""
    turnover = _compute_ad_turnover(feed)
    with_log_index = with_window_columns(
        turnover,
        ["search_url"],
        ["scrape_no"],
        split=feed.hot_search,
        level=running_sum("log_step"),
    )
    return with_log_index.selectExpr(
        "scrape_id",
        "search_url",
        "captured_at",
        "matched",
        "exp(log_step) AS step",
        "100 * exp(level) AS price_index",
    )


def ad_lifetimes(feed: OfferFeed) -> DataFrame:
    """Return the listing duration and first and last price per search and ad. ``gone_at`` is null while listed."""
    priced_scrape_no = F.when(is_priced(), F.col("scrape_no"))
    first_seen = F.min("captured_at")
    last_seen = F.max("captured_at")
    removed_at = F.max_by("next_at", "scrape_no")
    duration_micros = micros_between(first_seen, F.coalesce(removed_at, last_seen))
    return (
        feed.by_link(feed.sightings(feed.timeline))
        .groupBy(*SEARCH_AD_KEYS)
        .agg(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            removed_at.alias("gone_at"),
            F.count("*").alias("sightings"),
            (F.max("scrape_no") - F.min("scrape_no") + 1 - F.count("*")).alias(
                "missed"
            ),
            F.floor(duration_micros / MICROS_PER_DAY).cast("int").alias("days_listed"),
            F.min_by("price", priced_scrape_no).alias("first_price"),
            F.max_by("price", priced_scrape_no).alias("last_price"),
            F.min_by("mark", "scrape_no").alias("mark"),
        )
    )


def survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per mark. Ads still listed are censored, not counted as removed."""
    is_removed = F.col("gone_at").isNotNull()
    event_counts = lifetimes.groupBy("mark", "days_listed").agg(
        F.count_if(is_removed).alias("gone"), F.count_if(~is_removed).alias("censored")
    )
    # Each window partition has only one row per days_listed value.
    mark_window = Window.partitionBy("mark")
    at_risk = F.sum(F.col("gone") + F.col("censored")).over(
        mark_window.orderBy(F.desc("days_listed"))
    )
    survival = F.product(1 - F.col("gone") / F.col("at_risk")).over(
        mark_window.orderBy("days_listed")
    )
    risk_table = event_counts.select(
        "mark", "days_listed", at_risk.alias("at_risk"), "gone", "censored"
    )
    return risk_table.withColumn("survival", survival)


def last_capture_day(feed: OfferFeed) -> date | None:
    """Return the UTC date of the latest scrape containing at least one ad."""
    return feed.timeline.agg(F.max(utc_date("captured_at"))).first()[0]


def active_ads(feed: OfferFeed, day: date | None = None) -> DataFrame:
    """Return the ads active on ``day`` (default: every day), using each search's latest scrape under a week old."""
    capture_date = utc_date("captured_at")
    target_date = F.lit(day).cast("date")
    upper_bounds = [
        F.date_add(capture_date, FORWARD_FILL_DAYS),
        F.date_sub(utc_date("next_at"), 1),
        F.lit(last_capture_day(feed)),
    ]
    validity_cols = {
        "first_day": F.greatest(capture_date, target_date),
        "last_day": F.least(*upper_bounds, target_date),
    }
    active_scrapes = feed.timeline.withColumns(validity_cols).filter(
        "first_day <= last_day"
    )
    # Few scrapes are active on a given day, so filter early to avoid shuffling the other scrapes' offers.
    filtered_feed = feed.only(active_scrapes) if day else feed
    return (
        filtered_feed.sightings(active_scrapes)
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("day", "link")
        .agg(
            F.max(
                F.struct(*SCRAPE_ORDER, "source", "dealer", "in_stock", "price")
            ).alias("sighting")
        )
        .select("day", "link", "sighting.*")
    )


def dealer_stock_daily(feed: OfferFeed) -> DataFrame:
    """Aggregate active ad counts and stock value per day, source and named dealer."""
    return (
        active_ads(feed)
        .filter(has_named_dealer())
        .groupBy("day", "source", "dealer")
        .agg(
            F.count("*").alias("ads"),
            F.count_if(is_in_stock()).alias("stock"),
            F.count_if(is_for_order()).alias("for_order"),
            or_default(F.sum(F.when(is_in_stock(), F.col("price"))), 0).alias(
                "stock_value"
            ),
        )
    )


def days_supply(feed: OfferFeed, start_date: date, end_date: date) -> DataFrame:
    """Compute days of supply per source, region and model, based on the period's ad removal rate."""
    market_keys = ("source", "region", "mark_model")
    # An ad is listed if it is in any search's latest scrape; otherwise its removal time is the latest across searches.
    ads = (
        feed.by_link(feed.sightings(feed.timeline))
        .groupBy("link")
        .agg(
            F.max(F.struct(*SCRAPE_ORDER, *market_keys, "in_stock")).alias("last"),
            F.bool_or(F.isnull("next_at")).alias("is_listed"),
            utc_date(F.max("next_at"))
            .between(start_date, end_date)
            .alias("went_in_period"),
        )
    )
    is_listed = F.col("is_listed")
    listed_count = F.col("listed")
    removed_count = F.col("removed")
    counts = (
        ads.select("last.*", "is_listed", "went_in_period")
        .filter("mark_model IS NOT NULL AND (is_listed OR went_in_period)")
        .groupBy(*market_keys)
        .agg(
            F.count_if(is_listed).alias("listed"),
            F.count_if(is_listed & is_in_stock()).alias("stock"),
            F.count_if(~is_listed).alias("removed"),
        )
    )
    supply_days = F.try_divide(
        listed_count * ((end_date - start_date).days + 1), removed_count
    )
    return counts.withColumns(
        {
            "days_supply": supply_days,
            "sell_through": removed_count / (listed_count + removed_count),
        }
    )
