"""Data quality checks for invalid offers, likely site markup changes, and stale or low-volume report data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.offers import is_for_order, is_in_stock
from lotwatch.functions.text import extract_digits, or_default, plain_integer
from lotwatch.operators.feed import SCRAPE_ORDER, OfferFeed, clean_offers, per_scrape
from lotwatch.operators.groups import with_aggregates
from lotwatch.operators.joins import null_safe_join
from lotwatch.operators.tasks import SEARCH_KEY
from lotwatch.sources.schemas import OFFER_FIELDS

MAX_PRICE_DIGITS = 9

MONITORED_FIELDS = (
    "mark_model",
    "modification",
    "year",
    "dealer",
    "price_with_discount",
    "link",
)
BASELINE_DAYS = 7
ALARM_MIN_MISSING = 10
ALARM_FACTOR = 2

# Every search runs at least weekly, and a scrape with under half the usual offer count is probably truncated.
STALE_AFTER_DAYS = 7
LOW_VOLUME_RATIO = 0.5


@per_scrape
def with_faults(feed: OfferFeed) -> DataFrame:
    """Return the deduplicated raw offers with ``reasons``, the validation rules that each one fails.

    Empty records are flagged only as ``empty_record``.
    """
    offers = with_aggregates(
        feed.distinct(),
        ["scrape_id", "link"],
        split=feed.hot_scrape,
        first_seq=F.min("arrival_seq"),
    )
    digit_counts = [
        or_default(F.length(extract_digits(price_col)), 0)
        for price_col in ("price_with_discount", "price_no_discount")
    ]
    rules = {
        "no_header": F.col("captured_at").isNull(),
        "incomplete_variant": F.expr("mark_model IS NULL OR modification IS NULL")
        | plain_integer("year").isNull(),
        "no_price": digit_counts[0] == 0,
        "price_suspect": F.greatest(*digit_counts) > MAX_PRICE_DIGITS,
        "unknown_stock": ~or_default(is_in_stock() | is_for_order(), False),
        "repeated_link": F.expr("link IS NOT NULL AND arrival_seq > first_seq"),
    }
    is_empty = F.expr(" AND ".join(f"{field} IS NULL" for field in OFFER_FIELDS))
    violations = F.array_compact(
        F.array(*[F.when(rule, reason) for reason, rule in rules.items()])
    )
    reasons = F.when(is_empty, F.array(F.lit("empty_record"))).otherwise(violations)
    return feed.with_headers(offers, "left").select(
        "scrape_id", "arrival_seq", *OFFER_FIELDS, reasons.alias("reasons")
    )


def check_extraction_health(feed: OfferFeed) -> DataFrame:
    """Compute the null rate per source, day and field, and set ``alarm`` when it spikes above the rolling baseline."""
    offers = feed.with_headers(clean_offers(feed.distinct()))
    daily_counts = (
        offers.groupBy("source", utc_date("captured_at").alias("day"))
        .agg(
            F.count("*").alias("offers"),
            *[
                F.count_if(F.col(name).isNull()).alias(name)
                for name in MONITORED_FIELDS
            ],
        )
        .unpivot(
            ["source", "day", "offers"], list(MONITORED_FIELDS), "field", "missing"
        )
    )
    # Each window partition holds only one row per calendar day, so it stays small.
    baseline_window = (
        Window.partitionBy("source", "field")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    null_rates = daily_counts.select(
        "source",
        "day",
        "field",
        "offers",
        "missing",
        (F.col("missing") / F.col("offers")).alias("share"),
        (
            F.sum("missing").over(baseline_window)
            / F.sum("offers").over(baseline_window)
        ).alias("usual_share"),
    )
    is_spike = (F.col("missing") >= ALARM_MIN_MISSING) & (
        F.col("share") > ALARM_FACTOR * F.col("usual_share")
    )
    return null_rates.withColumn("alarm", or_default(is_spike, False))


def check_report_freshness(
    feed: OfferFeed, tasks: DataFrame, run_date: date
) -> DataFrame:
    """Check the age of each task's latest scrape and compare its volume with the search's earlier scrapes.

    Tasks without a scrape are excluded.
    """
    offer_counts = (
        feed.distinct().groupBy("scrape_id").agg(F.count("*").alias("offers"))
    )
    search_stats = (
        feed.scrapes.join(offer_counts, "scrape_id", "left")
        .fillna(0, ["offers"])
        .groupBy(*SEARCH_KEY)
        .agg(
            F.max(F.struct(*SCRAPE_ORDER, "offers")).alias("latest"),
            F.sum("offers").alias("all_offers"),
            F.count("*").alias("scrapes"),
        )
    )
    metrics = null_safe_join(tasks, search_stats, SEARCH_KEY).select(
        "task_id",
        "latest.scrape_id",
        F.datediff(F.lit(run_date), utc_date("latest.captured_at")).alias("age_days"),
        "latest.offers",
        F.expr("try_divide(all_offers - latest.offers, scrapes - 1) AS usual_offers"),
    )
    is_low_volume = or_default(
        F.col("offers") < LOW_VOLUME_RATIO * F.col("usual_offers"), False
    )
    return metrics.withColumns(
        {"is_stale": F.col("age_days") > STALE_AFTER_DAYS, "is_short": is_low_volume}
    )
