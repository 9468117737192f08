"""Metrics comparing each client with its rivals.

Many tasks can share a scrape. Wherever possible, metrics are aggregated per scrape and dealer before
being joined to the tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import (
    has_complete_variant,
    has_named_dealer,
    is_in_stock,
)
from lotwatch.operators.feed import SCRAPE_ORDER, OfferFeed
from lotwatch.operators.groups import (
    with_window_columns,
    previous,
    top_per_group,
    with_aggregates,
)
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.operators.medians import build_histogram, compute_medians
from lotwatch.operators.tasks import SEARCH_KEY
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import SCRAPE_VARIANT, VARIANT


def _aggregate_dealer_metrics(best_offers: DataFrame, split: bool) -> DataFrame:
    is_complete_variant = has_complete_variant()
    dealer_variants = best_offers.groupBy(*SCRAPE_VARIANT, "dealer").agg(
        F.min("price_with_discount").alias("price"),
        F.min("position_total").alias("first_row"),
        F.min("position_price").alias("best_position"),
        F.sum("position_price").alias("position_sum"),
        F.count("position_price").alias("positions"),
        F.sum("stock").alias("stock"),
    )
    with_variant_minimums = with_aggregates(
        dealer_variants,
        SCRAPE_VARIANT,
        split=split,
        lowest_price=F.min("price"),
        variant_row=F.min("first_row"),
    )
    return with_variant_minimums.groupBy("scrape_id", "dealer").agg(
        # Attribute each variant to one dealer so that summing over dealers gives the distinct variant count.
        F.count_if(
            is_complete_variant & (F.col("first_row") == F.col("variant_row"))
        ).alias("credited_variants"),
        F.count_if(is_complete_variant).alias("client_variants"),
        F.count_if(F.col("best_position") == 1).alias("leading_variants"),
        F.count_if(
            is_complete_variant & (F.col("lowest_price") < F.col("price"))
        ).alias("undercut_variants"),
        F.sum("stock").alias("client_stock"),
        F.try_divide(F.sum("position_sum"), F.sum("positions")).alias("mean_position"),
    )


def client_scorecard(
    best_offers: DataFrame, task_scrapes: DataFrame, *, split: bool
) -> DataFrame:
    """Count, per task, the complete variants on which the client competes, leads on price or is undercut."""
    competitor_flag = (has_named_dealer() & (F.col("client_variants") > 0)).cast("long")
    dealer_metrics = materialize(
        _aggregate_dealer_metrics(best_offers, split).withColumn(
            "competes", competitor_flag
        )
    )
    market_metrics = dealer_metrics.groupBy("scrape_id").agg(
        F.sum("credited_variants").alias("variants"),
        F.sum("competes").alias("competitors"),
        F.sum("client_stock").alias("market_stock"),
    )
    client_metrics = dealer_metrics.filter("dealer IS NOT NULL").withColumnRenamed(
        "dealer", "dealer_name"
    )
    tasks = null_safe_join(
        task_scrapes.select("task_id", "scrape_id", "dealer_name"),
        market_metrics,
        ["scrape_id"],
    )
    client_count_cols = ["client_variants", "leading_variants", "undercut_variants"]
    return (
        null_safe_join(tasks, client_metrics, ["scrape_id", "dealer_name"], "left")
        .fillna(0, [*client_count_cols, "competes", "client_stock", "market_stock"])
        .withColumn("rivals", F.col("competitors") - F.col("competes"))
        .select(
            "task_id",
            "variants",
            *client_count_cols,
            "rivals",
            "client_stock",
            "market_stock",
            "mean_position"
        )
    )


def assortment_gaps(sightings: DataFrame, task_scrapes: DataFrame) -> DataFrame:
    """Return, per task, the variants that named dealers have in stock but the client doesn't offer at all."""
    is_dealer_stock = is_in_stock() & has_named_dealer()
    dealer_variants = materialize(
        sightings.filter(has_complete_variant())
        .groupBy(*SCRAPE_VARIANT, "dealer")
        .agg(
            F.count_if(is_dealer_stock).alias("stock"),
            F.min(F.when(is_dealer_stock, F.col("price"))).alias("min_price"),
        )
    )
    in_stock_variants = (
        dealer_variants.filter(F.col("stock") > 0)
        .groupBy(*SCRAPE_VARIANT)
        .agg(
            F.sum("stock").alias("stock"),
            F.count("*").alias("dealers"),
            F.min("min_price").alias("min_price"),
        )
    )
    candidates = fan_out(
        in_stock_variants,
        task_scrapes.select("task_id", "scrape_id", "dealer_name"),
        ["scrape_id"],
    )
    client_variants = dealer_variants.filter("dealer IS NOT NULL").selectExpr(
        *SCRAPE_VARIANT, "dealer AS dealer_name"
    )
    missing_variants = null_safe_join(
        candidates, client_variants, [*SCRAPE_VARIANT, "dealer_name"], "left_anti"
    )
    return missing_variants.select("task_id", *VARIANT, "stock", "dealers", "min_price")


def top_rivals(feed: OfferFeed, tasks: DataFrame, top_n: int) -> DataFrame:
    """Return, per task, the ``top_n`` rivals that undercut the client most often across all scrapes of its search.

    The self-join is restricted to client prices, and each client is joined once even if several tasks share it.
    """
    client_keys = [*SEARCH_KEY, "dealer_name"]
    dealer_prices = materialize(
        feed.dealer_levels().withColumnRenamed("search_url", "url")
    )
    client_prices = dealer_prices.selectExpr(
        *SEARCH_KEY, *SCRAPE_VARIANT, "dealer AS dealer_name", "price AS own_price"
    )
    price_pairs = fan_out(
        dealer_prices.selectExpr(*SCRAPE_VARIANT, "dealer AS rival", "price"),
        null_safe_join(
            client_prices, tasks.select(*client_keys), client_keys, "left_semi"
        ),
        SCRAPE_VARIANT,
    )
    price_gap = F.col("price") - F.col("own_price")
    rival_metrics = (
        price_pairs.filter("rival <> dealer_name")
        .groupBy(*client_keys, "rival")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(price_gap < 0).alias("undercuts"),
            F.avg(price_gap).alias("mean_gap"),
        )
    )
    ranked_rivals = top_per_group(
        rival_metrics,
        client_keys,
        [F.desc("undercuts"), F.desc("meetings"), "rival"],
        top_n,
        "rival_rank",
    )
    return null_safe_join(
        tasks.select("task_id", *client_keys), ranked_rivals, client_keys
    ).select(
        "task_id",
        F.col("rival_rank").cast("long"),
        "rival",
        "meetings",
        "undercuts",
        "mean_gap",
    )


def price_position_history(
    comparisons: DataFrame, *, hot_scrape: bool, hot_search: bool
) -> DataFrame:
    """Count, per task and scrape, the rival rows priced below, equal to and above the client's."""

    def count_rows_with_sign(sign: int) -> Column:
        return F.sum(F.when(F.sign("value") == sign, F.col("weight")).otherwise(0))

    comparison_keys = ["task_id", "scrape_id", "captured_at"]
    rival_gap = F.when(~F.col("is_client"), F.col("price_with_discount_difference"))
    gap_histogram = materialize(
        build_histogram(
            comparisons.withColumn("gap", rival_gap), comparison_keys, "gap"
        )
    )
    gap_counts = gap_histogram.groupBy(*comparison_keys).agg(
        F.sum("weight").alias("comparison_rows"),
        count_rows_with_sign(-1).alias("cheaper_rows"),
        count_rows_with_sign(0).alias("equal_rows"),
        count_rows_with_sign(1).alias("dearer_rows"),
    )
    median_gaps = compute_medians(
        gap_histogram, comparison_keys, "median_gap", split=hot_scrape
    ).drop("weight")
    position_metrics = gap_counts.join(median_gaps, comparison_keys, "left")
    with_previous = with_window_columns(
        position_metrics,
        ["task_id"],
        SCRAPE_ORDER,
        split=hot_search,
        before=previous("cheaper_rows"),
    )
    return with_previous.withColumn(
        "cheaper_change", F.col("cheaper_rows") - F.col("before.cheaper_rows")
    ).drop("before")
