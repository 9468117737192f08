"""Find the nearest competitor prices for each client ad without a pairwise self-join of the ads.

Ads are aggregated into sorted price levels per variant. A dealer's competitors are all ads except its own,
so every metric can be derived from running aggregates over all price levels and over the dealer's own levels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import has_complete_variant, is_priced
from lotwatch.operators.groups import (
    following,
    with_window_columns,
    previous,
    running_max,
    running_min,
    running_sum,
    with_aggregates,
)
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import SCRAPE_VARIANT

PRICE_LEVEL_KEYS = (*SCRAPE_VARIANT, "price")
DEALER_KEYS = (*SCRAPE_VARIANT, "dealer")


def _build_price_levels(ads: DataFrame, split: bool) -> DataFrame:
    """Return one row per price level with its adjacent levels. ``owner`` is set if one dealer has all ads at that price."""
    has_one_dealer = (F.min("dealer") == F.max("dealer")) & (
        F.count("dealer") == F.count("*")
    )
    levels = ads.groupBy(*PRICE_LEVEL_KEYS).agg(
        F.count("*").alias("ads"),
        F.when(has_one_dealer, F.min("dealer")).alias("owner"),
    )
    window_columns = {
        "reached": running_sum("ads"),
        "below": previous("price", "owner"),
        "above": following("price", "owner"),
    }
    return with_window_columns(
        levels, SCRAPE_VARIANT, ["price"], split=split, **window_columns
    )


def _rival_price(neighbour: str) -> Column:
    """Return the price of an adjacent level, or null if all of its ads belong to the row's dealer."""
    return F.when(
        ~F.col(f"{neighbour}.owner").eqNullSafe(F.col("dealer")),
        F.col(f"{neighbour}.price"),
    )


def _compute_rival_metrics(
    client_ads: DataFrame, price_levels: DataFrame, split: bool
) -> DataFrame:
    """Count cheaper and equally priced competitor ads and find the nearest competitor prices, per dealer and price."""
    levels = null_safe_join(
        client_ads.groupBy(*DEALER_KEYS, "price").agg(F.count("*").alias("own")),
        price_levels,
        PRICE_LEVEL_KEYS,
    )
    window_columns = {
        "own_reached": running_sum("own"),
        "next_below": running_max(_rival_price("below")),
    }
    with_below = with_window_columns(
        levels, DEALER_KEYS, ["price"], split=split, **window_columns
    )
    metrics = with_window_columns(
        with_below,
        DEALER_KEYS,
        [F.desc("price")],
        split=split,
        next_above=running_min(_rival_price("above")),
    )
    return metrics.selectExpr(
        *DEALER_KEYS,
        "price",
        "(reached - ads) - (own_reached - own) AS cheaper_ads",
        "ads - own AS equal_ads",
        "next_below",
        "next_above",
    )


def with_cheapest_rival(
    offers: DataFrame, order_by: Sequence[str], seller_column: str, *, split: bool
) -> DataFrame:
    """Add the variant's cheapest offer as ``best``, and the cheapest from a different seller as ``rival``.

    Both are structs of the ``order_by`` columns and ``seller_column``, which identifies a dealer or a group of dealers.
    """
    offer = F.struct(*order_by, seller_column)
    is_leader = F.col(seller_column).eqNullSafe(F.col("best")[seller_column])
    with_best = with_aggregates(offers, SCRAPE_VARIANT, split=split, best=F.min(offer))
    with_runner_up = with_aggregates(
        with_best,
        SCRAPE_VARIANT,
        split=split,
        runner_up=F.min(F.when(~is_leader, offer)),
    )
    return with_runner_up.withColumn(
        "rival", F.when(is_leader, F.col("runner_up")).otherwise(F.col("best"))
    ).drop("runner_up")


def repricing_targets(
    sightings: DataFrame, assigned_tasks: DataFrame, *, split: bool
) -> DataFrame:
    """Return the nearest competitor prices and the price cut needed to match the cheapest, per task and priced client ad."""
    comparable = sightings.filter(is_priced() & has_complete_variant()).select(
        *PRICE_LEVEL_KEYS, "dealer", "link"
    )
    ads = materialize(
        with_cheapest_rival(comparable, ["price", "link"], "dealer", split=split).drop(
            "best"
        )
    )
    clients = assigned_tasks.filter("dealer_name IS NOT NULL").selectExpr(
        "task_id", "scrape_id", "dealer_name AS dealer"
    )
    client_ads = null_safe_join(ads, clients, ["scrape_id", "dealer"], "left_semi")
    enriched = null_safe_join(
        client_ads,
        _compute_rival_metrics(client_ads, _build_price_levels(ads, split), split),
        [*DEALER_KEYS, "price"],
    )
    return fan_out(enriched, clients, ["scrape_id", "dealer"]).selectExpr(
        "task_id",
        "link",
        "price",
        "cheaper_ads",
        "equal_ads",
        "next_below",
        "next_above",
        "rival.link AS cheapest_link",
        "greatest(price - rival.price, 0) AS cut_to_match",
    )
