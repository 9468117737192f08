"""Dealer competition metrics: price leadership, price following and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.analytics.history import price_changes
from lotwatch.functions.dates import MICROS_PER_HOUR, micros_between, period_number
from lotwatch.functions.offers import has_complete_variant, has_named_dealer
from lotwatch.operators.feed import SCRAPE_ORDER, OfferFeed, per_scrape
from lotwatch.operators.graph import page_rank
from lotwatch.operators.groups import (
    first_per_group,
    with_window_columns,
    number_runs,
    previous,
    with_aggregates,
)
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import SCRAPE_VARIANT, VARIANT

SEARCH_VARIANT_KEYS = ("search_url", *VARIANT)
FOLLOW_WINDOW_HOURS = 72
PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def price_leader_streaks(feed: OfferFeed) -> DataFrame:
    """Return the streaks of consecutive scrapes in which one dealer was cheapest, per search and variant."""
    leaders = first_per_group(feed.dealer_levels(), SCRAPE_VARIANT, ["price", "dealer"])
    streaks = number_runs(
        leaders,
        SEARCH_VARIANT_KEYS,
        SCRAPE_ORDER,
        ["dealer"],
        "spell_no",
        split=feed.hot_search,
    )
    return streaks.groupBy(
        *SEARCH_VARIANT_KEYS, "spell_no", F.col("dealer").alias("leader")
    ).agg(
        F.min("captured_at").alias("started_at"),
        F.max("captured_at").alias("ended_at"),
        F.count("*").alias("scrapes"),
        F.min("price").alias("lowest_price"),
    )


def price_followers(feed: OfferFeed) -> DataFrame:
    """Find pairs of dealers where one cuts the price of a variant within 72 hours after the other.

    Each cut is joined only to cuts in the same or the next 72-hour bucket. Only a follower's first
    subsequent cut counts as a response, so each response is counted once.
    """
    is_cut = (F.col("change") < 0) & has_complete_variant() & has_named_dealer()
    cuts = materialize(
        price_changes(feed)
        .filter(is_cut)
        .select(*SEARCH_VARIANT_KEYS, *SCRAPE_ORDER, "dealer")
        .distinct()
    )
    period = period_number("captured_at", FOLLOW_WINDOW_HOURS)
    follower_cuts = with_window_columns(
        cuts,
        [*SEARCH_VARIANT_KEYS, "dealer"],
        SCRAPE_ORDER,
        split=feed.hot_search,
        before=previous("captured_at"),
    ).select(
        *SEARCH_VARIANT_KEYS,
        period.alias("period"),
        F.col("dealer").alias("follower"),
        F.col("captured_at").alias("answered_at"),
        F.col("before.captured_at").alias("quiet_since"),
    )
    leader_cuts = cuts.withColumnRenamed("dealer", "leader")
    bucketed_leader_cuts = leader_cuts.withColumn(
        "period", F.explode(F.array(period, period + 1))
    )
    delay_hours = micros_between("captured_at", "answered_at") / MICROS_PER_HOUR
    response_stats = (
        fan_out(bucketed_leader_cuts, follower_cuts, [*SEARCH_VARIANT_KEYS, "period"])
        .filter("leader <> follower AND coalesce(quiet_since <= captured_at, true)")
        .filter((delay_hours > 0) & (delay_hours <= FOLLOW_WINDOW_HOURS))
        .groupBy("leader", "follower")
        .agg(
            F.count("*").alias("followed"), F.avg(delay_hours).alias("mean_delay_hours")
        )
    )
    pairs = null_safe_join(
        response_stats,
        leader_cuts.groupBy("leader").agg(F.count("*").alias("leader_cuts")),
        ["leader"],
    )
    return pairs.select(
        "leader", "follower", "followed", "leader_cuts", "mean_delay_hours"
    )


@per_scrape
def _build_pagerank_edges(feed: OfferFeed) -> DataFrame:
    """Return one row per scrape, variant and dealer (``node``); ``target`` is the price leader if strictly cheaper."""
    cheapest = F.min(F.struct("price", "dealer"))
    levels = with_aggregates(
        feed.dealer_levels(), SCRAPE_VARIANT, split=feed.hot_scrape, leader=cheapest
    )
    target = F.when(F.col("price") > F.col("leader.price"), F.col("leader.dealer"))
    return levels.select(F.col("dealer").alias("node"), target.alias("target"))


def dealer_pagerank(feed: OfferFeed) -> DataFrame:
    """Compute vote-weighted dealer PageRank: per scrape and variant, every higher-priced dealer votes for the cheapest."""
    votes = materialize(
        _build_pagerank_edges(feed)
        .groupBy("node", "target")
        .agg(F.count("target").alias("votes"))
    )
    edge_votes = votes.filter(F.col("target").isNotNull())
    dealers = materialize(
        votes.selectExpr("node", "0L AS received", "votes AS given")
        .union(edge_votes.selectExpr("target", "votes", "0L"))
        .groupBy("node")
        .agg(
            F.sum("received").alias("votes_received"),
            F.sum("given").alias("votes_given"),
        )
    )
    edges = materialize(
        null_safe_join(edge_votes, dealers, ["node"]).selectExpr(
            "node", "target", "votes / votes_given AS share"
        )
    )
    ranked = page_rank(
        dealers, edges, iterations=PAGERANK_ITERATIONS, damping=PAGERANK_DAMPING
    )
    return ranked.withColumnRenamed("node", "dealer")
