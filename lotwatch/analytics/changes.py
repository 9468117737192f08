"""Change detection for a client's price comparison across its two latest scrapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import has_complete_variant, has_named_dealer
from lotwatch.functions.text import or_default
from lotwatch.operators.comparison import compare_to_client
from lotwatch.operators.feed import SCRAPE_ORDER, OfferFeed
from lotwatch.operators.groups import top_per_group
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.operators.ranking import best_offers
from lotwatch.operators.tasks import SEARCH_KEY
from lotwatch.sources.storage import materialize_table
from lotwatch.vocabulary import VARIANT


def _tasks_with_last_two_scrapes(feed: OfferFeed, tasks: DataFrame) -> DataFrame:
    """Join each task to its search's two latest non-empty scrapes (``recency`` 1 and 2). Drop tasks with fewer."""
    non_empty_scrapes = feed.scrapes.join(
        feed.offers.select("scrape_id").distinct(), "scrape_id", "left_semi"
    )
    latest_scrapes = top_per_group(
        non_empty_scrapes,
        SEARCH_KEY,
        [F.desc(column) for column in SCRAPE_ORDER],
        2,
        "recency",
    )
    paired_scrapes = null_safe_join(
        latest_scrapes,
        latest_scrapes.filter("recency = 2").select(*SEARCH_KEY),
        SEARCH_KEY,
        "left_semi",
    )
    task_scrapes = fan_out(
        paired_scrapes.select(*SEARCH_KEY, "scrape_id", "recency"), tasks, SEARCH_KEY
    )
    return task_scrapes.select(
        "task_id", "scrape_id", "recency", "dealer_name", "region"
    )


def change_digest(feed: OfferFeed, tasks: DataFrame) -> DataFrame:
    """Report added, removed and repriced offers and changes in the gap to the client, per task, variant and dealer."""
    task_scrapes = materialize_table(_tasks_with_last_two_scrapes(feed, tasks))
    filtered_feed = feed.only(task_scrapes)
    comparisons = compare_to_client(
        best_offers(filtered_feed), task_scrapes, split=filtered_feed.hot_scrape
    )
    offer_sort_key = F.struct(
        F.isnull("price_with_discount"),
        F.col("price_with_discount").alias("price"),
        "position_total",
        F.col("price_with_discount_difference").alias("gap"),
        "link",
    )
    snapshot_aggs = [
        F.min(F.when(F.col("recency") == recency, offer_sort_key)).alias(name)
        for recency, name in ((1, "new"), (2, "old"))
    ]
    grouped_offers = comparisons.filter(
        has_complete_variant() & has_named_dealer()
    ).groupBy("task_id", *VARIANT, "dealer")
    change_type = (
        F.when(F.isnull("old"), "entered")
        .when(F.isnull("new"), "left")
        .when(F.expr("NOT old.price <=> new.price"), "repriced")
        .when(F.expr("NOT old.gap <=> new.gap"), "gap_moved")
    )
    was_cheaper, is_cheaper = (
        or_default(F.col(f"{snapshot}.gap") < 0, False) for snapshot in ("old", "new")
    )
    undercut_change = F.when(is_cheaper & ~was_cheaper, "began").when(
        was_cheaper & ~is_cheaper, "ended"
    )
    metric_cols = [
        F.col(f"{snapshot}.{name}").alias(f"{snapshot}_{name}")
        for name in ("price", "gap")
        for snapshot in ("old", "new")
    ]
    link = F.coalesce("new", "old")["link"].alias("link")
    output_cols = [
        "task_id",
        *VARIANT,
        "dealer",
        change_type.alias("change"),
        *metric_cols,
        undercut_change.alias("undercut"),
        link,
    ]
    return (
        grouped_offers.agg(*snapshot_aggs)
        .select(output_cols)
        .filter("change IS NOT NULL")
    )
