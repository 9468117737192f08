"""Backfill comparisons for all historical scrapes, partitioned for writing by capture date without another shuffle.

Every task gets its own copy of its scrape's best offers. The offers are repartitioned by date before this fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.operators.comparison import compare_to_client
from lotwatch.operators.feed import OfferFeed, per_scrape
from lotwatch.operators.groups import with_window_columns, running_sum
from lotwatch.operators.joins import (
    PARTNERS_PER_SALT,
    ROWS_PER_TASK,
    estimate_num_partitions,
)
from lotwatch.operators.ranking import best_offers
from lotwatch.sources.storage import materialize_table

# The salt (``lane``) splits a scrape's tasks into buckets small enough to fan out within one partition.
SALTED_KEY = ["capture_date", "scrape_id", "lane"]


def salt_tasks(assigned_tasks: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the tasks whose scrape has offers, adding ``capture_date``, the ``offers`` count and a salt (``lane``)."""
    offer_counts = offers.groupBy("scrape_id").agg(F.count("*").alias("offers"))
    task_index = F.rank().over(Window.partitionBy("scrape_id").orderBy("task_id")) - 1
    tasks_per_salt = F.least(
        F.ceil(ROWS_PER_TASK / F.col("offers")), F.lit(PARTNERS_PER_SALT)
    )
    key_cols = {
        "capture_date": utc_date("captured_at"),
        "lane": F.floor(task_index / tasks_per_salt),
    }
    return materialize_table(
        assigned_tasks.join(offer_counts.hint("merge"), "scrape_id").withColumns(
            key_cols
        )
    )


def _assign_partitions(tasks: DataFrame) -> tuple[DataFrame, int]:
    """Return each salted key's ``partition`` and the partition count. Filled evenly in date order, each spans few dates."""
    n_rows = tasks.agg(F.sum("offers")).first()[0] or 1
    n_partitions = (
        estimate_num_partitions(tasks, n_rows)
        or tasks.sparkSession.sparkContext.defaultParallelism
    )
    bucket_sizes = tasks.groupBy(*SALTED_KEY).agg(
        F.sum("offers").alias("rows"), F.lit(0).alias("history")
    )
    cumulative_sizes = with_window_columns(
        bucket_sizes, ["history"], SALTED_KEY, split=True, reached=running_sum("rows")
    )
    partition = ((F.col("reached") - F.col("rows")) / n_rows * n_partitions).cast("int")
    return (
        materialize_table(
            cumulative_sizes.select(*SALTED_KEY, partition.alias("partition"))
        ),
        n_partitions,
    )


@per_scrape
def compare_by_date(feed: OfferFeed, tasks: DataFrame) -> DataFrame:
    """Build comparison rows for tasks from ``salt_tasks``, clustering each ``capture_date`` into few partitions.

    A hot scrape doesn't fit in one partition, so it is compared first and rebalanced by date afterwards.
    """
    offers = best_offers(feed)
    if feed.hot_scrape:
        comparison = compare_to_client(offers, tasks, split=True).hint(
            "rebalance", "capture_date"
        )
    else:
        partition_map, n_partitions = _assign_partitions(tasks)
        # The partition map and tasks grow with history, but are so small on disk that Spark would broadcast millions of rows.
        partition_map = partition_map.hint("merge")
        offers = (
            offers.join(partition_map, "scrape_id")
            .repartitionById(n_partitions, "partition")
            .hint("merge")
        )
        tasks = materialize_table(
            tasks.join(partition_map, SALTED_KEY)
        ).repartitionById(n_partitions, "partition")
        comparison = compare_to_client(
            offers, tasks, split=False, within=["capture_date", "partition", "lane"]
        )
    return comparison.drop("partition", "lane", "offers")
