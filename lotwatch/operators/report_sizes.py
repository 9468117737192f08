"""Detect scrapes whose reports are too large to build in the partition that holds their offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    MIN_GROUP_LIMIT,
    GroupSizes,
)
from lotwatch.operators.joins import PARTNERS_PER_SALT

# Hot scrapes are identified by hash bucket, which bounds the predicate's size however many there are.
NUM_BUCKETS = 4_096


def measure_reports(offers: DataFrame, assigned_tasks: DataFrame) -> GroupSizes:
    """Count the listing rows across all tasks and flag scrapes with too many rows or tasks as hot.

    A scrape is also hot if one of its tasks has a duplicate ID, because that report may need rows from another scrape.
    """
    limit = int(
        offers.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MIN_GROUP_LIMIT))
    )
    task_stats = (
        assigned_tasks.withColumn(
            "repeats", F.count("*").over(Window.partitionBy("task_id")) > 1
        )
        .groupBy("scrape_id")
        .agg(F.count("*").alias("tasks"), F.bool_or("repeats").alias("repeats"))
    )
    scrape_stats = (
        offers.groupBy("scrape_id")
        .agg(F.count("*").alias("offers"))
        .join(task_stats, "scrape_id")
    )
    row_count = F.col("offers") * F.col("tasks")
    bucket = F.pmod(F.xxhash64("scrape_id"), F.lit(NUM_BUCKETS))
    is_hot = (
        (row_count > limit) | (F.col("tasks") > PARTNERS_PER_SALT) | F.col("repeats")
    )
    totals = scrape_stats.agg(
        F.sum(row_count),
        F.sum(F.when(is_hot, row_count)),
        F.collect_set(F.when(is_hot, bucket)),
    )
    n_rows, n_hot_rows, hot_buckets = totals.first()
    return GroupSizes(
        n_rows or 0, n_hot_rows or 0, bucket.isin(hot_buckets) if hot_buckets else None
    )
