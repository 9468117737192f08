"""Plan snapshot store maintenance: which scrapes to delete and which partitions to rewrite."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_monday
from lotwatch.functions.text import or_default
from lotwatch.operators.feed import SCRAPE_ORDER
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.snapshots import PARTITION_COLUMNS

# Compact a partition when its average number of offers per file is below this threshold.
MIN_OFFERS_PER_FILE = 50_000


def plan_maintenance(
    inventory: DataFrame, scrapes: DataFrame, cutoff: date
) -> DataFrame:
    """Return all scrapes in partitions that need downsampling or compaction, with an ``is_removed`` flag.

    Before the cutoff, only the latest stored scrape per search and week is retained. Scrapes with no header are kept.
    """
    stored = inventory.select(
        *PARTITION_COLUMNS, *SCRAPE_ORDER, utc_monday("captured_at").alias("week")
    ).distinct()
    with_urls = stored.join(scrapes.select("scrape_id", "url"), "scrape_id", "left")
    weekly_latest = (
        with_urls.filter("url IS NOT NULL")
        .groupBy("url", "week")
        .agg(F.max(F.struct(*SCRAPE_ORDER)).alias("last"))
    )
    is_expired = (F.col("snapshot_date") < cutoff) & (
        F.col("scrape_id") != F.col("last.scrape_id")
    )
    flagged = null_safe_join(
        with_urls, weekly_latest, ["url", "week"], "left"
    ).withColumn("is_removed", or_default(is_expired, False))

    file_count = F.countDistinct("file")
    has_small_files = (file_count > 1) & (
        F.sum("offers") < file_count * MIN_OFFERS_PER_FILE
    )
    to_compact = (
        inventory.groupBy(*PARTITION_COLUMNS)
        .agg(has_small_files.alias("scattered"))
        .filter("scattered")
    )
    to_rewrite = (
        flagged.filter("is_removed")
        .select(*PARTITION_COLUMNS)
        .union(to_compact.drop("scattered"))
        .distinct()
    )
    return null_safe_join(flagged, to_rewrite, PARTITION_COLUMNS).select(
        "scrape_id", "is_removed", *PARTITION_COLUMNS
    )
