"""Client analytics for the scheduled comparison job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwatch.analytics import changes, clients, names, networks, repricing
from lotwatch.functions.dates import utc_date
from lotwatch.functions.offers import is_client
from lotwatch.operators import quality
from lotwatch.operators.backfill import compare_by_date, salt_tasks
from lotwatch.operators.comparison import COMPARISON_SCHEMA
from lotwatch.operators.ranking import best_offers
from lotwatch.operators.tasks import get_active_tasks, with_every_scrape
from lotwatch.plans.inputs import (
    RUN_DATE,
    load_assigned_tasks,
    load_offer_feed,
    load_scheduled_tasks_and_offers,
)
from lotwatch.plans.market import dealer_networks
from lotwatch.sources.dated import DatePartitionedTable
from lotwatch.sources.journal import publish
from lotwatch.sources.storage import materialize_table, resolve_output_folder
from lotwatch.sources.tables import Tables
from lotwatch.vocabulary import SCHEDULED_JOB

HISTORY_SCHEMA = f"{COMPARISON_SCHEMA}, is_client boolean, scrape_id bigint, captured_at timestamp, capture_date date"


def client_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the variants per task where the client competes, leads on price or is undercut."""
    tasks, feed = load_scheduled_tasks_and_offers(spark, data_dir)
    return clients.client_scorecard(best_offers(feed), tasks, split=feed.hot_scrape)


def repricing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest competitor prices for each client ad and the price cut needed to match the lowest."""
    tasks, feed = load_scheduled_tasks_and_offers(spark, data_dir)
    return repricing.repricing_targets(feed.sightings(), tasks, split=feed.hot_scrape)


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants that competitors have in stock but the client doesn't offer."""
    tasks, feed = load_scheduled_tasks_and_offers(spark, data_dir)
    return clients.assortment_gaps(feed.sightings(), tasks)


def top_rivals(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the competitors that undercut each client most often across the full history."""
    tasks = get_active_tasks(Tables(spark, data_dir)["compare_tasks"], SCHEDULED_JOB)
    return clients.top_rivals(load_offer_feed(spark, data_dir), tasks, count)


def client_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose client name matches no dealer in their scrape, and suggest the most likely match."""
    return names.name_mismatches(
        Tables(spark, data_dir)["offers_raw"], load_assigned_tasks(spark, data_dir)
    )


def independent_rival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap per variant between the client and the cheapest dealer outside its dealer network."""
    tasks, feed = load_scheduled_tasks_and_offers(spark, data_dir)
    network_members = dealer_networks(spark, data_dir)
    return networks.independent_rival_gaps(
        feed.dealer_levels(), network_members, tasks, split=feed.hot_scrape
    )


def report_freshness(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag scheduled reports whose scrape is stale or much smaller than usual."""
    tasks = get_active_tasks(Tables(spark, data_dir)["compare_tasks"], SCHEDULED_JOB)
    return quality.check_report_freshness(
        load_offer_feed(spark, data_dir), tasks, run_date
    )


def comparison_change_digest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each task's changes since its previous scrape, including undercuts that started or ended."""
    tasks = get_active_tasks(Tables(spark, data_dir)["compare_tasks"], SCHEDULED_JOB)
    digest = changes.change_digest(load_offer_feed(spark, data_dir), tasks)
    return publish(
        digest.sortWithinPartitions("task_id"),
        f"{resolve_output_folder(spark, output)}/changes",
    )


def comparison_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill comparisons for every scrape in a capture date range and return each client's price position history.

    Only partitions within the range are overwritten. The returned history covers all stored dates.
    """
    feed = load_offer_feed(spark, data_dir)
    tasks = get_active_tasks(Tables(spark, data_dir)["compare_tasks"], SCHEDULED_JOB)
    scrapes = feed.scrapes.filter(
        utc_date("captured_at").between(first_day.isoformat(), last_day.isoformat())
    )
    task_scrapes = materialize_table(
        with_every_scrape(tasks, scrapes).select(
            "task_id", "scrape_id", "captured_at", "dealer_name", "region"
        )
    )
    filtered_feed = feed.only(task_scrapes)
    comparisons = compare_by_date(
        filtered_feed, salt_tasks(task_scrapes, feed.offers)
    ).withColumn("is_client", is_client())

    history = DatePartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/comparisons",
        HISTORY_SCHEMA,
        "capture_date",
    )
    history.replace(comparisons, first_day, last_day, laid_out=True)
    return clients.price_position_history(
        history.read(), hot_scrape=feed.hot_scrape, hot_search=feed.hot_search
    )
