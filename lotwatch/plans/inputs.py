"""Input loaders and default parameters shared across jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators.feed import DatePartitionedOfferFeed, OfferFeed
from lotwatch.operators.tasks import get_active_tasks, with_latest_scrape
from lotwatch.sources.snapshots import OfferFilter
from lotwatch.sources.storage import materialize_table
from lotwatch.sources.tables import Tables
from lotwatch.streaming.offers import OfferArchive
from lotwatch.vocabulary import SCHEDULED_JOB

# Default date used in report names. The CLI defaults to the current date instead.
RUN_DATE = date(2024, 2, 5)

# Initial loads run in two batches, split at this arrival date.
INITIAL_LOAD_CUTOFF = date(2024, 1, 22)

# Snapshots before this date are downsampled to one scrape per search and week.
DOWNSAMPLE_CUTOFF = date(2024, 1, 22)

# Models are trained on data available before this date and score later data.
TRAIN_CUTOFF = date(2024, 1, 29)

# Default filter for snapshot store queries.
DEFAULT_OFFER_FILTER = OfferFilter(
    date(2024, 1, 23),
    date(2024, 1, 23),
    region="Мирогдан",
    mark="Velmora",
    model="Taro",
)

# Contact lookups skip ads from dealers whose name contains this substring.
EXCLUDED_DEALER = "меридол"

# Default sender and maximum total attachment size per message for report emails.
SENDER = "reports@lotwatch.example"
MAX_MESSAGE_BYTES = 20_000


def load_offer_feed(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> OfferFeed:
    """Load all offers and scrape headers. If ``archive`` is set, ingest new files there and read from it instead."""
    tables = Tables(spark, data_dir)
    if archive:
        return DatePartitionedOfferFeed(
            OfferArchive(tables, archive).catch_up(), tables["scrapes"]
        )
    return OfferFeed(tables["offers_raw"], tables["scrapes"])


def load_assigned_tasks(
    spark: SparkSession,
    data_dir: str,
    job: str = SCHEDULED_JOB,
    task_sheet: str | None = None,
) -> DataFrame:
    """Load a job's active comparison tasks, each joined to its latest scrape."""
    tables = Tables(spark, data_dir, task_sheet)
    tasks = with_latest_scrape(get_active_tasks(tables.tasks(job)), tables["scrapes"])
    return materialize_table(
        tasks.select(
            "task_id", "scrape_id", "client", "dealer_name", "site", "region", "emails"
        )
    )


def load_scheduled_tasks_and_offers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, OfferFeed]:
    """Load the scheduled tasks and the offers from their latest scrapes."""
    tasks = load_assigned_tasks(spark, data_dir)
    return tasks, load_offer_feed(spark, data_dir).only(tasks)
