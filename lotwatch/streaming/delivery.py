"""Release a recipient list's daily bundle as soon as scrapes for all its tasks have arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.operators.tasks import SEARCH_KEY, get_active_tasks
from lotwatch.sources.journal import DateSpan
from lotwatch.sources.storage import materialize
from lotwatch.sources.tables import Tables
from lotwatch.streaming.job import StreamJob
from lotwatch.vocabulary import SCHEDULED_JOB

BUNDLE_KEY = ("emails", "day")
SERVED_SCHEMA = "task_id bigint, day date, emails string, served_at timestamp"
BUNDLE_SCHEMA = (
    "emails string, day date, expected bigint, served bigint, ready_at timestamp"
)


def _get_earliest_served(served: DataFrame) -> DataFrame:
    return first_per_group(served, ["task_id", "day"], ["served_at", "emails"])


class DeliveryReady(StreamJob):
    """Counts served tasks per recipient list and capture date, and enqueues each complete bundle exactly once."""

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.served = self.keyed_table(
            "served", SERVED_SCHEMA, "task_id", "day", date_column="day"
        )
        self.bundles = self.keyed_table(
            "bundles", BUNDLE_SCHEMA, *BUNDLE_KEY, date_column="day"
        )
        self.outbox = self.journal(
            "outbox", "emails string, day date, ready_at timestamp"
        )

    def arrivals(self) -> DataFrame:
        return self.tables.stream("scrapes").filter(F.col("job") == SCHEDULED_JOB)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        tasks_df = get_active_tasks(self.tables["compare_tasks"], SCHEDULED_JOB).filter(
            F.col("emails").isNotNull()
        )
        daily_groups = batch_df.groupBy(
            *SEARCH_KEY, utc_date("captured_at").alias("day")
        )
        first_received_df = daily_groups.agg(F.min("received_at").alias("served_at"))
        changed_df = self.served.upsert(
            fan_out(first_received_df, tasks_df, SEARCH_KEY),
            label,
            _get_earliest_served,
        )
        served_counts_df = (
            self.served.read(where=DateSpan.of(changed_df, "day").covers())
            .groupBy(*BUNDLE_KEY)
            .agg(
                F.count("*").alias("served"), F.max("served_at").alias("last_served_at")
            )
        )
        expected_counts_df = tasks_df.groupBy("emails").agg(
            F.count("*").alias("expected")
        )
        ready_at = F.when(F.col("served") == F.col("expected"), F.col("last_served_at"))
        bundles_df = materialize(
            null_safe_join(served_counts_df, expected_counts_df, ["emails"]).withColumn(
                "ready_at", ready_at
            )
        )
        self.bundles.upsert(bundles_df, label)
        self.outbox.append_new(
            bundles_df.filter(F.col("ready_at").isNotNull()),
            BUNDLE_KEY,
            label,
            prune_by="day",
        )

    def result(self) -> DataFrame:
        return self.bundles.read()
