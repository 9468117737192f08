"""Upsert streaming lookup results into the contact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.enrichment import (
    get_latest_contacts,
    lookup_failure_reason,
    filter_successful_lookups,
)
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import Tables
from lotwatch.streaming.job import StreamJob

RESULT_TYPE = "struct<fetched_at timestamp, fetch_id bigint, contact string>"
CONTACT_SCHEMA = f"link string, collected string, newest {RESULT_TYPE}"


def _merge_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("link").agg(
        F.max("collected").alias("collected"), F.max("newest").alias("newest")
    )


class LookupUpsert(StreamJob):
    """Seeds the table with collected contacts, upserts each link's latest successful lookup and quarantines failures."""

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.contacts = self.merged_table(
            "contacts", CONTACT_SCHEMA, "link", merge=_merge_contacts
        )
        self.unusable = self.journal(
            "unusable", f"{SCHEMAS['lookup_fetches']}, failure string"
        )

    def catch_up(self) -> DataFrame:
        seed_df = get_latest_contacts(self.tables["collected"]).withColumnRenamed(
            "contact", "collected"
        )
        self.contacts.add(
            seed_df.withColumn("newest", F.lit(None).cast(RESULT_TYPE)), "start"
        )
        return super().catch_up()

    def arrivals(self) -> DataFrame:
        return self.tables.stream("lookup_fetches")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        successful_df = filter_successful_lookups(batch_df).selectExpr(
            "link",
            "CAST(NULL AS string) AS collected",
            "struct(fetched_at, fetch_id, contact) AS newest",
        )
        self.contacts.add(_merge_contacts(successful_df), label)
        failed_df = batch_df.withColumn("failure", lookup_failure_reason()).filter(
            "failure IS NOT NULL"
        )
        self.unusable.append_new(
            failed_df.distinct(), ["fetch_id"], label, prune_by="fetch_id"
        )

    def result(self) -> DataFrame:
        action = (
            F.when(F.col("collected").isNull(), "inserted")
            .when(F.col("newest.contact") != F.col("collected"), "updated")
            .otherwise("unchanged")
        )
        return self.contacts.read().select(
            "link",
            F.coalesce("newest.contact", "collected").alias("contact"),
            F.col("newest.fetched_at").alias("updated_at"),
            action.alias("action"),
        )
