"""Reconcile scrape headers and offers, which arrive separately and in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import (
    ROWS_PER_TASK,
    repartition_by_key,
    semi_join_partitioned,
    null_safe_join,
    prefilter_by_keys,
)
from lotwatch.sources.journal import Journal
from lotwatch.sources.schemas import SCHEMAS, column_names
from lotwatch.sources.storage import materialize_table
from lotwatch.sources.tables import Tables
from lotwatch.streaming.job import StreamJob
from lotwatch.streaming.offers import OFFER_KEY
from lotwatch.vocabulary import SCHEDULED_JOB

HEADER_COLUMNS = ("job", "source", "url", "captured_at")
DELIVERY_COUNT_SCHEMA = "scrape_id bigint, job string, source string, url string, captured_at timestamp, delivered bigint"
LEDGER_SCHEMA = """
    scrape_id bigint, source string, url string, captured_at timestamp, offers bigint, resent bigint,
    released bigint, status string"""


def _merge_delivery_counts(tallies: DataFrame) -> DataFrame:
    header_aggs = [F.max(name).alias(name) for name in HEADER_COLUMNS]
    return tallies.groupBy("scrape_id").agg(
        *header_aggs, F.sum("delivered").alias("delivered")
    )


def _deduplicate_offers(offers_df: DataFrame, tallies: DataFrame) -> DataFrame:
    """Deduplicate offers for the scrapes in ``tallies``, using their delivery counts to partition the sort."""
    num_offers, max_offers_per_scrape = (
        count or 0
        for count in tallies.agg(F.sum("delivered"), F.max("delivered")).first()
    )
    if max_offers_per_scrape > ROWS_PER_TASK:
        matched_df = null_safe_join(
            offers_df,
            tallies.select("scrape_id").hint("shuffle_hash"),
            ["scrape_id"],
            "left_semi",
        )
        partitioned_df = repartition_by_key(
            matched_df.withColumn("_key", F.struct(*OFFER_KEY)), "_key", num_offers
        )
    else:
        # Wrap the join key in a struct to make the join null-safe.
        keyed_dfs = [
            df.withColumn("_key", F.struct("scrape_id")) for df in (offers_df, tallies)
        ]
        partitioned_df = semi_join_partitioned(*keyed_dfs, "_key", num_offers)
    return first_per_group(partitioned_df, [*OFFER_KEY, "_key"], ["arrival_seq"]).drop(
        "_key"
    )


def _append_new_offers(
    table: Journal, offers_df: DataFrame, tallies: DataFrame, label: str
) -> None:
    deduplicated_df = _deduplicate_offers(
        prefilter_by_keys(offers_df, tallies, ["scrape_id"]), tallies
    )
    table.append_new(deduplicated_df, OFFER_KEY, label, prune_by="scrape_id")


class ScrapeLedger(StreamJob):
    """Buffers offers until their header arrives, releases each exactly once, and tracks counts and status per scrape.

    Each batch recomputes only the scrapes for which it contains offers or a header.
    """

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.tallies = self.merged_table(
            "tallies", DELIVERY_COUNT_SCHEMA, "scrape_id", merge=_merge_delivery_counts
        )
        self.held = self.journal("held", SCHEMAS["offers_raw"])
        self.released = self.journal("released", SCHEMAS["offers_raw"])
        self.ledger = self.merged_table("ledger", LEDGER_SCHEMA, "scrape_id")

    def arrivals(self) -> DataFrame:
        headers_df = self.tables.stream("scrapes").select(
            "scrape_id", *HEADER_COLUMNS, F.lit(0).alias("delivered")
        )
        offers_df = self.tables.stream("offers_raw").withColumn("delivered", F.lit(1))
        return offers_df.unionByName(headers_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_counts = self.tallies.add(_merge_delivery_counts(batch_df), label)
        affected_scrapes_df = materialize_table(self.tallies.read(keys_of=batch_counts))
        has_header = F.col("captured_at").isNotNull()
        incoming_offers_df = batch_df.filter("delivered = 1").select(
            *column_names(SCHEMAS["offers_raw"])
        )
        _append_new_offers(
            self.held,
            incoming_offers_df,
            affected_scrapes_df.filter(~has_header),
            label,
        )
        buffered_df = prefilter_by_keys(
            self.held.read(), affected_scrapes_df, ["scrape_id"]
        )
        _append_new_offers(
            self.released,
            incoming_offers_df.union(buffered_df),
            affected_scrapes_df.filter(has_header),
            label,
        )

        def count_by_scrape(offers_df: DataFrame, count_column: str) -> DataFrame:
            return offers_df.groupBy("scrape_id").agg(F.count("*").alias(count_column))

        released_counts_df = count_by_scrape(
            prefilter_by_keys(self.released.read(), affected_scrapes_df, ["scrape_id"]),
            "released",
        )
        scrape_counts_df = affected_scrapes_df.join(
            count_by_scrape(buffered_df, "held"), "scrape_id", "left"
        ).join(released_counts_df, "scrape_id", "left")
        offer_count = F.greatest("held", "released")
        status = (
            F.when(~has_header, "no_header")
            .when(offer_count == 0, "no_offers")
            .otherwise("matched")
        )
        entries_df = scrape_counts_df.fillna(0, ["held", "released"]).withColumns(
            {
                "offers": offer_count,
                "resent": F.col("delivered") - offer_count,
                "status": status,
            }
        )
        self.ledger.add(
            entries_df.filter((F.col("offers") > 0) | (F.col("job") == SCHEDULED_JOB)),
            label,
        )

    def result(self) -> DataFrame:
        return self.ledger.read()
