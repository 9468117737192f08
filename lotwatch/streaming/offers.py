"""Streaming jobs that ingest offers exactly once and monitor offer volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.text import or_default
from lotwatch.operators.feed import OfferFeed, clean_offers
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.journal import DateSpan, Journal, publish
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.snapshots import PARTITION_COLUMNS
from lotwatch.sources.storage import materialize
from lotwatch.sources.tables import Tables
from lotwatch.streaming.job import ScrapeStreamJob

OFFER_KEY = ("scrape_id", "arrival_seq")
STORED_OFFER_SCHEMA = """
    scrape_id bigint, arrival_seq int, snapshot_date date, region string, mark_model string,
    complectation string, modification string, year int, dealer string, price_with_discount bigint,
    price_no_discount bigint, with_nds string, link string, condition string, in_stock string, services string,
    tags string, photos int, region_folder string"""

COUNT_COLUMNS = ("offers", "failed", "unpriced")
COUNT_SCHEMA = (
    "source string, region string, offers bigint, failed bigint, unpriced bigint"
)
BITMAP_SCHEMA = (
    f"scrape_id bigint, word int, captured_at timestamp, day date, {COUNT_SCHEMA}"
)
WINDOW_SCHEMA = f"window_start timestamp, day date, {COUNT_SCHEMA}"


class OfferArchive(ScrapeStreamJob):
    """Archive raw offers unchanged, partitioned by scrape capture date so that jobs can read individual dates."""

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        schema = f"{SCHEMAS['offers_raw']}, capture_date date"
        self.store = Journal(
            tables.spark, f"{output}/offers", schema, ["capture_date"], OFFER_KEY
        )

    def arrivals(self) -> DataFrame:
        return self.tables.stream("offers_raw")

    def apply(self, batch: DataFrame, label: str) -> None:
        capture_dates = self.tables["scrapes"].select(
            "scrape_id", utc_date("captured_at").alias("capture_date")
        )
        self.store.append(null_safe_join(batch, capture_dates, ["scrape_id"]), label)

    def result(self) -> DataFrame:
        return self.store.read()


class OfferIngest(ScrapeStreamJob):
    """Clean offers and store them partitioned by date and region.

    Offers whose scrape header has not arrived are published separately. Each batch is deduplicated against the
    stored date partitions it affects, which avoids unbounded streaming state.
    """

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.store = self.journal("offers", STORED_OFFER_SCHEMA, PARTITION_COLUMNS)

    def catch_up(self) -> DataFrame:
        stored_offers = super().catch_up()
        publish(self.waiting.read().distinct(), f"{self.output}/headerless")
        return stored_offers

    def arrivals(self) -> DataFrame:
        return self.tables.stream("offers_raw")

    def apply(self, batch: DataFrame, label: str) -> None:
        feed = OfferFeed(batch, self.tables["scrapes"])
        offers = materialize(clean_offers(feed.with_headers(feed.distinct())))
        self.store.append_new(offers, OFFER_KEY, label, prune_by="snapshot_date")

    def result(self) -> DataFrame:
        return self.store.read().drop("region_folder")


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    group_columns = ["scrape_id", "word", "captured_at", "day", "source", "region"]
    return words.groupBy(*group_columns).agg(
        *[F.bit_or(name).alias(name) for name in COUNT_COLUMNS]
    )


class OfferVolume(ScrapeStreamJob):
    """Count distinct offers, parse failures and missing prices in 24-hour windows that slide every 6 hours.

    State is one bitmap per metric, indexed by ``arrival_seq`` and stored in 64-bit words. A redelivered offer
    sets the same bit, so updates are idempotent, and a large scrape is distributed across many words.
    """

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.words = self.keyed_table(
            "words", BITMAP_SCHEMA, "scrape_id", "word", date_column="day"
        )
        self.windows = self.keyed_table(
            "windows",
            WINDOW_SCHEMA,
            "window_start",
            "source",
            "region",
            date_column="day",
        )

    def arrivals(self) -> DataFrame:
        def set_bit_if(condition: Column) -> Column:
            return F.when(
                condition, F.expr("shiftleft(1L, arrival_seq & 63)")
            ).otherwise(0)

        return self.tables.stream("offers_raw").select(
            "scrape_id",
            F.shiftright("arrival_seq", 6).alias("word"),
            set_bit_if(F.lit(True)).alias("offers"),
            set_bit_if(F.col("link").isNull()).alias("failed"),
            set_bit_if(~or_default("price_with_discount", "").rlike("[0-9]")).alias(
                "unpriced"
            ),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        headers = self.tables["scrapes"].withColumn("day", utc_date("captured_at"))
        bitmaps = batch.groupBy("scrape_id", "word").agg(
            *[F.bit_or(name).alias(name) for name in COUNT_COLUMNS]
        )
        updated_bitmaps = self.words.upsert(
            null_safe_join(bitmaps, headers, ["scrape_id"]), label, _merge_bitmaps
        )
        # A window containing an updated offer starts at most one day before it and ends at most one day after.
        date_span = DateSpan.of(updated_bitmaps, "day")
        window_counts = (
            self.words.read(where=date_span.covers(days_before=1, days_after=1))
            .groupBy(F.window("captured_at", "24 hours", "6 hours"), "source", "region")
            .agg(*[F.sum(F.bit_count(name)).alias(name) for name in COUNT_COLUMNS])
            .withColumns(
                {"window_start": F.col("window.start"), "day": utc_date("window.start")}
            )
        )
        self.windows.upsert(
            window_counts.filter(date_span.covers(days_before=1)), label
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")
