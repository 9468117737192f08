"""Streaming jobs over fetched pages: latest category totals and ads that were not fetched in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.extraction.links import HREFS, ad_links, opens_ads
from lotwatch.extraction.markup import extract
from lotwatch.extraction.pages import with_search_metadata
from lotwatch.extraction.rubrics import COUNTER, stated_total
from lotwatch.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date
from lotwatch.operators.groups import (
    has_hot_group,
    with_window_columns,
    running_min,
    running_sum,
)
from lotwatch.operators.joins import null_safe_join, prefilter_by_keys
from lotwatch.sources.journal import DateSpan
from lotwatch.sources.storage import materialize
from lotwatch.sources.tables import Tables
from lotwatch.streaming.job import ScrapeStreamJob
from lotwatch.vocabulary import CATEGORY_JOB

TOTALS_SCHEMA = """
    url string, newest struct<fetched_at timestamp, page_id bigint, total_count bigint>,
    peak_count bigint, readings bigint, failures bigint"""
EVENT_SCHEMA = "scrape_id bigint, link string, page_id bigint, fetched_at timestamp, is_ad_page boolean, day date"
MATCH_SCHEMA = "list_page_id bigint, link string, matches bigint, ad_page_id bigint, delay_seconds bigint"
AD_KEY = ("scrape_id", "link")


def _merge_totals(totals: DataFrame) -> DataFrame:
    max_exprs = [F.max(name).alias(name) for name in ("newest", "peak_count")]
    return totals.groupBy("url").agg(
        *max_exprs, *[F.sum(name).alias(name) for name in ("readings", "failures")]
    )


class CategoryTotals(ScrapeStreamJob):
    """Track the latest total, peak total, and parse success and failure counts for each category URL.

    Totals are merged in the stored table. A streaming aggregation would disable adaptive query execution, so
    all pages of a large scrape would be joined and parsed in a single task.
    """

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.totals = self.merged_table(
            "totals", TOTALS_SCHEMA, "url", merge=_merge_totals
        )

    def arrivals(self) -> DataFrame:
        return self.tables.stream("list_pages")

    def apply(self, batch: DataFrame, label: str) -> None:
        category_scrapes = self.tables["scrapes"].filter(F.col("job") == CATEGORY_JOB)
        candidate_pages = prefilter_by_keys(batch, category_scrapes, ["scrape_id"])
        pages = extract(
            null_safe_join(
                candidate_pages, category_scrapes, ["scrape_id"], "left_semi"
            ),
            counter=COUNTER,
        )
        has_total = F.col("total_count").isNotNull()
        page_totals = pages.withColumn(
            "total_count", stated_total(F.col("counter"))
        ).select(
            "url",
            F.when(has_total, F.struct("fetched_at", "page_id", "total_count")).alias(
                "newest"
            ),
            F.col("total_count").alias("peak_count"),
            has_total.cast("long").alias("readings"),
            (~has_total).cast("long").alias("failures"),
        )
        self.totals.add(_merge_totals(page_totals), label)

    def result(self) -> DataFrame:
        count_columns = ["peak_count", "readings", "failures"]
        return self.totals.read().select(
            "url", "newest.total_count", "newest.fetched_at", *count_columns
        )


def match_within_hour(events: DataFrame) -> DataFrame:
    """For each listed link, count its ad page fetches within the next hour and find the earliest one.

    Uses a sweep line to avoid a range join. Each listing emits the start and end of its one-hour interval, and
    a single pass over the ad's events in reverse time order counts the fetches between them.
    """
    event_micros = F.unix_micros("fetched_at")
    listings = events.filter(~F.col("is_ad_page"))
    # On timestamp ties, the interval end sorts first and the start last, so both bounds are inclusive.
    sweep_events = (
        listings.withColumns(
            {"moment": event_micros + MICROS_PER_HOUR, "mark": F.lit(-1)}
        )
        .union(
            events.filter("is_ad_page").withColumns(
                {"moment": event_micros, "mark": F.lit(0)}
            )
        )
        .union(listings.withColumns({"moment": event_micros, "mark": F.lit(1)}))
    )
    running_stats = with_window_columns(
        sweep_events,
        AD_KEY,
        [F.desc("moment"), "mark", "page_id"],
        split=has_hot_group(events, AD_KEY),
        passed=running_sum(F.col("is_ad_page").cast("long")),
        earliest=running_min(
            F.when(F.col("is_ad_page"), F.struct("moment", "page_id"))
        ),
    )
    interval_stats = (
        running_stats.filter(~F.col("is_ad_page"))
        .groupBy(*AD_KEY, "page_id", "day")
        .agg(
            F.sum(F.col("mark") * F.col("passed")).alias("matches"),
            F.min("earliest").alias("earliest"),
            F.min("moment").alias("listed_at"),
        )
    )
    return interval_stats.selectExpr(
        "page_id AS list_page_id",
        "link",
        "day",
        "matches",
        "IF(matches > 0, earliest.page_id, NULL) AS ad_page_id",
        f"IF(matches > 0, (earliest.moment - listed_at) DIV {MICROS_PER_SECOND}, NULL) AS delay_seconds",
    )


class LinkFetchMatch(ScrapeStreamJob):
    """Match links on list pages to their ad page fetches, regardless of arrival order.

    A stream-stream outer join would delay unmatched links until the watermark passes. This job emits them
    immediately and updates their rows when a matching fetch arrives.
    """

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.events = self.journal("events", EVENT_SCHEMA, ("day",))
        self.matches = self.merged_table(
            "matches", MATCH_SCHEMA, "list_page_id", "link"
        )

    def arrivals(self) -> DataFrame:
        list_pages = self.tables.stream("list_pages").withColumn(
            "is_ad_page", F.lit(False)
        )
        ad_pages = (
            self.tables.stream("ad_pages").filter("html IS NOT NULL").drop("html")
        )
        return list_pages.unionByName(
            ad_pages.withColumn("is_ad_page", F.lit(True)), allowMissingColumns=True
        )

    def _events(self, batch: DataFrame) -> DataFrame:
        ad_scrapes = self.tables["scrapes"].filter(opens_ads(F.col("url")))
        pages = extract(
            with_search_metadata(
                prefilter_by_keys(
                    batch.filter("NOT is_ad_page"), ad_scrapes, ["scrape_id"]
                ),
                ad_scrapes,
            ),
            **HREFS,
        )
        listings = pages.withColumn("link", F.explode(F.array_distinct(ad_links())))
        fetches = batch.filter("is_ad_page").withColumn("link", F.col("url"))
        columns = [*AD_KEY, "page_id", "fetched_at", "is_ad_page"]
        return (
            listings.select(*columns)
            .union(fetches.select(*columns))
            .withColumn("day", utc_date("fetched_at"))
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        new_events = self.events.read([self.events.append(self._events(batch), label)])
        # Intervals can cross midnight: a fetch may match the previous day's link, and a link the next day's fetches.
        date_span = DateSpan.of(new_events, "day")
        candidates = self.events.read().filter(
            date_span.covers(days_before=1, days_after=1)
        )
        affected_events = materialize(
            null_safe_join(
                candidates, new_events.select(*AD_KEY).distinct(), AD_KEY, "left_semi"
            )
        )
        self.matches.add(
            match_within_hour(affected_events).filter(date_span.covers(days_before=1)),
            label,
        )

    def result(self) -> DataFrame:
        return self.matches.read()
