"""Streaming price alerts for competitors that undercut a client and ads whose price has dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.offers import (
    has_complete_variant,
    has_named_dealer,
    is_priced,
    plausible_price,
)
from lotwatch.operators.feed import SCRAPE_ORDER, to_observations
from lotwatch.operators.groups import first_per_group, top_per_group
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.operators.tasks import SEARCH_KEY, get_active_tasks
from lotwatch.sources.journal import DateSpan
from lotwatch.sources.tables import Tables
from lotwatch.streaming.job import ScrapeStreamJob
from lotwatch.vocabulary import SCHEDULED_JOB, SCRAPE_VARIANT

PRICE_LEVEL_SCHEMA = """
    scrape_id bigint, mark_model string, complectation string, modification string, year int,
    dealer string, price bigint, job string, source string, url string, day date"""
STANDING_SCHEMA = """
    task_id bigint, scrape_id bigint, mark_model string, complectation string, modification string, year int,
    client_price bigint, rival string, rival_price bigint, gap bigint"""
PRICE_DROP_SCHEMA = """
    link string, scrape_id bigint, captured_at timestamp, price bigint, previous_price bigint, reduction bigint,
    previous struct<captured_at timestamp, scrape_id bigint, price bigint>"""


class UndercutAlerts(ScrapeStreamJob):
    """Report the cheapest competitor that undercuts the client for each task, scrape and variant.

    Each batch recomputes only the affected scrapes. A newer row with a gap of 0 retracts an alert.
    """

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.levels = self.journal("levels", PRICE_LEVEL_SCHEMA, ("day",))
        self.standings = self.merged_table(
            "alerts", STANDING_SCHEMA, "task_id", *SCRAPE_VARIANT
        )

    def arrivals(self) -> DataFrame:
        offers = to_observations(
            self.tables.stream("offers_raw").filter(has_named_dealer())
        )
        return offers.select(*SCRAPE_VARIANT, "dealer", "price")

    def apply(self, batch: DataFrame, label: str) -> None:
        min_price = F.min("price").alias("price")
        headers = self.tables["scrapes"].select(
            "scrape_id", *SEARCH_KEY, utc_date("captured_at").alias("day")
        )
        dealer_prices = (
            batch.filter(is_priced() & has_complete_variant())
            .groupBy(*SCRAPE_VARIANT, "dealer")
            .agg(min_price)
        )
        new_prices = self.levels.read(
            [
                self.levels.append(
                    null_safe_join(dealer_prices, headers, ["scrape_id"]), label
                )
            ]
        )

        candidates = self.levels.read().filter(DateSpan.of(new_prices, "day").covers())
        affected_prices = null_safe_join(
            candidates,
            new_prices.select("scrape_id").distinct(),
            ["scrape_id"],
            "left_semi",
        )
        tasks = get_active_tasks(self.tables["compare_tasks"], SCHEDULED_JOB)
        client_offers = fan_out(
            affected_prices,
            tasks.selectExpr("task_id", *SEARCH_KEY, "dealer_name AS dealer"),
            [*SEARCH_KEY, "dealer"],
        )
        client_prices = client_offers.groupBy("task_id", *SCRAPE_VARIANT).agg(
            F.min("price").alias("client_price")
        )
        lowest_prices = first_per_group(
            affected_prices, SCRAPE_VARIANT, ["price", "dealer"]
        )
        competitor_prices = lowest_prices.selectExpr(
            *SCRAPE_VARIANT, "dealer AS rival", "price AS rival_price"
        )
        price_gaps = null_safe_join(
            client_prices, competitor_prices, SCRAPE_VARIANT
        ).withColumn("gap", F.expr("rival_price - client_price"))
        self.standings.add(price_gaps, label)

    def result(self) -> DataFrame:
        return self.standings.read().filter(F.col("gap") < 0)


def _get_latest_price_changes(prices: DataFrame) -> DataFrame:
    """Compare each link's minimum price in its latest scrape with that in its previous scrape, if any."""
    min_prices = prices.groupBy("link", *SCRAPE_ORDER).agg(
        F.min("price").alias("price")
    )
    latest_two = top_per_group(
        min_prices, ["link"], [F.desc(column) for column in SCRAPE_ORDER], 2, "recency"
    )
    history = F.sort_array(F.collect_list(F.struct(*SCRAPE_ORDER, "price")), asc=False)
    changes = latest_two.groupBy("link").agg(
        F.get(history, 0).alias("newest"), F.get(history, 1).alias("previous")
    )
    return changes.selectExpr(
        "link",
        "newest.*",
        "previous.price AS previous_price",
        "previous.price - newest.price AS reduction",
        "previous",
    )


def _merge_price_changes(moves: DataFrame) -> DataFrame:
    observations = F.array_compact(
        F.array(F.struct(*SCRAPE_ORDER, "price"), "previous")
    )
    return _get_latest_price_changes(moves.select("link", F.inline(observations)))


class PriceDrops(ScrapeStreamJob):
    """Track ads whose latest price is below the previous one. State is the last two observations per link.

    Each batch adds its latest price change per link to the stored table. Changes are merged by capture time,
    and an entry is retracted when the latest change is not a drop.
    """

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.drops = self.merged_table(
            "drops", PRICE_DROP_SCHEMA, "link", merge=_merge_price_changes
        )

    def arrivals(self) -> DataFrame:
        offers = self.tables.stream("offers_raw").filter(F.col("link").isNotNull())
        return offers.select(
            "scrape_id", "link", plausible_price("price_with_discount").alias("price")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self.drops.add(
            _get_latest_price_changes(
                null_safe_join(
                    batch.filter(is_priced()), self.tables["scrapes"], ["scrape_id"]
                )
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.drops.read().filter("reduction > 0").drop("previous")
