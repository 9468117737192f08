"""The offer feed: raw offers, their scrape headers, and the base views for downstream transformations."""

from collections.abc import Callable
from functools import cached_property, reduce, wraps

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.offers import (
    has_complete_variant,
    has_named_dealer,
    is_priced,
    plausible_price,
)
from lotwatch.functions.text import number, or_default, plain_integer, plain_spaces
from lotwatch.operators.groups import (
    GroupSizes,
    first_per_group,
    following,
    has_hot_group,
    with_window_columns,
    measure_groups,
    number_rows,
    previous,
    row_number,
)
from lotwatch.operators.joins import (
    repartition_by_key,
    semi_join_partitioned,
    in_ranges,
    null_safe_join,
    prefilter_by_keys,
    estimate_num_partitions,
)
from lotwatch.sources.snapshots import with_partition_columns
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import VARIANT

# Scrape IDs are not chronological, so they only break ties on capture time.
SCRAPE_ORDER = ("captured_at", "scrape_id")
# Deduplication key for offers.
LISTING_KEY = ("scrape_id", "arrival_seq")


def clean_variant(offers: DataFrame) -> DataFrame:
    """Normalize whitespace in ``modification`` and parse ``year`` as an integer so that variants compare equal."""
    return offers.withColumns(
        {"modification": plain_spaces("modification"), "year": plain_integer("year")}
    )


def clean_offers(offers: DataFrame) -> DataFrame:
    """Normalize the variant and parse both prices without checking their plausibility."""
    prices = {
        name: number(name) for name in ("price_with_discount", "price_no_discount")
    }
    return clean_variant(offers).withColumns(prices)


def to_observations(offers: DataFrame) -> DataFrame:
    """Clean raw offers for analysis, keeping only plausible prices and defaulting a missing trim to ''."""
    return clean_variant(offers).withColumns(
        {
            "complectation": or_default("complectation", ""),
            "price": plausible_price("price_with_discount"),
            "full_price": plausible_price("price_no_discount"),
        }
    )


def latest_per_link(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting of each ad."""
    return first_per_group(
        sightings, ["link"], [F.desc(column) for column in SCRAPE_ORDER]
    )


def earliest_per_link(sightings: DataFrame) -> DataFrame:
    """Return the earliest sighting of each ad."""
    return first_per_group(sightings, ["link"], SCRAPE_ORDER)


def per_scrape(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a per-scrape transformation to run on each of the feed's ``parts`` and union the results."""

    @wraps(work)
    def wrapper(feed: "OfferFeed", *args: object, **kwargs: object) -> DataFrame:
        return reduce(
            DataFrame.unionByName, [work(part, *args, **kwargs) for part in feed.parts]
        )

    return wrapper


class OfferFeed:
    """Raw offers and their scrape headers.

    Offers are shuffled once, by scrape, and all per-scrape transformations reuse that partitioning. Hot scrapes,
    which are too large for one task, go into a separate sub-feed where each step is split or partitioned by a
    finer key. ``hot_scrape`` and ``n_offers`` (which determines the partition count) are computed unless provided.
    """

    def __init__(
        self,
        offers: DataFrame,
        scrapes: DataFrame,
        *,
        hot_scrape: bool | None = None,
        n_offers: int | None = None
    ):
        self.offers = offers
        self.scrapes = scrapes
        self._hot_scrape = hot_scrape
        self._n_offers = n_offers

    @cached_property
    def _sizes(self) -> GroupSizes:
        return measure_groups(self.offers, ["scrape_id"])

    @cached_property
    def parts(self) -> list["OfferFeed"]:
        """Sub-feeds for the regular scrapes and, if there are any, the hot scrapes."""
        is_hot = self._sizes.hot if self._hot_scrape is None else None
        if is_hot is None:
            return [self]
        n_regular = self._sizes.n_rows - self._sizes.n_hot_rows
        regular_feed = OfferFeed(
            self.offers.filter(~is_hot),
            self.scrapes,
            hot_scrape=False,
            n_offers=n_regular,
        )
        return [
            regular_feed,
            OfferFeed(
                self.offers.filter(is_hot), self.scrapes.filter(is_hot), hot_scrape=True
            ),
        ]

    @property
    def n_offers(self) -> int:
        """The number of raw offers. May be a slight overestimate."""
        return self._sizes.n_rows if self._n_offers is None else self._n_offers

    @property
    def hot_scrape(self) -> bool:
        """Whether any scrape has too many offers for a single task."""
        return self._hot_scrape or len(self.parts) > 1

    @cached_property
    def hot_link(self) -> bool:
        """Whether any link has too many offers for a single task."""
        return has_hot_group(self.offers.filter(F.col("link").isNotNull()), ["link"])

    @cached_property
    def hot_search(self) -> bool:
        """Whether any search has too many scrapes for a single task."""
        return has_hot_group(self.scrapes, ["url"])

    def only(self, scrape_ids: DataFrame) -> "OfferFeed":
        """Filter the feed to ``scrape_ids``, dropping nearly all other offers before the first shuffle."""
        candidates = OfferFeed(
            prefilter_by_keys(self.offers, scrape_ids, ["scrape_id"]), self.scrapes
        )
        if candidates.hot_scrape:
            return OfferFeed(
                candidates._join(
                    candidates.offers, scrape_ids.select("scrape_id"), "left_semi"
                ),
                self.scrapes,
            )
        offers = semi_join_partitioned(
            candidates.offers, scrape_ids, "scrape_id", candidates.n_offers
        )
        return OfferFeed(
            offers, self.scrapes, hot_scrape=False, n_offers=candidates.n_offers
        )

    def _join(
        self, rows: DataFrame, scrapes: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.hot_scrape:
            return null_safe_join(rows, scrapes, ["scrape_id"], how)
        return rows.join(scrapes, "scrape_id", how)

    def _by_scrape(self) -> DataFrame:
        return (
            self.offers
            if self.hot_scrape
            else repartition_by_key(self.offers, "scrape_id", self.n_offers)
        )

    def by_link(self, sightings: DataFrame) -> DataFrame:
        """Repartition a large feed's sightings by link, unless a hot link needs map-side aggregation first."""
        n_partitions = estimate_num_partitions(sightings, self.n_offers)
        return (
            sightings.repartition(n_partitions, "link")
            if n_partitions and not self.hot_link
            else sightings
        )

    def headers(self) -> DataFrame:
        """Return the scrape headers with ``url`` renamed to ``search_url``."""
        return self.scrapes.withColumnRenamed("url", "search_url")

    def with_headers(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows of this feed to their scrape headers, including the storage partition columns."""
        return self._join(rows, with_partition_columns(self.headers()), how)

    @per_scrape
    def distinct(self) -> DataFrame:
        """Deduplicate the raw offers on ``LISTING_KEY`` to remove resent records."""
        if self.hot_scrape:
            return first_per_group(
                self.offers, ["scrape_id", "arrival_seq"], ["arrival_seq"]
            )
        # Duplicates are adjacent in listing order. That sort is needed anyway and is far cheaper than an aggregation.
        prev_seq = F.lag("arrival_seq").over(
            Window.partitionBy("scrape_id").orderBy(F.asc_nulls_last("arrival_seq"))
        )
        return (
            self._by_scrape()
            .withColumn("_above", prev_seq)
            .filter("NOT _above <=> arrival_seq")
            .drop("_above")
        )

    @per_scrape
    def numbered(self) -> DataFrame:
        """Return the deduplicated raw offers with ``position_total``, their position in the site's listing."""
        return number_rows(
            self.distinct(),
            ["scrape_id"],
            ["arrival_seq"],
            "position_total",
            split=self.hot_scrape,
        )

    def _sightings(self, offers: DataFrame, headers: DataFrame) -> DataFrame:
        observations = to_observations(offers.filter(F.col("link").isNotNull()))
        return self._join(
            first_per_group(observations, ["scrape_id", "link"], ["arrival_seq"]),
            headers,
        )

    @per_scrape
    def sightings(self, headers: DataFrame | None = None) -> DataFrame:
        """Return the first listing of each ad per scrape, cleaned and joined to the scrape header.

        ``headers`` can be a subset of the headers, or the timeline.
        """
        return self._sightings(
            self._by_scrape(), self.headers() if headers is None else headers
        )

    @per_scrape
    def _placed_sightings(self) -> DataFrame:
        return self._sightings(self.numbered(), self.headers())

    def _with_offers(self, offers: DataFrame) -> "OfferFeed":
        """Build a feed from rows derived from these offers, reusing the size statistics to split and partition it."""
        feed = OfferFeed(
            offers, self.scrapes, hot_scrape=self._hot_scrape, n_offers=self._n_offers
        )
        feed._sizes = self._sizes
        return feed

    @per_scrape
    def _merge_numbers(self, headers: DataFrame) -> DataFrame:
        """Collapse a union of offers and sighting numbers to one row per numbered offer, with a ``_numbers`` array."""
        listing_window = Window.partitionBy(*LISTING_KEY).orderBy(
            F.asc_nulls_first("sighting_no")
        )
        unbounded_window = listing_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        merged = self._by_scrape().withColumns(
            {
                "_copy": F.row_number().over(listing_window),
                "_numbers": F.collect_list("sighting_no").over(unbounded_window),
                "position_total": F.max("position_total").over(unbounded_window),
            }
        )
        return self._join(
            merged.filter("_copy = 1 AND position_total IS NOT NULL").drop("_copy"),
            headers,
        )

    def numbered_sightings(self) -> DataFrame:
        """Return sightings with their listing position and ``sighting_no``, a sequence number per ad.

        Only the key columns are shuffled by link. Their sequence numbers are unioned with the full offers before
        the shuffle by scrape, because a join would shuffle the offers a second time.
        """
        key_feed = self._with_offers(
            self.offers.select(*LISTING_KEY, "link").to(self.offers.schema)
        )
        keys = key_feed._placed_sightings().select(
            *LISTING_KEY, "position_total", "link", "captured_at"
        )
        numbered_keys = number_rows(
            keys, ["link"], SCRAPE_ORDER, "sighting_no", split=self.hot_link
        )
        observations = to_observations(self.offers.filter(F.col("link").isNotNull()))
        union_feed = self._with_offers(
            observations.unionByName(
                numbered_keys.drop("link", "captured_at"), allowMissingColumns=True
            )
        )
        # A scrape with multiple headers produces one sighting, and so one sequence number, per header.
        headers = repartition_by_key(self.headers(), "scrape_id", self.n_offers)
        sightings = union_feed._merge_numbers(
            number_rows(headers, ["scrape_id"], ["captured_at"], "_header", split=False)
        )
        return sightings.withColumn(
            "sighting_no", F.expr("_numbers[_header - 1]")
        ).drop("_numbers", "_header")

    @per_scrape
    def dealer_levels(self) -> DataFrame:
        """Return each named dealer's minimum ``price`` per scrape and complete variant."""
        comparable = self.sightings().filter(
            is_priced() & has_complete_variant() & has_named_dealer()
        )
        scrape_cols = ["job", "source", "search_url", *SCRAPE_ORDER]
        return comparable.groupBy(*scrape_cols, *VARIANT, "dealer").agg(
            F.min("price").alias("price")
        )

    @cached_property
    def timeline(self) -> DataFrame:
        """Headers of scrapes with at least one ad, with ``scrape_no``, ``previous_id`` and ``next_at`` per search.

        Empty scrapes are excluded because they give no evidence of which ads were removed.
        """
        non_empty_ids = (
            self.offers.filter(F.col("link").isNotNull()).select("scrape_id").distinct()
        )
        ordered = with_window_columns(
            self.headers().join(non_empty_ids, "scrape_id", "left_semi"),
            ["search_url"],
            SCRAPE_ORDER,
            split=self.hot_search,
            scrape_no=row_number(),
            before=previous("scrape_id"),
            after=following("captured_at"),
        )
        lag_lead_cols = {
            "previous_id": F.col("before.scrape_id"),
            "next_at": F.col("after.captured_at"),
        }
        return materialize(ordered.withColumns(lag_lead_cols).drop("before", "after"))


class DatePartitionedOfferFeed(OfferFeed):
    """A feed whose offers are partitioned by their scrape's ``capture_date`` and clustered by scrape in each file."""

    def __init__(self, dated_offers: DataFrame, scrapes: DataFrame):
        super().__init__(dated_offers.drop("capture_date"), scrapes)
        self.dated = dated_offers

    def only(self, scrape_ids: DataFrame) -> OfferFeed:
        """Filter the feed to ``scrape_ids``, pruning date partitions and pushing down the union of per-date ID ranges.

        A task whose latest scrape is a year old therefore adds only part of one partition to the scan. The dates are
        collected at run time, one row each, because dynamic partition pruning would require all requested scrapes to
        fit in a broadcast.
        """
        by_date = self.scrapes.join(scrape_ids, "scrape_id", "left_semi").groupBy(
            utc_date("captured_at").alias("day")
        )
        id_ranges = by_date.agg(
            F.min("scrape_id").alias("first"), F.max("scrape_id").alias("last")
        ).collect()
        date_pruned = self.dated.filter(
            F.col("capture_date").isin([row.day for row in id_ranges])
        )
        candidates = date_pruned.filter(
            in_ranges(F.col("scrape_id"), [(row.first, row.last) for row in id_ranges])
        )
        return OfferFeed(candidates.drop("capture_date"), self.scrapes).only(scrape_ids)
