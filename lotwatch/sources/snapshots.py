"""The snapshot store: holds each ranked scrape exactly once, partitioned by capture date and region."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.text import or_default
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.journal import Batch, DateSpan, Journal
from lotwatch.sources.schemas import RANKED_SCHEMA
from lotwatch.sources.shared_journal import SharedJournal
from lotwatch.sources.storage import generate_unique_name

PARTITION_COLUMNS = ("snapshot_date", "region_folder")
PARTITION_SCHEMA = "snapshot_date date, region_folder string"
MAINTENANCE_SCHEMA = f"scrape_id bigint, is_removed boolean, {PARTITION_SCHEMA}"
MAX_FOLDER_CHARACTERS = 60
# Sort order within each file, which enables data skipping when filtering by make or model.
FILE_SORT_COLUMNS = ("mark_model", "scrape_id", "position_total")
MAX_PUSHED_NAMES = 64

# Character mapping for approximate Cyrillic-to-Latin transliteration.
CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
LATIN = "abvgdeezzijklmnoprstufhccss_y_eua"


def region_folder(region: Column) -> Column:
    """Return a short ASCII slug that is valid in any file system and locale. The data keeps the original region."""
    transliterated = F.translate(F.lower(or_default(region, "")), CYRILLIC, LATIN)
    return F.substring(
        F.regexp_replace(transliterated, r"[^a-z0-9-]|\A\z", "_"),
        1,
        MAX_FOLDER_CHARACTERS,
    )


def with_partition_columns(scrapes: DataFrame) -> DataFrame:
    """Add the store's partition columns to scrape headers."""
    folder = region_folder(F.col("region"))
    return scrapes.withColumns(
        {"snapshot_date": utc_date("captured_at"), "region_folder": folder}
    )


@dataclass(frozen=True)
class OfferFilter:
    """Filter criteria for reading offers. The date range is inclusive, and unset fields match everything."""

    first_day: date | None = None
    last_day: date | None = None
    region: str | None = None
    mark: str | None = None
    model: str | None = None

    def on_scrape(self) -> Column:
        """Build the predicate on ``snapshot_date`` and ``region``."""
        predicate = F.lit(True)
        if self.first_day is not None:
            predicate &= F.col("snapshot_date") >= self.first_day
        if self.last_day is not None:
            predicate &= F.col("snapshot_date") <= self.last_day
        if self.region is not None:
            predicate &= F.col("region") == self.region
        return predicate

    def on_offer(self) -> Column:
        """Build the predicate on ``mark_model``. Make and model match as whole words, allowing a generation suffix."""
        mark_model = F.col("mark_model")
        if self.mark is None:
            return (
                F.lit(True)
                if self.model is None
                else F.concat(mark_model, F.lit(" ")).contains(f" {self.model} ")
            )
        prefix = self.mark if self.model is None else f"{self.mark} {self.model}"
        return (mark_model == prefix) | mark_model.startswith(f"{prefix} ")


def _push_down_name_filter(offers: DataFrame) -> DataFrame:
    """Add a redundant equality filter on ``mark_model``, since a substring match can't use file statistics.

    Collecting the distinct names scans only that sorted column. No filter is added if there are too many names.
    """
    names = offers.select("mark_model").distinct().take(MAX_PUSHED_NAMES + 1)
    if len(names) > MAX_PUSHED_NAMES:
        return offers
    return offers.filter(
        reduce(or_, [F.col("mark_model") == name for (name,) in names], F.lit(False))
    )


def _get_rewrite_batch_numbers(batches: list[Batch]) -> dict[str, int]:
    return {batch.label: batch.number for batch in batches if batch.label}


class SnapshotStore:
    """A store of ranked scrapes. Loads commit atomically, so every stored scrape is complete.

    Any number of loads and maintenance runs may be concurrent. If two loads share a scrape, the later one skips it.

    Maintenance rewrites selected partitions without the removed scrapes. It first records their scrapes in a plan under
    ``upkeep``; once the new folders are committed with the same label, they supersede the old ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{RANKED_SCHEMA}, captured_at timestamp, {PARTITION_SCHEMA}"
        self.journal = SharedJournal(
            spark, path, schema, PARTITION_COLUMNS, FILE_SORT_COLUMNS
        )
        self.upkeep = Journal(
            spark, f"{path}/upkeep", MAINTENANCE_SCHEMA, PARTITION_COLUMNS
        )

    def _folders(self) -> tuple[list[Batch], list[Batch]]:
        """Return the active folders and the folders superseded by maintenance."""
        batches = self.journal.batches()
        if not (rewrites := _get_rewrite_batch_numbers(batches)):
            return batches, []
        latest_rewrites = dict(
            sorted(
                (name, rewrites.get(plan.label, 0))
                for name, plan in self.upkeep.partitions()
            )
        )
        active, superseded = [], []
        for name, folder in self.journal.partitions(batches):
            (
                active if folder.number >= latest_rewrites.get(name, 0) else superseded
            ).append(folder)
        return active, superseded

    def _stored(self) -> DataFrame:
        return self.journal.read(self._folders()[0])

    def retired_folders(self) -> list[str]:
        """Return the folders superseded by maintenance. They are no longer read and are safe to delete."""
        return [folder.path for folder in self._folders()[1]]

    def removed(self) -> DataFrame:
        """Return the ``scrape_id`` and ``snapshot_date`` of scrapes removed by maintenance."""
        rewrites = _get_rewrite_batch_numbers(self.journal.batches())
        committed_plans = self.upkeep.read(
            [plan for plan in self.upkeep.batches() if plan.label in rewrites]
        )
        return committed_plans.filter("is_removed").select("scrape_id", "snapshot_date")

    def _unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of scrapes that were never loaded. Only partitions in the input's date range are scanned."""
        if not self.journal.batches():
            return df
        loaded = (
            self._stored().select("scrape_id", "snapshot_date").union(self.removed())
        )
        loaded_in_range = loaded.filter(DateSpan.of(df, "snapshot_date").covers())
        return null_safe_join(
            df,
            loaded_in_range.select("scrape_id").distinct(),
            ["scrape_id"],
            "left_anti",
        )

    def load(self, scrapes: DataFrame, rank: Callable[[DataFrame], DataFrame]) -> None:
        """Append the scrapes that were never loaded. ``rank`` receives only their headers and returns their offers."""
        read_version = self.journal.version()
        self.journal.commit_new(
            rank(self._unknown(with_partition_columns(scrapes))),
            ["scrape_id"],
            read_version,
        )

    def append_missing(self, ranked_offers: DataFrame) -> None:
        """Append already ranked offers, skipping previously loaded scrapes."""
        read_version = self.journal.version()
        self.journal.commit_new(
            self._unknown(ranked_offers), ["scrape_id"], read_version
        )

    def inventory(self) -> DataFrame:
        """Return the partition, capture time and ``offers`` count for each stored scrape and ``file``."""
        offers = self._stored().withColumn("file", F.input_file_name())
        return offers.groupBy(
            *PARTITION_COLUMNS, "scrape_id", "captured_at", "file"
        ).agg(F.count("*").alias("offers"))

    def rewrite(self, scrapes: DataFrame, read_version: int) -> bool:
        """Rewrite the partitions covered by ``scrapes``, dropping the scrapes flagged ``is_removed``.

        ``scrapes`` must list every scrape in those partitions as of ``read_version``. If another run has modified any
        of them since, leave the store unchanged and return False.
        """
        label = f"upkeep-{generate_unique_name()}"
        plan = self.upkeep.read([self.upkeep.append(scrapes, label)])
        target_partitions = {
            name for name, folder in self.upkeep.partitions() if folder.label == label
        }
        target_folders = {
            folder
            for name, folder in self.journal.partitions()
            if name in target_partitions
        }
        offers = self.journal.read(list(target_folders.difference(self._folders()[1])))

        def is_conflict_free(
            staged_batch: Batch, concurrent_batches: list[Batch]
        ) -> bool:
            rewritten = [
                name
                for name, folder in self.upkeep.partitions()
                if folder.label in _get_rewrite_batch_numbers(concurrent_batches)
            ]
            return target_partitions.isdisjoint(
                [
                    *rewritten,
                    *(name for name, _ in self.journal.partitions(concurrent_batches)),
                ]
            )

        retained_offers = null_safe_join(
            offers,
            plan.filter("NOT is_removed").select("scrape_id"),
            ["scrape_id"],
            "left_semi",
        )
        return (
            self.journal.commit(retained_offers, read_version, is_conflict_free, label)
            is not None
        )

    def read(self, wanted: OfferFilter = OfferFilter()) -> DataFrame:
        """Read the offers that match the filter, pruning partitions by date and region and Parquet pages by vehicle."""
        stored = self._stored()
        if wanted.region is not None:
            stored = stored.filter(
                F.col("region_folder") == region_folder(F.lit(wanted.region))
            )
        offers = stored.filter(wanted.on_scrape() & wanted.on_offer()).drop(
            "region_folder"
        )
        return (
            _push_down_name_filter(offers)
            if wanted.mark is None and wanted.model is not None
            else offers
        )

    def contents(self) -> DataFrame:
        """Summarize the stored offers by date and region."""
        return (
            self.read()
            .groupBy("snapshot_date", "region")
            .agg(
                F.count_if(F.col("position_total") == 1).alias("scrapes"),
                F.count("*").alias("offers"),
                F.countDistinct("link").alias("ads"),
                F.min("price_with_discount").alias("min_price"),
                F.max("position_actual").alias("max_position_actual"),
            )
        )
