"""Sessionize ad observations to identify ads that were delisted and later relisted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.operators.ad_state import merge_spells, build_partial_spells
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.tables import Tables
from lotwatch.streaming.job import ScrapeStreamJob

OBSERVATION_SCHEMA = "link string, scrape_id bigint, captured_at timestamp, day date"
SESSIONS_SCHEMA = "link string, spells array<struct<first_seen timestamp, last_seen timestamp, observations bigint>>"


def _sessionize_by_link(partial_sessions: DataFrame) -> DataFrame:
    """Merge sessions into one row per link, since late data can bridge two sessions. A link has at most 46 a year."""
    session = F.struct("first_seen", "last_seen", "observations")
    return (
        merge_spells(partial_sessions)
        .groupBy("link")
        .agg(F.collect_list(session).alias("spells"))
    )


def _explode_sessions(links: DataFrame) -> DataFrame:
    return links.select("link", F.inline("spells"))


def _merge_link_sessions(links: DataFrame) -> DataFrame:
    return _sessionize_by_link(_explode_sessions(links))


class AdSpells(ScrapeStreamJob):
    """Deduplicate observations by link and scrape, then merge the new ones into each link's stored sessions."""

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self.observations = self.journal("observations", OBSERVATION_SCHEMA, ("day",))
        self.spells = self.merged_table(
            "spells", SESSIONS_SCHEMA, "link", merge=_merge_link_sessions
        )

    def arrivals(self) -> DataFrame:
        return (
            self.tables.stream("offers_raw")
            .filter(F.col("link").isNotNull())
            .select("link", "scrape_id")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        headers = self.tables["scrapes"].withColumn("day", utc_date("captured_at"))
        observations = null_safe_join(batch.distinct(), headers, ["scrape_id"])
        journal_entry = self.observations.append_new(
            observations, ["link", "scrape_id"], label, prune_by="day"
        )
        new_sessions = _sessionize_by_link(
            build_partial_spells(self.observations.read([journal_entry]))
        )
        self.spells.add(new_sessions, label)

    def result(self) -> DataFrame:
        return _explode_sessions(self.spells.read())
