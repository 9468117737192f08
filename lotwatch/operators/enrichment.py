"""Enrich offers with contact codes, and find the ads that still need a lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import null_safe_join
from lotwatch.vocabulary import LOOKUP_FAILED, SOLD


def lookup_failure_reason() -> Column:
    """Return 'timeout' or 'not_found' if a lookup failed to load the ad, otherwise null."""
    title = F.col("page_title")
    return F.when(title.isNull(), "timeout").when(title.contains("404"), "not_found")


def filter_successful_lookups(fetches: DataFrame) -> DataFrame:
    """Return the lookups that loaded their ad, with ``contact`` falling back to a status if none was shown."""
    status = F.when(~F.col("has_button"), SOLD).otherwise(LOOKUP_FAILED)
    successful = fetches.filter(lookup_failure_reason().isNull())
    return successful.select(
        "link",
        "fetched_at",
        "fetch_id",
        F.coalesce("shown_contact", status).alias("contact"),
    )


def get_latest_contacts(contact_records: DataFrame) -> DataFrame:
    """Return each link's latest ``contact`` by ``seq``, its ``records`` count and whether the contact ever ``changed``."""
    return contact_records.groupBy("link").agg(
        F.max_by("contact", "seq").alias("contact"),
        F.count("*").alias("records"),
        (F.min("contact") != F.max("contact")).alias("changed"),
    )


def enrich(
    offers: DataFrame,
    known_contacts: DataFrame,
    fetches: DataFrame,
    excluded_dealer: str,
) -> DataFrame:
    """Add ``contact`` and its ``origin`` to offers, dropping those without a link.

    A link's ``known`` contact takes precedence. Otherwise the excluded dealer's ads are 'excluded', and the rest are
    'fetched' from their earliest successful lookup or remain 'pending'.
    """
    earliest_lookups = first_per_group(
        filter_successful_lookups(fetches), ["link"], ["fetched_at", "fetch_id"]
    )
    contacts = known_contacts.join(
        earliest_lookups.select("link", F.col("contact").alias("fetched")),
        "link",
        "full",
    )
    is_excluded = (
        F.lower("dealer").contains(excluded_dealer.lower())
        if excluded_dealer
        else F.lit(False)
    )
    origin = (
        F.when(F.col("known").isNotNull(), "known")
        .when(is_excluded, "excluded")
        .when(F.col("fetched").isNotNull(), "fetched")
        .otherwise("pending")
    )
    return (
        null_safe_join(
            offers.filter(F.col("link").isNotNull()), contacts, ["link"], "left"
        )
        .withColumn("origin", origin)
        .withColumn(
            "contact",
            F.when(F.col("origin") != "excluded", F.coalesce("known", "fetched")),
        )
        .drop("known", "fetched")
    )


def find_pending_lookups(enriched: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return one row per ad with a pending lookup, including its failed attempt counts."""
    pending = (
        enriched.filter(F.col("origin") == "pending")
        .groupBy("link")
        .agg(F.count("*").alias("offers"), F.max("captured_at").alias("last_seen"))
    )
    attempts = (
        fetches.select(
            "fetch_id", "link", "fetched_at", lookup_failure_reason().alias("failure")
        )
        .distinct()
        .groupBy("link")
        .agg(
            F.count_if(F.col("failure") == "timeout").alias("timeouts"),
            F.count_if(F.col("failure") == "not_found").alias("not_found"),
            F.max("fetched_at").alias("last_tried"),
        )
    )
    return pending.join(attempts, "link", "left").fillna(0, ["timeouts", "not_found"])
