"""Entity resolution that groups dealers into networks, so that affiliated dealers aren't treated as rivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.analytics.repricing import with_cheapest_rival
from lotwatch.functions.offers import has_named_dealer
from lotwatch.functions.text import normalize_name
from lotwatch.operators.graph import connected_components
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import LOOKUP_FAILED, SOLD, VARIANT


def _get_contact_codes(collected_contacts: DataFrame, fetches: DataFrame) -> DataFrame:
    contacts = collected_contacts.select("link", "contact").union(
        fetches.select("link", "shown_contact")
    )
    return contacts.filter(~F.col("contact").isin("", SOLD, LOOKUP_FAILED)).distinct()


def _build_group_memberships(
    listings: DataFrame, dealers: DataFrame, contact_codes: DataFrame
) -> DataFrame:
    """Map dealers to their match keys: ads that have a contact code, contact codes and normalized names.

    Each ad's codes are joined to one representative dealer, avoiding a many-to-many join of its dealers and codes.
    """
    listings_with_codes = null_safe_join(
        listings, contact_codes.select("link").distinct(), ["link"], "left_semi"
    )
    representatives = listings.groupBy("link").agg(F.min("dealer").alias("dealer"))
    return (
        listings_with_codes.select(
            F.lit("ad").alias("kind"), F.col("link").alias("tie"), "dealer"
        )
        .union(
            null_safe_join(contact_codes, representatives, ["link"]).select(
                F.lit("code"), "contact", "dealer"
            )
        )
        .union(dealers.select(F.lit("name"), normalize_name("dealer"), "dealer"))
    )


def dealer_networks(
    offers: DataFrame, collected_contacts: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Group named dealers into connected components by shared contact code or normalized name.

    ``network`` is the lexicographically smallest dealer name in the component.
    """
    listings = materialize(
        offers.filter(has_named_dealer()).select("link", "dealer").distinct()
    )
    dealers = listings.select("dealer").distinct()
    memberships = materialize(
        _build_group_memberships(
            listings, dealers, _get_contact_codes(collected_contacts, fetches)
        )
    )
    hubs = memberships.groupBy("kind", "tie").agg(F.min("dealer").alias("hub"))
    components = connected_components(
        null_safe_join(memberships, hubs, ["kind", "tie"]).select("dealer", "hub")
    )
    network_sizes = components.groupBy(F.col("component").alias("network")).agg(
        (F.count("*") + 1).alias("members")
    )
    dealer_components = dealers.join(
        components.withColumnRenamed("node", "dealer"), "dealer", "left"
    )
    network_assignments = dealer_components.select(
        "dealer", F.coalesce("component", "dealer").alias("network")
    )
    return null_safe_join(
        network_assignments, network_sizes, ["network"], "left"
    ).fillna(1, ["members"])


def independent_rival_gaps(
    dealer_prices: DataFrame,
    networks: DataFrame,
    task_scrapes: DataFrame,
    *,
    split: bool
) -> DataFrame:
    """Return the cheapest dealer outside the client's network and its price gap, per task and client variant.

    ``led_by_sister`` flags variants where the standard comparison shows an affiliated dealer as the cheapest rival.
    """
    prices_with_network = null_safe_join(
        dealer_prices, networks.select("dealer", "network"), ["dealer"]
    )
    comparisons = with_cheapest_rival(
        prices_with_network, ["price", "dealer"], "network", split=split
    )
    clients = task_scrapes.selectExpr("task_id", "scrape_id", "dealer_name AS dealer")
    return fan_out(comparisons, clients, ["scrape_id", "dealer"]).selectExpr(
        "task_id",
        *VARIANT,
        "price AS client_price",
        "rival.dealer AS rival",
        "rival.price AS rival_price",
        "rival.price - price AS gap",
        "best.network = network AND best.price < price AS led_by_sister",
    )
