"""Exact k-nearest-neighbour search for rival used vehicle ads by year and mileage, without an all-pairs join.

Ads in each market and year are sorted by mileage into two chains, one ascending and one descending. Each ad probes
the chains of its candidate years, starting at its own mileage and advancing up to k steps. A skip pointer bypasses
any run of consecutive ads from its own dealer in a single step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.offers import has_named_dealer, is_priced, mileage_km
from lotwatch.functions.text import or_default
from lotwatch.operators.feed import latest_per_link
from lotwatch.operators.groups import (
    following,
    has_hot_group,
    with_window_columns,
    row_number,
    running_min,
    running_sum,
    top_per_group,
)
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.sources.storage import materialize_table

MARKET_KEYS = ("source", "region", "mark_model")
CHAIN_KEYS = (*MARKET_KEYS, "chain_year", "direction")


def _select_used_vehicle_ads(sightings: DataFrame) -> DataFrame:
    """Return the latest priced sighting of each used vehicle ad.

    ``owner`` identifies the named dealer, falling back to the ad itself. Ads with the same owner are not rivals.
    """
    owner_key = F.when(
        has_named_dealer(), F.concat(F.lit("dealer "), "dealer")
    ).otherwise(F.concat(F.lit("ad "), "link"))
    ads = latest_per_link(sightings.filter(is_priced())).withColumns(
        {"km": mileage_km("condition"), "owner": owner_key}
    )
    return ads.dropna(subset=["mark_model", "year", "km"]).select(
        *MARKET_KEYS, "year", "owner", "link", "km", "price"
    )


def _explode_directions(df: DataFrame) -> DataFrame:
    return df.withColumn("direction", F.explode(F.array(F.lit(1), F.lit(-1))))


def _signed_mileage() -> Column:
    return F.col("direction") * F.col("km")


def _build_mileage_chains(ads: DataFrame, split: bool) -> DataFrame:
    """Return the ad at each chain position (``here``) and the next ad with a different owner (``beyond``)."""
    members = _explode_directions(ads.withColumn("chain_year", F.col("year")))
    members = members.withColumn("ad", F.struct("owner", "link", "year", "km", "price"))
    ranked_ads = with_window_columns(
        members,
        CHAIN_KEYS,
        [_signed_mileage(), "link"],
        split=split,
        place=row_number(),
        after=following("ad"),
    )
    next_entry = F.struct((F.col("place") + 1).alias("place"), "after.ad")
    skip_pointer = running_min(
        F.when(F.col("after.ad.owner") != F.col("owner"), next_entry)
    )
    chains = with_window_columns(
        ranked_ads, CHAIN_KEYS, [F.desc("place")], split=split, beyond=skip_pointer
    )
    return chains.select(
        *CHAIN_KEYS, "place", F.struct("place", "ad").alias("here"), "beyond"
    )


def _find_candidate_years(ads: DataFrame, k: int) -> DataFrame:
    """Return, per owner and year, each ``chain_year`` with rival ads where closer years have fewer than ``k``."""
    owner_counts = ads.groupBy(
        *MARKET_KEYS, "owner", F.col("year").alias("chain_year")
    ).agg(F.count("*").alias("own_ads"))
    year_counts = owner_counts.groupBy(*MARKET_KEYS, "chain_year").agg(
        F.sum("own_ads").alias("all_ads")
    )
    year_pairs = fan_out(
        ads.select(*MARKET_KEYS, "owner", "year").distinct(),
        year_counts,
        MARKET_KEYS,
        nulls_match=True,
    )
    with_owner_counts = null_safe_join(
        year_pairs, owner_counts, [*MARKET_KEYS, "owner", "chain_year"], "left"
    )
    distance_window = Window.partitionBy(*MARKET_KEYS, "owner", "year").orderBy(
        F.abs(F.col("year") - F.col("chain_year"))
    )
    rival_count = F.col("all_ads") - or_default("own_ads", 0)
    closer_rival_count = or_default(
        F.sum(rival_count).over(
            distance_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        0,
    )
    candidate_years = with_owner_counts.withColumn("nearer", closer_rival_count).filter(
        (F.col("nearer") < k) & (rival_count > 0)
    )
    return candidate_years.select(*MARKET_KEYS, "owner", "year", "chain_year")


def _find_chain_entry_positions(ads: DataFrame, k: int, split: bool) -> DataFrame:
    """Find each ad's start position (``place``) in its candidate chains. Mileage ties match only when ascending."""
    probes = null_safe_join(
        ads, _find_candidate_years(ads, k), [*MARKET_KEYS, "owner", "year"]
    ).withColumn("member", F.lit(0))
    members = ads.withColumns({"chain_year": F.col("year"), "member": F.lit(1)})
    sort_keys = [_signed_mileage(), F.col("direction") * F.col("member"), "link"]
    with_offsets = with_window_columns(
        _explode_directions(probes.unionByName(members)),
        CHAIN_KEYS,
        sort_keys,
        split=split,
        passed=running_sum("member"),
    )
    return (
        with_offsets.filter("member = 0")
        .withColumn("place", F.col("passed") + 1)
        .drop("member", "passed")
    )


def nearest_rivals(sightings: DataFrame, k: int) -> DataFrame:
    """Return each used vehicle's ``k`` nearest rival ads by year, then mileage, with their median price."""
    ads = materialize_table(_select_used_vehicle_ads(sightings))
    split = has_hot_group(ads, MARKET_KEYS)
    chains = materialize_table(_build_mileage_chains(ads, split))
    probes = _find_chain_entry_positions(ads, k, split)
    next_rival = F.expr("IF(here.ad.owner = owner, beyond, here)")
    for step in range(k):
        # Give exhausted probes a hashed position outside the chain to avoid skew on the join key.
        next_position = F.coalesce(
            next_rival["place"] + 1, -F.shiftrightunsigned(F.xxhash64("link"), 1)
        )
        joined = null_safe_join(probes, chains, [*CHAIN_KEYS, "place"], "left")
        probes = joined.withColumns(
            {f"met_{step}": next_rival["ad"], "place": next_position}
        ).drop("here", "beyond")

    rival = F.explode(F.array_compact(F.array(*[f"met_{step}" for step in range(k)])))
    sort_keys = [
        F.expr("abs(year - rival.year)"),
        F.expr("abs(km - rival.km)"),
        "rival.link",
    ]
    candidates = probes.select("link", "year", "km", "price", rival.alias("rival"))
    neighbours = top_per_group(candidates, ["link"], sort_keys, k, "comparable_no")
    comparable_cols = [
        F.col(f"rival.{name}").alias(f"comparable_{name}")
        for name in ("link", "year", "km", "price")
    ]
    market_price = (
        F.median("rival.price").over(Window.partitionBy("link")).alias("market_price")
    )
    comparables = neighbours.select(
        "link", "comparable_no", "year", "km", "price", *comparable_cols, market_price
    )
    return comparables.withColumn("price_gap", F.col("price") - F.col("market_price"))
