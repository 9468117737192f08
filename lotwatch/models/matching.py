"""Match ads for the same vehicle across both sites, where links, wording and prices differ.

Ads are grouped into sub-blocks (the ``lane`` column) in which any two ads from different sites are a candidate match,
ignoring price. Each sub-block is sorted by price and paired like balanced brackets, with one site opening and the other
closing, so any number of identical vehicles are paired in one pass. Two ads match if each is the other's best candidate
across all sub-blocks. This repeats on the unmatched ads until no candidates remain. No self-join is needed.

Sub-blocks never span blocks of region, seller, model and year. Normal-sized blocks therefore run all their iterations
within a single task, and only oversized blocks need a Spark job per iteration.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import period_number
from lotwatch.functions.offers import has_named_dealer, is_in_stock, mileage_km
from lotwatch.functions.spelling import (
    body_style,
    engine_litres,
    gearbox,
    horsepower,
    model_family,
    modification_key,
    words_key,
)
from lotwatch.functions.text import normalize_name
from lotwatch.models.features import is_used
from lotwatch.operators.feed import SCRAPE_ORDER
from lotwatch.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    has_hot_group,
    with_window_columns,
    previous,
    running_sum,
    with_aggregates,
)
from lotwatch.operators.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    repartition_by_key,
)
from lotwatch.sources.storage import materialize_table
from lotwatch.vocabulary import SOURCE_A

DESCRIPTIVE_COLUMNS = (
    "region",
    "mark_model",
    "modification",
    "year",
    "dealer",
    "condition",
    "photos",
    "price",
    "full_price",
)
BLOCKING_KEY = ("region", "seller", "family", "year", "is_used")

# Additional columns that must be non-null and equal, from the strongest rule to the weakest.
MATCH_RULES = {
    "same_description": ("photos", "trim", "engine"),
    "same_mileage": ("mileage",),
    "same_engine": ("photos", "engine"),
    "same_photos": ("photos",),
}

# Optional attributes that must be equal when both ads provide them.
MATCH_ATTRIBUTES = ("trim", "power", "mileage", "litres", "body", "gearbox")

# Maximum difference between the log list prices of two matched ads.
MAX_PRICE_GAP = 0.12

# Searches run at least weekly, so two ads for the same vehicle are seen in the same or adjacent weeks.
WEEK_HOURS = 7 * 24

SUBBLOCK_ORDER = ["log_price", "captured_at", "link"]
MATCH_SCHEMA = "link string, matched_link string, rank int"
# A task matches its complete blocks once it has buffered this many sub-block rows.
SUBBLOCK_ROWS_PER_BATCH = 50_000
# Blocks with more rows than this are never buffered in a single task.
MAX_BLOCK_ROWS = 500_000

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_ad_profiles(sightings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per ad with its most complete sighting (earliest on ties), active weeks and matching keys."""
    null_count = sum(F.isnull(name).cast("int") for name in DESCRIPTIVE_COLUMNS)
    week = period_number("captured_at", WEEK_HOURS)
    ads = (
        sightings.groupBy("link")
        .agg(
            F.min(
                F.struct(
                    null_count.alias("gaps"),
                    *SCRAPE_ORDER,
                    "source",
                    *DESCRIPTIVE_COLUMNS,
                )
            ).alias("fullest"),
            F.nullif(F.max("complectation"), F.lit("")).alias("complectation"),
            F.sequence(F.min(week), F.max(week) + 1).alias("weeks"),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
        .select("link", "fullest.*", "complectation", "weeks", *extra_aggs)
    )
    return ads.withColumns(
        {
            "seller": normalize_name("dealer"),
            "family": model_family("mark_model"),
            "is_used": is_used(),
            "trim": words_key("complectation"),
            "engine": modification_key("modification"),
            "power": horsepower("modification"),
            "litres": engine_litres("modification"),
            "body": body_style("modification"),
            "gearbox": gearbox("modification"),
            "mileage": mileage_km("condition"),
            "list_price": F.coalesce("full_price", "price"),
        }
    )


def _all_not_null(columns: tuple[str, ...]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _assign_blocks(ads: DataFrame) -> DataFrame:
    """Filter to matchable ads and add their ``block``. Private sellers have no name, so their ads need a mileage."""
    is_matchable = _all_not_null(("seller", "family")) & (
        (F.col("seller") != "") | F.isnotnull("mileage")
    )
    return ads.where(is_matchable).withColumn("block", F.xxhash64(*BLOCKING_KEY))


def _find_oversized_blocks(ads: DataFrame) -> DataFrame:
    """Return the blocks too large for a single task, estimating one row per ad, week and match rule."""
    max_rows = min(
        int(ads.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_BLOCK_ROWS))),
        MAX_BLOCK_ROWS,
    )
    block_sizes = ads.groupBy("block").agg(
        (F.sum(F.size("weeks")) * len(MATCH_RULES)).alias("load")
    )
    return block_sizes.where(F.col("load") > max_rows).select("block")


def _build_subblocks(ads: DataFrame, *, split: bool = True) -> DataFrame:
    """Explode each ad into one row per match rule, week and attribute null pattern of the other site's ads.

    The sub-block key includes the attributes that are non-null on both sides. Without ``split``, a block's rows are
    contiguous within one partition. The shuffle and sort for that run before the explode, on far fewer rows.
    """
    not_null_mask = F.array(
        *[F.isnotnull(name) for name in (*MATCH_ATTRIBUTES, "list_price")]
    )
    side = F.when(F.col("source") == SOURCE_A, 1).otherwise(-1)
    blocked_ads = _assign_blocks(ads).withColumns(
        {"side": side, "stated": not_null_mask}
    )
    block_keys = ["block", *BLOCKING_KEY]
    if not split:
        blocked_ads = repartition_by_key(
            blocked_ads, "block", ads.count()
        ).sortWithinPartitions(*block_keys)
    other_site_masks = F.filter(
        "statements", lambda entry: entry["side"] != F.col("side")
    )["stated"]

    def value_if_both_present(name: str) -> Column:
        return F.when(
            F.col("theirs")[(*MATCH_ATTRIBUTES, "list_price").index(name)], F.col(name)
        )

    rule_structs = [
        F.when(
            _all_not_null(keys),
            F.struct(
                F.lit(rank).alias("rank"), F.to_json(F.struct(*keys)).alias("evidence")
            ),
        )
        for rank, keys in enumerate(MATCH_RULES.values())
    ]
    masks = F.when(F.col("side") == 1, F.array("stated", "theirs")).otherwise(
        F.array("theirs", "stated")
    )
    subblock_key = F.struct(
        *BLOCKING_KEY,
        "rank",
        "evidence",
        "week",
        masks,
        *map(value_if_both_present, MATCH_ATTRIBUTES),
    )
    return (
        with_aggregates(
            blocked_ads,
            block_keys,
            split=split,
            statements=F.collect_set(F.struct("side", "stated")),
        )
        .withColumn("theirs", F.explode(other_site_masks))
        .select("*", F.inline(F.array_compact(F.array(*rule_structs))))
        .withColumn("week", F.explode("weeks"))
        .withColumns(
            {
                "lane": F.unhex(F.md5(F.to_json(subblock_key))),
                "log_price": F.log(value_if_both_present("list_price")),
            }
        )
        .withColumn("captured_at", F.unix_micros("captured_at"))
        .select(
            "block",
            "lane",
            "rank",
            "side",
            *SUBBLOCK_ORDER,
            F.xxhash64("link").alias("lot"),
        )
    )


def _find_mutual_best_matches(subblocks: DataFrame, split: bool) -> DataFrame:
    """Return ``link``, ``matched_link`` and the match rule's ``rank`` for both ads of each mutual best match."""
    with_balance = with_window_columns(
        subblocks, ["lane"], SUBBLOCK_ORDER, split=split, balance=running_sum("side")
    )
    # Ads at the same nesting depth alternate between the two sites.
    with_depth = with_balance.withColumn("depth", 2 * F.col("balance") - F.col("side"))
    paired = with_window_columns(
        with_depth,
        ["lane", "depth"],
        SUBBLOCK_ORDER,
        split=split,
        other=previous("link", "log_price", "lot"),
    )
    price_gap = F.coalesce(
        F.col("log_price") - F.col("other.log_price"), F.lit(MAX_PRICE_GAP)
    )
    pair = F.sort_array(F.array("link", "other.link"))
    candidate = F.struct(
        "rank",
        price_gap.alias("gap"),
        F.expr("lot ^ other.lot AS lot"),
        pair.alias("pair"),
    )
    candidates = paired.where(F.isnotnull("other") & (price_gap <= MAX_PRICE_GAP))
    by_link = candidates.select(
        F.explode(pair).alias("link"), candidate.alias("proposal")
    ).groupBy("link")
    mutual_pairs = (
        by_link.agg(F.min("proposal").alias("best"))
        .groupBy("best.pair", "best.rank")
        .count()
        .where("count = 2")
    )
    matches = mutual_pairs.withColumn("link", F.explode("pair"))
    return matches.selectExpr(
        "link", "IF(link = pair[0], pair[1], pair[0]) AS matched_link", "rank"
    )


def _match_distributed(subblocks: DataFrame) -> DataFrame:
    """Repeat ``_find_mutual_best_matches`` on the unmatched ads until it finds no new matches."""
    split = has_hot_group(subblocks, ["lane"])
    matches = [materialize_table(_find_mutual_best_matches(subblocks, split))]
    while not matches[-1].isEmpty():
        subblocks = materialize_table(subblocks.join(matches[-1], "link", "left_anti"))
        matches.append(materialize_table(_find_mutual_best_matches(subblocks, split)))
    return reduce(DataFrame.union, matches)


def _batch_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches sorted by block into tables that contain only complete blocks."""
    buffer, n_buffered, current_block = [], 0, None
    for batch in filter(len, batches):
        last_block = batch["block"][-1].as_py()
        if n_buffered >= SUBBLOCK_ROWS_PER_BATCH and last_block != current_block:
            boundary = pc.index(batch["block"], last_block).as_py()
            yield pa.Table.from_batches([*buffer, batch[:boundary]])
            buffer = []
            n_buffered = 0
            batch = batch[boundary:]
        buffer.append(batch)
        n_buffered = n_buffered + len(batch)
        current_block = last_block
    if buffer:
        yield pa.Table.from_batches(buffer)


def _match_batch(bundle: pa.Table) -> pa.RecordBatch:
    """Match the ads in a table of complete blocks. Sub-blocks and links are integer-encoded, preserving link order."""
    links = pc.unique(bundle["link"]).sort()
    categories = {"link": links, "lane": pc.unique(bundle["lane"])}
    codes = {
        name: pc.index_in(bundle[name], distinct).to_numpy()
        for name, distinct in categories.items()
    }
    unmatched = (
        bundle.drop_columns(list(codes))
        .to_pandas()
        .assign(**codes)
        .sort_values(SUBBLOCK_ORDER)
    )
    matches = []
    while not matches or len(matches[-1]):
        depth = 2 * unmatched.groupby("lane")["side"].cumsum() - unmatched["side"]
        prev_pos = (
            unmatched.assign(row=range(len(unmatched)))
            .groupby(["lane", depth])["row"]
            .shift()
            .dropna()
        )
        current, prev = unmatched.loc[prev_pos.index], unmatched.iloc[
            prev_pos.astype(int)
        ].set_axis(prev_pos.index)
        price_gap = (current["log_price"] - prev["log_price"]).fillna(MAX_PRICE_GAP)
        pair_cols = {
            "rank": current["rank"],
            "block": current["block"],
            "gap": price_gap,
            "lot": current["lot"] ^ prev["lot"],
        }
        directed_pairs = [
            {"link": a["link"], "matched_link": b["link"]}
            for a, b in ((current, prev), (prev, current))
        ]
        candidates = pd.concat(
            [
                pd.DataFrame(link_cols | pair_cols)[price_gap <= MAX_PRICE_GAP]
                for link_cols in directed_pairs
            ]
        )
        best = candidates.sort_values(
            ["rank", "gap", "lot", "matched_link"]
        ).drop_duplicates("link")
        reverse_best = best.set_index("link")["matched_link"].reindex(
            best["matched_link"]
        )
        matches.append(best[reverse_best.to_numpy() == best["link"].to_numpy()])
        unmatched = unmatched[
            unmatched["block"].isin(matches[-1]["block"])
            & ~unmatched["link"].isin(matches[-1]["link"])
        ]
    pairs = pd.concat(matches[:-1] or matches)
    decoded_links = {
        name: links.take(pairs[name].to_numpy()) for name in ("link", "matched_link")
    }
    return pa.record_batch(
        decoded_links | {"rank": pa.array(pairs["rank"], pa.int32())}
    )


def _match_within_partitions(ads: DataFrame) -> DataFrame:
    """Find the same pairs as ``_match_distributed`` for blocks that fit in a task, without shuffling sub-blocks."""
    return _build_subblocks(ads, split=False).mapInArrow(
        lambda batches: map(_match_batch, _batch_blocks(batches)), MATCH_SCHEMA
    )


def match_ads(sightings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return every ad with its ``matched_link`` on the other site, the ``matched_by`` rule and a ``vehicle_id``.

    The ID is the smaller link of a matched pair, or the ad's own link if unmatched. ``extra_aggs`` are additional
    aggregates over each ad's sightings, which save the caller a second pass.
    """
    ads = materialize_table(build_ad_profiles(sightings, **extra_aggs))
    blocked_ads = _assign_blocks(ads)
    oversized = materialize_table(_find_oversized_blocks(blocked_ads))
    if n_oversized := oversized.count():
        oversized = broadcast_if_small(oversized, n_oversized * ROW_OVERHEAD_BYTES)
        distributed_pairs = _match_distributed(
            materialize_table(
                _build_subblocks(blocked_ads.join(oversized, "block", "left_semi"))
            )
        )
        pairs = _match_within_partitions(
            blocked_ads.join(oversized, "block", "left_anti")
        ).union(distributed_pairs)
    else:
        pairs = _match_within_partitions(ads)
    matched = ads.join(materialize_table(pairs), "link", "left")
    rule_name = F.get(F.lit(list(MATCH_RULES)), "rank")
    return matched.withColumns(
        {"matched_by": rule_name, "vehicle_id": F.least("link", "matched_link")}
    )


def count_vehicle_stock(active_ads: DataFrame, matched: DataFrame) -> DataFrame:
    """Count active ads and distinct vehicles across both sites, per day and named dealer."""
    vehicles = (
        active_ads.where(has_named_dealer())
        .join(matched.select("link", "vehicle_id"), "link")
        .groupBy("day", normalize_name("dealer").alias("dealer_key"), "vehicle_id")
        .agg(F.count("*").alias("ads"), F.count_if(is_in_stock()).alias("stock_ads"))
    )
    return vehicles.groupBy("day", "dealer_key").agg(
        F.sum("ads").alias("ads"),
        F.count("*").alias("vehicles"),
        F.sum("stock_ads").alias("stock_ads"),
        F.count_if(F.col("stock_ads") > 0).alias("stock_vehicles"),
    )
