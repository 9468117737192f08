"""Client names that match no dealer, which silently empties a report's price gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import has_named_dealer
from lotwatch.functions.text import normalize_name
from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.sources.storage import materialize

MAX_DISTANCE = 2

# Cut into this many segments, a name keeps at least one of them intact under MAX_DISTANCE edits.
SEGMENTS = MAX_DISTANCE + 1


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _extract_segment(name: str, shift: Column | int = 0) -> Column:
    """The text at the place of segment ``segment_no`` in a name of ``size`` characters."""
    start, end = (
        F.floor((F.col("segment_no") + step) * F.col("size") / SEGMENTS).cast("int")
        for step in (0, 1)
    )
    return F.substr(name, start + shift + 1, end - start)


def _find_closest_dealer_names(names: DataFrame, dealers: DataFrame) -> DataFrame:
    """The dealer nearest to each name in its scrape. Only dealers that share a segment with it are measured.

    A segment that many names have, such as a chain's first word, is spread over several tasks.
    """
    keys = ["scrape_id", "size", "segment_no", "segment"]
    segments = (
        dealers.withColumn("dealer_key", normalize_name("dealer"))
        .withColumn("size", F.length("dealer_key"))
        .withColumn("segment_no", _explode_range(0, SEGMENTS - 1))
        .withColumn("segment", _extract_segment("dealer_key"))
    )
    probes = (
        names.withColumn("client_key", normalize_name("dealer_name"))
        .withColumn("growth", _explode_range(-MAX_DISTANCE, MAX_DISTANCE))
        .withColumn("shift", _explode_range(-MAX_DISTANCE, MAX_DISTANCE))
        .withColumn("size", F.length("client_key") + F.col("growth"))
        .withColumn("segment_no", _explode_range(0, SEGMENTS - 1))
        .withColumn("segment", _extract_segment("client_key", F.col("shift")))
        .drop("shift")
        .distinct()
    )
    near = (
        fan_out(segments, probes, keys)
        .withColumn("distance", F.levenshtein("client_key", "dealer_key"))
        .filter(F.col("distance") <= MAX_DISTANCE)
        .selectExpr("scrape_id", "dealer_name", "dealer AS suggestion", "distance")
    )
    return first_per_group(
        near, ["scrape_id", "dealer_name"], ["distance", "suggestion"]
    )


def name_mismatches(offers: DataFrame, assigned: DataFrame) -> DataFrame:
    """Tasks whose scrape has offers but none by their client, with the nearest dealer name if one is close."""
    client = ["scrape_id", "dealer_name"]
    sellers = offers.select("scrape_id", "dealer").distinct()
    dealers = materialize(
        null_safe_join(
            sellers, assigned.select("scrape_id"), ["scrape_id"], "left_semi"
        )
    )
    served = null_safe_join(
        assigned, dealers.select("scrape_id").distinct(), ["scrape_id"], "left_semi"
    )
    unmatched = materialize(
        served.join(
            dealers.withColumnRenamed("dealer", "dealer_name"), client, "left_anti"
        )
    )
    nearest = _find_closest_dealer_names(
        unmatched.select(*client).distinct(), dealers.filter(has_named_dealer())
    )
    return null_safe_join(unmatched, nearest, client, "left").select(
        "task_id", "dealer_name", "suggestion", "distance"
    )
