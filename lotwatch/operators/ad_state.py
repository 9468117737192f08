"""Track each ad over time: its latest state, price validity periods and spells (continuous listing intervals)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    period_number,
    utc_date,
)
from lotwatch.operators.feed import SCRAPE_ORDER
from lotwatch.operators.groups import (
    following,
    has_hot_group,
    with_window_columns,
    number_runs,
)
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.storage import materialize

STATE_SCHEMA = """
    link string, scrape_id bigint, mark_model string, dealer string, price bigint, in_stock string,
    first_seen timestamp, last_seen timestamp, sightings bigint, lowest_price bigint"""
PERIOD_SCHEMA = """
    link string, version bigint, price bigint, in_stock string, valid_from timestamp, valid_to timestamp,
    sightings bigint"""

# An ad that is absent for longer than this is treated as withdrawn and relisted.
SPELL_GAP_HOURS = 192


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per ad. The merge is order-independent, so late-arriving sightings are safe."""
    merged = states.groupBy("link").agg(
        F.max(
            F.struct(
                "last_seen", "scrape_id", "mark_model", "dealer", "price", "in_stock"
            )
        ).alias("last"),
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
        F.min("lowest_price").alias("lowest_price"),
    )
    return merged.select("link", "last.*", "first_seen", "sightings", "lowest_price")


def get_latest_states(sightings: DataFrame) -> DataFrame:
    """Return each ad's latest state based on the given sightings."""
    captured_at = F.col("captured_at")
    initial_state = {
        "first_seen": captured_at,
        "last_seen": captured_at,
        "sightings": F.lit(1),
        "lowest_price": F.col("price"),
    }
    return merge_states(sightings.withColumns(initial_state))


def build_validity_periods(sightings: DataFrame, *, split: bool) -> DataFrame:
    """Build each ad's SCD Type 2 history of price and availability. A period ends when the next one starts."""
    with_next = with_window_columns(
        sightings, ["link"], SCRAPE_ORDER, split=split, after=following("captured_at")
    )
    versioned = number_runs(
        with_next, ["link"], SCRAPE_ORDER, ["price", "in_stock"], "version", split=split
    )
    return versioned.groupBy("link", "version", "price", "in_stock").agg(
        F.min("captured_at").alias("valid_from"),
        F.when(F.every(F.col("after").isNotNull()), F.max("after.captured_at")).alias(
            "valid_to"
        ),
        F.count("*").alias("sightings"),
    )


def _get_last_periods_before(
    periods: DataFrame, processed_sightings: DataFrame, day: Column
) -> DataFrame:
    """Return each ad's last period starting before ``day``, with the period's sighting count before that day."""
    last_period = F.max(F.struct("version", "price", "in_stock", "valid_from")).alias(
        "period"
    )
    boundary_periods = (
        periods.filter(utc_date("valid_from") < day).groupBy("link").agg(last_period)
    )
    joined = null_safe_join(
        periods.select("link", "version", "sightings"), boundary_periods, ["link"]
    )
    signed_counts = joined.filter("version >= period.version").unionByName(
        processed_sightings.select("link", F.lit(-1).alias("sightings")),
        allowMissingColumns=True,
    )
    per_ad = signed_counts.groupBy("link").agg(
        F.max("period").alias("period"), F.sum("sightings").alias("before")
    )
    return per_ad.filter("period IS NOT NULL")


def recompute_periods(
    periods: DataFrame,
    processed_sightings: DataFrame,
    new_sightings: DataFrame,
    first_day: Column,
) -> DataFrame:
    """Recompute periods from ``first_day`` onwards to include ``new_sightings``, which must not predate that day.

    ``processed_sightings`` are the sightings since that day already counted in the stored ``periods``. Older ones
    aren't needed: one synthetic sighting represents the period open at the start of the day, whose version and count
    are carried forward. Periods with lower versions are ignored, so they may be missing or stale.
    """
    boundary_periods = materialize(
        _get_last_periods_before(periods, processed_sightings, first_day)
    )
    synthetic = boundary_periods.selectExpr(
        "link",
        "0L AS scrape_id",
        "period.valid_from AS captured_at",
        "period.price",
        "period.in_stock",
    )
    sightings = materialize(
        synthetic.unionByName(
            processed_sightings.unionByName(new_sightings).select(*synthetic.columns)
        )
    )
    rebuilt = build_validity_periods(
        sightings, split=has_hot_group(sightings, ["link"])
    )
    count_offset = F.when(F.col("version") == 1, F.col("before") - 1)
    return null_safe_join(rebuilt, boundary_periods, ["link"], "left").withColumns(
        {
            "version": F.col("version")
            + F.coalesce(F.col("period.version") - 1, F.lit(0)),
            "sightings": F.col("sightings") + F.coalesce(count_offset, F.lit(0)),
        }
    )[rebuilt.columns]


def build_partial_spells(observations: DataFrame) -> DataFrame:
    """Pre-aggregate observations per ad and ``SPELL_GAP_HOURS`` bucket. No gap within a bucket can end a spell."""
    buckets = observations.groupBy(
        "link", period_number("captured_at", SPELL_GAP_HOURS).alias("period")
    )
    return buckets.agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count("*").alias("observations"),
    ).drop("period")


def merge_spells(intervals: DataFrame) -> DataFrame:
    """Merge each ad's partial or full spells at most ``SPELL_GAP_HOURS`` apart. The date range bounds the rows per ad."""
    window = Window.partitionBy("link").orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_spell = (
        micros_between(max_previous_end, "first_seen")
        > SPELL_GAP_HOURS * MICROS_PER_HOUR
    )
    return (
        intervals.withColumn("starts_spell", starts_spell)
        .withColumn("spell", F.count_if("starts_spell").over(window))
        .groupBy("link", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
        )
        .drop("spell")
    )
