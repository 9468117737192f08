"""Summary report: one price range per dealer and variant, compared with the client's range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import (
    has_complete_variant,
    is_client,
    is_for_order,
    is_in_stock,
)
from lotwatch.functions.text import or_default, plain_integer
from lotwatch.operators.groups import has_hot_group, number_rows, with_aggregates
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import MARKET, SCRAPE_VARIANT, VARIANT

RANGE_PRICES = ("min_price_with_discount", "min_price_no_discount", "max_price")
RANGE_GAPS = tuple(f"{price}_difference" for price in RANGE_PRICES)
NUMERIC_COLUMNS = (*RANGE_PRICES, "stock", "for_order")
SUMMARY_CELLS = (
    *VARIANT,
    "dealer",
    *RANGE_PRICES,
    *RANGE_GAPS,
    "stock",
    "for_order",
    "link",
)


def compute_price_ranges(sightings: DataFrame) -> DataFrame:
    """Aggregate price ranges and stock by scrape, variant and dealer, with a market-wide subtotal row."""
    dealer_keys = [*SCRAPE_VARIANT, "dealer"]
    ranges = (
        sightings.filter(has_complete_variant())
        .groupingSets([dealer_keys, list(SCRAPE_VARIANT)], *dealer_keys)
        .agg(
            (F.grouping("dealer") == 1).alias("is_market"),
            F.min("price").alias("min_price_with_discount"),
            F.min("full_price").alias("min_price_no_discount"),
            F.max("full_price").alias("max_price"),
            F.count_if(is_in_stock()).alias("stock"),
            F.count_if(is_for_order()).alias("for_order"),
        )
    )
    return ranges.withColumn(
        "dealer", F.when(F.col("is_market"), MARKET).otherwise(F.col("dealer"))
    )


def validate_ranges(ranges: DataFrame, compare_tasks: DataFrame) -> DataFrame:
    """Join ranges to known tasks and add ``faults``, the numeric columns that are neither blank nor an integer."""
    checks = [
        F.when(~F.trim(name).rlike(r"^[0-9]{0,9}\z"), name)
        for name in ("year", *NUMERIC_COLUMNS)
    ]
    tasks = compare_tasks.select("task_id", "client", "site", "dealer_name")
    return null_safe_join(ranges, tasks, ["task_id"]).withColumn(
        "faults", F.array_compact(F.array(*checks))
    )


def filter_invalid_ranges(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation. One invalid row causes its entire task to be rejected."""
    return validated.filter(F.size("faults") > 0)


def _join_client_ranges(validated: DataFrame) -> DataFrame:
    rejected_tasks = filter_invalid_ranges(validated).select("task_id").distinct()
    casts = {"year": plain_integer("year")} | {
        name: plain_integer(name).cast("long") for name in NUMERIC_COLUMNS
    }
    ranges = materialize(
        null_safe_join(validated, rejected_tasks, ["task_id"], "left_anti")
        .filter(~F.col("dealer").eqNullSafe(MARKET))
        .drop("faults")
        .withColumns(casts)
    )
    client_ranges = ranges.filter(is_client()).select(
        "task_id",
        *VARIANT,
        F.col("range_id").alias("client_range_id"),
        F.struct(*RANGE_PRICES).alias("own"),
    )
    joined = fan_out(
        ranges.filter(F.col("max_price").isNotNull()),
        client_ranges,
        ["task_id", *VARIANT],
        nulls_match=True,
    )
    price_gaps = {
        gap: F.col(price) - F.col(f"own.{price}")
        for gap, price in zip(RANGE_GAPS, RANGE_PRICES)
    }
    return joined.withColumns(price_gaps).drop("own")


def summarize_ranges(validated: DataFrame) -> DataFrame:
    """Compare dealer and client price ranges for the variants the client sells, ranked in display order.

    ``show_mark`` and ``show_variant`` flag the first occurrence of each label; the sheet leaves repeats blank.
    """
    joined = materialize(_join_client_ranges(validated))
    is_skewed = has_hot_group(joined, ["task_id"])
    sort_columns = [*VARIANT, "min_price_with_discount", "range_id", "client_range_id"]
    ranked = number_rows(
        joined, ["task_id"], sort_columns, "sort_rank", split=is_skewed
    )
    labels = {
        "show_mark": or_default("mark_model", ""),
        "show_variant": F.struct(
            or_default("complectation", ""), or_default("modification", ""), "year"
        ),
    }
    for flag, label in labels.items():
        labelled = ranked.withColumn("label", label)
        ranked = with_aggregates(
            labelled, ["task_id", "label"], split=is_skewed, top=F.min("sort_rank")
        )
        ranked = ranked.withColumn(flag, F.col("sort_rank") == F.col("top")).drop(
            "label", "top"
        )
    return ranked


def blank_repeated_labels(summary: DataFrame) -> DataFrame:
    """Set labels to null where they already appear in an earlier row of the sheet."""

    def null_if_repeated(name: str) -> Column:
        return F.when(
            F.col("show_mark" if name == "mark_model" else "show_variant"), F.col(name)
        )

    return summary.withColumns({name: null_if_repeated(name) for name in VARIANT})
