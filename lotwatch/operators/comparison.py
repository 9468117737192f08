"""Compare every dealer with a task's client, and order the rows for display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import is_client, price_flag
from lotwatch.functions.text import or_default
from lotwatch.operators.groups import (
    with_window_columns,
    number_rows,
    previous,
    row_number,
    with_aggregates,
)
from lotwatch.operators.joins import fan_out
from lotwatch.sources.schemas import column_names
from lotwatch.vocabulary import CHEAPER_FILL, CLIENT_FILL, DEARER_FILL, VARIANT

COMPARISON_SCHEMA = """
    task_id bigint, position_total bigint, mark_model string, complectation string, modification string,
    year int, dealer string, price_with_discount bigint, price_no_discount bigint,
    price_with_discount_difference bigint, price_no_discount_difference bigint, position_price bigint,
    position_actual bigint, link string, stock bigint, for_order bigint, with_nds string, condition string,
    services string, tags string, photos int, region string"""
COMPARISON_COLUMNS = column_names(COMPARISON_SCHEMA)

# Identifies a comparison. Including ``scrape_id`` lets window functions reuse the offers' partitioning.
COMPARISON_KEY = ("scrape_id", "task_id")

PRICE_COLUMNS = ("price_with_discount", "price_no_discount")
HIGHLIGHT_COLUMNS = (
    "variant_start",
    "is_client",
    "with_discount_flag",
    "no_discount_flag",
)
DISPLAY_ORDER = (*VARIANT, "price_with_discount", "position_price", "position_total")

# Sort value for a missing trim on the listing sheet.
MISSING_TRIM = "empty"


def compare_to_client(
    best_offers: DataFrame, tasks: DataFrame, *, split: bool, within: Sequence[str] = ()
) -> DataFrame:
    """Join each task to its scrape's best offers and add price differences from the client's offer for each variant.

    ``tasks`` must have ``scrape_id``, ``dealer_name`` and ``region``. If the client has several rows for a
    variant, the cheapest is used, so the comparison never duplicates rows.
    ``within`` lists additional join keys, which preserve an existing partitioning by one of those columns.
    """
    task_offers = fan_out(best_offers.drop("region"), tasks, [*within, "scrape_id"])
    is_unpriced = F.col("price_with_discount").isNull()
    sort_key = F.struct(
        is_unpriced, "price_with_discount", "position_total", "price_no_discount"
    )
    client_offer = F.min(F.when(is_client(), sort_key))
    task_offers = with_aggregates(
        task_offers, [*within, *COMPARISON_KEY, *VARIANT], split=split, own=client_offer
    )
    price_diffs = {
        f"{price}_difference": F.col(price) - F.col(f"own.{price}")
        for price in PRICE_COLUMNS
    }
    return task_offers.withColumns(price_diffs).drop("own")


def sort_for_display(comparison: DataFrame, *, split: bool) -> DataFrame:
    """Add ``sort_rank``, numbering each task's rows by variant and then ascending price."""
    return number_rows(
        comparison, COMPARISON_KEY, DISPLAY_ORDER, "sort_rank", split=split
    )


def _is_variant_start() -> Column:
    return ~F.col("above").eqNullSafe(F.struct(*VARIANT))


def highlight(comparison: DataFrame, *, split: bool) -> DataFrame:
    """Number each task's rows for display and flag the client, lower and higher prices, and each variant's first row."""
    window_cols = {"sort_rank": row_number(), "above": previous(*VARIANT)}
    ordered = with_window_columns(
        comparison, COMPARISON_KEY, DISPLAY_ORDER, split=split, **window_cols
    )
    flags = {
        "variant_start": _is_variant_start(),
        "is_client": is_client(),
        "with_discount_flag": price_flag(F.col("price_with_discount_difference")),
        "no_discount_flag": price_flag(F.col("price_no_discount_difference")),
    }
    return ordered.withColumns(flags).drop("above")


def with_cell_styles(highlighted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert a sheet's flags to workbook styles: a top border for each variant and per-cell fill colours.

    Client rows are filled from the dealer column to the VAT column. Non-zero price differences get their own colour in any row.
    """
    client_fill = F.when(F.col("is_client"), CLIENT_FILL)
    fills = dict.fromkeys(
        columns[columns.index("dealer") : columns.index("with_nds") + 1], client_fill
    )
    for diff_col in fills.keys() & {f"{price}_difference" for price in PRICE_COLUMNS}:
        fills[diff_col] = (
            F.when(F.col(diff_col) < 0, CHEAPER_FILL)
            .when(F.col(diff_col) > 0, DEARER_FILL)
            .otherwise(client_fill)
        )
    styles = {f"{name}_fill": fill for name, fill in fills.items()}
    return highlighted.withColumns({**styles, "top_border": F.col("variant_start")})


def build_client_listing(
    ranked_offers: DataFrame, tasks: DataFrame, *, split: bool
) -> DataFrame:
    """Join each task to all its scrape's offers, ranked by variant and scrape position. Shared scrapes are sorted once."""
    trim = or_default("complectation", MISSING_TRIM)
    order_by = ["mark_model", trim, "raw_modification", "raw_year", "position_total"]
    window_cols = {"sort_rank": row_number(), "above": previous(*VARIANT)}
    ordered = with_window_columns(
        ranked_offers.drop("region"),
        ["scrape_id"],
        order_by,
        split=split,
        **window_cols,
    )
    flagged = ordered.withColumn("variant_start", _is_variant_start()).drop("above")
    return fan_out(flagged, tasks, ["scrape_id"]).withColumn("is_client", is_client())
