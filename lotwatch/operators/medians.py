"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.groups import with_window_columns, running_sum, with_aggregates


def build_histogram(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group, returning the columns ``value`` and ``weight``."""
    return rows.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("weight")
    )


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], output_col: str, *, split: bool
) -> DataFrame:
    """Compute each group's median and total ``weight`` from a histogram, ignoring null values.

    For an even count, the median is the mean of the two middle values. Spark's ``percentile`` keeps a group's
    distinct values in memory, so with ``split`` the median is derived from cumulative counts instead.
    """
    histogram = histogram.filter(F.col("value").isNotNull())
    if not split:
        median = F.percentile("value", 0.5, F.col("weight"))
        return histogram.groupBy(*keys).agg(
            median.alias(output_col), F.sum("weight").alias("weight")
        )

    merged = histogram.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    with_totals = with_aggregates(merged, keys, split=True, total=F.sum("weight"))
    cumulative = with_window_columns(
        with_totals, keys, ["value"], split=True, reached=running_sum("weight")
    )
    median_rows = cumulative.filter(
        "2 * reached >= total AND 2 * (reached - weight) <= total"
    )
    return median_rows.groupBy(*keys).agg(
        F.avg("value").alias(output_col), F.max("total").alias("weight")
    )
