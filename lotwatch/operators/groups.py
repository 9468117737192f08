"""Skew-safe window functions and per-group aggregations.

A window function processes each group in a single task. That is the cheapest plan while groups are small, so
callers check ``has_hot_group`` first and pass the result as ``split``. With ``split``, values are computed per
partition and then combined. Both paths produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwatch.operators.joins import null_safe_join, get_shuffle_partitions
from lotwatch.sources.storage import materialize, materialize_table

MAX_GROUP_ROWS_SETTING = "spark.lotwatch.maxGroupRows"
MIN_GROUP_LIMIT = 50_000
MAX_GROUP_LIMIT = 5_000_000
MIN_PROBE_BUCKETS = 256

Order = Sequence[Column | str]


@dataclass(frozen=True)
class GroupSizes:
    """Row counts for a table and its hot groups.

    ``hot`` is a predicate matching the hot groups, with a few false positives, or None if no group is hot.
    """

    n_rows: int
    n_hot_rows: int
    hot: Column | None


def measure_groups(rows: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Count the rows and detect groups that are too large for a single task.

    Unless ``MAX_GROUP_ROWS_SETTING`` is configured, the threshold is the average partition size, clamped to fixed
    bounds. Rows are counted per hash bucket, so the collected result is bounded regardless of key cardinality.
    """
    n_partitions = get_shuffle_partitions(rows)
    n_buckets = max(n_partitions, MIN_PROBE_BUCKETS)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    default_limit = min(max(n_rows // n_partitions, MIN_GROUP_LIMIT), MAX_GROUP_LIMIT)
    limit = int(rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(default_limit)))
    skew_threshold = max(limit, 2 * n_rows / n_buckets)
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    return GroupSizes(
        n_rows,
        sum(map(bucket_counts.get, hot_buckets)),
        bucket.isin(hot_buckets) if hot_buckets else None,
    )


def find_hot_rows(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot groups, with a few false positives, or None if no group is hot."""
    return measure_groups(rows, keys).hot


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether partitioning by ``keys`` would overload a task."""
    return find_hot_rows(rows, keys) is not None


def nulls_last(order_by: Order) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions, leaving ``Column`` objects unchanged."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark also applies this limit before the shuffle, so hot groups are reduced map-side.
    """
    window = Window.partitionBy(*keys).orderBy(*nulls_last(order_by))
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def first_with_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each group's first row (nulls last) and its aggregates, using map-side partial aggregation for both."""
    sort_key = F.struct(
        *[field for name in order_by for field in (F.isnull(name), name)]
    )
    first_row = F.min_by(
        F.struct(*[name for name in rows.columns if name not in keys]), sort_key
    )
    grouped = rows.groupBy(*keys).agg(
        first_row.alias("_first"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return grouped.select(*keys, "_first.*", *aggregates)


def with_aggregates(
    rows: DataFrame, keys: Sequence[str], *, split: bool, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row."""
    if not split:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    partitioned = materialize(rows.withColumn("_slice", F.spark_partition_id()))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    # The set has at most one entry per partition, and replicates the aggregates only to partitions that need them.
    totals = partitioned.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_slice").alias("_slice")
    )
    return null_safe_join(
        partitioned, totals.withColumn("_slice", F.explode("_slice")), [*keys, "_slice"]
    ).drop("_slice")


@dataclass(frozen=True)
class WindowStep:
    """A window function that can be evaluated per partition and combined across partition boundaries."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def _running_step(
    agg_fn: Callable[..., Column],
    value: Column | str,
    combine_fn: Callable[..., Column],
) -> WindowStep:
    return WindowStep(
        within=lambda window: agg_fn(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=agg_fn(value),
        across=lambda name, window: agg_fn(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine_fn,
    )


def _offset_step(
    offset_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
    columns: Sequence[str],
) -> WindowStep:
    value = F.struct(*columns)
    return WindowStep(
        within=lambda window: offset_fn(value).over(window),
        summary=boundary_fn(value, "_place"),
        across=lambda name, window: offset_fn(name).over(window),
        combine=F.coalesce,
    )


def row_number() -> WindowStep:
    """Return a step for the 1-based row number within the group, as a bigint."""
    return _running_step(F.sum, F.lit(1), _null_safe_add)


def running_sum(value: Column | str) -> WindowStep:
    """Return a step for the cumulative sum, including the current row."""
    return _running_step(F.sum, value, _null_safe_add)


def running_min(value: Column | str) -> WindowStep:
    """Return a step for the cumulative minimum, including the current row."""
    return _running_step(F.min, value, F.least)


def running_max(value: Column | str) -> WindowStep:
    """Return a step for the cumulative maximum, including the current row."""
    return _running_step(F.max, value, F.greatest)


def previous(*columns: str) -> WindowStep:
    """Return a lag step: a struct of ``columns`` from the previous row, or null on a group's first row."""
    return _offset_step(F.lag, F.max_by, columns)


def following(*columns: str) -> WindowStep:
    """Return a lead step: a struct of ``columns`` from the next row, or null on a group's last row."""
    return _offset_step(F.lead, F.min_by, columns)


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID (``_slice``) and a row ID (``_place``).

    Row IDs are consecutive within a partition. The range boundaries are sampled, so the result is materialized
    to give both downstream branches the same partitions.
    """
    return materialize(
        rows.repartitionByRange(get_shuffle_partitions(rows), *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    *,
    split: bool,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties.

    With ``split``, this needs one less shuffle than ``with_window_columns``: it only adds an offset to the row ID.
    """
    if not split:
        return with_window_columns(
            rows, keys, order_by, split=False, **{output_col: row_number()}
        )

    partitioned = _range_partition(rows, keys, nulls_last(order_by))
    sizes = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    # Materializing the offsets gives Spark size statistics, so it can broadcast them if they are small.
    offsets = materialize_table(
        sizes.select(
            *keys, "_slice", (running_count - F.col("_last_place")).alias("_offset")
        )
    )
    numbered = null_safe_join(
        partitioned, offsets, [*keys, "_slice"], "left"
    ).withColumn(output_col, F.col("_place") + F.col("_offset"))
    return numbered.drop("_slice", "_place", "_offset")


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    split: bool,
    **steps: WindowStep,
) -> DataFrame:
    """Add one column per window step, evaluated over each group. ``order_by`` must have no ties."""
    order_by = nulls_last(order_by)
    if not split:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: step.within(window) for name, step in steps.items()}
        )

    partitioned = _range_partition(rows, keys, order_by)
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = {name: f"_carried_{name}" for name in steps}
    carry_values = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[step.summary.alias(name) for name, step in steps.items()])
        .withColumns(
            {
                carry_cols[name]: step.across(name, summary_window)
                for name, step in steps.items()
            }
        )
        .withColumn("_slices", F.count("*").over(Window.partitionBy(*keys)))
        .filter("_slices > 1")
        .select(*keys, "_slice", *carry_cols.values())
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy("_place")
    exprs = {
        name: step.combine(step.within(local_window), F.col(carry_cols[name]))
        for name, step in steps.items()
    }
    # Safe to broadcast: only groups that cross a range boundary have carry values, at most two rows per partition.
    combined = null_safe_join(
        partitioned, F.broadcast(carry_values), [*keys, "_slice"], "left"
    ).withColumns(exprs)
    return combined.drop("_slice", "_place", *carry_cols.values())


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_cols: Sequence[str],
    output_col: str,
    *,
    split: bool,
) -> DataFrame:
    """Assign a 1-based ID to each run of consecutive equal values in a group, using null-safe equality."""
    lagged = with_window_columns(
        rows, keys, order_by, split=split, _before=previous(*value_cols)
    )
    is_run_start = ~F.col("_before").eqNullSafe(F.struct(*value_cols))
    numbered = with_window_columns(
        lagged,
        keys,
        order_by,
        split=split,
        **{output_col: running_sum(is_run_start.cast("long"))},
    )
    return numbered.drop("_before")
