"""Join and partitioning helpers for skewed keys."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from lotwatch.session import limit_input_splits
from lotwatch.sources.storage import materialize_table

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32
PARTNERS_PER_SALT = 64
# The prefilter bitmap allocates one 64-bit word per key, up to this limit.
MAX_FILTER_WORDS = 1 << 17
MAX_FILTER_RANGES = 32
# Target and maximum average row counts for a task that sorts its rows several times.
ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 200_000
# Above this partition count, Spark's shuffle writer buffers a task's entire output and may spill it.
STREAMED_PARTITIONS = 200


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, n_rows: int) -> int | None:
    """Estimate the partition count for ``n_rows`` rows, or return None if the default parallelism is enough."""
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if n_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return None
    return min(
        n_partitions,
        max(
            get_shuffle_partitions(rows),
            STREAMED_PARTITIONS,
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
        ),
    )


def repartition_by_key(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from the approximate row count ``n_rows``.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory needed to sort offers.
    When the shuffle writer buffers its output, input splits are also limited to keep the map tasks small.
    """
    n_partitions = estimate_num_partitions(rows, n_rows)
    if n_partitions and n_partitions > STREAMED_PARTITIONS:
        limit_input_splits(rows.sparkSession)
    return (
        rows.repartition(n_partitions, key) if n_partitions else rows.repartition(key)
    )


def semi_join_partitioned(
    rows: DataFrame, wanted: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Return the rows whose key is in ``wanted``, partitioned so ``repartition_by_key`` needs no second shuffle."""
    if not estimate_num_partitions(rows, n_rows):
        return rows.join(wanted.select(key), key, "left_semi")
    # The rows inherit the keys' partitioning. A semi join would be pushed down below the preceding operators.
    return rows.join(
        repartition_by_key(wanted.select(key), key, n_rows)
        .distinct()
        .hint("shuffle_hash"),
        key,
    )


def measure_size_bytes(rows: DataFrame, key: str) -> int:
    """Estimate the size in bytes of a table holding each row's string key and one numeric value."""
    return rows.agg(F.sum(F.octet_length(key) + ROW_OVERHEAD_BYTES)).first()[0] or 0


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_in_bytes`` is within ``MAX_BROADCAST_BYTES``."""
    return F.broadcast(rows) if size_in_bytes <= MAX_BROADCAST_BYTES else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality.

    This join never reuses the partitioning of an adjacent aggregation. Each side gets its own shuffle,
    which AQE requires to split a skewed key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter rows to the keys in ``wanted``, with a few false positives, before the shuffle of an exact join.

    Uses a Bloom-style bitmap of key hashes, which has no false negatives and is capped at 1 MiB for any key count.
    If the first key is an integer or date, its range is also pushed down to the scan to skip files and row groups.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    word_index = F.shiftrightunsigned(key_hash, 6)
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    first_key = F.col(keys[0])
    supports_range = isinstance(rows.schema[keys[0]].dataType, (IntegralType, DateType))
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("bits")
    bound_exprs = (
        [F.min(first_key).alias("least"), F.max(first_key).alias("greatest")]
        if supports_range
        else []
    )
    word_rows = (
        wanted.groupBy((word_index % MAX_FILTER_WORDS).alias("word"))
        .agg(bitmask, *bound_exprs)
        .collect()
    )

    bitmap = [0] * min(1 << len(word_rows).bit_length(), MAX_FILTER_WORDS)
    for row in word_rows:
        bitmap[row.word % len(bitmap)] |= row.bits
    words = F.split(F.lit(",".join(map(str, bitmap))), ",").cast("array<bigint>")
    if bounds := [bound for row in word_rows for bound in row[2:] if bound is not None]:
        rows = rows.filter(
            first_key.isNull() | first_key.between(min(bounds), max(bounds))
        )
    return (
        rows.filter(
            F.getbit(words[(word_index % len(bitmap)).cast("int")], bit_index) == 1
        )
        if word_rows
        else rows.limit(0)
    )


def in_ranges(column: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a pushdown predicate that covers all of the inclusive ranges.

    Beyond ``MAX_FILTER_RANGES``, the closest ranges are merged so that only the widest gaps are excluded.
    """
    if not ranges:
        return F.lit(False)
    starts, ends = zip(*sorted(ranges))
    gaps = [
        (max_end, start)
        for max_end, start in zip(accumulate(ends, max), starts[1:])
        if start > max_end + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_FILTER_RANGES - 1]
    bounds = [
        starts[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max(ends),
    ]
    return reduce(
        or_,
        [column.between(start, end) for start, end in zip(bounds[::2], bounds[1::2])],
    )


def fan_out(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Inner-join ``rows`` to ``other``, such as a scrape's offers to its tasks, salting keys with a high fan-out.

    AQE detects skew in a join's input but not in its output. Keys with many matches in ``other`` are therefore
    salted, and those matches are replicated per salt value to distribute the join across tasks.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return null_safe_join(left, right, on) if nulls_match else left.join(right, on)

    required_salts = F.least(
        F.ceil(F.count("*") / PARTNERS_PER_SALT), F.lit(get_shuffle_partitions(rows))
    )
    matchable = other if nulls_match else other.dropna(subset=list(keys))
    hot_keys = (
        matchable.groupBy(*keys)
        .agg(required_salts.alias("_lanes"))
        .filter("_lanes > 1")
    )
    if hot_keys.isEmpty():
        return join(rows, other, list(keys))

    hot_keys = materialize_table(hot_keys)
    n_salts = F.coalesce("_lanes", F.lit(1))
    salted = null_safe_join(rows, hot_keys, keys, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(*rows.columns), n_salts)
    )
    replicated = null_safe_join(other, hot_keys, keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    repartitioned = salted.drop("_lanes").repartition(
        get_shuffle_partitions(rows), *keys, "_lane"
    )
    return join(repartitioned, replicated.drop("_lanes"), [*keys, "_lane"]).drop(
        "_lane"
    )
