"""Compare the skew-safe operators with pure Python results, using data where one hot key has a third of the rows."""

import random
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import groups
from lotwatch.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    fan_out,
    null_safe_join,
)
from lotwatch.operators.medians import build_histogram, compute_medians
from tests.support import collect_rows, collect_sorted_values

KEYS = ["hot"] * 4 + [None, "", "a", "b", "c", "d", "e", "f"]
rng = random.Random(7)
ROWS = [
    (rng.choice(KEYS), place, rng.choice([None, -2, 1, 1, 5]))
    for place in rng.sample(range(900), 600)
]
GROUPS = {
    key: sorted((place, value) for row_key, place, value in ROWS if row_key == key)
    for key in KEYS
}
parametrize_split = pytest.mark.parametrize(
    "split", [False, True], ids=["window", "split"]
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, place int, amount bigint")


def aggregate_non_null(agg_func, values):
    return (
        agg_func(non_null)
        if (non_null := [value for value in values if value is not None])
        else None
    )


def get_max_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@parametrize_split
def test_window_functions_are_correct_across_split_boundaries(rows, split):
    window_columns = {
        "number": groups.row_number(),
        "total": groups.running_sum("amount"),
        "low": groups.running_min("amount"),
        "high": groups.running_max("amount"),
        "before": groups.previous("amount"),
        "after": groups.following("amount"),
    }
    actual = {
        row["place"]: row
        for row in collect_rows(
            groups.with_window_columns(
                rows, ["key"], ["place"], split=split, **window_columns
            )
        )
    }
    assert len(actual) == len(ROWS)
    for group in GROUPS.values():
        amounts = [amount for _, amount in group]
        neighbours = [None, *({"amount": amount} for amount in amounts), None]
        for index, (place, _) in enumerate(group):
            running_aggregates = [
                aggregate_non_null(agg_func, amounts[: index + 1])
                for agg_func in (sum, min, max)
            ]
            expected = [
                index + 1,
                *running_aggregates,
                neighbours[index],
                neighbours[index + 2],
            ]
            assert [actual[place][name] for name in window_columns] == expected


@parametrize_split
def test_rows_are_numbered_from_one_in_every_group(rows, split):
    row_numbers = dict(
        collect_sorted_values(
            groups.number_rows(rows, ["key"], ["place"], "number", split=split),
            "place",
            "number",
        )
    )
    assert row_numbers == {
        place: number
        for group in GROUPS.values()
        for number, (place, _) in enumerate(group, 1)
    }


def test_first_row_includes_group_totals(rows):
    first_rows_df = groups.first_with_totals(
        rows, ["key"], ["amount", "place"], size=F.count("*")
    )
    for key, amount, place, size in collect_sorted_values(
        first_rows_df, "key", "amount", "place", "size"
    ):
        assert (amount, place) == min(
            (amount, place) for place, amount in GROUPS[key] if amount is not None
        )
        assert size == len(GROUPS[key])


@parametrize_split
def test_column_names_sort_nulls_last_and_expressions_keep_sort_direction(rows, split):
    numbered_df = groups.number_rows(
        rows, ["key"], ["amount", F.desc("place")], "number", split=split
    )
    expected = sorted(GROUPS["hot"], key=lambda row: (row[1] is None, row[1], -row[0]))
    assert [
        row[1:]
        for row in collect_sorted_values(
            numbered_df.filter("key = 'hot'"), "number", "place", "amount"
        )
    ] == expected


@parametrize_split
def test_group_aggregates_are_added_to_every_row(rows, split):
    actual = collect_rows(
        groups.with_aggregates(
            rows, ["key"], split=split, size=F.count("*"), first=F.min("place")
        )
    )
    assert len(actual) == len(ROWS)
    assert all(
        (row["size"], row["first"])
        == (len(GROUPS[row["key"]]), GROUPS[row["key"]][0][0])
        for row in actual
    )


@parametrize_split
def test_run_numbering_uses_null_safe_equality(rows, split):
    run_numbers = dict(
        collect_sorted_values(
            groups.number_runs(
                rows, ["key"], ["place"], ["amount"], "run", split=split
            ),
            "place",
            "run",
        )
    )
    for group in GROUPS.values():
        for number, (_, run) in enumerate(groupby(group, key=lambda row: row[1]), 1):
            assert {run_numbers[place] for place, _ in run} == {number}


@parametrize_split
@pytest.mark.parametrize("column", ["place", "amount"])
def test_medians_are_exact(rows, split, column):
    medians_df = compute_medians(
        build_histogram(rows, ["key"], column), ["key"], "median", split=split
    )
    values_by_key = {
        key: [row[column == "amount"] for row in group] for key, group in GROUPS.items()
    }
    assert dict(collect_sorted_values(medians_df, "key", "median")) == {
        key: aggregate_non_null(median, values_by_key[key]) for key in values_by_key
    }


def test_hot_group_must_be_both_large_and_skewed(spark):
    uniform_df = spark.range(900_000)
    skewed_df = uniform_df.withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    assert groups.has_hot_group(skewed_df, ["key"])
    assert not groups.has_hot_group(skewed_df.limit(9_000), ["key"])
    assert not groups.has_hot_group(uniform_df, ["id"])


def test_split_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    single_key_df = session.range(64_000).withColumn("key", F.lit("hot"))
    numbered_df = groups.with_window_columns(
        single_key_df, ["key"], ["id"], split=True, number=groups.row_number()
    )
    assert get_max_partition_share(numbered_df.filter("number = id + 1")) < 0.2
    assert numbered_df.filter("number <> id + 1").isEmpty()


def test_null_safe_join_matches_null_keys(spark, rows):
    names_df = spark.createDataFrame(
        [(None, "nobody"), ("a", "A")], "key string, name string"
    )
    assert null_safe_join(rows, names_df, ["key"]).count() == len(GROUPS[None]) + len(
        GROUPS["a"]
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_fan_out_distributes_hot_join_key_across_partitions(spark, rows, nulls_match):
    hot_key_rows = [("hot", number) for number in range(300)]
    right_df = spark.createDataFrame(
        [*hot_key_rows, (None, -1), ("x", -2)], "key string, partner int"
    )
    joined_df = fan_out(rows.coalesce(1), right_df, ["key"], nulls_match=nulls_match)
    assert joined_df.columns == ["key", "place", "amount", "partner"]
    assert (
        joined_df.count()
        == joined_df.distinct().count()
        == 300 * len(GROUPS["hot"]) + nulls_match * len(GROUPS[None])
    )
    assert get_max_partition_share(joined_df) < 0.8


def test_broadcast_hint_is_applied_only_within_size_limit(rows):
    assert broadcast_if_small(rows, MAX_BROADCAST_BYTES + 1) is rows
    assert broadcast_if_small(rows, 100) is not rows
