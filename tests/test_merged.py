"""Tests for tables that ingest new batches without scanning their history."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotwatch.plans import streams
from lotwatch.sources import merged
from lotwatch.sources.journal import Journal
from lotwatch.sources.merged import MergedTable, count_runs_to_keep
from tests.support import (
    assert_same_rows,
    make_offer,
    scrape,
    run_named_query,
    collect_sorted_values,
    write_tables,
)

SCHEMA = "key bigint, value bigint"
SIGHTING_SCHEMA = "link string, scrape_id bigint, captured_at timestamp, price bigint, in_stock string"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def corrupt_files(paths) -> dict[Path, bytes]:
    """Corrupt files so that any job reading them fails, and return their original contents."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"x" * len(content))
    return contents


@pytest.fixture
def eager_merging(monkeypatch):
    monkeypatch.setattr(merged, "MIN_RUNS_TO_MERGE", 2)
    monkeypatch.setattr(merged, "GROWTH", 0.5)


@pytest.mark.parametrize(
    "size_of",
    [lambda n: 1, lambda n: n + 1, lambda n: 10_000 - n, lambda n: 1 + n * 7919 % 1000],
)
def test_compaction_bounds_run_count_and_write_amplification(size_of):
    run_sizes, rows_rewritten = [], 0
    for batch_id in range(10_000):
        if to_merge := run_sizes[(num_kept := count_runs_to_keep(run_sizes)) :]:
            run_sizes = [*run_sizes[:num_kept], sum(to_merge)]
            rows_rewritten = rows_rewritten + sum(to_merge)
        run_sizes.append(size_of(batch_id))
        assert len(run_sizes) <= 40
    assert rows_rewritten <= 8 * sum(run_sizes)


@pytest.mark.parametrize("merge", [summed, None])
def test_each_batch_is_applied_exactly_once_across_compactions(
    spark, tmp_path, eager_merging, merge
):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["key"], merge)
    expected = Counter() if merge else {}
    assert table.read().isEmpty()
    for label, rows in enumerate(
        [{1: 5, None: 1}, {2: 7}, {}, {1: 2, None: 4}, {3: 1}]
    ):
        table.add(spark.createDataFrame(list(rows.items()), SCHEMA), str(label))
        expected.update(rows)
    assert collect_sorted_values(
        table.add(spark.createDataFrame([(9, 9)], SCHEMA), "1"), "key", "value"
    ) == [(2, 7)]
    assert Counter(collect_sorted_values(table.read(), "key", "value")) == Counter(
        expected.items()
    )
    keys_df = spark.createDataFrame([(1,), (1,), (None,), (8,)], "key bigint")
    assert collect_sorted_values(table.read(keys_of=keys_df), "key", "value") == [
        (1, expected[1]),
        (None, expected[None]),
    ]
    assert table.applied() == list("01234")
    assert len(table.runs()) < 5


def test_adding_and_compacting_small_batches_does_not_read_large_run(
    spark, tmp_path, eager_merging
):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["key"], summed)
    table.add(spark.range(200_000).selectExpr("id AS key", "1L AS value"), "history")
    original_contents = corrupt_files(tmp_path.glob("*history*/*.parquet"))
    for label in "abcd":
        table.add(
            spark.range(0, 200_000, 200).selectExpr("id AS key", "1L AS value"), label
        )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(table.runs()) == 3
    assert collect_sorted_values(
        table.read().groupBy("value").count(), "value", "count"
    ) == [(1, 199_000), (5, 1_000)]


@pytest.mark.parametrize("undone", [1, 2])
def test_interruption_during_or_after_compaction_preserves_previous_state(
    spark, tmp_path, eager_merging, undone
):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["key"], summed)
    batch_df = spark.sql("SELECT 1L AS key, 1L AS value")
    for label in "abc":
        table.add(batch_df, label)
    for marker in sorted(tmp_path.glob("*/_SUCCESS"))[-undone:]:
        marker.unlink()
    assert collect_sorted_values(table.read(), "value") == [2]
    table.add(batch_df, "c")
    assert collect_sorted_values(table.read(), "value") == [3]


def test_rejects_folder_of_full_state_snapshots(spark, tmp_path):
    Journal(spark, str(tmp_path), SCHEMA, ["key"]).append(
        spark.sql("SELECT 1L AS key, 1L AS value")
    )
    with pytest.raises(ValueError, match="new folder"):
        MergedTable(spark, str(tmp_path), SCHEMA, ["key"], summed)


def test_price_changes_merge_regardless_of_arrival_order(
    spark, tmp_path, eager_merging
):
    rng = random.Random(3)
    offers = [
        make_offer(scrape_id, seq, price=rng.randrange(90_000, 99_000))
        | {"link": f"ad-{rng.randrange(40)}"}
        for scrape_id in range(1, 6)
        for seq in range(60)
    ]
    rng.shuffle(offers)
    data_dir = write_tables(
        tmp_path,
        scrapes=[scrape(scrape_id, 10 + scrape_id % 3) for scrape_id in range(1, 6)],
    )
    for batch_id in range(3):
        write_tables(data_dir, offers_raw=offers[batch_id::3])
        drops_df = streams.stream_price_drops(spark, data_dir, output=f"{data_dir}/out")
    assert any(merged.MERGED_FROM_PREFIX in path for path in drops_df.inputFiles())
    assert_same_rows(drops_df, run_named_query(data_dir, "stream_price_drops"))


def compute_expected_periods(sightings):
    periods_by_link = {}
    for link, _, captured_at, *state in sorted(
        sightings, key=lambda row: (row[2], row[1])
    ):
        periods = periods_by_link.setdefault(link, [])
        if not periods or [periods[-1]["price"], periods[-1]["in_stock"]] != state:
            if periods:
                periods[-1]["valid_to"] = captured_at
            new_period = dict(
                link=link, version=len(periods) + 1, price=state[0], in_stock=state[1]
            )
            periods.append(
                new_period | dict(valid_from=captured_at, valid_to=None, sightings=0)
            )
        periods[-1]["sightings"] += 1
    return [period for periods in periods_by_link.values() for period in periods]
