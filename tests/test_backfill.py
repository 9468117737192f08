"""Tests that the backfill partitions offers by capture date before fanning them out to comparison tasks.

The offers and clients are synthetic test data.
"""

from collections import Counter

import pytest

from lotwatch.operators import backfill
from lotwatch.operators.comparison import compare_to_client
from lotwatch.operators.groups import MAX_GROUP_ROWS_SETTING
from lotwatch.operators.joins import PARTNERS_PER_SALT
from lotwatch.operators.ranking import best_offers
from lotwatch.plans.clients import comparison_backfill
from lotwatch.plans.inputs import load_offer_feed
from lotwatch.sources import journal
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_offer,
    scrape,
    run_named_query,
    make_task,
    collect_sorted_values,
    write_tables,
)

ASSIGNED_SCHEMA = "task_id bigint, scrape_id bigint, captured_at timestamp, dealer_name string, region string"


@pytest.fixture
def large_spark(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    return session


def test_hot_search_writes_few_files_without_shuffle_after_fan_out(
    large_spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_tables(
        tmp_path,
        scrapes=[scrape(scrape_id, day=1 + scrape_id % 10) for scrape_id in range(60)],
        offers_raw=[
            make_offer(scrape_id, seq, dealer)
            for scrape_id in range(60)
            for seq, dealer in enumerate(["Own", "Rival"])
        ],
        compare_tasks=[make_task(task_id) for task_id in range(PARTNERS_PER_SALT + 1)],
    )
    original_writer = journal.committing_writer
    monkeypatch.setattr(
        journal, "committing_writer", lambda df: df.explain() or original_writer(df)
    )
    assert_same_rows(
        comparison_backfill(large_spark, data_dir, output=f"{data_dir}/out"),
        run_named_query(data_dir, "comparison_backfill"),
    )

    post_join_plan, join_marker, _ = capsys.readouterr().out.partition("Join")
    assert join_marker and "Exchange" not in post_join_plan
    files_per_partition = Counter(
        path.parent.name for path in tmp_path.glob("out/comparisons/*/*/*.parquet")
    )
    assert len(files_per_partition) == 10
    assert (
        files_per_partition.total()
        < len(files_per_partition) + large_spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("most_rows", [1_000, 20], ids=["ordinary", "one hot scrape"])
def test_salting_preserves_results_with_duplicate_or_null_ids(
    large_spark, tmp_path, monkeypatch, most_rows
):
    monkeypatch.setattr(backfill, "ROWS_PER_TASK", 1)
    large_spark.conf.set(MAX_GROUP_ROWS_SETTING, str(most_rows))
    listings = [
        (1, "Own", 100_000),
        (1, "Own", 100_000),
        (2, "Rival", 90_000),
        (3, None, 80_000),
        (None, "", 70_000),
    ]
    offers = [
        make_offer(scrape_id, *row) for scrape_id in (1, 2, None) for row in listings
    ]
    offers += [
        make_offer(2, seq, f"Dealer {seq}", mark_model=None) for seq in range(4, 40)
    ]
    feed = load_offer_feed(
        large_spark,
        write_tables(tmp_path, scrapes=[*map(scrape, (1, 1, 2, 3))], offers_raw=offers),
    )
    clients = [
        (1, "Own"),
        (1, "Rival"),
        (2, None),
        (3, "Own"),
        (None, "Own"),
        (None, ""),
    ]
    headers = [
        (1, make_timestamp(10)),
        (1, make_timestamp(11)),
        (2, make_timestamp(10)),
        (3, make_timestamp(12)),
        (None, make_timestamp(10)),
    ]
    rows = [
        (task_id, *header, dealer_name, None)
        for task_id, dealer_name in clients
        for header in headers
    ]
    assigned_df = large_spark.createDataFrame(rows, ASSIGNED_SCHEMA)

    expected_df = compare_to_client(best_offers(feed), assigned_df, split=False)
    actual_df = backfill.compare_by_date(
        feed, backfill.salt_tasks(assigned_df, feed.offers)
    )
    assert collect_sorted_values(
        actual_df, *expected_df.columns
    ) == collect_sorted_values(expected_df, *expected_df.columns)
