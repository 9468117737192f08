"""Tests that the number of shuffle partitions scales with the offer count."""

import os
import re

import pytest

from lotwatch.operators import joins
from lotwatch.operators.feed import OfferFeed
from lotwatch.operators.ranking import best_offers
from lotwatch.plans.inputs import load_offer_feed
from lotwatch.session import INPUT_SPLIT_SETTING
from lotwatch.sources.tables import Tables
from lotwatch.streaming import ledger
from tests.support import collect_sorted_values

NUM_TASKS = os.cpu_count() + 11


@pytest.fixture
def large_spark(spark, monkeypatch):
    """Return a session that partitions small inputs as if they were large, with auto-broadcast disabled."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(joins, "STREAMED_PARTITIONS", NUM_TASKS)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_rows_per_task_are_capped_regardless_of_session_partitions(spark):
    df = spark.range(1)
    assert joins.estimate_num_partitions(df, 1_000) is None
    assert joins.estimate_num_partitions(df, 10**10) * joins.MAX_ROWS_PER_TASK == 10**10


def test_filtered_offers_are_shuffled_once(large_spark, odd_data, capsys):
    feed = load_offer_feed(large_spark, odd_data)
    actual_df = best_offers(feed.only(feed.scrapes.union(feed.scrapes)))
    actual_df.explain()
    assert capsys.readouterr().out.count("Exchange") == len(
        ["offers", "wanted", "headers"]
    )
    assert actual_df.rdd.getNumPartitions() == NUM_TASKS
    expected_df = best_offers(feed).join(feed.scrapes, "scrape_id", "left_semi")
    assert collect_sorted_values(
        actual_df, *actual_df.columns
    ) == collect_sorted_values(expected_df, *actual_df.columns)


@pytest.mark.parametrize("delivered", [1_000, 1_000_000], ids=["ordinary", "hot"])
def test_ledger_deduplicates_offers_in_multiple_partitions(large_spark, delivered):
    rows = [(scrape_id, seq) for scrape_id in (1, None, 2) for seq in (1, 2, None)]
    offers_df = large_spark.createDataFrame(
        rows * 2, "scrape_id bigint, arrival_seq int"
    )
    counts_df = large_spark.createDataFrame(
        [(1, delivered), (None, 6)], "scrape_id bigint, delivered bigint"
    )
    deduplicated_df = ledger._deduplicate_offers(offers_df, counts_df)
    assert collect_sorted_values(deduplicated_df, *offers_df.columns) == rows[:6]
    assert deduplicated_df.rdd.getNumPartitions() == NUM_TASKS


def make_feed_with_size_estimate(session, data_dir, n_offers):
    """Build a feed that uses ``n_offers`` as its row count estimate for planning."""
    tables = Tables(session, data_dir)
    return OfferFeed(
        tables["offers_raw"], tables["scrapes"], hot_scrape=False, n_offers=n_offers
    )


@pytest.mark.parametrize("n_offers", [25_000_000, 150_000_000, 5_000_000_000])
def test_ranking_partition_size_stays_bounded_as_offer_count_grows(
    spark, odd_data, capsys, n_offers
):
    best_offers(
        make_feed_with_size_estimate(spark.newSession(), odd_data, n_offers)
    ).explain()
    (n_partitions,) = re.findall(
        r"hashpartitioning\(scrape_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert n_offers / int(n_partitions) <= 200_000


@pytest.mark.parametrize(
    ("n_offers", "chosen", "used"),
    [(25_000_000, None, None), (150_000_000, None, "16m"), (150_000_000, "1g", "1g")],
)
def test_buffered_shuffle_defaults_to_small_input_splits(
    spark, odd_data, n_offers, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set(INPUT_SPLIT_SETTING, chosen)
    best_offers(make_feed_with_size_estimate(session, odd_data, n_offers))
    assert session.conf.get(INPUT_SPLIT_SETTING, None) == used
