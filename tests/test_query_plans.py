"""Tests for the physical plan properties that determine whether jobs scale to large data."""

import re
from datetime import date

import pytest

from lotwatch.analytics.history import active_ads
from lotwatch.cli import discover_jobs
from lotwatch.operators import joins
from lotwatch.plans.inputs import load_offer_feed
from tests.support import make_offer, scrape, collect_sorted_values, write_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(large_spark, small_data, capsys):
    def explain(job):
        job(large_spark, small_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["rank_offers", "best_per_dealer"])
def test_ranking_shuffles_offers_and_headers_once_each(plan_of, name):
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan_of(JOBS[name]))
        == ["scrape_id"] * 2
    )
    assert plan_of(JOBS[name]).count("Exchange") == 2


@pytest.mark.parametrize(
    "name", ["repricing_targets", "price_followers", "scrape_diff"]
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(plan_of, name):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|MapInArrow", plan_of(JOBS[name])
    )


def test_history_prunes_unused_offer_columns(plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*?)>", plan_of(JOBS["ad_lifetimes"])
    )
    assert read_schemas == [
        "scrape_id:bigint,arrival_seq:int,price_with_discount:string,link:string"
    ]


def test_markup_is_read_shuffled_and_parsed_once(plan_of):
    plan = plan_of(JOBS["card_offers"])
    assert plan.count("html:string") == plan.count("MapInArrow") == 1
    assert plan.count("Exchange hashpartitioning(page_id") == 2


@pytest.mark.parametrize(
    ("words", "most"), [(joins.MAX_FILTER_WORDS, 400), (4, 10_000)]
)
def test_key_prefilter_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(-5_000, 5_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key % 50 = 0 OR key IS NULL").selectExpr("int(key) AS key")
    candidate_keys = collect_sorted_values(
        joins.prefilter_by_keys(df, keys_df, ["key"]), "key"
    )
    assert set(collect_sorted_values(keys_df, "key")) <= set(candidate_keys)
    assert len(candidate_keys) <= most


def test_active_ads_pushes_down_scrape_id_filter(large_spark, tmp_path, capsys):
    scrape_days = {1: 1, 2: 10, 3: 20}
    data_dir = write_tables(
        tmp_path,
        scrapes=[*map(scrape, scrape_days, scrape_days.values())],
        offers_raw=[make_offer(n, n) for n in scrape_days],
    )
    active_df = active_ads(load_offer_feed(large_spark, data_dir), date(2024, 1, 12))
    active_df.explain()
    (scan,) = (
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    )
    assert (
        "GreaterThanOrEqual(scrape_id,2)" in scan
        and "LessThanOrEqual(scrape_id,2)" in scan
    )
    assert collect_sorted_values(active_df, "link") == ["ad-2"]
