"""Tests for partition pruning and predicate pushdown in selective queries."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import joins
from lotwatch.plans.inputs import load_offer_feed
from lotwatch.sources import snapshots
from lotwatch.sources.snapshots import OfferFilter, SnapshotStore
from tests.support import (
    make_offer,
    count_scanned_rows,
    scrape,
    collect_sorted_values,
    write_tables,
)


def test_reading_old_scrape_prunes_other_date_partitions(spark, tmp_path):
    scrapes = [scrape(day, day) for day in range(1, 21)]
    data_dir = write_tables(
        tmp_path,
        scrapes=scrapes,
        offers_raw=[make_offer(scrape_id, 1) for scrape_id in range(1, 22)],
    )
    load_offer_feed(spark, data_dir, f"{data_dir}/archive")
    write_tables(
        data_dir,
        scrapes=[scrape(21, 2)],
        offers_raw=[make_offer(20, 1), make_offer(20, 2)],
    )
    feed = load_offer_feed(spark, data_dir, f"{data_dir}/archive")
    # Corrupt the other date partitions so the query below fails if it reads any of them.
    other_files = [
        path
        for path in tmp_path.glob("archive/offers/*/*/*")
        if not re.search("-01-(02|20)/", str(path))
    ]
    for path in other_files:
        path.write_bytes(b"x" * path.stat().st_size)
    assert len(other_files) >= 18

    scrape_ids_df = spark.createDataFrame(
        [(2,), (20,), (21,), (None,)], "scrape_id bigint"
    )
    assert collect_sorted_values(
        feed.only(scrape_ids_df).distinct(), "scrape_id", "arrival_seq"
    ) == [(2, 1), (20, 1), (20, 2), (21, 1)]


@pytest.mark.parametrize(("most", "extra"), [(32, []), (2, [10, 11])])
def test_range_filter_keeps_all_matches_and_skips_widest_gaps(
    spark, monkeypatch, most, extra
):
    monkeypatch.setattr(joins, "MAX_FILTER_RANGES", most)
    filtered_df = spark.range(100).filter(
        joins.in_ranges(F.col("id"), [(90, 91), (3, 9), (4, 5), (12, 12)])
    )
    assert collect_sorted_values(filtered_df, "id") == sorted(
        [*range(3, 10), 12, 90, 91, *extra]
    )


def make_populated_store(spark, folder, mark_model_expr: str) -> SnapshotStore:
    """Build a store of 600,000 offers in one date and region, named by a SQL expression over ``id``."""
    store = SnapshotStore(spark, str(folder))
    columns = {
        field.name: F.lit(None).cast(field.dataType) for field in store.journal.schema
    } | {
        "scrape_id": F.expr("id div 1000"),
        "position_total": F.expr("id % 1000"),
        "mark_model": F.expr(mark_model_expr),
        "snapshot_date": F.lit(date(2024, 1, 10)),
        "region_folder": F.lit("_"),
    }
    store.append_missing(spark.range(600_000).withColumns(columns))
    return store


def test_mark_and_model_filter_scans_small_fraction_of_partition(spark, tmp_path):
    store = make_populated_store(
        spark,
        tmp_path,
        "concat('Mark', id % 20, ' Model', id % 3, IF(id % 7 = 0, ' II', ''))",
    )
    result_df = store.read(OfferFilter(mark="Mark1", model="Model2")).select(
        "scrape_id"
    )
    assert result_df.count() == 10_000
    assert count_scanned_rows(result_df) <= 60_000


def test_model_only_filter_skips_other_models(spark, tmp_path, monkeypatch):
    store = make_populated_store(
        spark,
        tmp_path,
        "concat('Mark', id % 2, ' Model', id % 25, IF(id % 7 = 0, ' II', ''))",
    )
    result_df = store.read(OfferFilter(model="Model2")).select("scrape_id")
    assert result_df.count() == 24_000
    assert count_scanned_rows(result_df) <= 120_000
    assert store.read(OfferFilter(model="Model")).count() == 0
    monkeypatch.setattr(snapshots, "MAX_PUSHED_NAMES", 3)
    assert store.read(OfferFilter(model="Model2")).count() == 24_000
