"""Tests for concurrent runs against a shared store."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from lotwatch.operators.ranking import rank_offers
from lotwatch.plans.inputs import load_offer_feed
from lotwatch.sources import storage
from lotwatch.sources.locations import registered
from lotwatch.sources.sheet_files import SheetSink
from lotwatch.sources.snapshots import SnapshotStore
from tests.support import make_offer, scrape, collect_sorted_values, write_tables


@pytest.fixture
def feed(spark, tmp_path):
    scrapes = [
        scrape(1, 8),
        scrape(2, 8, url="other"),
        scrape(3, 9),
        scrape(4, 10, url="third"),
    ]
    offers = [make_offer(scrape_id, seq) for scrape_id in range(1, 5) for seq in (1, 2)]
    return load_offer_feed(
        spark, write_tables(tmp_path, scrapes=scrapes, offers_raw=offers)
    )


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, f"{tmp_path}/my store")


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    barrier = Barrier(8)

    def claim_all(run_id):
        for claim_id in range(40):
            barrier.wait(60)
            yield storage.try_claim_folder(
                spark,
                f"{tmp_path}/claims/{claim_id}",
                f"{tmp_path}/{run_id}-{claim_id}",
                str(run_id),
            )

    with ThreadPoolExecutor(8) as pool:
        results = list(pool.map(lambda run_id: list(claim_all(run_id)), range(8)))
    assert list(map(sum, zip(*results))) == [1] * 40


def test_concurrent_loads_store_each_scrape_exactly_once(spark, feed, store, tmp_path):
    barrier = Barrier(3)

    def rank_after_barrier(missing_scrapes):
        barrier.wait(60)
        return rank_offers(feed.only(missing_scrapes))

    def make_loader(condition):
        return lambda: SnapshotStore(spark, store.journal.path).load(
            feed.scrapes.filter(condition), rank_after_barrier
        )

    storage.run_concurrently(
        spark,
        make_loader("scrape_id IN (1, 3)"),
        make_loader("scrape_id IN (2, 3)"),
        make_loader("true"),
    )
    assert collect_sorted_values(store.read(), "scrape_id") == [1, 1, 2, 2, 3, 3, 4, 4]
    assert [batch.number for batch in store.journal.batches()] == [1, 2, 3]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("my store/**/*.parquet")
        )
        == 8
    )


def test_sink_registration_is_thread_safe(spark):
    session, barrier = spark.newSession(), Barrier(6)

    def register_sink(_):
        barrier.wait(60)
        with registered(session, SheetSink) as name:
            return name

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(register_sink, range(6))) == [SheetSink.name()] * 6
