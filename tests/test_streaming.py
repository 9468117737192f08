"""Streaming results must not depend on batch boundaries, arrival order, duplicate delivery or restarts."""

import random
from pathlib import Path

import pytest

from lotwatch.plans import streams
from lotwatch.sources.journal import read_published
from lotwatch.sources.schemas import SCHEMAS
from tests.page_model import PAGE_QUERIES, PageModel
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_offer,
    running_ahead,
    scrape,
    run_named_query,
    read_table_rows,
    make_task,
    collect_sorted_values,
    write_tables,
)

# Scrape headers also arrive in batches, so many rows arrive before their header.
STREAMED_TABLES = {
    "stream_offer_ingest": ["offers_raw"],
    "stream_offer_volume": ["offers_raw"],
    "stream_undercut_alerts": ["offers_raw"],
    "stream_price_drops": ["offers_raw"],
    "stream_ad_spells": ["offers_raw"],
    "stream_lookup_upsert": ["lookup_fetches"],
    "stream_category_totals": ["list_pages"],
    "stream_link_fetch_match": ["list_pages", "ad_pages"],
    "stream_delivery_ready": [],
    "stream_scrape_ledger": ["offers_raw"],
}
NUM_DELIVERIES = 3


def undo_last_write(output_dir: Path, label_prefix: str) -> None:
    max(
        output_dir.glob(f"*/batch=*_{label_prefix}-*/_SUCCESS"),
        key=lambda marker: marker.stat().st_mtime_ns,
    ).unlink()


def simulate_interrupted_batch(output_dir: Path) -> None:
    """Simulate an interruption before the batch's last write, so that Spark replays the batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    undo_last_write(output_dir, "stream")


@pytest.fixture(scope="module")
def checks(request, spark, odd_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_job(job_name):
        job = getattr(streams, job_name)
        output_dir = root / job_name / "out"
        tables = {table: read_table_rows(odd_data, table) for table in SCHEMAS}
        streamed_tables = {
            table: tables.pop(table)
            for table in ["scrapes", *STREAMED_TABLES[job_name]]
        }
        for rows in streamed_tables.values():
            random.Random(5).shuffle(rows)
        batches_by_table = {
            table: [rows[n::NUM_DELIVERIES] for n in range(NUM_DELIVERIES)]
            for table, rows in streamed_tables.items()
        }
        if STREAMED_TABLES[job_name]:
            first, second, third = batches_by_table["scrapes"]
            batches_by_table["scrapes"] = [first + second, [], third]
        data_dir = write_tables(root / job_name, **tables)
        for batch_id in range(NUM_DELIVERIES):
            write_tables(
                data_dir,
                **{
                    table: batches[batch_id]
                    for table, batches in batches_by_table.items()
                },
            )
            result_df = job(spark, data_dir, output=str(output_dir))
            if batch_id == 1:
                simulate_interrupted_batch(output_dir)
        expected = (
            getattr(PageModel(odd_data), job_name)()
            if job_name in PAGE_QUERIES
            else run_named_query(odd_data, job_name)
        )
        assert_same_rows(result_df, list(expected))
        assert not (output_dir / "checkpoint" / "state").exists()

    with running_ahead(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("case", [(name,) for name in STREAMED_TABLES], ids="-".join)
def test_out_of_order_stream_with_interruption_matches_batch_result(checks, case):
    checks[case].result()


def test_alert_is_retracted_when_client_is_no_longer_undercut(spark, tmp_path):
    offers = [make_offer(1, 1, "Own", 100_000), make_offer(1, 2, "Rival", 90_000)]
    data_dir = write_tables(
        tmp_path, compare_tasks=[make_task(1)], scrapes=[scrape(1)], offers_raw=offers
    )
    assert collect_sorted_values(
        streams.stream_undercut_alerts(spark, data_dir, output=f"{data_dir}/out"), "gap"
    ) == [-10_000]
    write_tables(data_dir, offers_raw=[make_offer(1, 3, "Own", 90_000)])
    assert streams.stream_undercut_alerts(
        spark, data_dir, output=f"{data_dir}/out"
    ).isEmpty()


def test_late_observation_merges_two_ad_sessions(spark, tmp_path):
    scrapes = [scrape(1, 1), scrape(2, 9), scrape(3, 17)]
    data_dir = write_tables(
        tmp_path, scrapes=scrapes, offers_raw=[make_offer(1, 1), make_offer(3, 1)]
    )
    assert collect_sorted_values(
        streams.stream_ad_spells(spark, data_dir, output=f"{data_dir}/out"),
        "observations",
    ) == [1, 1]
    write_tables(data_dir, offers_raw=[make_offer(2, 1), make_offer(3, 1)])
    assert collect_sorted_values(
        streams.stream_ad_spells(spark, data_dir, output=f"{data_dir}/out"),
        "observations",
    ) == [3]


def test_windows_overlapping_unchanged_days_keep_their_counts(spark, tmp_path):
    scrapes = [
        scrape(day, captured_at=make_timestamp(day, hour))
        for day, hour in [(8, 20), (9, 7), (10, 3), (11, 1)]
    ]
    data_dir = write_tables(
        tmp_path, scrapes=scrapes, offers_raw=[make_offer(day, 1) for day in (8, 9, 11)]
    )
    streams.stream_offer_volume(spark, data_dir, output=f"{data_dir}/out")
    write_tables(data_dir, offers_raw=[make_offer(10, 1)])
    windows_df = streams.stream_offer_volume(spark, data_dir, output=f"{data_dir}/out")
    assert_same_rows(windows_df, run_named_query(data_dir, "stream_offer_volume"))


def test_bundle_is_queued_once_when_its_last_scrape_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, compare_tasks=[make_task(1), make_task(2, url="other")]
    )
    outbox_counts = []
    for new_scrape in (scrape(1), scrape(2, url="other"), scrape(3)):
        write_tables(data_dir, scrapes=[new_scrape])
        streams.stream_delivery_ready(spark, data_dir, output=f"{data_dir}/out")
        outbox_counts.append(read_published(spark, f"{data_dir}/out/outbox").count())
    assert outbox_counts == [0, 1, 1]


def test_redelivered_rows_are_quarantined_once(spark, tmp_path):
    timed_out_fetch = dict(fetch_id=1, link="ad-1", fetched_at=make_timestamp(10))
    for _ in range(2):
        data_dir = write_tables(
            tmp_path,
            offers_raw=[make_offer(9, 1)] * 2,
            lookup_fetches=[timed_out_fetch] * 2,
        )
        streams.stream_offer_ingest(spark, data_dir, output=f"{data_dir}/offers")
        streams.stream_lookup_upsert(spark, data_dir, output=f"{data_dir}/lookups")
    assert collect_sorted_values(
        read_published(spark, f"{data_dir}/offers/headerless"), "scrape_id"
    ) == [9]
    assert collect_sorted_values(
        read_published(spark, f"{data_dir}/lookups/unusable"), "failure"
    ) == ["timeout"]


def test_pending_rows_are_processed_exactly_once_after_interruption(spark, tmp_path):
    def ingest_and_count_observations(**tables):
        data_dir = write_tables(tmp_path, **tables)
        return collect_sorted_values(
            streams.stream_ad_spells(spark, data_dir, output=f"{data_dir}/out"),
            "observations",
        )

    assert (
        ingest_and_count_observations(
            offers_raw=[make_offer(1, 1), make_offer(2, 1), make_offer(9, 1)]
        )
        == []
    )
    assert ingest_and_count_observations(scrapes=[scrape(1)]) == [1]
    for _ in range(2):
        undo_last_write(tmp_path / "out", "late")
    assert ingest_and_count_observations(
        scrapes=[scrape(2), scrape(3)], offers_raw=[make_offer(3, 1)]
    ) == [3]
    assert collect_sorted_values(
        read_published(spark, f"{tmp_path}/out/waiting"), "scrape_id"
    ) == [9]


def test_stored_price_drop_is_retracted_after_price_increase(spark, tmp_path):
    scrapes = [scrape(n, 10 + n) for n in (1, 2, 3)]
    offers = [make_offer(1, 1), make_offer(2, 1, price=90_000)]
    data_dir = write_tables(tmp_path, scrapes=scrapes, offers_raw=offers)
    drops_df = streams.stream_price_drops(spark, data_dir, output=f"{data_dir}/out")
    assert collect_sorted_values(drops_df, "reduction") == [10_000]
    assert all("/drops/" in path for path in drops_df.inputFiles())
    write_tables(data_dir, offers_raw=[make_offer(3, 1, price=95_000)])
    assert streams.stream_price_drops(
        spark, data_dir, output=f"{data_dir}/out"
    ).isEmpty()
