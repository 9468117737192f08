"""Tests for the outputs written by the smaller jobs. The contact codes are synthetic test data."""

from datetime import date
from lotwatch.plans.lookups import incremental_enrichment
from lotwatch.plans.offers import offer_quarantine
from lotwatch.plans.pages import list_page_links, page_offers
from lotwatch.sources.journal import read_published
from lotwatch.sources.snapshots import OfferFilter
from lotwatch.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_offer,
    scrape,
    run_named_query,
    collect_sorted_values,
    write_tables,
)


def rows_to_cells(rows, columns):
    return [
        ["" if row[name] is None else str(row[name]) for name in columns]
        for row in rows
    ]


def test_incremental_enrichment_prefers_input_table_and_appends_each_link_once(
    spark, tmp_path
):
    def make_lookup_fetch(fetch_id, link, title):
        return dict(
            fetch_id=fetch_id,
            link=link,
            fetched_at=make_timestamp(11),
            page_title=title,
            shown_contact=f"К-{fetch_id}",
        )

    def run_enrichment(excluded_dealer="Меридол", **filters):
        options = dict(
            output=f"{data_dir}/out",
            excluded_dealer=excluded_dealer,
            wanted=OfferFilter(**filters),
        )
        return collect_sorted_values(
            incremental_enrichment(spark, data_dir, **options), "link", "origin"
        )

    data_dir = write_tables(
        tmp_path,
        scrapes=[scrape(1)],
        offers_raw=[
            make_offer(1, 1),
            make_offer(1, 2),
            make_offer(1, 3, "Сеть МЕРИДОЛ"),
            make_offer(1, 4, mark_model="Bex Two"),
        ],
        collected=[dict(seq=5, link="ad-1", contact="")],
        lookup_fetches=[
            make_lookup_fetch(2, "ad-2", "Aro"),
            make_lookup_fetch(3, "ad-3", "Aro"),
            make_lookup_fetch(4, "ad-4", "404"),
        ],
    )
    assert run_enrichment() == [
        ("ad-1", "known"),
        ("ad-2", "fetched"),
        ("ad-3", "excluded"),
        ("ad-4", "pending"),
    ]
    write_tables(data_dir, lookup_fetches=[make_lookup_fetch(5, "ad-4", "Bex")])
    assert run_enrichment(mark="Aro") == [
        ("ad-1", "known"),
        ("ad-2", "fetched"),
        ("ad-3", "excluded"),
    ]
    assert (
        run_enrichment(first_day=date(2024, 1, 11))
        == run_enrichment(region="South")
        == []
    )
    assert run_enrichment(excluded_dealer="")[2:] == [
        ("ad-3", "fetched"),
        ("ad-4", "fetched"),
    ]

    write_tables(
        data_dir,
        collected=[
            dict(seq=6, link="ad-1", contact="К-6"),
            dict(seq=7, link="ad-3", contact="К-7"),
        ],
    )
    assert_same_rows(
        incremental_enrichment(spark, data_dir, output=f"{data_dir}/out"),
        run_named_query(data_dir, "incremental_enrichment"),
    )
    stored_df = read_published(spark, f"{data_dir}/out/collected")
    assert collect_sorted_values(stored_df, "contact") == [
        "",
        "К-2",
        "К-3",
        "К-5",
        "К-6",
        "К-7",
    ]
    assert [
        contact
        for _, contact in collect_sorted_values(stored_df, "seq", "contact")[-2:]
    ] == ["К-6", "К-7"]
    assert len(set(collect_sorted_values(stored_df, "seq"))) == 6


def test_quarantine_writes_valid_and_invalid_offers_separately(spark, tmp_path):
    offers = [
        make_offer(1, 1),
        make_offer(1, 1),
        make_offer(1, 2, year="б/г", link="ad-1"),
        dict(scrape_id=2, arrival_seq=3),
    ]
    offer_quarantine(
        spark,
        write_tables(tmp_path, scrapes=[scrape(1)], offers_raw=offers),
        output=str(tmp_path),
    )
    assert collect_sorted_values(
        read_published(spark, f"{tmp_path}/sound"), "arrival_seq"
    ) == [1]
    invalid_rows = collect_sorted_values(
        read_published(spark, f"{tmp_path}/faulty"), "year", "reasons"
    )
    assert invalid_rows == [
        ("б/г", ["incomplete_variant", "repeated_link"]),
        (None, ["empty_record"]),
    ]


def test_extracted_offers_match_raw_offers_schema(spark, odd_data, tmp_path):
    page_offers(spark, odd_data, output=str(tmp_path))
    offers_df = read_published(spark, f"{tmp_path}/offers")
    assert offers_df.dtypes == Tables(spark, odd_data)["offers_raw"].dtypes
    assert (
        read_published(spark, f"{tmp_path}/failed_extractions").count()
        == offers_df.filter("year IS NULL").count()
        > 0
    )


def test_unsupported_detail_scrapes_are_reported(spark, odd_data, tmp_path):
    list_page_links(spark, odd_data, output=str(tmp_path))
    assert (
        collect_sorted_values(read_published(spark, f"{tmp_path}/unsupported"), "url")
        == ["x"] * 3
    )
