"""Compare sketch estimates with exact results, using enough rows to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from lotwatch.plans import market
from tests.page_model import group_rows
from tests.support import (
    make_offer,
    collect_rows,
    scrape,
    run_named_query,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture(scope="module")
def large_data(tmp_path_factory):
    rng = random.Random(2)
    offers = [
        make_offer(
            day,
            seq,
            rng.choice(
                [
                    f"small-{rng.randrange(50_000)}",
                    f"large-{int(rng.paretovariate(0.7))}",
                ]
            ),
            rng.randrange(10_000, 900_000),
            link=f"ad-{rng.randrange(150_000)}",
        )
        for day in (8, 9, 14, 15, 30)
        for seq in range(20_000)
    ]
    scrapes = [scrape(day, day) for day in (8, 9, 14, 15, 30)]
    return write_tables(
        tmp_path_factory.mktemp("large"), scrapes=scrapes, offers_raw=offers
    )


@pytest.fixture(params=["large_data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_offers_with_headers(data_dir):
    headers = {
        row["scrape_id"]: dict(row, day=row["captured_at"].date())
        for row in read_table_rows(data_dir, "scrapes")
    }
    offers = [
        row
        for row in read_table_rows(data_dir, "offers_raw")
        if row["link"] is not None
    ]
    return [
        row | headers[row["scrape_id"]] for row in offers if row["scrape_id"] in headers
    ]


def test_market_size_approximates_distinct_counts(spark, folder):
    def get_market_key(row):
        return row["day"] - timedelta(row["day"].weekday()), row["region"], row["mark"]

    offers_by_market = group_rows(read_offers_with_headers(folder), get_market_key)
    estimates = collect_rows(market.approx_market_size(spark, folder))
    assert len(estimates) == len(offers_by_market)
    for row in estimates:
        offers = offers_by_market[row["week"], row["region"], row["mark"]]
        assert row["scrapes"] == len({offer["scrape_id"] for offer in offers})
        assert row["ads"] == pytest.approx(
            len({offer["link"] for offer in offers}), rel=0.03, abs=1
        )
        assert row["dealers"] == pytest.approx(
            len({offer["dealer"] for offer in offers} - {"", None}), rel=0.03
        )


def test_rolling_counts_deduplicate_ads_across_days(spark, folder):
    offers_by_region_day = group_rows(
        read_offers_with_headers(folder), lambda row: (row["region"], row["day"])
    )
    estimates = collect_rows(market.approx_rolling_ads(spark, folder))
    assert len(estimates) == len(offers_by_region_day)
    for row in estimates:
        for column, window_days in (
            ("ads_day", 1),
            ("ads_week", 7),
            ("ads_to_date", 99),
        ):
            daily_offers = [
                offers_by_region_day.get(
                    (row["region"], row["day"] - timedelta(offset)), []
                )
                for offset in range(window_days)
            ]
            assert row[column] == pytest.approx(
                len({offer["link"] for offers in daily_offers for offer in offers}),
                rel=0.03,
                abs=1,
            )


def test_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, large_data, tmp_path
):
    offers = read_table_rows(large_data, "offers_raw")
    replayed_dir = write_tables(
        tmp_path,
        scrapes=read_table_rows(large_data, "scrapes"),
        offers_raw=offers[::-3],
    )
    write_tables(replayed_dir, offers_raw=offers[::-1])
    for job in (market.approx_market_size, market.approx_rolling_ads):
        assert collect_sorted_values(
            job(spark, replayed_dir), "*", "*"
        ) == collect_sorted_values(job(spark, large_data), "*", "*")


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    sightings = run_named_query(folder, "ad_sightings")
    priced_sightings = [
        row
        for row in sightings
        if None not in (row["price"], row["mark_model"], row["year"])
    ]
    groups = group_rows(priced_sightings, lambda row: (row["mark_model"], row["year"]))
    estimates = collect_rows(market.approx_price_quantiles(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = sorted(
            sighting["price"] for sighting in groups[row["mark_model"], row["year"]]
        )
        assert (row["sightings"], row["min_price"], row["max_price"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for column, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert row[column] in prices
            assert (
                bisect_left(prices, row[column]) <= (quantile + 0.01) * len(prices) + 1
            )
            assert (
                bisect_right(prices, row[column]) >= (quantile - 0.01) * len(prices) - 1
            )


def test_frequent_dealer_models_include_heavy_hitters_and_exclude_rare_pairs(
    spark, folder
):
    offers = [
        row
        for row in run_named_query(folder, "rank_offers")
        if row["dealer"] and row["mark_model"] is not None
    ]
    exact_counts = Counter((row["dealer"], row["mark_model"]) for row in offers)
    estimates = {
        (row["dealer"], row["mark_model"]): row
        for row in collect_rows(market.frequent_dealer_models(spark, folder))
    }
    assert estimates.keys() >= {
        pair for pair, count in exact_counts.items() if count >= 0.002 * len(offers)
    }
    for pair, row in estimates.items():
        assert row["total"] == len(offers)
        assert (
            exact_counts[pair]
            >= 0.001 * len(offers)
            >= abs(row["offers"] - exact_counts[pair])
        )
