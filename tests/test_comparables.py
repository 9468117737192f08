"""Compare nearest competitor ads with an all-pairs reference query, using a dominant dealer and tied mileages."""

import random

import pytest

from lotwatch.plans.market import used_vehicle_comparables
from tests.support import (
    assert_same_rows,
    make_offer,
    scrape,
    run_named_query,
    write_tables,
)


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_nearest_neighbour_search_matches_all_pairs_query(request, session, tmp_path):
    choice = random.Random(3).choice
    dealers = ["Big"] * 20 + ["Small", "", None]
    years = ["2020"] * 30 + ["2019", "2021", "2017", "1990"]
    offers = [
        make_offer(
            n % 3,
            n,
            choice(dealers),
            100_000 + n,
            year=choice(years),
            condition=f"{choice(range(40))} км",
        )
        for n in range(400)
    ]
    scrapes = [scrape(0), scrape(1, region=None), scrape(2, region="")]
    data_dir = write_tables(tmp_path, scrapes=scrapes, offers_raw=offers)
    comparables_df = used_vehicle_comparables(
        request.getfixturevalue(session), data_dir
    )
    assert_same_rows(
        comparables_df, run_named_query(data_dir, "used_vehicle_comparables")
    )
