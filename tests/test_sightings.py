"""Tests that ad sightings are numbered using only their key columns. Offers are synthetic."""

import pytest

from lotwatch.operators.feed import SCRAPE_ORDER
from lotwatch.operators.groups import MAX_GROUP_ROWS_SETTING, number_rows
from lotwatch.plans.inputs import load_offer_feed
from lotwatch.plans.offers import ad_sightings
from tests.support import make_offer, scrape, collect_sorted_values, write_tables


def get_shuffled_columns(plan) -> list[set[str]]:
    """Return the output column names of each shuffle in a physical plan."""
    output, children = plan.output(), plan.children()
    node_columns = (
        [{output.apply(n).name() for n in range(output.size())}]
        if plan.nodeName() == "Exchange"
        else []
    )
    return node_columns + [
        columns
        for n in range(children.size())
        for columns in get_shuffled_columns(children.apply(n))
    ]


def test_offer_and_header_text_columns_are_shuffled_once(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffles = get_shuffled_columns(
        ad_sightings(session, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert sum("modification" in columns for columns in shuffles) == 1
    assert sum("search_url" in columns for columns in shuffles) == 1
    assert not any({"link", "search_url"} <= columns for columns in shuffles)


@pytest.mark.parametrize(
    "most_rows", [1_000, 20, 0], ids=["ordinary", "one hot scrape", "all hot"]
)
def test_key_only_numbering_matches_full_rows_with_duplicate_or_missing_ids(
    spark, tmp_path, most_rows
):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, str(most_rows))
    scrapes = [
        scrape(1, 12),
        scrape(1, 12),
        scrape(2, 11),
        scrape(3, 10),
        scrape(3, 13, region="South"),
    ]
    scrapes += [scrape(4, captured_at=None), scrape(6), scrape(None, captured_at=None)]
    links = [(1, None), (2, "a"), (2, "a"), (5, ""), (7, "a"), (8, "A"), (None, "b")]
    offers = [
        make_offer(scrape_id, seq, None, link=link)
        for scrape_id in (1, 2, 3, 4, 5, None)
        for seq, link in links
    ]
    offers += [
        make_offer(2, seq, complectation=None, year="new") for seq in range(10, 40)
    ]
    data_dir = write_tables(tmp_path, scrapes=scrapes, offers_raw=offers)

    result_df = ad_sightings(session, data_dir)
    full_rows_df = load_offer_feed(session, data_dir)._placed_sightings()
    expected = collect_sorted_values(
        number_rows(full_rows_df, ["link"], SCRAPE_ORDER, "sighting_no", split=False),
        *result_df.columns,
    )
    assert collect_sorted_values(result_df, *result_df.columns) == expected
    sighting_numbers = [
        (scrape_id, sighting_no)
        for scrape_id, link, sighting_no, *_ in expected
        if scrape_id and link == "a"
    ]
    assert sighting_numbers == [(1, 3), (1, 4), (2, 2), (3, 1), (3, 5), (4, 6)]
