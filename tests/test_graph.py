"""Compare the iterative algorithms with pure Python reference implementations."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from lotwatch.operators.graph import (
    MAX_SEPARATE_LEVELS,
    breadth_first_search,
    connected_components,
)
from lotwatch.plans.market import dealer_pressure_rank
from lotwatch.plans.models import dealer_price_levels
from tests.page_model import group_rows
from tests.support import assert_same_rows, run_named_query, collect_sorted_values


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    nodes = [f"n{index:03}" for index in range(300)]
    shuffled = random.Random(3).sample(nodes[100:200], 100)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *zip(shuffled, shuffled[1:]),
        *[(nodes[-1], node) for node in nodes[200:]],
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a string, b string")
    )
    assert collect_sorted_values(components_df, "node", "component") == [
        (n, n[:2] + "00") for n in nodes if not n.endswith("00")
    ]


def test_bfs_finds_shortest_paths_and_handles_cycles(spark):
    edges = ["ab", "ac", "bd", "cd", "da", "de", "ee", "ef", "fb", "xy"]
    edges_df = spark.createDataFrame(
        [(1, *edge) for edge in edges], "graph int, parent string, node string"
    )
    roots_df = spark.createDataFrame([(1, "a"), (2, "a")], "graph int, node string")
    assert collect_sorted_values(
        breadth_first_search(roots_df, edges_df, "graph"),
        "graph",
        "node",
        "parent",
        "depth",
    ) == [
        (1, "a", None, 0),
        (1, "b", "a", 1),
        (1, "c", "a", 1),
        (1, "d", "b", 2),
        (1, "e", "d", 3),
        (1, "f", "e", 4),
        (2, "a", None, 0),
    ]


def test_bfs_has_no_depth_limit(spark):
    depths = range(2 * MAX_SEPARATE_LEVELS + 2)
    edges_df = spark.range(depths[-1]).selectExpr(
        "1 AS graph", "string(id) AS parent", "string(id + 1) AS node"
    )
    roots_df = edges_df.filter("parent = '0'").selectExpr("graph", "parent AS node")
    assert collect_sorted_values(
        breadth_first_search(roots_df, edges_df, "graph"), "depth", "node"
    ) == [(depth, str(depth)) for depth in depths]


@pytest.fixture(params=["small_data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_pressure_rank_matches_reference_pagerank(
    spark, splitting_spark, folder, odd_data
):
    levels = run_named_query(folder, "dealer_levels")
    edges = []
    for market_levels in group_rows(
        levels, lambda level: (level["scrape_id"], level["variant"])
    ).values():
        min_price, cheapest_dealer = min(
            (level["price"], level["dealer"]) for level in market_levels
        )
        edges += [
            (level["dealer"], cheapest_dealer)
            for level in market_levels
            if level["price"] > min_price
        ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    dealers = {level["dealer"] for level in levels}
    scores = dict.fromkeys(dealers, 1 / len(dealers))
    for _ in range(20):
        contributions = dict.fromkeys(
            dealers,
            sum(scores[dealer] for dealer in dealers if not out_degree[dealer])
            / len(dealers),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            dealer: 0.15 / len(dealers) + 0.85 * contributions[dealer]
            for dealer in dealers
        }

    expected = [
        dict(
            dealer=d,
            votes_received=in_degree[d],
            votes_given=out_degree[d],
            score=scores[d],
        )
        for d in dealers
    ]
    assert_same_rows(
        dealer_pressure_rank(splitting_spark if folder == odd_data else spark, folder),
        expected,
    )


def test_price_levels_match_alternating_fit_of_variant_and_dealer_effects(
    spark, folder
):
    ads = [
        ad
        for ad in run_named_query(folder, "last_priced_sightings")
        if ad["variant"] and ad["dealer"]
    ]
    ads_by_dealer = group_rows(ads, lambda ad: ad["dealer"])
    ads_by_variant = group_rows(ads, lambda ad: ad["variant"])

    def fit_effects(groups, other_column, other_effects):
        return {
            key: fmean(
                math.log(ad["price"]) - other_effects[ad[other_column]]
                for ad in group_ads
            )
            for key, group_ads in groups.items()
        }

    dealer_effects = dict.fromkeys(ads_by_dealer, 0.0)
    for _ in range(10):
        dealer_effects = fit_effects(
            ads_by_dealer,
            "variant",
            fit_effects(ads_by_variant, "dealer", dealer_effects),
        )

    variant_counts = {
        dealer: len({ad["variant"] for ad in dealer_ads})
        for dealer, dealer_ads in ads_by_dealer.items()
    }
    expected = [
        dict(
            dealer=dealer,
            ads=len(dealer_ads),
            variants=variant_counts[dealer],
            price_factor=math.exp(dealer_effects[dealer]),
        )
        for dealer, dealer_ads in ads_by_dealer.items()
    ]
    assert_same_rows(dealer_price_levels(spark, folder), expected)
