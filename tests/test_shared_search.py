"""Tests for skewed joins: most tasks share one search, so its offers are salted before being joined to the tasks."""

import pytest

from lotwatch.cli import discover_jobs
from lotwatch.operators.joins import PARTNERS_PER_SALT
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_offer,
    running_ahead,
    scrape,
    run_named_query,
    make_task,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables()
    tables["scrapes"].append(scrape(-5))
    tables["offers_raw"] += [
        dict(row, scrape_id=-5) for row in tables["offers_raw"] if row["scrape_id"] == 5
    ]
    tables["compare_tasks"] += [
        make_task(1_000 + i) for i in range(2 * PARTNERS_PER_SALT + 1)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("shared_search"), **tables)

    def check_job(job_name):
        assert_same_rows(
            discover_jobs()[job_name](spark, data_dir),
            run_named_query(data_dir, job_name),
        )

    with running_ahead(request, check_job) as futures:
        yield futures


def test_names_with_common_prefix_match_correct_dealer(spark, tmp_path):
    dealers = [f"Motor Group {i:03} {i:03}" for i in range(2 * PARTNERS_PER_SALT + 1)]
    data_dir = write_tables(
        tmp_path,
        scrapes=[scrape(1)],
        offers_raw=[make_offer(1, i, dealer) for i, dealer in enumerate(dealers)],
        compare_tasks=[
            make_task(i, dealer_name=f"{dealer}x") for i, dealer in enumerate(dealers)
        ],
    )
    suggestions = collect_sorted_values(
        discover_jobs()["client_name_mismatches"](spark, data_dir),
        "task_id",
        "suggestion",
        "distance",
    )
    assert suggestions == [(i, dealer, 1) for i, dealer in enumerate(dealers)]
