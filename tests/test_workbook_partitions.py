"""Tests for writing workbooks in the partition that holds their scrape's offers. Offers and clients are synthetic."""

import re

import pytest

from lotwatch.operators.groups import MAX_GROUP_ROWS_SETTING
from lotwatch.operators.report_sizes import measure_reports
from tests.support import scrape, collect_sorted_values


@pytest.mark.parametrize(("limit", "n_hot_rows", "hot"), [(6, 2, [3]), (5, 8, [1, 3])])
def test_detects_hot_scrapes_by_row_count_after_fan_out(spark, limit, n_hot_rows, hot):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, str(limit))
    offers_df = session.createDataFrame(
        [(scrape_id,) for scrape_id in (1, 1, 1, 2, 2, 2, 3, 4, None)],
        "scrape_id bigint",
    )
    task_scrape_pairs = [
        (1, 1),
        (2, 1),
        (3, 2),
        (None, 3),
        (None, 3),
        (4, 5),
        (5, None),
    ]
    sizes = measure_reports(
        offers_df,
        session.createDataFrame(task_scrape_pairs, "task_id bigint, scrape_id bigint"),
    )
    assert (sizes.n_rows, sizes.n_hot_rows) == (11, n_hot_rows)
    assert (
        collect_sorted_values(offers_df.filter(sizes.hot).distinct(), "scrape_id")
        == hot
    )
