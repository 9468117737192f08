"""Tests for how intermediate tables are partitioned into files."""

import pytest

from lotwatch.sources.storage import (
    ID_ROWS_PER_FILE,
    repartition_by_row_count,
    materialize_table,
)
from tests.support import collect_sorted_values


@pytest.mark.parametrize(
    ("filled_per_core", "files_per_core"), [(0, 1), (2, 2), (4, 5)]
)
def test_file_count_scales_with_row_count_and_rows_are_preserved(
    spark, filled_per_core, files_per_core
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    ids_df = session.range(10_000, numPartitions=5 * cores)
    materialized_df = materialize_table(
        repartition_by_row_count(ids_df, filled_per_core * cores * ID_ROWS_PER_FILE)
    )
    assert len(materialized_df.inputFiles()) == files_per_core * cores
    assert collect_sorted_values(materialized_df, "id") == list(range(10_000))
