"""Tests for stored tables: interrupted writes, idempotency and late-arriving data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotwatch.plans.clients import comparison_backfill
from lotwatch.sources import keyed
from lotwatch.sources.dated import DatePartitionedTable
from lotwatch.sources.journal import Journal, publish, read_published
from lotwatch.sources.storage import get_shared_folder
from tests.support import (
    make_offer,
    scrape,
    make_task,
    collect_sorted_values,
    write_tables,
)


def undo_last_commit(table_dir: Path) -> None:
    """Delete the latest batch's ``_SUCCESS`` marker to simulate an interruption just before its commit."""
    max(table_dir.glob("batch=*/_SUCCESS")).unlink()


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value bigint")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_journal_reads_only_committed_batches_and_skips_duplicate_labels(
    spark, tmp_path
):
    journal = Journal(spark, str(tmp_path), "key string, value bigint")
    journal.append(make_key_value_df(spark, ("a", 1)), "first")
    journal.append(make_key_value_df(spark, ("a", 9)), "first")
    journal.append(make_key_value_df(spark, ("b", 9)), "second")
    undo_last_commit(tmp_path)
    assert collect_sorted_values(journal.read(), "value") == [1]
    journal.append_new(make_key_value_df(spark, ("a", 9), (None, 2)), ["key"], "second")
    journal.append_new(make_key_value_df(spark, (None, 9)), ["key"])
    assert collect_sorted_values(journal.read(), "value") == [1, 2]


def test_publish_supersedes_previous_version_without_deleting_it(spark, tmp_path):
    previous_df = publish(make_key_value_df(spark, ("a", 1)), str(tmp_path))
    publish(make_key_value_df(spark, ("b", 2)), str(tmp_path))
    assert collect_sorted_values(read_published(spark, str(tmp_path)), "key") == ["b"]
    assert collect_sorted_values(previous_df, "key") == ["a"]
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "nothing"))


def make_dated_key_value_df(spark, *rows):
    return make_key_value_df(spark, *rows).withColumn(
        "day", F.expr("date_add(DATE '2024-01-01', pmod(hash(key), 16))")
    )


def test_keyed_table_merges_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LIVE_BATCHES", 2)
    table = keyed.KeyedTable(
        spark, str(tmp_path), "key string, value bigint, day date", ["key"], "day"
    )
    for label, key in [("1", "a"), ("2", "b"), ("2", "b"), ("3", "c"), ("4", "a")]:
        updates_df = make_dated_key_value_df(spark, (key, 1), (None, 10))
        table.upsert(
            updates_df,
            label,
            lambda combined_df: combined_df.groupBy("key", "day").agg(
                F.sum("value").alias("value")
            ),
        )
    assert collect_sorted_values(table.read(), "key", "value") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        (None, 40),
    ]
    assert table.applied() == ["1", "2", "3", "4"]
    assert max(map(len, table.live_folders().values())) == 2


def test_small_upsert_reads_and_compacts_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LIVE_BATCHES", 1)
    table = keyed.KeyedTable(
        spark, str(tmp_path), "key string, value bigint, day date", ["key"], "day"
    )
    table.upsert(
        make_dated_key_value_df(spark, *((str(n), n) for n in range(400))), "all"
    )
    update_df = make_dated_key_value_df(spark, ("7", -7))
    assert len(table.read().inputFiles()) == 16
    assert len(table.read(keys_of=update_df).inputFiles()) == 1
    assert 1 < table.upsert(update_df, "one").count() < 100
    assert collect_sorted_values(table.read(), "value") == [
        -7,
        *(n for n in range(400) if n != 7),
    ]


def test_replace_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_daily_df(*rows):
        return spark.createDataFrame(
            [(value, date(2024, 1, day)) for day, value in rows],
            "value string, day date",
        )

    table = DatePartitionedTable(spark, str(tmp_path), "value string, day date", "day")
    table.replace(
        make_daily_df((1, "kept"), (2, "replaced"), (3, "emptied"), (4, "kept too")),
        date.min,
        date.max,
    )
    table.replace(
        make_daily_df((2, "new"), (4, "outside")), date(2024, 1, 2), date(2024, 1, 3)
    )
    assert collect_sorted_values(table.read(), "value") == ["kept", "kept too", "new"]


def test_partial_backfill_preserves_other_dates(spark, tmp_path):
    offers = [make_offer(n, 1, "Own") for n in (1, 2)]
    data_dir = write_tables(
        tmp_path,
        compare_tasks=[make_task(1)],
        scrapes=[scrape(1, 10), scrape(2, 11)],
        offers_raw=offers,
    )
    comparison_backfill(spark, data_dir, output=f"{data_dir}/out")
    write_tables(data_dir, offers_raw=[make_offer(n, 2, price=90_000) for n in (1, 2)])
    result_df = comparison_backfill(
        spark, data_dir, output=f"{data_dir}/out", first_day=date(2024, 1, 11)
    )
    assert collect_sorted_values(
        result_df, "scrape_id", "comparison_rows", "cheaper_change"
    ) == [(1, 1, None), (2, 2, 1)]
