"""Tests for the bucketed contact store and byte-range reads of the legacy lookup file. Contacts are synthetic."""

import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwatch.sources import bucketed
from lotwatch.sources.contacts import ContactStore
from lotwatch.sources.lookup_file import read_lookup_file
from lotwatch.sources.sheets import SheetError
from lotwatch.sources.tables import Tables
from tests.support import make_arrow_table, make_timestamp, collect_sorted_values
from tests.test_sheets import write_csv


def make_skewed_contacts(spark, count):
    """Build contacts where every third row has the same link, making it a hot key."""
    link_expr = "concat('ad-', IF(id % 3 = 0, 0, id % 500)) AS link"
    return spark.range(count).selectExpr(
        "id AS seq", link_expr, "concat('К-', id) AS contact"
    )


def make_links_df(spark, *ad_ids):
    return spark.createDataFrame([(f"ad-{ad_id}",) for ad_id in ad_ids], "link string")


def get_ancestor_operators(plan, line_no):
    """Return the ancestors of the operator at ``line_no`` in a printed query plan."""
    depths = [re.search(r"\w", line).start() for line in plan[: line_no + 1]]
    return [plan[i] for i in range(line_no) if depths[i] < min(depths[i + 1 :])]


def test_incremental_run_does_not_shuffle_or_rewrite_stored_contacts(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    folder = f"{tmp_path}/dealer's 100%"
    for count in (3_000, 3_010, 3_010):
        ContactStore(session, folder).take_in(make_skewed_contacts(session, count))
    store = ContactStore(session, folder)
    assert [layer.rows for layer in store.index.layers()] == [3_000, 10]

    result_df = store.look_up(make_links_df(session, 0, 1, 1, 499, 777))
    assert collect_sorted_values(result_df, "link", "known") == [
        ("ad-0", "К-3009"),
        ("ad-1", "К-3001"),
        ("ad-499", "К-2999"),
    ]
    result_df.explain()
    plan = capsys.readouterr().out.strip().splitlines()
    scan_indices = [i for i, line in enumerate(plan) if "FileScan" in line]
    assert ["Bucketed: true" in plan[i] for i in scan_indices] == [True, True]
    for scan_index in scan_indices:
        below_join = " ".join(get_ancestor_operators(plan, scan_index)).rpartition(
            "ShuffledHashJoin"
        )[2]
        assert not re.search("Exchange|Sort|Aggregate", below_join)
    assert not session.catalog.listTables(pattern="lotwatch*")


def test_store_applies_source_edits_after_interrupted_write(spark, tmp_path):
    store = ContactStore(spark, str(tmp_path))
    store.take_in(make_skewed_contacts(spark, 6))
    store.record(make_links_df(spark, 77).withColumn("contact", F.lit("К")))
    edited_df = (
        make_skewed_contacts(spark, 6).filter("seq != 2").replace("К-1", "corrected")
    )
    store.take_in(edited_df)
    max(tmp_path.glob("by_link/batch=*/_SUCCESS")).unlink()
    store.take_in(edited_df)
    assert collect_sorted_values(
        store.look_up(make_links_df(spark, 1, 2, 77)), "link", "known"
    ) == [("ad-1", "corrected"), ("ad-77", None)]


class ContactFileWriter:
    """Writes contact files with controlled modification times and ingests them into a store."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "collected.parquet"
        self.tables = Tables(spark, str(folder))
        self.store = ContactStore(spark, f"{folder}/out")
        self.folder.mkdir()

    def deliver(self, name, day, *rows):
        records = [
            dict(seq=seq, link=f"ad-{ad_id}", contact=contact)
            for seq, ad_id, contact in rows
        ]
        pq.write_table(make_arrow_table("collected", records), self.folder / name)
        os.utime(self.folder / name, (make_timestamp(day).timestamp(),) * 2)

    def ruin_files(self):
        """Corrupt the files on purpose, preserving their sizes and timestamps."""
        for path in self.folder.iterdir():
            file_stat = path.stat()
            path.write_bytes(b"x" * file_stat.st_size)
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    def known(self):
        files = self.tables.files("collected")
        self.store.take_in(self.tables["collected"], files)
        return "".join(
            contact
            for _, contact in collect_sorted_values(
                self.store.index.read(), "link", "known"
            )
        )


def test_incremental_run_reads_only_new_contact_files(spark, tmp_path):
    writer = ContactFileWriter(spark, tmp_path)
    writer.deliver("first", 1, (1, 1, "a"), (2, 2, "b"))
    assert writer.known() == "ab"
    writer.ruin_files()
    assert writer.known() == "ab"
    writer.deliver("empty", 2)
    assert writer.known() == "ab"
    writer.deliver("second", 3, (3, 2, "c"), (4, 3, "d"))
    assert writer.known() == "acd"
    assert collect_sorted_values(writer.store.copy.read(), "given_seq") == [1, 2, 3, 4]


def test_detects_late_modified_and_deleted_files(spark, tmp_path):
    writer = ContactFileWriter(spark, tmp_path)
    writer.deliver("first", 5, (10, 1, "a"))
    writer.store.take_in(writer.tables["collected"])
    writer.deliver("second", 6, (20, 2, "b"))
    assert writer.known() == "ab"
    writer.deliver("written earlier", 2, (30, 3, "c"))
    assert writer.known() == "abc"
    writer.deliver("numbered earlier", 7, (15, 2, "x"), (16, 4, "d"))
    assert writer.known() == "abcd"
    writer.deliver("first", 8, (10, 1, "e"))
    assert writer.known() == "ebcd"
    (writer.folder / "second").unlink()
    assert writer.known() == "excd"


def test_files_rewritten_with_same_rows_are_scanned_once_and_not_recopied(
    spark, tmp_path
):
    writer = ContactFileWriter(spark, tmp_path)
    for name, day, row in [
        ("first", 1, (1, 1, "a")),
        ("second", 2, (2, 2, "b")),
        ("first", 3, (1, 1, "a")),
    ]:
        writer.deliver(name, day, row)
        writer.known()
    writer.ruin_files()
    assert writer.known() == "ab"
    assert not any(batch.replaces for batch in writer.store.copy.batches())


def test_layers_are_compacted_and_bucket_count_grows_with_table(
    spark, tmp_path, monkeypatch
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 5)
    table = bucketed.BucketedTable(
        spark, str(tmp_path), "id bigint, n bigint", "id", sum_by_id
    )
    layouts = []
    for step, count in enumerate([30, 2, 2, 1, 10], 1):
        table.add(spark.range(count).selectExpr("id", "1L AS n"), count, step)
        layouts.append([(layer.rows, layer.buckets) for layer in table.layers()])
    assert layouts[2:] == [[(30, 8), (4, 8)], [(30, 8), (4, 8), (1, 8)], [(45, 32)]]
    for num_keys in (3, 10**9):
        assert collect_sorted_values(
            table.look_up(spark.range(3), num_keys), "id", "n"
        ) == [(0, 5), (1, 4), (2, 2)]
    assert (table.read().count(), table.progress()) == (30, 5)


@pytest.fixture(scope="module")
def cutting_spark(spark):
    """Return a session that splits input files into tiny byte ranges."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "97")
    return session


def test_parallel_read_preserves_record_order_with_quoted_newlines(
    cutting_spark, tmp_path
):
    rng, fragments = random.Random(1), [
        "К",
        "Ё…",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        'a,"b"\n',
    ]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2)]
        for _ in range(150)
    ]
    records[70:70] = [["long", "link,contact\n\n" * 40], ["wide", "я" * 300]]
    write_csv(tmp_path / "contacts.csv", [["ссылка", "кон\nтакт"], *records], "cp1251")
    result_df = read_lookup_file(cutting_spark, f"{tmp_path}/contacts.csv")
    assert [
        [row.link, row.contact] for row in result_df.orderBy("seq").collect()
    ] == records
    assert result_df.select("seq.place.offset").distinct().count() > 15


@pytest.mark.parametrize("lines", ['a,5" disk\nb,c\nd,7" disk\n', 'a,b\nc,"torn\n'])
def test_malformed_quoting_raises_instead_of_merging_records(spark, tmp_path, lines):
    (tmp_path / "contacts.csv").write_text(f"link,contact\n{lines}")
    with pytest.raises(SheetError, match="quote"):
        read_lookup_file(spark, str(tmp_path))
