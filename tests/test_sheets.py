"""Tests for reading and writing delimited files. The contacts and edge-case names are synthetic."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pytest

from lotwatch.plans.lookups import collected_file_import
from lotwatch.sources.locations import Location, to_arrow_uri
from lotwatch.sources.sheet_files import SheetWriter, build_sheet_name
from lotwatch.sources.sheets import SheetLayout, SheetError, read_task_sheet
from tests.support import read_sheet, collect_sorted_values

SHEET_LAYOUT = SheetLayout("offers", ("mark_model", "dealer"))
ROW_SCHEMA = "task_id bigint, report_name string, sort_rank bigint, mark_model string, dealer string"
EDGE_CASE_CELLS = [
    '"',
    "a,b",
    " x ",
    "\t",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#c",
    "😀",
    "\\N",
    "\ufeffa",
]
EDGE_CASE_CELLS += ["", None, "я" * 50_000]


def write_csv(path: Path, rows: list, encoding: str = "utf-8") -> None:
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(rows)


def test_failed_write_task_publishes_no_file_and_can_be_retried(tmp_path):
    sheet_metadata = dict(sheet="offers", task_id=1, report_name="name", part=1)
    batch = pa.record_batch(
        {"opens": [sheet_metadata, None], "chunk": [b"header\nrow\n", b"row\n"]}
    )
    writer = SheetWriter({"job": "1", **Location(f"file:{tmp_path}").as_options()})

    def yield_then_fail():
        yield batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        writer.write(yield_then_fail())
    commit_messages = [writer.write(iter([batch[:1], batch[1:]])) for _ in range(2)]
    assert not list(tmp_path.rglob("*.csv"))
    writer.commit(commit_messages[:1])
    assert [read_sheet(path) for path in tmp_path.rglob("*.csv")] == [
        [["header"], ["row"], ["row"]]
    ]


def test_truncated_sheet_name_keeps_site_and_date():
    name = build_sheet_name(2**62, f"Сравнение {'я' * 95} (кар.тест) 05.02.2024")
    assert name.startswith(f"{2**62} Сравнение яяя")
    assert name.endswith("я (кар.тест) 05.02.2024")
    assert len(name.encode()) <= 255


def test_converts_hadoop_paths_to_arrow_uris():
    assert to_arrow_uri("file:/data/a b") == "file:///data/a%20b"
    assert to_arrow_uri("hdfs://node:8020/reports") == "hdfs://node:8020/reports"
    assert to_arrow_uri("s3a://example/reports") == "s3://example/reports"


def test_task_sheet_distinguishes_null_from_empty_string(spark, tmp_path):
    (tmp_path / "oil.csv").write_bytes(
        b'url,task_id,name\n,1,""\n" a ",2,"""b"",\r\nc"\n'
    )
    tasks_df = read_task_sheet(spark, f"{tmp_path}/oil.csv", "oil_tasks")
    assert collect_sorted_values(tasks_df, *tasks_df.columns) == [
        (1, "", None),
        (2, '"b",\r\nc', " a "),
    ]


def test_rejects_sheet_with_missing_column(spark, tmp_path):
    write_csv(tmp_path / "oil.csv", [["task_id", "name"], [1, "x"]])
    with pytest.raises(SheetError, match="url"):
        read_task_sheet(spark, f"{tmp_path}/oil.csv", "oil_tasks")


def test_legacy_lookup_import_keeps_last_contact_in_file_order(spark, tmp_path):
    header = ["ссылка", "контакт"]
    write_csv(
        tmp_path / "piece 9.csv",
        [header, ["a", "К-1"], ["b", ' Ё, "№2"\nотдел '], ["c", "К-3"]],
        "cp1251",
    )
    write_csv(
        tmp_path / "piece 10.csv",
        [header, ["a", "К-9"], ["a", ""], ["c", "К-3"], ["", ""]],
        "cp1251",
    )
    contacts_df = collected_file_import(spark, str(tmp_path))
    assert collect_sorted_values(contacts_df, *contacts_df.columns) == [
        ("", "", 1, False),
        ("a", "", 3, True),
        ("b", ' Ё, "№2"\nотдел ', 1, False),
        ("c", "К-3", 2, False),
    ]
