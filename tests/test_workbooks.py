"""Tests for writing report workbooks and reading task workbooks. The malicious names and the password are synthetic."""

from pathlib import Path

import pytest
from lotwatch.sources.sheets import SheetLayout
from lotwatch.sources.task_workbook import read_task_workbook
from lotwatch.sources.workbook_sink import column_letters
from tests.spreadsheets import save_workbook
from tests.support import collect_sorted_values

SHEET = SheetLayout("offers", ("dealer", "stock"))
OTHER_SHEET = SheetLayout("it's <more>", ("dealer", "stock"))
ROW_SCHEMA = (
    "task_id bigint, report_name string, sort_rank bigint, dealer string, stock bigint"
)
BLUE, RED, GREEN = "DEE6EF", "E0C2CD", "DDE8CB"


def test_column_letters_continue_beyond_z():
    assert [column_letters(index) for index in (0, 25, 26, 701, 702)] == [
        "A",
        "Z",
        "AA",
        "ZZ",
        "AAA",
    ]


def test_parses_mixed_cell_types_and_numbers_tasks_across_workbooks_in_natural_order(
    splitting_spark, tmp_path
):
    header = ["Название ", "Пароль", "Ссылка"]
    formula_cell = b'<c t="str"><f>A1</f><v>computed</v></c>'
    boolean_cell = b'<c r="C6" t="b"><v>1</v></c>'
    rows = [
        [],
        header,
        [" a\r\nb ", "made-up", None],
        [],
        [None, "a note", ""],
        [formula_cell, None, boolean_cell],
    ]
    save_workbook(tmp_path / "oils 9.xlsx", {"oils": rows})
    save_workbook(
        tmp_path / "oils 10.xlsx",
        {"oils": [header[::-1], [0.1 + 0.2, None, 2107.0], [5, None, 5]]},
    )
    (tmp_path / "~$oils 9.xlsx").write_text("a lock file")
    tasks_df = read_task_workbook(splitting_spark, str(tmp_path), ["oil"])
    expected = [
        (1, " a\r\nb ", None),
        (2, "computed", "TRUE"),
        (3, "2107", "0.3"),
        (4, "5", "5"),
    ]
    assert collect_sorted_values(tasks_df, "task_no", "name", "url") == expected
