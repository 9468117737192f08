"""Read and write workbooks with Spark. Cells, fills and borders are Column expressions; tasks only zip and unzip."""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField

from lotwatch.functions.text import replace
from lotwatch.operators.groups import number_rows
from lotwatch.sources.file_sink import write_named_files
from lotwatch.sources.listed_files import read_listed_files
from lotwatch.sources.locations import Location, registered
from lotwatch.sources.sheets import SheetLayout
from lotwatch.sources.workbook_sink import SUFFIX, WorkbookSink, column_letters
from lotwatch.sources.workbook_source import (
    PARTITION_BYTES,
    RECORD_SCHEMA,
    SheetExtractor,
    WorkbookSource,
)
from lotwatch.vocabulary import FILLS

# The .xlsx row limit, excluding the header. Longer reports are split into workbooks, each written by its own task.
ROWS_PER_SHEET = 1_048_575
# Spreadsheet applications round numbers with more than 15 digits.
LARGEST_NUMBER = 10**15 - 1

# Column widths in characters.
NUMBER_WIDTH = 14
TEXT_WIDTH = 22
WIDE_TEXT_WIDTH = 45
WIDE_COLUMNS = ("modification", "title", "description", "url")

ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
ILLEGAL_XML_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def workbook_name(report_name: Column, part: Column) -> Column:
    """Build a report's workbook file name, adding the part number for parts after the first."""
    return F.concat(
        report_name,
        F.when(part > 1, F.format_string(" (%d)", part)).otherwise(""),
        F.lit(SUFFIX),
    )


def _concat(*fragments: Column | str) -> Column:
    return F.concat(
        *[
            F.lit(fragment) if isinstance(fragment, str) else fragment.cast("string")
            for fragment in fragments
        ]
    )


def _build_cell_body(value: Column, data_type: DataType) -> Column:
    """Build the XML after a cell's reference and style. Text is an inline string, so it is never read as a formula."""
    text = value.cast("string")
    escaped = reduce(lambda acc, entity: replace(acc, *entity), ENTITIES.items(), text)
    inline_string = _concat(
        ' t="inlineStr"><is><t xml:space="preserve">', escaped, "</t></is></c>"
    )
    body = F.when(text != "", inline_string).otherwise("/>")
    if not isinstance(data_type, IntegralType):
        return body
    return F.when(
        value.between(-LARGEST_NUMBER, LARGEST_NUMBER),
        _concat("><v>", text, "</v></c>"),
    ).otherwise(body)


def _compute_style_ids(df: DataFrame, layout: SheetLayout) -> Column:
    """Return an array with the style ID of each cell in a row."""
    border = (
        F.col("top_border").eqNullSafe(True).cast("int")
        if "top_border" in df.columns
        else F.lit(0)
    )
    palette = F.array(*map(F.lit, FILLS))

    def get_style_id(fill_column: str) -> Column:
        if fill_column not in df.columns:
            return border
        return border + 2 * F.coalesce(
            F.array_position(palette, F.col(fill_column)), F.lit(0)
        )

    return F.array(
        *[get_style_id(f"{name}_fill").cast("tinyint") for name in layout.columns]
    )


def _row(record: Column, fields: Sequence[StructField], row_number: Column) -> Column:
    """Build row XML from a record's ``cells`` and ``styles``. Returns null for a null record."""
    fragments = ['<row r="', row_number, '">']
    cells = record["cells"]
    for index, field in enumerate(fields):
        body = _build_cell_body(cells[field.name], field.dataType)
        fragments += [
            f'<c r="{column_letters(index)}',
            row_number,
            '" s="',
            record["styles"][index],
            '"',
            body,
        ]
    texts = [
        cells[field.name].cast("string")
        for field in fields
        if not isinstance(field.dataType, IntegralType)
    ]
    return F.when(
        record.isNotNull(),
        _escape_illegal_characters(
            _concat(*fragments, "</row>"), F.concat_ws(" ", *texts)
        ),
    )


def _escape_illegal_characters(xml: Column, cell_text: Column) -> Column:
    """Encode illegal XML characters as ``_xHHHH_`` and escape literal text that resembles such a sequence.

    Only ``cell_text`` is scanned to decide whether escaping is needed, as it is much smaller than the full XML.
    """

    def escape_leading_char(fragment: Column) -> Column:
        escape_sequence = F.format_string("_x%04X_", F.ascii(fragment))
        return F.when(
            fragment.rlike(f"^{ILLEGAL_XML_PATTERN}"),
            F.concat(escape_sequence, F.substr(fragment, F.lit(2))),
        ).otherwise(fragment)

    protected_xml = F.regexp_replace(xml, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    escaped_xml = F.array_join(
        F.transform(
            F.split(protected_xml, f"(?={ILLEGAL_XML_PATTERN})"), escape_leading_char
        ),
        "",
    )
    return F.when(
        cell_text.contains("_x") | cell_text.rlike(ILLEGAL_XML_PATTERN), escaped_xml
    ).otherwise(xml)


def _assign_row_positions(
    df: DataFrame,
    layout: SheetLayout,
    sheet_index: int,
    rows_per_sheet: int,
    partition_keys: Sequence[str],
) -> DataFrame:
    record = F.struct(
        F.struct(*layout.columns).alias("cells"),
        _compute_style_ids(df, layout).alias("styles"),
    )
    return df.select(
        *partition_keys,
        "task_id",
        "report_name",
        F.greatest(F.ceil(F.col("sort_rank") / rows_per_sheet), F.lit(1)).alias("part"),
        F.lit(sheet_index).alias("sheet_no"),
        F.lit(layout.name).alias("sheet"),
        ((F.col("sort_rank") - 1) % rows_per_sheet).alias("place"),
        F.when(F.col("sort_rank") > 0, record).alias(f"record_{sheet_index}"),
    )


def _get_column_width(name: str, data_type: DataType) -> int:
    if isinstance(data_type, IntegralType):
        return NUMBER_WIDTH
    return WIDE_TEXT_WIDTH if name in WIDE_COLUMNS else TEXT_WIDTH


def write_workbooks(
    sheets: Mapping[SheetLayout, DataFrame],
    folder: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
    partitioning: tuple[int, str] | None = None,
) -> DataFrame:
    """Write ``<folder>/<task_id>/<report name>.xlsx`` for every task, with one sheet per layout in the order given.

    Each DataFrame needs ``task_id``, ``report_name``, the layout's columns and a one-based ``sort_rank``. A row with
    rank 0 is a placeholder that only ensures the workbook is created. ``top_border`` and ``<column>_fill`` (one of
    ``FILLS``) are optional. Integers of up to 15 digits are written as numbers, null and '' as blank cells, and
    everything else as text. Rewriting a report overwrites its file. Returns one row per sheet that had input rows.

    ``partitioning`` is a partition count and a column that is constant within each task. If all sheets are already
    partitioned this way, they are written without a shuffle.
    """
    partition_keys = partitioning[1:] if partitioning else ()
    sheet_specs = []
    positioned_dfs = []
    row_xml_exprs = []
    for sheet_index, (layout, df) in enumerate(sheets.items()):
        widths = [
            _get_column_width(name, df.schema[name].dataType) for name in layout.columns
        ]
        sheet_specs.append((layout.title or layout.name, layout.headers, widths))
        positioned_dfs.append(
            _assign_row_positions(
                df, layout, sheet_index, rows_per_sheet, partition_keys
            )
        )
        row_xml_exprs.append(
            _row(
                F.col(f"record_{sheet_index}"),
                [df.schema[name] for name in layout.columns],
                F.col("_number"),
            )
        )

    sheet_keys = [*partition_keys, "task_id", "part", "sheet_no"]
    sheet_window = Window.partitionBy(*sheet_keys).orderBy("place")
    full_sheet_window = sheet_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_name = workbook_name(F.col("report_name"), F.col("part")).alias("file_name")
    section = F.struct(
        "task_id", "report_name", "part", "sheet", "sheet_no", "size", file_name
    )
    # Render the XML after the shuffle and sort because it is several times larger than the cell values.
    chunks_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), positioned_dfs)
        .repartition(*(partitioning or ("task_id", "part")))
        .sortWithinPartitions(*sheet_keys, "place")
        .withColumn("_number", (F.col("place") + 2).cast("string"))
        .withColumn("chunk", F.coalesce(*row_xml_exprs).cast("binary"))
        .withColumn("size", F.sum(F.length("chunk")).over(full_sheet_window))
        .withColumn("opens", F.when(F.col("place") <= 0, section))
        .sortWithinPartitions(*sheet_keys, "place")
    )
    return write_named_files(
        chunks_df,
        WorkbookSink,
        folder,
        sheets=json.dumps(sheet_specs),
        palette=json.dumps(FILLS),
    )


def write_table_workbook(
    sheets: Mapping[SheetLayout, tuple[DataFrame, Sequence[str]]],
    folder: str,
    name: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> None:
    """Write whole tables to ``<folder>/<name>.xlsx``. Sort keys must be unique. Empty tables still get a header."""
    report_columns = {"task_id": F.lit(None).cast("long"), "report_name": F.lit(name)}
    ranked_sheets = {}
    for layout, (df, order_by) in sheets.items():
        cells_df = df.select(
            *dict.fromkeys([*layout.columns, *order_by]), F.lit(0).alias("_sheet")
        )
        ranked_df = number_rows(cells_df, ["_sheet"], order_by, "sort_rank", split=True)
        placeholder_df = df.sparkSession.range(1, numPartitions=1).toDF("sort_rank")
        ranked_sheets[layout] = ranked_df.unionByName(
            placeholder_df, allowMissingColumns=True
        ).withColumns(report_columns)
    write_workbooks(ranked_sheets, folder, rows_per_sheet)


def read_workbooks(
    spark: SparkSession,
    path: str,
    layouts: Sequence[SheetLayout],
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Read the given sheets from one workbook, or from all workbooks under a folder, in a single pass.

    Each record has ``file`` (relative to ``path``), ``sheet``, ``row`` (relative to the header), ``top_border``, and
    the text and ``<column>_fill`` of every layout column. Blank cells and columns of other layouts are null.
    A corrupt workbook, missing sheet or missing column produces a row with the error in ``problem``.
    If ``files_df`` provides each workbook's ``file`` and ``bytes``, only those files are read and directory listing
    is skipped. Its columns are passed through to the records without a join.
    """
    layouts_by_title = {layout.title or layout.name: layout for layout in layouts}
    sheets = {title: layout.headers for title, layout in layouts_by_title.items()}
    if files_df is None:
        options = {
            "sheets": json.dumps(sheets),
            "min_partitions": spark.sparkContext.defaultParallelism,
        }
        with registered(spark, WorkbookSource) as source:
            records_df = (
                spark.read.format(source)
                .options(**options, **Location.of(spark, path).as_options())
                .load()
            )
    else:
        records_df = read_listed_files(
            files_df,
            path,
            SheetExtractor(sheets).records,
            RECORD_SCHEMA,
            PARTITION_BYTES,
        )

    def extract_column(array_column: str, name: str) -> Column:
        index_by_title = {
            title: layout.columns.index(name)
            for title, layout in layouts_by_title.items()
            if name in layout.columns
        }
        return F.coalesce(
            *[
                F.when(F.col("sheet") == title, F.get(array_column, index))
                for title, index in index_by_title.items()
            ]
        )

    column_names = dict.fromkeys(name for layout in layouts for name in layout.columns)
    cell_columns = {name: extract_column("cells", name) for name in column_names} | {
        f"{name}_fill": extract_column("fills", name) for name in column_names
    }
    return records_df.withColumns(cell_columns).drop("cells", "fills")
